"""Data quality checks for stored and staged quotes, and detection of likely source errors."""
