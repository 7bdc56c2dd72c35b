"""Silver layer: load, repair and read the quote history table."""
