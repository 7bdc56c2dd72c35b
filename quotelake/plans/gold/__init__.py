"""Build, maintain and query the gold models published from the history."""
