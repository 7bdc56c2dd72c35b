"""I/O for input tables, the market API, raw files, stored tables and the catalog."""
