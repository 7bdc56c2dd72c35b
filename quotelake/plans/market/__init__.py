"""Price series and market-wide measures derived from the history."""
