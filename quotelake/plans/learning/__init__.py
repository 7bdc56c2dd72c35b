"""Statistical models of the coins, fitted on the cluster."""
