"""Land batches from the fetch step's request log, and report on that log."""
