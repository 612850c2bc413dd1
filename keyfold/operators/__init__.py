"""DataFrame-to-DataFrame building blocks of the reconciliation jobs."""
