"""DataFrame -> DataFrame building blocks of the reconciliation jobs."""
