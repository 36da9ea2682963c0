"""DataFrame-to-DataFrame steps of the transaction-risk workload."""
