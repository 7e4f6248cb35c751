"""DataFrame operators grouped by workload."""
