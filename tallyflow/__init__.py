"""DataFrame operators for dated snapshots of cumulative counters."""
