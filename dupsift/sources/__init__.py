"""Sources and sinks: stored tables, line-per-document shards, the cluster report."""
