"""Job definitions that compile map, shard, sort and reduce steps into one DataFrame plan."""
