"""DataFrame-to-DataFrame operators for keyed data: map, partition, sort, reduce and join."""
