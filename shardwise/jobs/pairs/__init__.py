"""Aggregation, partitioning, sorting and export of key/value records."""
