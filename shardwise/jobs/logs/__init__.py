"""Reports from raw request logs."""
