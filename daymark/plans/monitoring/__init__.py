"""Reports on logs, metrics and load runs."""
