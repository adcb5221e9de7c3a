"""Composite jobs built from the operators: Silver, Gold and the hourly run."""
