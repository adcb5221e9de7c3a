"""Structured Streaming jobs over landing lines arriving as Parquet files."""
