"""Structured Streaming jobs over deliveries that arrive as Parquet files."""
