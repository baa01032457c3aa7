"""Declared schemas, raw-file readers, keyed catalog tables and result files."""
