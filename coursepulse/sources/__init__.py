"""Declared table schemas, and readers and writers for Parquet tables and text files."""
