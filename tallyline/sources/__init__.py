"""Readers of the interval tables and export files, and the Parquet sink."""
