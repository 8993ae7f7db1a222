"""Readers of the input tables and the CSV and Parquet sinks."""
