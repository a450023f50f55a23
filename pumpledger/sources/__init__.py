"""Data sources and sinks: feed files, push messages, Parquet tables and databases."""
