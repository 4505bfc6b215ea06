"""Data sources and sinks: topics, Parquet tables and relational databases."""
