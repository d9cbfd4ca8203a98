"""Storage for messages and results: topics, Parquet tables and databases."""
