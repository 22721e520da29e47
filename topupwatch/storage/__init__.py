"""Result storage: Parquet tables with atomic commits, and a key-value store."""
