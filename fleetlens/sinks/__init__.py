"""Outputs: the append-only inbox table (Parquet or JDBC)."""
