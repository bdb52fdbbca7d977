"""The stored property graph and metric store: Parquet tables that jobs merge into."""
