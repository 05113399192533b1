"""Readers, writers and table publishing: CSV (positional, typed or raw, file
lists and recursive trees), ZIP members, load manifests, sharded gzip CSV,
size-bounded CSV chunks, JDBC, and versioned Parquet tables."""
