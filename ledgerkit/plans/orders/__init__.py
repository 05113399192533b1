"""Orders: sharded bulk load through a manifest, and tiering of old rows to a
month-partitioned Parquet archive."""
