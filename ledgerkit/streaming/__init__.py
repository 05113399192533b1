"""Incremental loaders: the daily booking-file load, replication of the
append-only OLTP version logs, and the gold refresh driven by log appends."""
