"""DataFrame-to-DataFrame operators: ranking and deduplication, joins on
trimmed keys, profiling and data-quality checks, row numbering and layout."""
