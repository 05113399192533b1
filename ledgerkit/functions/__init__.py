"""Column expressions shared by every job. None of them needs a UDF."""

from ledgerkit.functions.exprs import (
    band,
    blank_to_null,
    combine_date_time,
    date_from_key,
    date_key,
    date_labels,
    date_parts,
    duration_seconds,
    exact_age,
    mean_half_up,
    months_before,
    normalize_text,
    parse_bool,
    parse_int,
    parse_typed,
    pearson,
    ratio_half_up,
    safe_divide,
    shard_id,
    trim_spaces,
    year_diff,
)

__all__ = [
    "band",
    "blank_to_null",
    "combine_date_time",
    "date_from_key",
    "date_key",
    "date_labels",
    "date_parts",
    "duration_seconds",
    "exact_age",
    "mean_half_up",
    "months_before",
    "normalize_text",
    "parse_bool",
    "parse_int",
    "parse_typed",
    "pearson",
    "ratio_half_up",
    "safe_divide",
    "shard_id",
    "trim_spaces",
    "year_diff",
]
