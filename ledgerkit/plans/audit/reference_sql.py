"""Reference SQL (DuckDB dialect) for the audit reports with exact answers."""

from __future__ import annotations

from ledgerkit.plans.admissions.clean import APPLICANT_COLUMNS, INSTITUTE_COLUMNS
from ledgerkit.plans.audit.reports import DECLARED_KEYS, LOADED_TABLES
from ledgerkit.plans.flights.clean import FILE_COLUMNS, RAW_COLUMNS

PROFILED = {
    "flight_bookings_raw": RAW_COLUMNS + FILE_COLUMNS,
    "institute_raw": INSTITUTE_COLUMNS,
    "applicant_raw": APPLICANT_COLUMNS,
}

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LOADED_TABLES
)

COLUMN_CARDINALITY_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(DISTINCT "{c}") AS distinct_values, count(*) - count("{c}") AS null_values,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(DISTINCT "{c}") / count(*) END AS uniqueness
FROM {t}"""
    for t, cols in PROFILED.items()
    for c in cols
)

KEY_UNIQUENESS_CHECK = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS row_count,
       count(DISTINCT {k}) AS distinct_keys, count(*) - count({k}) AS null_keys,
       count(DISTINCT {k}) = count(*) AND count(*) - count({k}) = 0 AS is_unique
FROM {t}"""
    for t, k in DECLARED_KEYS
)

PARTITION_SKEW_REPORT = """
WITH b AS (SELECT range AS bucket FROM range(32)),
     c AS (SELECT ((seller_id % 32) + 32) % 32 AS bucket, count(*) AS n
           FROM shop_orders WHERE seller_id IS NOT NULL GROUP BY 1),
     f AS (SELECT coalesce(c.n, 0) AS n FROM b LEFT JOIN c USING (bucket))
SELECT CAST(32 AS INTEGER) AS buckets, max(n) AS max_rows, min(n) AS min_rows,
       CASE WHEN min(n) = 0 THEN NULL ELSE max(n) / CAST(min(n) AS DOUBLE) END AS skew_ratio
FROM f
"""

LOAD_HISTORY_REPORT = """
SELECT query_id, status, loaded_rows, loaded_bytes / 1048576.0 AS loaded_mb, start_time, end_time
FROM run_log WHERE lower(ltrim(query_text, ' ')) LIKE 'copy%'
ORDER BY start_time DESC, query_id DESC
"""

RUN_HISTORY_SEARCH = """
SELECT query_id, user_id, query_text, status, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS duration_seconds
FROM run_log WHERE contains(lower(query_text), 'copy')
ORDER BY start_time DESC, query_id DESC LIMIT 20
"""

REFERENCE = {
    "table_row_counts": TABLE_ROW_COUNTS,
    "column_cardinality_profile": COLUMN_CARDINALITY_PROFILE,
    "key_uniqueness_check": KEY_UNIQUENESS_CHECK,
    "partition_skew_report": PARTITION_SKEW_REPORT,
    "load_history_report": LOAD_HISTORY_REPORT,
    "run_history_search": RUN_HISTORY_SEARCH,
}

NAMES = list(REFERENCE)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one audit report, by its name."""
    return REFERENCE[name]
