"""Reference SQL (DuckDB dialect) for the orders jobs with exact answers.

The retention cutoff for the pinned reporting date 2024-06-15 is 2022-06-15.
"""

from __future__ import annotations

_CUTOFF = "DATE '2022-06-15'"

TIER_SPLIT_RECONCILE = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE order_date < {_CUTOFF}) AS before_cutoff,
       count(*) FILTER (WHERE order_date >= {_CUTOFF}) AS on_or_after,
       count(*) FILTER (WHERE order_date IS NULL) AS null_date
FROM shop_orders
"""

ORDERS_TIER_BY_AGE = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE order_date < {_CUTOFF}) AS cold_rows,
       count(*) FILTER (WHERE order_date IS NULL OR order_date >= {_CUTOFF}) AS hot_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS null_date_rows
FROM shop_orders
"""

ORDERS_SHARD_WRITE = """
SELECT CAST(abs(order_id % 20) + 1 AS VARCHAR) AS orders_group, count(*) AS row_count
FROM shop_orders GROUP BY 1
"""

TABLE_COMPACTION = "SELECT order_id, customer_id, seller_id, order_date, payment_method FROM shop_orders"

# Orders before 15 June 2022 are in the archive by then.
ORDERS_FULL_HISTORY = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS order_rows,
       count(*) FILTER (order_date < DATE '2022-06-15') AS archived_rows,
       count(DISTINCT customer_id) AS customers, count(DISTINCT seller_id) AS sellers
FROM shop_orders GROUP BY 1
"""

# What the export of 15 June 2023 holds; it replaced one of a later date.
ORDERS_PARQUET_EXPORT = """
SELECT order_id, customer_id, seller_id, order_date, payment_method FROM shop_orders WHERE order_date < DATE '2021-06-15'
"""

REFERENCE = {
    "orders_parquet_export": ORDERS_PARQUET_EXPORT,
    "orders_full_history": ORDERS_FULL_HISTORY,
    "tier_split_reconcile": TIER_SPLIT_RECONCILE,
    "orders_tier_by_age": ORDERS_TIER_BY_AGE,
    "orders_shard_write": ORDERS_SHARD_WRITE,
    "table_compaction": TABLE_COMPACTION,
}

NAMES = list(REFERENCE)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one orders job, by its name."""
    return REFERENCE[name]
