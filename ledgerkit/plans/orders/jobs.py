"""Entry points for the orders workload, each taking ``(spark, tables_dir)``.

Jobs that write create a new run folder under the session's shared folder
(see :func:`ledgerkit.session.run_dir`); the stored ``shop_orders`` table is
only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.plans.orders import loading, tiering
from ledgerkit.plans.orders.tiers import OrderTiers, monthly_history
from ledgerkit.session import read_table, run_dir
from ledgerkit.sources.export import read_export, replace_export
from ledgerkit.sources.tables import VersionedTable

# Reporting date of the retention jobs; pinned so reruns are reproducible.
TIER_DATE = dt.date(2024, 6, 15)
# Days on which the full history had its old orders archived, the last one run twice.
ARCHIVE_DATES = (dt.date(2023, 6, 15), TIER_DATE, TIER_DATE)
# Days of the two exports, the second in place of the first.
EXPORT_DATES = (TIER_DATE, dt.date(2023, 6, 15))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders table."""
    return read_table(spark, tables_dir, "shop_orders")


def run_tier_split_reconcile(spark: SparkSession, tables_dir: str, as_of: dt.date = TIER_DATE) -> DataFrame:
    """Counts on each side of the retention cutoff, before anything moves."""
    return tiering.split_counts(orders(spark, tables_dir), tiering.cutoff_date(as_of))


def run_orders_tier_by_age(spark: SparkSession, tables_dir: str, as_of: dt.date = TIER_DATE) -> DataFrame:
    """Move old orders to a month-partitioned archive; counts before and after."""
    root = run_dir(spark, "orders-tiering")
    hot = VersionedTable(spark, f"{root}/hot", "orders_hot")
    return tiering.tier_by_age(orders(spark, tables_dir), hot, f"{root}/archive", as_of)


def run_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the orders table into evenly sized files sorted by order date."""
    root = run_dir(spark, "orders-compaction")
    return tiering.compact(orders(spark, tables_dir), VersionedTable(spark, f"{root}/orders", "orders_compacted"))


def run_orders_shard_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the twenty gzip CSV shard groups; rows written per group."""
    root = run_dir(spark, "orders-shards")
    return loading.write_shards(orders(spark, tables_dir), f"{root}/shards")


def run_orders_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, customers and sellers over hot and archived orders, after three archive runs."""
    tiers = OrderTiers(spark, run_dir(spark, "orders-history"))
    tiers.load(orders(spark, tables_dir))
    for day in ARCHIVE_DATES:
        tiers.archive(day)
    return monthly_history(tiers.read())


def run_orders_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export old orders twice to one place; the rows that the manifest leads to afterwards."""
    root = run_dir(spark, "orders-export")
    for day in EXPORT_DATES:
        old = orders(spark, tables_dir).where(tiering.is_cold(tiering.cutoff_date(day)))
        replace_export(old.select(*tiering.ORDER_COLUMNS), root)
    return read_export(spark, root, tiering.ORDERS_DDL)
