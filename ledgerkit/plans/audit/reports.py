"""Audit reports over the stored tables and the warehouse run log."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions import duration_seconds
from ledgerkit.operators import profile
from ledgerkit.operators.joins import estimated_bytes
from ledgerkit.plans.audit.statistics import statistics_rows, take_statistics
from ledgerkit.session import read_table

# Every table a load produces, in load order.
LOADED_TABLES = [
    "flight_bookings_raw",
    "institute_raw",
    "applicant_raw",
    "institute_versions",
    "applicant_versions",
    "shop_orders",
    "run_log",
]

# Declared keys of the keyed tables.
DECLARED_KEYS = [
    ("institute_raw", "institute_id_sk"),
    ("applicant_raw", "applicant_id_sk"),
    ("institute_versions", "row_id"),
    ("applicant_versions", "row_id"),
    ("shop_orders", "order_id"),
    ("run_log", "query_id"),
]

# Declared sort keys of the tables the layout jobs keep sorted.
SORT_KEYS = [("applicant_raw", "applicant_id_sk"), ("shop_orders", "order_date")]

BYTES_PER_MB = 1048576


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and exact row count, repeats included."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
         for n, df in tables.items()]
    )


def cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact column profiles of several tables, in table and column order."""
    parts = [profile.cardinality_profile(df, n) for n, df in tables.items()]
    return _union(parts).orderBy("table_name", "pos").drop("pos")


def approx_cardinality(tables: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Approximate distinct counts for every column of several tables."""
    parts = [profile.approx_profile(df, n, rsd) for n, df in tables.items()]
    return _union(parts).orderBy("table_name", "pos").drop("pos")


def key_uniqueness(tables: dict[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """One uniqueness check per (table, key column)."""
    return _union([profile.key_check(tables[t], t, k) for t, k in keys])


def storage_footprint(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, stored megabytes, share of all storage and rows per megabyte per table.

    Sizes are those of the data files each table reads, from the scan's file
    metadata; no data column is read. A table without rows has no such
    metadata, so its size comes from the file listing.
    """
    parts = []
    for name, df in tables.items():
        per_file = df.select(
            F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
        ).groupBy("f", "s").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_file.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                (F.coalesce(F.sum("s"), F.lit(estimated_bytes(df) or 0)) / BYTES_PER_MB).cast("double").alias("size_mb"),
            ).select(F.lit(name).alias("table_name"), "row_count", "size_mb")
        )
    # The window spans one row per table.
    total = F.sum("size_mb").over(Window.partitionBy(F.lit(0)))
    return _union(parts).select(
        "table_name",
        "row_count",
        "size_mb",
        (F.try_divide(F.col("size_mb"), total) * 100).alias("pct_of_total"),
        F.when(F.col("size_mb") == 0, F.lit(0.0))
        .otherwise(F.col("row_count") / F.col("size_mb"))
        .alias("rows_per_mb"),
    )


def sort_health(tables: dict[str, DataFrame], sort_keys: Sequence[tuple[str, str]],
                catalog_rows: dict[str, int] | None = None) -> DataFrame:
    """Share of rows stored out of sort-key order, and staleness of row statistics.

    ``catalog_rows`` maps a table to the row count its stored statistics
    claim; without one the staleness columns are NULL.
    """
    catalog_rows = catalog_rows or {}
    parts = []
    for table, key in sort_keys:
        stats = catalog_rows.get(table)
        s = profile.unsorted_share(tables[table], key)
        stats_col = F.lit(stats).cast("bigint")
        parts.append(
            s.select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("sort_key"),
                "row_count",
                "unsorted_rows",
                (F.try_divide(F.col("unsorted_rows").cast("double"), F.col("row_count").cast("double")) * 100)
                .alias("unsorted_pct"),
                stats_col.alias("stats_row_count"),
                (F.try_divide(F.abs(F.col("row_count") - stats_col).cast("double"), F.col("row_count").cast("double"))
                 * 100).alias("stats_stale_pct"),
            )
        )
    return _union(parts)


def load_history(run_log: DataFrame) -> DataFrame:
    """Every bulk-load statement, newest first, with megabytes loaded."""
    loads = run_log.where(F.lower(F.ltrim("query_text")).startswith("copy"))
    return loads.select(
        "query_id",
        "status",
        "loaded_rows",
        (F.col("loaded_bytes") / BYTES_PER_MB).cast("double").alias("loaded_mb"),
        "start_time",
        "end_time",
    ).orderBy(F.col("start_time").desc(), F.col("query_id").desc())


def run_history(run_log: DataFrame, pattern: str = "copy", ids: Sequence[int] = (), n: int = 20) -> DataFrame:
    """The ``n`` latest statements whose text contains ``pattern`` (any case) or whose ID is listed."""
    like = "%" + pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    match = F.col("query_text").ilike(like)
    if ids:
        match = match | F.col("query_id").isin(list(ids))
    return (
        run_log.where(match)
        .select(
            "query_id",
            "user_id",
            "query_text",
            "status",
            "start_time",
            "end_time",
            duration_seconds("start_time", "end_time").alias("duration_seconds"),
        )
        .orderBy(F.col("start_time").desc(), F.col("query_id").desc())
        .limit(n)
    )


def append_audit(report: DataFrame, audit_path: str) -> None:
    """Append report rows to an audit table (Parquet, append-only)."""
    report.write.mode("append").parquet(audit_path)


# Entry points -----------------------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def run_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every loaded table."""
    return table_counts(_tables(spark, tables_dir, LOADED_TABLES))


def run_column_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values, NULLs and uniqueness of every column of the load tables."""
    return cardinality(_tables(spark, tables_dir, ["flight_bookings_raw", "institute_raw", "applicant_raw"]))


def run_approx_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values of every column of the two largest tables."""
    return approx_cardinality(_tables(spark, tables_dir, ["shop_orders", "flight_bookings_raw"]))


def run_key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each table's declared key is unique and never NULL."""
    names = [t for t, _ in DECLARED_KEYS]
    return key_uniqueness(_tables(spark, tables_dir, names), DECLARED_KEYS)


def refresh_statistics(spark: SparkSession, name: str, path: str) -> None:
    """Register ``path`` as an external Parquet table and refresh its column statistics."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def run_column_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the applicant table's stored statistics, then report every column."""
    import os
    import uuid

    name = f"applicant_stats_{uuid.uuid4().hex[:8]}"
    refresh_statistics(spark, name, os.path.join(tables_dir, "applicant_raw.parquet"))
    return profile.column_stats(spark.table(name))


def run_partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row skew of orders spread over 32 buckets by seller, empty buckets included."""
    return profile.bucket_skew(read_table(spark, tables_dir, "shop_orders"), "seller_id", 32)


def run_storage_footprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, stored megabytes, share of storage and rows per megabyte per table."""
    return storage_footprint(_tables(spark, tables_dir, LOADED_TABLES))


def run_sort_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows stored out of sort-key order, and how stale the catalogue's row counts are.

    Tables that the catalogue doesn't know yet get their first statistics here.
    """
    names, claimed = [t for t, _ in SORT_KEYS], {}
    for name in names:
        path = f"{tables_dir}/{name}.parquet"
        table = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=path, source="parquet")
            take_statistics(spark, table)
        claimed[name] = statistics_rows(spark, table)
    return sort_health(_tables(spark, tables_dir, names), SORT_KEYS, claimed)


def run_load_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load history, newest first; the rows are also appended to an audit table."""
    from ledgerkit.session import shared_dir

    report = load_history(read_table(spark, tables_dir, "run_log"))
    append_audit(report, f"{shared_dir(spark)}/ledgerkit/load-audit/load_history")
    return report


def run_run_history_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest logged statements mentioning COPY, with durations."""
    return run_history(read_table(spark, tables_dir, "run_log"), "copy", [], 20)


