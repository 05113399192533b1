"""Bulk loading of raw order exports.

The flow for a large export: infer the column types once from a sample of
files and register them; shard the rows into twenty headerless gzip CSV
groups; write a manifest naming every shard file; load exactly the manifest's
files in parallel; store the result clustered by order date.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, ByteType, StructField, StructType

from ledgerkit.plans.orders.tiering import MONTH_COLUMN, ORDER_COLUMNS, ORDERS_DDL, with_month
from ledgerkit.sources import manifest as mf
from ledgerkit.sources.shards import SHARD_COLUMN, shard_counts, shard_write
from ledgerkit.sources.tables import AppendTable, VersionedTable

SHARDS = 20
# Quotes enclose a value, and are doubled inside it.
QUOTING = {"quote": '"', "escape": '"'}


def _widen(schema: StructType) -> StructType:
    """Whole-number columns become bigint, so later files with larger values still fit."""
    out = []
    for f in schema.fields:
        t = LongType() if isinstance(f.dataType, (IntegerType, ShortType, ByteType)) else f.dataType
        out.append(StructField(f.name, t, True))
    return StructType(out)


def infer_schema(spark: SparkSession, path: str | Sequence[str], header: bool = False) -> StructType:
    """Column types inferred from raw CSV text, by position.

    Every file is read, so a type that changes late still shows. Empty fields
    do not affect a column's type; without any row there are no columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    inferred = (
        spark.read.option("header", header)
        .option("inferSchema", True)
        .option("preferDate", True)
        .option("dateFormat", "yyyy-MM-dd")
        .options(**QUOTING)
        .csv(paths)
        .schema
    )
    return _widen(inferred)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType, header: bool = False) -> None:
    """Register an external CSV table over ``path`` with ``schema``; the name must be free."""
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, header=str(header).lower(), **QUOTING)


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """(column_position, inferred_type) per column, in file order."""
    return spark.createDataFrame(
        [(i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
        "column_position int, inferred_type string",
    )


def write_shards(orders: DataFrame, shard_dir: str, n: int = SHARDS) -> DataFrame:
    """Shard ``orders`` by order ID into ``n`` groups; return rows written per group.

    The counts are read back from the written files.
    """
    shard_write(orders.select(*ORDER_COLUMNS), shard_dir, "order_id", n)
    spark = orders.sparkSession
    back = spark.read.schema(f"{ORDERS_DDL}, {SHARD_COLUMN} string").option("header", False).csv(shard_dir)
    return shard_counts(back)


def load_manifest(spark: SparkSession, manifest_path: str, target: AppendTable | None = None) -> DataFrame:
    """Load exactly the manifest's files, typed by position; optionally append them in one commit."""
    rows = mf.manifest_scan(spark, manifest_path, ORDERS_DDL, header=False)
    if target is None:
        return rows
    target.append(rows)
    return target.read()


def bulk_load(spark: SparkSession, raw_path: str, work_dir: str, table_name: str | None = None) -> DataFrame:
    """Infer, register, shard, list, load and cluster one raw orders export.

    Everything the run writes goes under ``work_dir`` (a new folder). The
    loaded table is published partitioned by order month and sorted by order
    date within each file. Without a ``table_name`` the raw table gets one of
    the run's own. An empty export gives an empty table.
    """
    schema = infer_schema(spark, raw_path)
    named = StructType([StructField(n, f.dataType, True) for n, f in zip(ORDER_COLUMNS, schema.fields)])
    if not schema.fields:
        named = StructType.fromDDL(ORDERS_DDL)
    table_name = table_name or f"orders_raw_{uuid.uuid4().hex[:12]}"
    register_table(spark, table_name, raw_path, named)
    raw = spark.table(table_name)
    shard_dir, manifest_path = f"{work_dir}/shards", f"{work_dir}/manifest"
    shard_write(raw, shard_dir, "order_id", SHARDS)
    mf.manifest_build(spark, shard_dir, manifest_path)
    loaded = mf.manifest_scan(spark, manifest_path, named, header=False)
    table = VersionedTable(spark, f"{work_dir}/orders")
    table.publish(
        with_month(loaded)
        .repartitionByRange(F.col("order_date").asc_nulls_last(), "order_id")
        .sortWithinPartitions("order_date"),
        lambda w: w.partitionBy(MONTH_COLUMN),
    )
    return table.read().select(*ORDER_COLUMNS)
