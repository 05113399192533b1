"""Hot and cold tiers of the orders table.

Rows older than a retention cutoff move to a Parquet archive partitioned by
order month, so queries over old months read only the folders they need.
The move is checked before anything leaves the hot table: the archive must
hold exactly the cold rows, and the hot table is then republished without
them (a new version; readers see the old or the new state, never a mix).
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.layout import FILE_BYTES, file_count
from ledgerkit.operators.mutations import delete_where
from ledgerkit.sources import fs
from ledgerkit.sources.tables import VersionedTable

ORDERS_DDL = "order_id bigint, customer_id bigint, seller_id bigint, order_date date, payment_method string"
ORDER_COLUMNS = ["order_id", "customer_id", "seller_id", "order_date", "payment_method"]
MONTH_COLUMN = "order_month"

# Months of history kept in the hot table.
RETENTION_MONTHS = 24

# Rows of a compacted file. One task sorts them all, and orders pack so well
# that a file's size says little about the memory this takes.
FILE_ROWS = 8_000_000


def cutoff_date(as_of: dt.date, months: int = RETENTION_MONTHS) -> dt.date:
    """``as_of`` minus ``months`` calendar months, the day clamped to month end."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(index, 12)
    last = _cal.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(as_of.day, last))


def split_counts(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row: total, before the cutoff, on or after it, and without a date."""
    d = F.col("order_date")
    return orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d < F.lit(cutoff)).alias("before_cutoff"),
        F.count_if(d >= F.lit(cutoff)).alias("on_or_after"),
        F.count_if(d.isNull()).alias("null_date"),
    )


def is_cold(cutoff: dt.date):
    """True for rows strictly before the cutoff; NULL dates are never cold."""
    return F.coalesce(F.col("order_date") < F.lit(cutoff), F.lit(False))


def cold_predicate(cutoff: dt.date):
    """Rows strictly before the cutoff (NULL for a NULL date)."""
    return F.col("order_date") < F.lit(cutoff)


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``yyyy-MM`` order month used to partition the archive."""
    return df.withColumn(MONTH_COLUMN, F.date_format("order_date", "yyyy-MM"))


def tier_by_age(orders: DataFrame, hot: VersionedTable, archive_dir: str, as_of: dt.date,
                months: int = RETENTION_MONTHS) -> DataFrame:
    """Move rows older than ``months`` to ``archive_dir``; republish the rest as ``hot``.

    The cutoff is fixed once for the run. ``archive_dir`` must be a new
    folder for this run. Rows are counted as they are written. Raises before
    changing the hot table when the archive and the rest don't add up to the
    rows read. Returns one row: total_rows, cold_rows, hot_rows and
    null_date_rows among these.
    """
    spark = orders.sparkSession
    cutoff = cutoff_date(as_of, months)
    rows, no_date = F.count(F.lit(1)).alias("rows"), F.count_if(F.col("order_date").isNull()).alias("no_date")
    read, kept = Observation("read"), Observation("kept")
    (
        with_month(orders.where(is_cold(cutoff)))
        .repartitionByRange("order_date", "order_id")
        .sortWithinPartitions("order_date")
        .write.mode("errorifexists")
        .partitionBy(MONTH_COLUMN)
        .parquet(archive_dir)
    )
    # With no cold rows the archive has no files to take a schema from.
    exported = spark.read.schema(f"{ORDERS_DDL}, {MONTH_COLUMN} string").parquet(archive_dir).count()
    rest = delete_where(orders.observe(read, rows), cold_predicate(cutoff)).select(*ORDER_COLUMNS).observe(kept, rows, no_date)
    version = hot.stage(rest)
    total, left = read.get["rows"], kept.get["rows"]
    if exported + left != total:
        fs.remove_own(spark, hot.path_of(version))
        raise RuntimeError(f"archive holds {exported} rows and {left} are left of {total}; hot table kept")
    hot.commit(version)
    return spark.createDataFrame(
        [(total, exported, left, kept.get["no_date"])], "total_rows bigint, cold_rows bigint, hot_rows bigint, null_date_rows bigint"
    )


def scan_archive(spark: SparkSession, archive_dir: str, from_date: dt.date, to_date: dt.date,
                 seller_id: int | None = None) -> DataFrame:
    """Archived rows with ``from_date <= order_date <= to_date`` (and seller).

    The month filter prunes archive folders, so only months the range
    touches are read; the date filter is pushed to the Parquet scan.
    """
    df = spark.read.schema(f"{ORDERS_DDL}, {MONTH_COLUMN} string").parquet(archive_dir)
    months = (F.col(MONTH_COLUMN) >= from_date.strftime("%Y-%m")) & (F.col(MONTH_COLUMN) <= to_date.strftime("%Y-%m"))
    rows = df.where(months & F.col("order_date").between(F.lit(from_date), F.lit(to_date)))
    if seller_id is not None:
        rows = rows.where(F.col("seller_id") == seller_id)
    return rows.select(*ORDER_COLUMNS)


def compact(df: DataFrame, target: VersionedTable, target_file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite ``df`` into files near ``target_file_bytes`` or ``FILE_ROWS`` rows, whichever is less, each sorted by order date.

    Rows are range-partitioned on (order_date, order_id), so a date holding
    many rows is still split across files. The rewrite is published as a new
    version of ``target``; rows are unchanged. Returns the published table.
    """
    files = max(file_count(df, target_file_bytes), -(-df.count() // FILE_ROWS))
    laid_out = df.repartitionByRange(files, F.col("order_date").asc_nulls_last(), "order_id").sortWithinPartitions(
        "order_date", "order_id"
    )
    target.publish(laid_out)
    return target.read()
