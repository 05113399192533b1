"""Sharded, compressed CSV export for parallel bulk loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions import shard_id

SHARD_COLUMN = "orders_group"


def shard_write(df: DataFrame, path: str, key: str, n: int = 20, column: str = SHARD_COLUMN,
                files_per_group: int | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` as headerless gzip CSV under ``<path>/<column>=<1..n>``.

    The group is ``|key mod n| + 1`` (the remainder keeps the key's sign), so
    equal keys land in the same group; a NULL key gives a NULL group. Each
    group is spread over ``files_per_group`` tasks (by default the session's
    shuffle partitions divided by ``n``) using a hash of the whole row, which
    is deterministic, so a retried task writes the same rows. Gzip files do
    not split on read, so ``max_records_per_file`` bounds each file.
    """
    spark = df.sparkSession
    if files_per_group is None:
        files_per_group = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // n)
    salt = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(files_per_group))
    grouped = df.withColumn(column, shard_id(key, n))
    (
        grouped.repartition(n * files_per_group, F.col(column), salt)
        .write.mode("errorifexists")
        .partitionBy(column)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def shard_counts(df: DataFrame, column: str = SHARD_COLUMN) -> DataFrame:
    """Rows per shard group of a sharded read-back."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
