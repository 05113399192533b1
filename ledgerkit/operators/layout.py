"""Physical layouts for Parquet tables.

* even: rows spread evenly over files, sorted within each;
* range-sorted: files hold contiguous ranges of the sort key, so range
  filters skip files by their min/max statistics;
* z-ordered: rows clustered on several keys with equal weight, so a filter
  on any one of them skips files.

Z-ordering maps each key to one of ``2 ** bits`` ranges of its values (see
:func:`bucket_bounds`) and interleaves the bucket bits. A range
partition on the interleaved value then gives each file a compact box in
every key's value space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

#: Size that data files should have.
FILE_BYTES = 128 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Bytes of the data that ``df`` is made from, by Spark's own statistics.

    For files these come from their listing, so no data is read. Inputs whose
    size Spark does not know count as nothing.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 62)


def file_count(df: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many files of about ``file_bytes`` the input of ``df`` fills."""
    return max(1, -(-input_bytes(df) // file_bytes))


def even(df: DataFrame, parts: int, sort: Sequence[str] = ()) -> DataFrame:
    """Round-robin rows over ``parts`` tasks, sorted within each by ``sort``."""
    out = df.repartition(parts)
    return out.sortWithinPartitions(*sort) if sort else out


def range_sorted(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Contiguous, balanced key ranges per task, sorted within each."""
    cols = [F.col(k).asc_nulls_last() for k in keys]
    out = df.repartitionByRange(parts, *cols) if parts else df.repartitionByRange(*cols)
    return out.sortWithinPartitions(*cols)


def bucket_bounds(df: DataFrame, key: str, buckets: int, rel_err: float = 0.001) -> list:
    """Values that cut ``key`` into at most ``buckets`` ranges.

    Numbers, dates and times are cut into ranges of about as many rows each,
    text into ranges of about as many distinct values each, compared whole, so
    a value in an unusual form takes no bucket from the others.
    """
    if isinstance(df.schema[key].dataType, StringType):
        ranges = df.select(key).where(F.col(key).isNotNull()).distinct().repartitionByRange(buckets, key)
        starts = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min(key).alias("start")).collect()
        return sorted(r["start"] for r in starts)[1:]
    number = df.select(_number(df, key).alias(key))
    return sorted(set(number.approxQuantile(key, [i / buckets for i in range(1, buckets)], rel_err)))


def _number(df: DataFrame, key: str) -> Column:
    """``key`` itself for text, else a number in the same order."""
    dtype, c = df.schema[key].dataType, F.col(key)
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c if isinstance(dtype, StringType) else c.cast("double")


def bucket_of(value: Column, bounds: list, below: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``value``, by binary search; all of them for NULL."""
    if not bounds:
        return F.lit(below).cast("long")
    mid = len(bounds) // 2
    return F.when(value < F.lit(bounds[mid]), bucket_of(value, bounds[:mid], below)).otherwise(
        bucket_of(value, bounds[mid + 1 :], below + mid + 1)
    )


def interleave(cols: Sequence[str], bits: int) -> Column:
    """Morton code of several ``bits``-bit integers (bit i of column j -> bit i*k + j)."""
    k = len(cols)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, c in enumerate(cols):
            bit = F.shiftright(F.col(c), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit.cast("long"), i * k + j))
    return z


def zordered(df: DataFrame, keys: Sequence[str], bits: int = 8, parts: int | None = None) -> DataFrame:
    """Rows clustered on ``keys`` with equal weight, ready to write."""
    if len(keys) * bits > 62:
        raise ValueError("too many bits for a 64-bit Morton code")
    cols = df.columns
    buckets = {f"_zb{i}": bucket_of(_number(df, k), bucket_bounds(df, k, 1 << bits)) for i, k in enumerate(keys)}
    out = df.withColumns(buckets).withColumn("_z", interleave(list(buckets), bits))
    out = out.repartitionByRange(parts, "_z") if parts else out.repartitionByRange("_z")
    return out.sortWithinPartitions("_z", *keys).select(*cols)
