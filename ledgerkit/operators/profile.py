"""Profiling and data-quality operators over any DataFrame.

Exact distinct counts for many columns at once are computed by unpivoting to
``(column, value)`` pairs and grouping on them: partial aggregation removes
repeats before the shuffle, and no per-column ``count(DISTINCT ...)`` rewrite
multiplies the input once per column. Approximate counts use HyperLogLog++
sketches, one pass and a tiny shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _as_text(df: DataFrame, name: str) -> Column:
    """Column value as text; floating zeros are normalised so -0.0 equals 0.0."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def value_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to one ``(pos, value)`` row per input cell, values as text.

    ``pos`` is the column's index in ``columns`` (a small integer hashes and
    shuffles more cheaply than the column name).
    """
    columns = list(columns or df.columns)
    cells = F.array(
        *[F.struct(F.lit(i).alias("pos"), _as_text(df, c).alias("value")) for i, c in enumerate(columns)]
    )
    return df.select(F.inline(cells))


def distinct_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, exact distinct non-NULL values and NULL count."""
    columns = list(columns or df.columns)
    per_value = value_pairs(df, columns).groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("pos").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "pos int, column_name string")
    return per_column.join(names, "pos", "inner").drop("pos")


def cardinality_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct values, NULLs and uniqueness ratio of every column of one table.

    Every column is listed even when the table is empty.
    """
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(df.columns)], "pos int, column_name string"
    )
    prof = names.join(distinct_profile(df), "column_name", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_values", F.lit(0)).cast("bigint")
    return prof.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        rows.alias("rows"),
        distinct.alias("distinct_values"),
        F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
        F.try_divide(distinct.cast("double"), rows.cast("double")).alias("uniqueness"),
        "pos",
    )


def approx_profile(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-NULL values per column (HyperLogLog++, ``rsd`` error).

    Cells are unpivoted to ``(pos, value)`` and one sketch is kept per column
    position, so each task holds one small sketch per column and the
    aggregate stays a single, compact expression however wide the table is.
    """
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(df.columns)], "pos int, column_name string"
    )
    sketches = value_pairs(df).groupBy("pos").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("value", rsd).alias("approx_distinct")
    )
    return names.join(sketches, "pos", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"),
        "pos",
    )


def key_check(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct non-NULL keys, NULL keys and whether the key is unique."""
    out = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "row_count",
        "distinct_keys",
        "null_keys",
        ((F.col("distinct_keys") == F.col("row_count")) & (F.col("null_keys") == 0)).alias("is_unique"),
    )


def column_stats(df: DataFrame) -> DataFrame:
    """Per column in table order: type, NULLs, exact distinct count, min and max as text."""
    fields = df.schema.fields
    one = df.agg(
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
        *[F.min(f.name).cast("string").alias(f"_lo{i}") for i, f in enumerate(fields)],
        *[F.max(f.name).cast("string").alias(f"_hi{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("column_position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    basics = one.select(F.inline(cells))
    distinct = distinct_profile(df).select("column_name", "distinct_values")
    return (
        basics.join(distinct, "column_name", "left")
        .select(
            F.col("column_position").cast("int").alias("column_position"),
            "column_name",
            "data_type",
            F.col("null_count").cast("bigint").alias("null_count"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
        )
        .orderBy("column_position")
    )


def bucket_skew(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per bucket ``pmod(key, n)`` over non-NULL keys, empty buckets as 0.

    One row: buckets, max_rows, min_rows and their ratio (NULL when a bucket
    is empty); 1.0 is perfect balance.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.pmod(F.col(key), F.lit(n)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    buckets = df.sparkSession.range(n).select(F.col("id").alias("bucket"))
    filled = buckets.join(counts, "bucket", "left").select(F.coalesce("rows", F.lit(0)).alias("rows"))
    return filled.agg(
        F.lit(n).cast("int").alias("buckets"),
        F.max("rows").cast("bigint").alias("max_rows"),
        F.min("rows").cast("bigint").alias("min_rows"),
    ).withColumn("skew_ratio", F.try_divide(F.col("max_rows").cast("double"), F.col("min_rows").cast("double")))


def unsorted_share(df: DataFrame, sort_key: str) -> DataFrame:
    """Rows stored below their predecessor's sort key, within each data file.

    Reads the key with each row's file and position in that file; the window
    is keyed by data file, so the work of one task is bounded by the largest
    file the writer produced, not by the table.
    """
    rows = df.select(
        F.col(sort_key).alias("k"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
    )
    prev = F.lag("k").over(Window.partitionBy("file").orderBy("pos"))
    flagged = rows.select((prev.isNotNull() & F.col("k").isNotNull() & (F.col("k") < prev)).alias("down"))
    return flagged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("down").alias("unsorted_rows"),
    )


def hash_bucket_skew(df: DataFrame, key: str, n: int) -> DataFrame:
    """Like :func:`bucket_skew` for any key type, bucketing by ``pmod(hash(key), n)``.

    This is how a table distributed on ``key`` over ``n`` slices would spread
    its rows; NULL keys count in the bucket of the NULL hash.
    """
    counts = df.groupBy(F.pmod(F.hash(F.col(key)), F.lit(n)).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    buckets = df.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"))
    filled = buckets.join(counts, "bucket", "left").select(F.coalesce("rows", F.lit(0)).alias("rows"))
    return filled.agg(
        F.lit(n).cast("int").alias("buckets"),
        F.max("rows").cast("bigint").alias("max_rows"),
        F.min("rows").cast("bigint").alias("min_rows"),
    ).withColumn("skew_ratio", F.try_divide(F.col("max_rows").cast("double"), F.col("min_rows").cast("double")))
