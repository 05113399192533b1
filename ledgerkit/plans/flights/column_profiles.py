"""Column profiles of landed booking files, stored once per file and merged on reading.

A file's profile holds exact counts and, for each column, a HyperLogLog sketch
of its values. Sketches merge without loss, so the distinct values of a month
or of the whole table come from the stored profiles; no landed line is read
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.plans.flights.clean import RAW_COLUMNS
from ledgerkit.sources.tables import AppendTable

#: Binary logarithm of a sketch's size; 12 puts the standard error of a distinct count below 2%.
SKETCH_BITS = 12

PROFILE_DDL = (
    "batch_file string, landed_at timestamp_ntz, column_name string, lines bigint, null_values bigint, "
    "blank_values bigint, sketch binary"
)


def profile_files(lines: DataFrame) -> DataFrame:
    """A row of ``PROFILE_DDL`` for each landed file and column, in one pass over the lines."""
    found = lines.groupBy("batch_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c).isNull()).alias("null_values"),
                F.count_if(F.col(c).rlike("^ *$")).alias("blank_values"),
                # Sketches leave out empty text, so they take the values' hashes.
                F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(SKETCH_BITS)).alias("sketch"),
            ).alias(f"profile of {c}")
            for c in RAW_COLUMNS
        ],
    )
    cells = F.inline(F.array(*[F.col(f"profile of {c}") for c in RAW_COLUMNS]))
    return found.select("batch_file", "landed_at", "lines", cells).select(
        "batch_file", "landed_at", "column_name", "lines", "null_values", "blank_values", "sketch"
    )


class ColumnProfiles:
    """The stored profiles of all landed files seen so far, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = AppendTable(spark, root)

    def read(self) -> DataFrame:
        """One row for each file and column."""
        return self.table.read(PROFILE_DDL)

    def add(self, lines: DataFrame) -> None:
        """Profile the files in ``lines`` that have no profile yet, and commit them together.

        ``lines`` may be just the new files or the whole landing table. Only the
        file names of earlier files are read again: their other columns are
        skipped by landing time wherever the table's files allow it.
        """
        known = self.read().select("batch_file", "landed_at").distinct()
        files = lines.select("batch_file", "landed_at").distinct().join(known, ["batch_file", "landed_at"], "left_anti")
        first = files.agg(F.min("landed_at").cast("string")).first()[0]
        if first is None:
            return
        new = lines.where(F.col("landed_at") >= F.lit(first).cast("timestamp_ntz"))
        self.table.append(profile_files(new.join(known, ["batch_file", "landed_at"], "left_anti")))

    def by_month(self) -> DataFrame:
        """Lines, NULLs, blanks and estimated distinct values of each column, for each landing month and in all.

        The rows over all files have no month. A value that several files hold counts once.
        """
        month = F.trunc("landed_at", "month")
        whole = F.lit(None).cast("date")
        counts = ["lines", "null_values", "blank_values"]
        rows = self.read().select(F.explode(F.array(month, whole)).alias("landed_month"), "column_name", *counts, "sketch")
        # Every column has a row over all files, also before the first one.
        listed = self.spark.createDataFrame([(c,) for c in RAW_COLUMNS], "column_name string").select(
            whole.alias("landed_month"), "column_name", *[F.lit(0).cast("bigint").alias(c) for c in counts],
            F.lit(None).cast("binary").alias("sketch"),
        )
        return rows.unionByName(listed).groupBy("landed_month", "column_name").agg(
            *[F.sum(c).alias(c) for c in counts],
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("bigint").alias("approx_distinct"),
        )


#: The same report with exact distinct counts, from the landed lines themselves (DuckDB dialect).
EXACT_COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landed_month, '{c}' AS column_name, count(*) AS lines,
       count(*) - count("{c}") AS null_values, count(*) FILTER (trim("{c}", ' ') = '') AS blank_values,
       count(DISTINCT "{c}") AS distinct_values
FROM flight_bookings_raw GROUP BY GROUPING SETS ((date_trunc('month', landed_at)), ())"""
    for c in RAW_COLUMNS
)
