"""Row counts that the catalogue's statistics claim, and refreshing those that are out of date."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

REFRESH_DDL = "table_name string, statistics_rows bigint, row_count bigint, stale_pct double, refreshed boolean"


def statistics_rows(spark: SparkSession, table: str) -> int | None:
    """The row count in the stored statistics of a catalogue table; None without statistics."""
    lines = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Statistics'").collect()
    found = re.search(r"(\d+) rows", lines[0]["data_type"]) if lines else None
    return int(found[1]) if found else None


def take_statistics(spark: SparkSession, table: str) -> None:
    """Store the table's size and row count as they are now."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")


def refresh_stale(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare stored statistics with the rows, and take them anew where they differ.

    ``tables`` holds names for the report and for the catalogue. Counting reads
    the footers of the data files only. A table without statistics counts as
    having statistics of 0 rows.
    """
    found = []
    for name, table in tables:
        spark.catalog.refreshTable(table)
        claimed, rows = statistics_rows(spark, table), spark.table(table).count()
        stale = claimed is None or claimed != rows
        if stale:
            take_statistics(spark, table)
        found.append((name, claimed or 0, rows, (rows - (claimed or 0)) / rows * 100 if rows else 0.0, stale))
    return spark.createDataFrame(found, REFRESH_DDL)
