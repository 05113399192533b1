"""The orders table over its hot and archived rows.

Old orders move to the archive in one published change with the hot table that
no longer has them, so a reader finds every order exactly once, whenever it
reads. The archive has one part for each month and run; a date range opens
only the parts of its months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.plans.orders.tiering import ORDER_COLUMNS, ORDERS_DDL, RETENTION_MONTHS, cutoff_date, is_cold
from ledgerkit.sources.table_set import PART, TableSet

#: Archive parts are numbered by the run that wrote them, followed by year and month.
RUN = 1_000_000


class OrderTiers:
    """Hot and archived orders stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = TableSet(spark, root, parts=1)

    def load(self, orders: DataFrame) -> None:
        """Make ``orders`` the hot table."""
        with self.tables.change() as change:
            change.replace("hot", orders.select(*ORDER_COLUMNS, F.lit(0).alias(PART)), [0])
            change.commit()

    def archive(self, as_of: dt.date, months: int = RETENTION_MONTHS) -> tuple[int, int]:
        """Move orders older than ``months`` to the archive; returns the rows moved and the rows kept.

        If the written files don't hold exactly the rows of the hot table,
        nothing changes and an error is raised. All counts come from the
        footers of the files, so no rows are read for them.
        """
        cold = is_cold(cutoff_date(as_of, months))
        hot = self.tables.read("hot", ORDERS_DDL)
        before = set(self.tables.folders("archive"))
        with self.tables.change() as change:
            month = F.year("order_date") * 100 + F.month("order_date")
            old = hot.where(cold).withColumn(PART, (F.lit(change.version) * RUN + month).cast("bigint"))
            change.replace("archive", old.sortWithinPartitions(PART, "order_date"), None)
            change.replace("hot", hot.where(~cold).withColumn(PART, F.lit(0)), [0])
            new = [int(p) for p in change.state["tables"]["archive"].keys() - before]
            moved, kept = (change.staged(table, ORDERS_DDL, parts).count() for table, parts in (("archive", new), ("hot", [0])))
            if moved + kept != hot.count():
                raise RuntimeError(f"{moved} rows archived and {kept} kept of {hot.count()}; nothing was changed")
            change.commit()
        return moved, kept

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """All orders with ``archived`` telling the tier, or those dated from ``first`` to ``last``."""
        parts = [int(p) for p in self.tables.folders("archive")]
        if first:
            parts = [p for p in parts if p % RUN >= first.year * 100 + first.month]
        if last:
            parts = [p for p in parts if p % RUN <= last.year * 100 + last.month]
        old = self.tables.read("archive", ORDERS_DDL, parts).withColumn("archived", F.lit(True))
        every = self.tables.read("hot", ORDERS_DDL).withColumn("archived", F.lit(False)).union(old)
        if first:
            every = every.where(F.col("order_date") >= F.lit(first))
        return every.where(F.col("order_date") <= F.lit(last)) if last else every


def monthly_history(orders: DataFrame) -> DataFrame:
    """Orders, customers and sellers by calendar month over both tiers; orders without a date are one row."""
    return orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("order_rows"), F.count_if("archived").alias("archived_rows"),
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("seller_id").alias("sellers"),
    )
