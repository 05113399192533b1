"""Keep-first-per-key operators built on ``row_number``.

``row_number() == 1`` (or ``<= n``) directly after the window lets Spark plan a
partial per-key limit before the shuffle, so heavily repeated keys are thinned
map-side and a hot key does not ship all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(items: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """The first ``n`` rows per key under ``order`` (keys compare NULL-equal)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def top_per_group(
    df: DataFrame, group: Sequence[ColumnOrName], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """The ``n`` best rows per group, typically over already-aggregated rows."""
    return keep_first(df, group, order, n)


def latest_version(df: DataFrame, key: ColumnOrName, seq: str = "row_id") -> DataFrame:
    """Current state of a version log: the highest ``seq`` per key, without ``seq``."""
    return keep_first(df, [key], [F.col(seq).desc()]).drop(seq)


def order_by_all(df: DataFrame, first: Sequence[Column], exclude: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending, NULL last.

    Completes a tie-break so the survivor never depends on partitioning.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]
    return list(first) + rest


def period_change(df: DataFrame, period: str, value: str, prefix: str = "prev") -> DataFrame:
    """Add the previous *row's* value and the percent change against it.

    Missing periods are not filled: a row compares with the nearest earlier
    period present. Meant for already-aggregated rows (one per period), so
    the window holds only as many rows as there are periods.
    """
    prev = F.lag(value).over(Window.partitionBy(F.lit(0)).orderBy(period))
    change = F.try_divide((F.col(value) - F.col(f"{prefix}_{value}")).cast("double"),
                          F.col(f"{prefix}_{value}").cast("double")) * 100
    return df.withColumn(f"{prefix}_{value}", prev).withColumn("pct_change", F.round(change, 2))
