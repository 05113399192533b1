"""Row-level changes expressed as DataFrame transformations.

Plain Parquet files cannot be updated in place, so each change returns the
table's next state; :class:`ledgerkit.sources.tables.VersionedTable`
publishes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose keys the batch does not hold, plus every batch row.

    The incoming row always wins, whatever its values; the batch must hold
    one row per key.
    """
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true (a NULL predicate keeps the row)."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def compare_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: rows only in ``old`` and rows only in ``new``, as bags.

    Both sides must have the same columns; numbers should already be cast to
    a common type if equal values of different types are to match.
    """
    only_old = old.exceptAll(new).select(F.lit(1).alias("o"), F.lit(0).alias("n"))
    only_new = new.exceptAll(old).select(F.lit(0).alias("o"), F.lit(1).alias("n"))
    seed = old.sparkSession.createDataFrame([(0, 0)], "o int, n int")
    return only_old.unionByName(only_new).unionByName(seed).agg(
        F.sum("o").cast("bigint").alias("only_old"), F.sum("n").cast("bigint").alias("only_new")
    )


def compare_many(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Bag differences of several (old, new) result pairs in one aggregation.

    Every row is keyed by its serialised value and tagged with its pair and
    side; one grouping compares multiplicities, so all pairs share a single
    shuffle. Returns (name, only_old, only_new), one row per pair.
    """
    parts = []
    for name, (old, new) in pairs.items():
        for df, o, n in ((old, 1, 0), (new, 0, 1)):
            parts.append(
                df.select(
                    F.lit(name).alias("name"),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
                    F.lit(o).alias("o"),
                    F.lit(n).alias("n"),
                )
            )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_row = rows.groupBy("name", "row").agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    per_pair = per_row.groupBy("name").agg(
        F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).cast("bigint").alias("only_old"),
        F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).cast("bigint").alias("only_new"),
    )
    spark = rows.sparkSession
    names = spark.createDataFrame([(i, k) for i, k in enumerate(pairs)], "pos int, name string")
    return (
        names.join(per_pair, "name", "left")
        .select("pos", "name", F.coalesce("only_old", F.lit(0)).alias("only_old"),
                F.coalesce("only_new", F.lit(0)).alias("only_new"))
        .orderBy("pos")
        .drop("pos")
    )
