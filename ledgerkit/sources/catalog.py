"""Catalog tables: creation in dependency order, materialisation, previews."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A Parquet table: its name, column DDL, and the tables its keys refer to."""

    name: str
    ddl: str
    parents: tuple[str, ...] = field(default_factory=tuple)
    partitioned_by: tuple[str, ...] = field(default_factory=tuple)


def _parents_first(specs: Sequence[TableSpec]) -> list[TableSpec]:
    by_name = {s.name: s for s in specs}
    done: list[TableSpec] = []
    seen: set[str] = set()

    def visit(spec: TableSpec, trail: tuple[str, ...]) -> None:
        if spec.name in seen:
            return
        if spec.name in trail:
            raise ValueError(f"cyclic table references: {trail + (spec.name,)}")
        for p in spec.parents:
            if p in by_name:
                visit(by_name[p], trail + (spec.name,))
        seen.add(spec.name)
        done.append(spec)

    for s in specs:
        visit(s, ())
    return done


def create_tables(spark: SparkSession, specs: Sequence[TableSpec], database: str, location: str,
                  replace: bool = False) -> list[str]:
    """Create the tables, parents before children; with ``replace``, drop children first.

    Keys are not enforced by Parquet; the data-quality checks verify them.
    Returns the qualified table names in creation order.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    ordered = _parents_first(specs)
    if replace:
        for spec in reversed(ordered):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{spec.name}")
    names = []
    for spec in ordered:
        part = f" PARTITIONED BY ({', '.join(spec.partitioned_by)})" if spec.partitioned_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({spec.ddl}) USING parquet{part}")
        names.append(f"{database}.{spec.name}")
    return names


def create_like(spark: SparkSession, name: str, like: str) -> None:
    """An empty table with the shape of another (a typed staging table)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} LIKE {like} USING parquet")


def materialize(df: DataFrame, name: str, temp: bool = True) -> DataFrame:
    """Keep a result for reuse: cached temp view, or a saved table when ``temp`` is false."""
    if temp:
        kept = df.persist()
        kept.createOrReplaceTempView(name)
        return kept
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (no order); only the row count is meaningful."""
    return df.limit(n)
