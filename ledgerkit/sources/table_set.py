"""Several Parquet tables that change together, one hash partition at a time.

Rows are dealt to a fixed number of parts by a hash of their key. A change
rewrites only the parts that it touches, and keeps the files of all others. It
may touch several tables; one marker then names, for every table and part, the
folder that is current, so readers see all of a change or nothing of it.

Layout under the root::

    fact/000002/part=7/   part 7 of the fact as change 2 left it
    _states/000002        for every table and part, its current folder
    _published/000002     marker: change 2 is the current one
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from types import TracebackType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.sources import fs

STATES = "_states"
MARKERS = "_published"
PART = "part"


class TableSet:
    """Tables under ``root``, each with ``parts`` hash partitions (fixed by the first change)."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self._parts = parts

    def current_version(self) -> int | None:
        """Number of the last published change."""
        marks = [int(n) for n in fs.list_names(self.spark, f"{self.root}/{MARKERS}") if n.isdigit()]
        return max(marks, default=None)

    def state(self) -> dict:
        """The current folders by table and part, and the number of parts."""
        version = self.current_version()
        if version is None:
            return {"parts": self._parts, "tables": {}}
        return json.loads(fs.read_text(self.spark, f"{self.root}/{STATES}/{version:06d}"))

    def part_of(self, *keys: str) -> Column:
        """The part that a row belongs to by these columns; NULLs belong together."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.state()["parts"])).cast("int")

    def folders(self, table: str) -> dict[str, str]:
        """The folder, below the root, that holds each part of a table."""
        return self.state()["tables"].get(table, {})

    def read(self, table: str, schema: str, parts: Sequence[int] | None = None) -> DataFrame:
        """A table as last published, or only some of its parts; no rows before its first change."""
        held = self.folders(table)
        wanted = held if parts is None else {str(p) for p in parts} & held.keys()
        paths = [f"{self.root}/{held[p]}" for p in sorted(wanted, key=int)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def change(self) -> Change:
        """A change to fill and commit in a ``with`` block; an error in it leaves everything as it was."""
        return Change(self)


class Change:
    """New contents for parts of some tables, published together by :meth:`commit`."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.spark = tables.spark
        self.begun_at = tables.current_version()
        self.state = tables.state()
        begun = [int(n) for n in fs.list_names(self.spark, f"{tables.root}/{STATES}") if n.isdigit()]
        self.version = max([*begun, tables.current_version() or 0]) + 1
        self._written: list[str] = []
        self._replaced: list[str] = []
        self._done = False

    def __enter__(self) -> Change:
        fs.touch(self.spark, f"{self.tables.root}/{STATES}/{self.version:06d}")  # takes the number
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if not self._done:
            for folder in self._written:
                fs.remove_own(self.spark, f"{self.tables.root}/{folder}")

    def replace(self, table: str, rows: DataFrame, parts: Sequence[int] | None, dealt: bool = False) -> None:
        """Give ``parts`` of a table new contents: the rows with their number in column ``part``.

        A part without rows is empty from then on. None stands for all parts that ``rows`` has. Large parts are written by
        several tasks, small ones share a task. Rows that are ``dealt`` already, so that a task has few parts, stay where they are.
        """
        folder = f"{table}/{self.version:06d}"
        self._written.append(folder)
        (rows if dealt else rows.hint("rebalance", PART)).write.partitionBy(PART).parquet(f"{self.tables.root}/{folder}")
        written = set(fs.list_names(self.spark, f"{self.tables.root}/{folder}"))
        held = self.state["tables"].setdefault(table, {})
        if parts is None:
            parts = [int(name.split("=")[1]) for name in written if name.startswith(f"{PART}=")]
        for p in parts:
            old = held.pop(str(p), None)
            if old:
                self._replaced.append(old)
            if f"{PART}={p}" in written:
                held[str(p)] = f"{folder}/{PART}={p}"

    def staged(self, table: str, schema: str, parts: Sequence[int]) -> DataFrame:
        """Parts of a table as this change leaves them."""
        held = self.state["tables"].get(table, {})
        paths = [f"{self.tables.root}/{held[str(p)]}" for p in parts if str(p) in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self) -> list[str]:
        """Publish the change in one step; returns the folders, below the root, that no reader finds any more.

        Queries that began before may still read them, so the caller decides
        when to drop them.
        """
        if self.tables.current_version() != self.begun_at:
            raise RuntimeError("another change was published meanwhile; start again from the tables as they are now")
        fs.write_text(self.spark, f"{self.tables.root}/{STATES}/{self.version:06d}", json.dumps(self.state))
        fs.touch(self.spark, f"{self.tables.root}/{MARKERS}/{self.version:06d}")
        self._done = True
        return self._replaced


def touched(rows: DataFrame) -> list[int]:
    """The parts that occur in ``rows``; at most as many as a table has."""
    return sorted(r[0] for r in rows.select(PART).distinct().collect())
