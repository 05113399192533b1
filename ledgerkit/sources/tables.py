"""Versioned Parquet tables published by swapping versions.

Parquet files cannot be updated in place, and overwriting a path that is
being read breaks the readers. A :class:`VersionedTable` therefore writes
every new state to a fresh version folder and then publishes it by creating
a marker file named after the version. Readers resolve the newest marker, so
they see the old state or the new one, never a mix, and a failed build never
publishes. Old versions stay in place for readers still using them.

Layout under the table root::

    version-000001/   data of version 1
    version-000002/   data of version 2
    _published/000002 marker: version 2 is current
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerkit.sources import fs

MARKERS = "_published"


class VersionedTable:
    """A Parquet table whose states are versions published one at a time."""
    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def _markers(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/{MARKERS}") if n.isdigit())

    def current_version(self) -> int | None:
        marks = self._markers()
        return marks[-1] if marks else None

    def path_of(self, version: int) -> str:
        return f"{self.root}/version-{version:06d}"

    def current_path(self) -> str | None:
        v = self.current_version()
        return None if v is None else self.path_of(v)

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(path)

    def _next_version(self) -> int:
        used = [
            int(n.split("-", 1)[1])
            for n in fs.list_names(self.spark, self.root)
            if n.startswith("version-") and n.split("-", 1)[1].isdigit()
        ]
        return max(used + self._markers() + [0]) + 1

    def stage(
        self,
        df: DataFrame,
        configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
    ) -> int:
        """Write ``df`` as a new, not yet published version; returns its number.

        If the write fails, the folder this call created is removed and the
        error is raised.
        """
        version = self._next_version()
        path = self.path_of(version)
        writer = df.write.mode("errorifexists").format("parquet")
        if configure is not None:
            writer = configure(writer)
        try:
            writer.save(path)
        except Exception:
            if fs.exists(self.spark, path):
                fs.remove_own(self.spark, path)
            raise
        return version

    def commit(self, version: int) -> None:
        """Make a staged version current in one step (creating its marker)."""
        fs.touch(self.spark, f"{self.root}/{MARKERS}/{version:06d}")
        self.refresh_view()

    def publish(
        self,
        df: DataFrame,
        configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
    ) -> int:
        """Write ``df`` as a new version, then make it current in one step.

        ``configure`` may set partitioning, sorting or file sizing on the
        writer. If the write fails, the error is raised and the current
        version is unchanged.
        """
        version = self.stage(df, configure)
        self.commit(version)
        return version

    def refresh_view(self) -> None:
        """Point the session view ``name`` (if any) at the current version."""
        if self.name and self.current_path() is not None:
            self.read().createOrReplaceTempView(self.name)


def publish_together(pairs: list[tuple[VersionedTable, DataFrame]]) -> list[int]:
    """Build new versions of several tables, then publish them all.

    Every table is staged first; if any build fails, the versions staged by
    this call are removed and nothing is published.
    """
    staged: list[tuple[VersionedTable, int]] = []
    try:
        for table, df in pairs:
            staged.append((table, table.stage(df)))
    except Exception:
        for table, version in staged:
            fs.remove_own(table.spark, table.path_of(version))
        raise
    for table, version in staged:
        table.commit(version)
    return [v for _, v in staged]


class AppendTable:
    """An append-only Parquet table where each append is one atomic commit.

    Each append writes a new batch folder, then creates its commit marker;
    readers take the committed batches only, so a failed append adds
    nothing. The marker also records the batch's high-water value when one
    is given, for incremental copies.

    Layout::

        batch-000001/       data of append 1
        _committed/000001   marker (content: optional high-water value)
    """

    MARKERS = "_committed"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/{self.MARKERS}") if n.isdigit())

    def batch_path(self, n: int) -> str:
        return f"{self.root}/batch-{n:06d}"

    def read(self, schema=None) -> DataFrame:
        paths = [self.batch_path(n) for n in self.committed()]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"nothing committed under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def high_water(self) -> str | None:
        """The high-water value recorded by the latest commit that recorded one."""
        for n in reversed(self.committed()):
            text = fs.read_text(self.spark, f"{self.root}/{self.MARKERS}/{n:06d}").strip()
            if text:
                return text
        return None

    def append(self, df: DataFrame, high_water: str | None = None,
               configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None) -> int:
        used = [
            int(n.split("-", 1)[1])
            for n in fs.list_names(self.spark, self.root)
            if n.startswith("batch-") and n.split("-", 1)[1].isdigit()
        ]
        n = max(used + self.committed() + [0]) + 1
        path = self.batch_path(n)
        writer = df.write.mode("errorifexists").format("parquet")
        if configure is not None:
            writer = configure(writer)
        try:
            writer.save(path)
        except Exception:
            if fs.exists(self.spark, path):
                fs.remove_own(self.spark, path)
            raise
        fs.write_text(self.spark, f"{self.root}/{self.MARKERS}/{n:06d}", high_water or "")
        return n
