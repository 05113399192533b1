"""Parquet export of a query result, with a manifest of the written files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.sources import fs
from ledgerkit.sources.manifest import manifest_build, manifest_entries

#: Name of the manifest in the folder of a replaceable export.
MANIFEST = "manifest.json"


def parquet_export(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), overwrite: bool = False,
                   manifest_path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``path``; optionally list the files in a manifest.

    Returns the manifest entries when one is written, else the exported rows.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if manifest_path is not None:
        return manifest_build(df.sparkSession, path, manifest_path, suffix=".parquet")
    return df.sparkSession.read.parquet(path)


def replace_export(df: DataFrame, root: str) -> None:
    """Export ``df`` under ``root`` in place of what was exported there before.

    The files go to a new folder. Only when all are written does a new
    ``manifest.json`` take the old one's place, in one step: until then, and if
    anything fails, readers of the manifest see the whole earlier export. The
    earlier files stay for readers that opened them already.
    """
    spark, folder = df.sparkSession, f"{root}/export-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{folder}/data")
    manifest_build(spark, f"{folder}/data", f"{folder}/manifest", suffix=".parquet")
    written = [n for n in fs.list_names(spark, f"{folder}/manifest") if n.endswith(".json")]
    fs.put_in_place(spark, f"{folder}/manifest/{written[0]}", f"{root}/{MANIFEST}")


def read_export(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows in exactly the files that the manifest under ``root`` lists, each file read once."""
    files = sorted(r.url for r in manifest_entries(spark, f"{root}/{MANIFEST}").select("url").distinct().collect())
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
