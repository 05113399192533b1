"""Load manifests: ``{"entries": [{"url": ..., "mandatory": true}, ...]}``.

A manifest names exactly the files one load must read, so a load never picks
up stray files that happen to sit in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.sources import fs
from ledgerkit.sources.csv import csv_scan


def list_files(spark: SparkSession, folder: str, suffix: str = ".gz") -> DataFrame:
    """Files under ``folder`` (recursively) whose name ends in ``suffix``.

    Folder marker objects (names ending in ``$folder$``) and other files are
    left out. The listing is Spark's own file index; contents are not read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
        .select(F.col("path").alias("url"))
    )
    keep = F.col("url").endswith(suffix) & ~F.col("url").endswith("$folder$")
    return listing.where(keep).distinct().select("url", F.lit(True).alias("mandatory"))


def manifest_build(spark: SparkSession, folder: str, manifest_path: str, suffix: str = ".gz") -> DataFrame:
    """List the files and write them as one JSON manifest document.

    The entries are sorted and gathered into a single row (one entry per
    file, so its size follows the file count, not the data size) and written
    as one JSON file. Returns the listed entries.
    """
    entries = list_files(spark, folder, suffix)
    doc = entries.agg(F.sort_array(F.collect_list(F.struct("url", "mandatory"))).alias("entries"))
    doc.coalesce(1).write.mode("errorifexists").json(manifest_path)
    return entries


def manifest_entries(spark: SparkSession, manifest_path: str) -> DataFrame:
    """The (url, mandatory) entries of a manifest, on one line or indented over many.

    Raises ``ValueError`` when the document has no list of entries.
    """
    doc = spark.read.schema("entries array<struct<url: string, mandatory: boolean>>").json(manifest_path, multiLine=True)
    if doc.where(F.col("entries").isNotNull()).isEmpty():
        raise ValueError(f"no entries in load manifest {manifest_path}")
    return doc.select(F.inline("entries"))


def manifest_scan(spark: SparkSession, manifest_path: str, schema, header: bool = False) -> DataFrame:
    """Read exactly the files a manifest lists, each once.

    Every mandatory file is checked before anything is read: a missing one
    raises ``FileNotFoundError`` and nothing is loaded. Optional files that
    are missing are skipped.
    """
    rows = manifest_entries(spark, manifest_path).distinct().collect()
    urls: list[str] = []
    for url, mandatory in sorted(rows):
        if fs.exists(spark, url):
            urls.append(url)
        elif mandatory:
            raise FileNotFoundError(f"mandatory file missing from load: {url}")
    return csv_scan(spark, urls, schema, header) if urls else spark.createDataFrame([], schema)

