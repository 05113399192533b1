"""Session helpers: where jobs may write, and how they read named tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write scratch tables to.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    directory set with ``SparkContext.setCheckpointDir``); every executor can
    read it, so tables written there survive the loss of an executor. Only a
    session on a single machine gets a folder of its own when it has none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and (spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location all executors can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/ledgerkit/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
