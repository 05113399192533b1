"""Tables derived from stored tables, built once and read by every later job."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ledgerkit.session import run_dir, shared_dir
from ledgerkit.sources import fs


#: Raise this with every change of a rule by which derived tables are built.
BUILD = 3


def derived(spark: SparkSession, tables_dir: str, names: Sequence[str], label: str, build: Callable[[str], None]) -> str:
    """The folder that ``build(folder)`` filled from the named tables as they are now.

    The first job that asks has it built, in a new folder under the shared
    one; a marker then publishes it to all later jobs and sessions. Any new,
    removed or rewritten file of the tables, and any new number of ``BUILD``, leads to a new build, and a failed build publishes
    nothing. Jobs that build at the same time each get whole results.
    """
    sources = [fs.state(spark, os.path.join(tables_dir, f"{name}.parquet")) for name in names]
    state = hashlib.sha256(repr((BUILD, sources)).encode()).hexdigest()[:16]
    markers = f"{shared_dir(spark)}/ledgerkit/{label}-of-{state}"
    published = fs.list_names(spark, markers)
    if published:
        return f"{shared_dir(spark)}/ledgerkit/{published[0]}"
    folder = run_dir(spark, label)
    build(folder)
    fs.touch(spark, f"{markers}/{os.path.basename(folder)}")
    return folder
