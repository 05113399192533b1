"""Joins of large tables to small dimensions, with a checked broadcast.

A dimension (institutes, the calendar) is broadcast only when the optimizer's
size estimate, which for a scan, filter, projection, window or deduplication
of stored files is bounded by the files' size, is under a fixed limit.
Beyond it the join stays a shuffle join, where adaptive execution splits a
hot key's partition (for example an institute holding a third of all
applicants) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated dimension size (bytes on storage) that is broadcast.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df`` in bytes, if it has one."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column, how: str = "inner",
                   limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``fact`` joined to ``dim``; ``dim`` is broadcast when its estimate is within ``limit``."""
    size = estimated_bytes(dim)
    side = F.broadcast(dim) if size is not None and size <= limit else dim
    return fact.join(side, on, how)
