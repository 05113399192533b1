"""Checks and conversions shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty, has finite components only, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors of a column as rows of doubles."""
    return np.array(vectors.tolist(), dtype=np.float64)


def count_by_length(vectors: DataFrame, column: str) -> dict[int, int]:
    """How many vectors there are of each number of dimensions."""
    return {r[0]: r[1] for r in vectors.groupBy(F.size(column)).count().collect()}
