"""Compare a Spark result with a DuckDB reference result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def _norm(v, places: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(df: pd.DataFrame, places: int = 6) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return out


def bag_diff(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5):
    a, b = Counter(spark_rows), Counter(ref_rows)
    return list((a - b).items())[:limit], list((b - a).items())[:limit]


def assert_same_bag(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, places: int = 6, ordered=False, keys=None):
    """Equal as bags; with ``ordered``, also equal in order of the ``keys`` columns (all if None)."""
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    a, b = rows_of(spark_pdf, places), rows_of(ref_pdf, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    only_a, only_b = bag_diff(a, b)
    assert not only_a and not only_b, f"only spark: {only_a}\nonly reference: {only_b}"
    if ordered:
        if keys:
            a = rows_of(spark_pdf[keys], places)
            b = rows_of(ref_pdf[keys], places)
        assert a == b, "same rows, different order"
