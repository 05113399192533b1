"""Booking lines are dealt by ticket before they are sorted, so that no sort needs a whole input file in memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans.flights import clean


@pytest.mark.parametrize("load", [clean.clean_batch, clean.clean_each_file, clean.fact_from_landed])
def test_lines_are_dealt_once_and_not_sorted_before(spark, load):
    lines = spark.range(3).select(
        *[F.lit(None).cast("string").alias(c) if c != "ticket_no" else F.col("id").cast("string").alias(c) for c in clean.RAW_COLUMNS],
        F.lit("a.csv").alias("batch_file"), F.lit("2024-01-01").cast("timestamp_ntz").alias("landed_at"),
    )
    plan = load(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]
