"""A first load moves every booking line to another task only once, as one text, and loses nothing of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerkit.plans.flights import clean


def _lines(spark, rows: list[dict]):
    ddl = ", ".join(f"{c} string" for c in clean.RAW_COLUMNS)
    lines = spark.createDataFrame([tuple(r.get(c) for c in clean.RAW_COLUMNS) for r in rows], ddl)
    return lines.withColumns({"batch_file": F.lit("a.csv"), "landed_at": F.lit("2024-01-01").cast("timestamp_ntz")})


def test_rows_are_made_by_the_task_that_writes_their_part(spark):
    fact = clean.fact_from_landed(_lines(spark, [{"ticket_no": f" {i} "} for i in range(100)]), 16)
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    place = F.pmod(F.xxhash64("ticket_no"), F.lit(16))
    assert fact.where(F.spark_partition_id() == place).count() == 100


def test_any_text_comes_through_and_sorts_by_column(spark):
    # Made up for the test: control characters in names, in the order in which they should win.
    names = ["", "A", "A\x00", "A\x00\x02", "A\x00\x04", "A\x01", "A\x02B", "A\x03", "AB", "\U0010ffff", None]
    for first, second in zip(names, names[1:]):
        rows = [{"ticket_no": "1", "passenger_name": second, "tail_no": "1"}, {"ticket_no": "1", "passenger_name": first, "tail_no": "2"}]
        kept = clean.fact_from_landed(_lines(spark, rows)).collect()
        assert [(r["passenger_name"], r["tail_no"]) for r in kept] == [(first, "2")]
