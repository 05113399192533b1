"""Flight jobs and questions against their reference SQL, plus edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans.flights import calendar as cal
from ledgerkit.plans.flights import jobs
from ledgerkit.plans.flights import reference_sql as ref
from ledgerkit.plans.flights.clean import RAW_COLUMNS, clean_batch, fact_from_landed
from tests.compare import assert_same_bag

ORDERED = set(ref.QUESTIONS) - {"flight_duration"}


@pytest.mark.parametrize("name", ref.NAMES)
def test_matches_reference(spark, dataset, name):
    folder, con = dataset
    got = getattr(jobs, f"run_{name}")(spark, folder).toPandas()
    want = con.execute(ref.reference_sql(name)).df()
    assert_same_bag(got, want, places=4, ordered=name in ORDERED)


def _raw(spark, rows):
    """Made-up landed rows given as dicts of raw text; unspecified columns are NULL."""
    cols = RAW_COLUMNS + ["batch_file", "landed_at"]
    data = []
    for r in rows:
        data.append(tuple(r.get(c) for c in cols))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", batch_file string, landed_at timestamp_ntz"
    return spark.createDataFrame(data, schema)


T0 = dt.datetime(2024, 1, 1, 2, 0)
T1 = dt.datetime(2024, 1, 2, 2, 0)


def test_trimmed_ticket_keeps_latest_date(spark):
    raw = _raw(spark, [
        {"ticket_no": " T1", "travel_date": "2024-01-01", "flight_id": "A", "batch_file": "f1", "landed_at": T0},
        {"ticket_no": "T1", "travel_date": "2024-02-01", "flight_id": "B", "batch_file": "f1", "landed_at": T0},
        {"ticket_no": None, "travel_date": "2024-02-01", "batch_file": "f1", "landed_at": T0},
        {"ticket_no": " ", "travel_date": "2024-02-01", "batch_file": "f1", "landed_at": T0},
    ])
    out = {r["ticket_no"]: r for r in clean_batch(raw).collect()}
    assert set(out) == {"T1", ""}
    assert out["T1"]["date_fk"] == 20240201


def test_later_file_wins_even_with_older_date(spark):
    raw = _raw(spark, [
        {"ticket_no": "T1", "travel_date": "2024-02-01", "flight_id": "A", "batch_file": "f1", "landed_at": T0},
        {"ticket_no": "T1", "travel_date": "2024-01-01", "flight_id": "B", "batch_file": "f2", "landed_at": T1},
    ])
    (row,) = fact_from_landed(raw).collect()
    assert row["date_fk"] == 20240101 and row["flight_id"] == "B"


def test_typing_rules(spark):
    raw = _raw(spark, [
        {"ticket_no": "T1", "travel_date": "2024-01-01", "taxi_duration_mins": "12.5",
         "engine_performance": "12.0", "turbulance": " ", "frequent_flier": " yes ",
         "departure_time": "23:30:00", "arrival_time": "01:10:00", "avg_flight_speed_kmps": "0.24",
         "passenger_name": " Ana ", "batch_file": "f", "landed_at": T0},
        {"ticket_no": "T2", "travel_date": "2024-01-01", "frequent_flier": "Y", "departure_time": " ",
         "batch_file": "f", "landed_at": T0},
    ])
    out = {r["ticket_no"]: r for r in clean_batch(raw).collect()}
    t1, t2 = out["T1"], out["T2"]
    assert t1["taxi_duration_mins"] == 13 and t1["engine_performance"] == 12 and t1["turbulence"] is None
    assert t1["frequent_flier_status"] is True and t2["frequent_flier_status"] is False
    assert t1["arrival_time"] < t1["departure_time"]
    assert t2["departure_time"] is None
    assert str(t1["avg_flight_speed_kmps"]) == "0.24"
    assert t1["passenger_name"] == " Ana"


def test_unparsable_value_fails(spark):
    raw = _raw(spark, [{"ticket_no": "T1", "travel_date": "2024-01-01", "distance": "abc",
                        "batch_file": "f", "landed_at": T0}])
    with pytest.raises(Exception):
        clean_batch(raw).collect()


def test_calendar_from_empty(spark):
    raw = _raw(spark, [
        {"ticket_no": "T1", "travel_date": "2024-01-01", "batch_file": "f1", "landed_at": T0},
        {"ticket_no": None, "travel_date": "2024-01-03", "batch_file": "f1", "landed_at": T0},
    ])
    days = cal.sync_range(raw)
    assert days.start == dt.date(2024, 1, 1) and days.end == dt.date(2026, 1, 2) and days.days == 733
    rows = cal.calendar_days(spark, days).where(F.col("date_sk") == 20240107).collect()
    assert rows[0]["day_of_week"] == 7 and rows[0]["day_name"] == "Sunday" and rows[0]["is_weekend"]


def test_calendar_only_grows_past_its_end(spark):
    raw = _raw(spark, [
        {"ticket_no": "T1", "travel_date": "2024-01-01", "batch_file": "f1", "landed_at": T0},
        {"ticket_no": "T2", "travel_date": "2023-01-01", "batch_file": "f2", "landed_at": T1},
        {"ticket_no": "T3", "travel_date": "2025-06-01", "batch_file": "f3", "landed_at": T1},
    ])
    days = cal.sync_range(raw)
    assert days.start == dt.date(2024, 1, 1)
    assert days.end == dt.date(2025, 12, 31)
    back = cal.backfill_range(raw)
    assert back.start == dt.date(2023, 1, 1) and back.end == days.end
    assert cal.sync_range(raw.limit(0)) is None


def test_exact_half_up_rounding(spark):
    from decimal import Decimal

    from ledgerkit.functions import mean_half_up, ratio_half_up

    big = spark.createDataFrame([(Decimal(2 * 10**18), 3), (Decimal(10**18), 3)], "e decimal(38,0), d long")
    (row,) = big.agg(ratio_half_up("sum(`e`)", "sum(`d`)", 2, 38).alias("r")).collect()
    assert row["r"] == Decimal("500000000000000000.00")
    ints = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert ints.agg(mean_half_up("x").alias("m")).first()["m"] == Decimal("1.67")
    half = spark.createDataFrame([(Decimal("-1.005"),), (Decimal("1.005"),)], "x decimal(10,3)")
    signs = half.groupBy(F.col("x") > 0).agg(mean_half_up("x").alias("m")).collect()
    assert sorted(r["m"] for r in signs) == [Decimal("-1.01"), Decimal("1.01")]
    empty = spark.createDataFrame([(None,)], "x int")
    assert empty.agg(mean_half_up("x").alias("m")).first()["m"] is None


def test_scalar_edge_rows(spark):
    from ledgerkit.functions import band, exact_age, shard_id, year_diff
    from ledgerkit.plans.flights.queries import AGE_BOUNDS, AGE_LABELS

    ids = spark.createDataFrame([(-7,), (7,), (None,)], "k long")
    assert [r[0] for r in ids.select(shard_id("k", 20)).collect()] == ["8", "8", None]
    ages = spark.createDataFrame([(a,) for a in (23, 24, 38, 39, 55, 56)], "a int")
    got = [r[0][0] for r in ages.select(band("a", AGE_BOUNDS, AGE_LABELS)).collect()]
    assert got == ["1", "2", "2", "3", "3", "4"]
    born = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "b date, o date")
    (r,) = born.select(year_diff("b", "o").alias("y"), exact_age("b", "o").alias("e")).collect()
    assert (r["y"], r["e"]) == (1, 0)
