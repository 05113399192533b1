"""Tables that loads keep current, against the same tables built anew from every landed file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans.admissions.maintained_gold import APPLICANT_DDL, INSTITUTE_DDL, MaintainedGold
from ledgerkit.plans.flights.clean import RAW_COLUMNS
from ledgerkit.plans.flights.reference_sql import reference_sql
from ledgerkit.plans.flights.warehouse import BookingWarehouse
from tests.compare import assert_same_bag


def waves(raw, n):
    """The landed files in ``n`` groups of about equal size, in landing order."""
    files = [r[0] for r in raw.select("batch_file", "landed_at").distinct().orderBy("landed_at", "batch_file").select("batch_file").collect()]
    return [raw.where(F.col("batch_file").isin(files[i * len(files) // n : (i + 1) * len(files) // n])) for i in range(n)]


def test_loads_in_waves_equal_one_build(spark, dataset, scratch_dir):
    folder, duck = dataset
    raw = spark.read.parquet(f"{folder}/flight_bookings_raw.parquet")
    store = BookingWarehouse(spark, scratch_dir, with_history=True)
    parts = waves(raw, 2)
    for part in parts:
        store.load(part)
    assert store.files_not_loaded(raw).isEmpty()
    store.load(parts[1])  # loaded before, so nothing happens
    assert store.fact.current_version() == 2
    for name, found in (
        ("flights_daily_load", store.read_fact()), ("ticket_history", store.read_history()),
        ("route_month_summary", store.read_routes()), ("landing_file_ledger", store.read_ledger()),
    ):
        assert_same_bag(found.toPandas(), duck.execute(reference_sql(name)).df())
    assert store.read_ledger().agg(F.sum("new_tickets")).first()[0] == store.read_fact().count()


def bookings(spark, rows):
    """Made-up booking lines: ticket, travel date, cost, turbulence, file and its landing time."""
    columns = ["ticket_no", "travel_date", "flight_cost", "turbulance", "batch_file", "landed_at"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    fixed = {"origin_airport": "AAAA", "destination_airport": "BBBB"}
    missing = [F.lit(fixed.get(c)).cast("string").alias(c) for c in RAW_COLUMNS if c not in columns]
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).select("*", *missing)


def test_a_small_file_leaves_other_parts_in_place(spark, scratch_dir):
    store = BookingWarehouse(spark, scratch_dir, with_history=True)
    store.load(bookings(spark, [(str(i), "2024-01-05", "10", str(i % 7), "a", "2024-01-01") for i in range(100)]))
    before = store.fact.folders("fact")
    store.load(bookings(spark, [("6", "2024-02-05", None, "1", "b", "2024-01-02")]))
    after = store.fact.folders("fact")
    assert len(before) == len(after) == 8 and sum(before[p] != after[p] for p in before) == 1
    assert sum(p.startswith("history/000001") for p in store.fact.folders("history").values()) == 7


def test_a_rebooking_takes_its_share_and_its_maximum_along(spark, scratch_dir):
    store = BookingWarehouse(spark, scratch_dir, with_history=True)
    store.load(bookings(spark, [("1", "2024-01-05", "10", "9", "a", "2024-01-01"), ("2", "2024-01-06", None, "3", "a", "2024-01-01"),
                                ("3", "2024-03-01", "5", None, "a", "2024-01-01")]))
    store.load(bookings(spark, [("1", "2024-02-05", "12", "9", "b", "2024-01-02"), ("3", "2024-02-01", None, None, "b", "2024-01-02")]))
    found = {r.travel_month: (r.tickets, r.revenue and float(r.revenue), r.max_turbulence) for r in store.read_routes().collect()}
    assert found == {1: (1, None, 3), 2: (2, 12.0, 9)}
    versions = {(r.ticket_no, r.version_no): r.is_current for r in store.read_history().collect()}
    assert versions == {("1", 1): False, ("1", 2): True, ("2", 1): True, ("3", 1): False, ("3", 2): True}


def test_a_failed_load_changes_nothing(spark, scratch_dir, monkeypatch):
    store = BookingWarehouse(spark, scratch_dir, with_history=True)
    store.load(bookings(spark, [("1", "2024-01-05", "10", "9", "a", "2024-01-01")]))

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(store, "_keep_routes", fail)
    more = bookings(spark, [("2", "2024-01-05", "10", "9", "b", "2024-01-02")])
    with pytest.raises(OSError):
        store.load(more)
    assert store.read_fact().count() == store.read_history().count() == 1
    assert [r.batch_file for r in store.files_not_loaded(more).collect()] == ["b"]
    assert os.listdir(f"{scratch_dir}/tickets/fact") == ["000001"]
    monkeypatch.undo()
    store.load(more)
    assert store.read_fact().count() == 2


def test_an_update_of_gold_reaches_all_it_concerns(spark, scratch_dir):
    gold = MaintainedGold(spark, scratch_dir)

    def rows(ddl, *values):
        names = [c.split(" ")[0] for c in ddl.split(", ")]
        return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], ddl)

    def applicants(*values):
        return rows(APPLICANT_DDL, *[dict(zip(("applicant_id_sk", "institute_id_fk", "row_id"), v, strict=True)) for v in values])

    def institutes(*values):
        return rows(INSTITUTE_DDL, *[dict(zip(("institute_id_sk", "institute_name", "row_id"), v, strict=True)) for v in values])

    def found():
        return {r.applicant_id_sk: r.institute_name for r in gold.read().collect()}

    gold.apply(applicants((1, "A", 1), (2, "A", 2), (3, "B", 3), (None, "A", 4), (5, None, 5)), institutes(("A", "one", 1)))
    assert found() == {1: "one", 2: "one", None: "one"}
    update = applicants((2, "C", 6), (2, "missing", 7)), institutes(("A", "two", 2), ("B", "new", 3))
    gold.apply(*update)
    assert found() == {1: "two", 3: "new", None: "two"}
    assert {(r.change, r.applicant_id_sk) for r in gold.changes().collect()} == {("changed", 1), ("changed", None), ("removed", 2), ("added", 3)}
    gold.apply(*update)
    assert found() == {1: "two", 3: "new", None: "two"} and gold.changes().isEmpty()
