"""Loads that must not lose, cut or skip anything."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from ledgerkit.plans.admissions.questions import score_shortfall_gold
from ledgerkit.plans.audit.reports import storage_footprint
from ledgerkit.plans.flights.clean import RAW_COLUMNS, clean_batch
from ledgerkit.plans.flights.warehouse import BookingWarehouse, DamagedFile
from ledgerkit.plans.orders import loading, tiering
from ledgerkit.sources.derived import derived
from ledgerkit.sources.manifest import manifest_scan
from ledgerkit.sources.tables import VersionedTable
from ledgerkit.streaming.daily_load import DailyBookingLoad


def booking(ticket: str, **fields) -> dict:
    return {c: None for c in RAW_COLUMNS} | {"ticket_no": ticket, "travel_date": "2024-01-01"} | fields


def test_a_file_that_lands_late_is_loaded(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name, ticket, age_days in (("new.csv", "T1", 0), ("old.csv", "T2", 10)):
        path = os.path.join(landing, name)
        with open(path, "w") as f:
            f.write(",".join(RAW_COLUMNS) + "\n" + ",".join(booking(ticket)[c] or "" for c in RAW_COLUMNS) + "\n")
        os.utime(path, (time.time() - age_days * 86400,) * 2)
    load = DailyBookingLoad(spark, landing, os.path.join(scratch_dir, "warehouse"))
    load.run()
    assert {r.ticket_no for r in load.read_fact().collect()} == {"T1", "T2"}


def test_a_bad_value_fails_the_job_even_in_a_row_that_loses(spark):
    rows = [booking("T1", travel_date="2024-02-01", distance="10"), booking("T1", distance="n/a")]
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    with pytest.raises(Exception, match="n/a"):
        clean_batch(raw).collect()


@pytest.mark.parametrize("field, value", [
    ("distance", "n/a"), ("travel_date", "2024-13-01"), ("passenger_dob", "x"), ("temp_at_dept", "1234567"),
    ("taxi_duration_mins", "99999999999"), ("itinerary_no", "A1"), ("departure_time", "25:00:00"),
])
def test_a_damaged_file_stops_the_load_after_the_files_before_it(spark, scratch_dir, field, value):
    files = [booking("T1"), booking("T1", flight_id="F2"), booking("T2") | {field: value}, booking("T3")]
    rows = [(*(r[c] for c in RAW_COLUMNS), f"{i}.csv", dt.datetime(2024, 1, 1)) for i, r in enumerate(files)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", batch_file string, landed_at timestamp_ntz")
    store = BookingWarehouse(spark, scratch_dir)
    for _ in range(2):
        with pytest.raises(DamagedFile, match="2.csv"):
            store.load(raw)
        assert [(r.ticket_no, r.flight_id) for r in store.read_fact().collect()] == [("T1", "F2")]
    store.load(raw.where("batch_file != '2.csv'"))
    assert sorted(r.ticket_no for r in store.read_fact().collect()) == ["T1", "T3"]


def test_a_derived_table_is_built_once_for_each_state_of_its_source(spark, scratch_dir):
    built = []

    def build(folder: str) -> None:
        built.append(folder)
        spark.read.parquet(f"{scratch_dir}/t.parquet").write.parquet(folder)

    for rows in (3, 3, 5):
        if not built or rows == 5:
            spark.range(rows).write.mode("overwrite").parquet(f"{scratch_dir}/t.parquet")
        assert spark.read.parquet(derived(spark, scratch_dir, ["t"], "copy", build)).count() == rows
    assert len(built) == 2


def test_types_are_inferred_from_every_file(spark, scratch_dir):
    for i in range(20):
        with open(os.path.join(scratch_dir, f"{i:02d}.csv"), "w") as f:
            f.write("x17,1\n" if i == 17 else f"{i},1\n")
    assert [f.dataType.simpleString() for f in loading.infer_schema(spark, scratch_dir).fields] == ["string", "bigint"]


def test_an_indented_manifest_loads_and_one_without_entries_fails(spark, scratch_dir):
    data, manifest = os.path.join(scratch_dir, "a.csv"), os.path.join(scratch_dir, "manifest.json")
    with open(data, "w") as f:
        f.write("1,2,3,2024-01-01,card\n")
    with open(manifest, "w") as f:
        json.dump({"entries": [{"url": data, "mandatory": True}]}, f, indent=4)
    assert manifest_scan(spark, manifest, tiering.ORDERS_DDL).count() == 1
    with open(manifest, "w") as f:
        json.dump({"files": []}, f)
    with pytest.raises(ValueError, match="no entries"):
        manifest_scan(spark, manifest, tiering.ORDERS_DDL)


@pytest.mark.parametrize("rows", [[], [(1, 2, 3, dt.date(2024, 6, 1), "card")]])
def test_tiering_with_nothing_to_move(spark, scratch_dir, rows):
    orders = spark.createDataFrame(rows, tiering.ORDERS_DDL)
    hot = VersionedTable(spark, f"{scratch_dir}/hot")
    got = tiering.tier_by_age(orders, hot, f"{scratch_dir}/archive", dt.date(2024, 12, 31)).collect()
    assert [tuple(r) for r in got] == [(len(rows), 0, len(rows), 0)]
    assert [tuple(r) for r in hot.read().collect()] == rows


def test_an_empty_table_has_the_size_of_its_files(spark, scratch_dir):
    spark.createDataFrame([], "a int").write.parquet(f"{scratch_dir}/empty")
    got = storage_footprint({"empty": spark.read.parquet(f"{scratch_dir}/empty")}).first()
    assert got["row_count"] == 0 and got["size_mb"] > 0


def test_shortfall_in_gold_has_two_decimals_and_six_digits(spark):
    gold = spark.createDataFrame([], "applicant_id_sk long, applicant_name string, institute_name string, "
                                     "interview_score decimal(5,2), score_cut_off decimal(5,2)")
    assert dict(score_shortfall_gold(gold).dtypes)["pct_short_by"] == "decimal(6,2)"
