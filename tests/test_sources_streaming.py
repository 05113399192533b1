"""Sources, sinks and incremental loaders, on small inputs the tests build."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from ledgerkit.plans.admissions.replica import gold_build
from ledgerkit.plans.flights.clean import RAW_COLUMNS, fact_from_landed
from ledgerkit.plans.orders import loading as orders_loading
from ledgerkit.plans.orders.tiering import ORDERS_DDL
from ledgerkit.sources import manifest as mf
from ledgerkit.sources.tables import AppendTable
from ledgerkit.sources.zipped import zip_scan
from ledgerkit.streaming.gold_refresh import GoldRefresh
from ledgerkit.streaming.replicate import replicate_appends
from tests.conftest import tables_dir


def _write_booking_file(path, rows, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(RAW_COLUMNS)
        for r in rows:
            w.writerow(["" if r.get(c) is None else r[c] for c in RAW_COLUMNS])
    os.utime(path, (mtime, mtime))


def _booking(ticket, date, flight="F1", distance="100"):
    """A made-up booking line for the tests."""
    return {"ticket_no": ticket, "travel_date": date, "flight_id": flight, "distance": distance,
            "departure_time": "10:00:00", "arrival_time": "12:00:00"}


def test_gold_refresh_equals_full_build(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    logs = {k: spark.read.parquet(f"{folder}/{k}_versions.parquet") for k in ("institute", "applicant")}
    refresh = GoldRefresh(spark, os.path.join(scratch_dir, "wh"))
    for kind, log in logs.items():
        feed = os.path.join(scratch_dir, f"feed_{kind}")
        lo, hi = log.agg(F.min("row_id"), F.max("row_id")).first()
        mid = (lo + hi) // 2
        log.where(F.col("row_id") <= mid).coalesce(1).write.parquet(f"{feed}/a")
        log.where(F.col("row_id") > mid).coalesce(1).write.parquet(f"{feed}/b")
        refresh.run(kind, f"{feed}/*", log.schema, files_per_batch=1)
    want = sorted(gold_build(logs["applicant"], logs["institute"]).collect())
    assert sorted(refresh.gold.read().collect()) == want
    # Replaying a batch changes nothing.
    version = refresh.gold.current_version()
    refresh.apply("applicant", logs["applicant"])
    assert sorted(refresh.gold.read().collect()) == want
    assert refresh.gold.current_version() == version + 1


def test_replicate_by_high_water(spark, scratch_dir):
    src = spark.createDataFrame([(i, f"v{i}") for i in range(1, 8)], "row_id long, v string")
    replica = AppendTable(spark, os.path.join(scratch_dir, "replica"))
    assert replicate_appends(src.where("row_id <= 3"), replica) == 3
    assert replicate_appends(src, replica) == 4
    assert replicate_appends(src, replica) == 0
    assert sorted(replica.read().collect()) == sorted(src.collect())


def test_manifest_round_trip_and_missing_file(spark, scratch_dir):
    orders = spark.createDataFrame(
        [(-7, 1, 1001, dt.date(2020, 1, 1), " card "), (7, 2, 5, None, None), (8, 3, 5, dt.date(2021, 1, 1), "")],
        ORDERS_DDL,
    )
    shards = os.path.join(scratch_dir, "shards")
    counts = {r["orders_group"]: r["row_count"] for r in orders_loading.write_shards(orders, shards).collect()}
    assert counts == {"8": 2, "9": 1}
    open(os.path.join(shards, "orders_group=8_$folder$"), "w").close()
    manifest = os.path.join(scratch_dir, "manifest")
    entries = mf.manifest_build(spark, shards, manifest).collect()
    assert len(entries) == 2 and all(e["mandatory"] for e in entries)
    doc = [json.loads(line) for f in os.listdir(manifest) if f.endswith(".json")
           for line in open(os.path.join(manifest, f))]
    assert len(doc) == 1 and len(doc[0]["entries"]) == 2
    loaded = sorted(mf.manifest_scan(spark, manifest, ORDERS_DDL).collect())
    assert [r["payment_method"] for r in loaded] == [" card ", None, None]
    bad = os.path.join(scratch_dir, "bad_manifest.json")
    with open(bad, "w") as fh:
        json.dump({"entries": [{"url": entries[0]["url"], "mandatory": True},
                               {"url": os.path.join(shards, "missing.csv.gz"), "mandatory": True}]}, fh)
    with pytest.raises(FileNotFoundError):
        mf.manifest_scan(spark, bad, ORDERS_DDL)


def test_zip_scan_skips_done_and_dirs(spark, scratch_dir):
    archive = os.path.join(scratch_dir, "a.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("batch/", "")
        zf.writestr("batch/p1.csv", '1,10,1001,2020-01-02,card\n2,11,5,,"x ""q"" y"\n')
        zf.writestr("done/p1.csv", "9,9,9,2020-01-01,cash\n")
    rows = sorted(zip_scan(spark, [archive], ORDERS_DDL).collect())
    assert [(r["order_id"], r["order_date"], r["payment_method"]) for r in rows] == [
        (1, dt.date(2020, 1, 2), "card"), (2, None, 'x "q" y')]


def test_replicate_stream_copies_each_row_once(spark, scratch_dir):
    from ledgerkit.streaming.replicate import replicate_stream

    feed = os.path.join(scratch_dir, "feed")
    src = spark.createDataFrame([(i, f"v{i}") for i in range(1, 11)], "row_id long, v string")
    src.where("row_id <= 6").coalesce(1).write.parquet(f"{feed}/a")
    replica = AppendTable(spark, os.path.join(scratch_dir, "replica"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    replicate_stream(spark, f"{feed}/*", src.schema, replica, ckpt)
    src.where("row_id > 6").coalesce(1).write.parquet(f"{feed}/b")
    replicate_stream(spark, f"{feed}/*", src.schema, replica, ckpt)
    replicate_stream(spark, f"{feed}/*", src.schema, replica, ckpt)
    assert sorted(replica.read().collect()) == sorted(src.collect())
    assert replica.high_water() == "10"


def test_gold_layer_publishes_zordered_versions(spark, scratch_dir):
    from ledgerkit.plans.admissions.replica import GoldLayer

    folder = tables_dir("sf0.001")
    layer = GoldLayer(spark, f"{folder}/applicant_versions.parquet", f"{folder}/institute_versions.parquet",
                      os.path.join(scratch_dir, "gold"))
    assert layer.refresh() == 1
    want = sorted(layer.build().collect())
    assert sorted(layer.read().collect()) == want
    assert layer.refresh() == 2 and sorted(layer.read().collect()) == want
    assert spark.table("gold").count() == len(want)
