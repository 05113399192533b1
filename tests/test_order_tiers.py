"""The orders table over both tiers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans.orders import jobs, tiering, tiers
from ledgerkit.plans.orders.reference_sql import ORDERS_FULL_HISTORY
from ledgerkit.plans.orders.tiering import ORDERS_DDL
from ledgerkit.sources.tables import VersionedTable
from tests.compare import assert_same_bag


def test_history_counts_every_order_once(spark, dataset):
    folder, duck = dataset
    assert_same_bag(jobs.run_orders_full_history(spark, folder).toPandas(), duck.execute(ORDERS_FULL_HISTORY).df())


def made_up_orders(spark):
    days = [dt.date(2020, 1, 31), dt.date(2021, 5, 1), dt.date(2022, 6, 14), dt.date(2022, 6, 15), None, None]
    return spark.createDataFrame([(i, 1, 2, day, "card") for i, day in enumerate(days)], ORDERS_DDL)


def test_a_date_range_opens_only_its_months(spark, scratch_dir):
    store = tiers.OrderTiers(spark, scratch_dir)
    store.load(made_up_orders(spark))
    assert store.archive(dt.date(2024, 6, 15)) == (3, 3)
    assert store.archive(dt.date(2024, 6, 15)) == (0, 3)
    assert store.archive(dt.date(2024, 6, 16)) == (1, 2)
    june = store.read(dt.date(2022, 6, 1), dt.date(2022, 6, 30))
    assert sorted((r.order_id, r.archived) for r in june.collect()) == [(2, True), (3, True)]
    assert not any("202001" in f or "202105" in f for f in june.inputFiles())
    assert store.read().count() == 6


def test_rows_that_do_not_add_up_stop_the_move(spark, scratch_dir, monkeypatch):
    store = tiers.OrderTiers(spark, scratch_dir)
    store.load(made_up_orders(spark))
    monkeypatch.setattr(tiers, "is_cold", lambda cutoff: tiers.F.col("order_date") < tiers.F.lit(cutoff))  # loses rows without a date
    with pytest.raises(RuntimeError, match="nothing was changed"):
        store.archive(dt.date(2024, 6, 15))
    assert store.read().count() == 6 and not store.tables.folders("archive")


def test_compacted_files_hold_no_more_rows_than_a_task_can_sort(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tiering, "FILE_ROWS", 1_000)
    rows = spark.range(8_000).selectExpr("id order_id", "id % 7 customer_id", "1L seller_id", "date '2024-01-01' + int(id * 31 % 90) order_date", "'card' payment_method")
    compacted = tiering.compact(rows, VersionedTable(spark, f"{scratch_dir}/compacted"))
    sizes = [r["count"] for r in compacted.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2_000
    assert sorted(compacted.collect()) == sorted(rows.collect())
