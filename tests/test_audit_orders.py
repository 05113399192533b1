"""Audit reports and orders jobs: reference SQL, laws and edge rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerkit.operators import profile
from ledgerkit.plans.audit import reference_sql as audit_ref
from ledgerkit.plans.audit import reports
from ledgerkit.plans.orders import jobs as orders_jobs
from ledgerkit.plans.orders import reference_sql as orders_ref
from ledgerkit.plans.orders import tiering
from ledgerkit.sources.tables import VersionedTable
from tests.compare import assert_same_bag


@pytest.mark.parametrize("name", audit_ref.NAMES)
def test_audit_matches_reference(spark, dataset, name):
    folder, con = dataset
    got = getattr(reports, f"run_{name}")(spark, folder).toPandas()
    assert_same_bag(got, con.execute(audit_ref.reference_sql(name)).df(), places=6)


@pytest.mark.parametrize("name", orders_ref.NAMES)
def test_orders_matches_reference(spark, dataset, name):
    folder, con = dataset
    got = getattr(orders_jobs, f"run_{name}")(spark, folder).toPandas()
    assert_same_bag(got, con.execute(orders_ref.reference_sql(name)).df(), places=6)


def test_approx_within_error(spark, dataset):
    folder, con = dataset
    got = reports.run_approx_cardinality_profile(spark, folder).collect()
    for r in got:
        exact = con.execute(f'SELECT count(DISTINCT "{r["column_name"]}") FROM {r["table_name"]}').fetchone()[0]
        if exact == 0:
            assert r["approx_distinct"] == 0
        else:
            assert abs(r["approx_distinct"] - exact) / exact <= 0.15, (r, exact)


def test_storage_laws(spark, dataset):
    folder, _ = dataset
    rows = reports.run_storage_footprint_report(spark, folder).collect()
    assert abs(sum(r["pct_of_total"] for r in rows) - 100) < 1e-6
    for r in rows:
        assert abs(r["rows_per_mb"] - r["row_count"] / r["size_mb"]) < 1e-6


def test_column_stats_brute_force(spark):
    df = spark.createDataFrame(
        [(1, "b", None), (2, "a", 1.5), (2, None, -0.0), (None, "a", 0.0)], "k long, s string, d double"
    )
    out = {r["column_name"]: r for r in profile.column_stats(df).collect()}
    assert [out[c]["column_position"] for c in ("k", "s", "d")] == [1, 2, 3]
    assert (out["k"]["null_count"], out["k"]["distinct_count"], out["k"]["min_value"], out["k"]["max_value"]) == (1, 2, "1", "2")
    assert (out["s"]["distinct_count"], out["s"]["min_value"]) == (2, "a")
    assert out["d"]["distinct_count"] == 2


def test_bucket_skew_counts_empty_buckets(spark):
    df = spark.createDataFrame([(1,), (1,), (-3,), (None,)], "seller_id long")
    (r,) = profile.bucket_skew(df, "seller_id", 4).collect()
    assert (r["buckets"], r["max_rows"], r["min_rows"], r["skew_ratio"]) == (4, 3, 0, None)


def test_cutoff_clamps_month_end():
    assert tiering.cutoff_date(dt.date(2024, 6, 15)) == dt.date(2022, 6, 15)
    assert tiering.cutoff_date(dt.date(2024, 2, 29)) == dt.date(2022, 2, 28)


def test_tiering_moves_exactly_the_cold_rows(spark, scratch_dir):
    rows = [(1, dt.date(2020, 1, 1)), (2, dt.date(2022, 6, 15)), (3, None), (4, dt.date(2022, 6, 14)), (4, dt.date(2022, 6, 14))]
    df = spark.createDataFrame([(i, 0, 0, d, "card") for i, d in rows], tiering.ORDERS_DDL)
    hot = VersionedTable(spark, os.path.join(scratch_dir, "hot"))
    (r,) = tiering.tier_by_age(df, hot, os.path.join(scratch_dir, "archive"), dt.date(2024, 6, 15)).collect()
    assert (r["total_rows"], r["cold_rows"], r["hot_rows"], r["null_date_rows"]) == (5, 3, 2, 1)
    assert sorted(x["order_id"] for x in hot.read().collect()) == [2, 3]
    cold = tiering.scan_archive(spark, os.path.join(scratch_dir, "archive"), dt.date(2022, 6, 1), dt.date(2022, 6, 30))
    assert sorted(x["order_id"] for x in cold.collect()) == [4, 4]
    plan = cold._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan


def test_publish_failure_keeps_current(spark, scratch_dir):
    t = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    t.publish(spark.range(3))
    bad = spark.range(3).select(F.expr("assert_true(id < 1)").alias("x"))
    with pytest.raises(Exception):
        t.publish(bad)
    assert t.read().count() == 3 and t.current_version() == 1


def test_mutation_operators(spark):
    from ledgerkit.operators.mutations import compare_results, delete_where, upsert

    target = spark.createDataFrame([("T1", 1), ("T2", 2)], "k string, v long")
    batch = spark.createDataFrame([("T1", 9), ("T3", 3)], "k string, v long")
    assert sorted(upsert(target, batch, ["k"]).collect()) == [("T1", 9), ("T2", 2), ("T3", 3)]
    assert sorted(upsert(upsert(target, batch, ["k"]), batch, ["k"]).collect()) == [("T1", 9), ("T2", 2), ("T3", 3)]
    withnull = spark.createDataFrame([(1,), (None,), (5,)], "x long")
    assert sorted(r["x"] or 0 for r in delete_where(withnull, F.col("x") < 3).collect()) == [0, 5]
    (d,) = compare_results(target, batch).collect()
    assert (d["only_old"], d["only_new"]) == (2, 2)


def test_period_change_skips_missing_years(spark):
    from ledgerkit.operators.ranking import period_change

    df = spark.createDataFrame([(2020, 10), (2022, 15)], "year int, n long")
    rows = period_change(df, "year", "n").orderBy("year").collect()
    assert rows[0]["prev_n"] is None and rows[0]["pct_change"] is None
    assert rows[1]["prev_n"] == 10 and rows[1]["pct_change"] == 50.0


def test_create_tables_parents_first(spark, scratch_dir):
    from ledgerkit.sources.catalog import TableSpec, create_tables, preview

    specs = [
        TableSpec("applicant", "applicant_id_sk bigint, institute_id_fk string", ("institute",)),
        TableSpec("institute", "institute_id_sk string, institute_name string"),
    ]
    names = create_tables(spark, specs, "catalog_test", os.path.join(scratch_dir, "db"), replace=True)
    assert names == ["catalog_test.institute", "catalog_test.applicant"]
    assert create_tables(spark, specs, "catalog_test", os.path.join(scratch_dir, "db"), replace=True) == names
    assert preview(spark.table("catalog_test.applicant"), 3).count() == 0


def test_parquet_export_with_manifest(spark, scratch_dir):
    from ledgerkit.sources.export import parquet_export

    df = spark.range(10).withColumn("m", F.col("id") % 2)
    entries = parquet_export(df, os.path.join(scratch_dir, "out"), ("m",),
                             manifest_path=os.path.join(scratch_dir, "manifest")).collect()
    assert len(entries) >= 2 and all(e["url"].endswith(".parquet") for e in entries)


def test_sort_health_brute_force(spark, dataset):
    folder, _ = dataset
    rows = {r["table_name"]: r for r in reports.run_sort_health_report(spark, folder).collect()}
    con = duckdb.connect()
    for table, key in reports.SORT_KEYS:
        want = con.execute(
            f"""SELECT count(*), count(*) FILTER (WHERE k < prev) FROM (
                  SELECT {key} AS k, lag({key}) OVER (PARTITION BY filename ORDER BY file_row_number) AS prev
                  FROM read_parquet('{folder}/{table}.parquet', filename = true, file_row_number = true))"""
        ).fetchone()
        assert (rows[table]["row_count"], rows[table]["unsorted_rows"]) == want


def test_column_stats_counts_match_duckdb(spark, dataset):
    folder, con = dataset
    got = {r["column_name"]: r for r in reports.run_column_stats_report(spark, folder).collect()}
    for name, r in got.items():
        nulls, distinct = con.execute(
            f'SELECT count(*) - count("{name}"), count(DISTINCT "{name}") FROM applicant_raw'
        ).fetchone()
        assert (r["null_count"], r["distinct_count"]) == (nulls, distinct), name


def test_zorder_keeps_rows_and_clusters(spark, scratch_dir):
    from ledgerkit.operators.layout import bucket_bounds, bucket_of, interleave, zordered

    df = spark.range(4000).select(
        F.format_string("INS%08d", F.col("id") % 97).alias("k1"), (F.col("id") * 7919 % 4000).alias("k2")
    )
    laid = zordered(df, ["k1", "k2"], bits=4, parts=8)
    assert sorted(laid.collect()) == sorted(df.collect())
    # One ID in another form must not push the others into one bucket.
    odd = df.union(spark.createDataFrame([("ins00000001", 1), (None, None)], "k1 string, k2 long"))
    for key in ("k1", "k2"):
        sizes = odd.groupBy(bucket_of(F.col(key), bucket_bounds(odd, key, 16)).alias("b")).count().collect()
        assert {r["b"] for r in sizes} <= set(range(16)) and len(sizes) >= 12 and max(r["count"] for r in sizes) < 1000
    one = spark.createDataFrame([(1, 2)], "a long, b long").select(interleave(["a", "b"], 2).alias("z"))
    assert one.first()["z"] == 0b1001
    # Each written file covers a narrow slice of both keys.
    laid.write.parquet(os.path.join(scratch_dir, "z"))
    spans = (
        spark.read.parquet(os.path.join(scratch_dir, "z"))
        .groupBy(F.input_file_name())
        .agg((F.max("k2") - F.min("k2")).alias("span"))
        .collect()
    )
    assert len(spans) > 1 and min(r["span"] for r in spans) < 4000


def test_hash_bucket_skew_counts_every_row(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",), (None,)], "k string")
    (r,) = profile.hash_bucket_skew(df, "k", 4).collect()
    assert r["buckets"] == 4 and r["max_rows"] >= 6 and r["min_rows"] == 0 and r["skew_ratio"] is None
