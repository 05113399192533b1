"""Stored column profiles, and exports that replace one another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans.flights.clean import RAW_COLUMNS
from ledgerkit.plans.flights.column_profiles import EXACT_COLUMN_PROFILES, ColumnProfiles
from ledgerkit.sources.export import read_export, replace_export
from ledgerkit.sources.manifest import manifest_entries
from tests.compare import assert_same_bag

EXACT = ["landed_month", "column_name", "lines", "null_values", "blank_values"]


def test_profiles_of_files_add_up(spark, dataset, scratch_dir):
    folder, duck = dataset
    lines = spark.read.parquet(f"{folder}/flight_bookings_raw.parquet")
    middle = lines.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    profiles = ColumnProfiles(spark, scratch_dir)
    profiles.add(lines.where(F.col("landed_at") < F.lit(middle)))
    profiles.add(lines)
    profiles.add(lines)  # every file has its profile by now
    assert profiles.table.committed() == [1, 2]
    assert profiles.read().count() == lines.select("batch_file", "landed_at").distinct().count() * len(RAW_COLUMNS)
    found, exact = profiles.by_month().toPandas(), duck.execute(EXACT_COLUMN_PROFILES).df()
    assert_same_bag(found[EXACT], exact[EXACT])
    found["landed_month"] = found["landed_month"].astype("datetime64[us]")
    exact["landed_month"] = exact["landed_month"].astype("datetime64[us]")
    both = found.merge(exact, on=["landed_month", "column_name"])
    assert len(both) == len(found)
    assert ((both["approx_distinct"] - both["distinct_values"]).abs() <= 0.15 * both["distinct_values"]).all()


def test_profiles_before_the_first_file(spark, scratch_dir):
    profiles = ColumnProfiles(spark, scratch_dir)
    rows = profiles.by_month().collect()
    assert sorted(r.column_name for r in rows) == sorted(RAW_COLUMNS)
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0)} and {r.landed_month for r in rows} == {None}


def test_an_export_takes_the_place_of_the_one_before(spark, scratch_dir):
    ddl = "id bigint, name string"
    replace_export(spark.createDataFrame([(1, ""), (2, None), (2, None)], ddl), scratch_dir)
    first = read_export(spark, scratch_dir, ddl)
    assert sorted(first.collect(), key=str) == sorted([(1, ""), (2, None), (2, None)], key=str)
    with pytest.raises(Exception, match="made to fail"):
        replace_export(spark.range(3).select("id", F.raise_error(F.lit("made to fail")).alias("name")), scratch_dir)
    assert read_export(spark, scratch_dir, ddl).count() == 3
    replace_export(spark.createDataFrame([(5, "e")], ddl), scratch_dir)
    assert [tuple(r) for r in read_export(spark, scratch_dir, ddl).collect()] == [(5, "e")]
    assert first.count() == 3
    replace_export(spark.createDataFrame([], ddl), scratch_dir)
    assert read_export(spark, scratch_dir, ddl).isEmpty()
    assert manifest_entries(spark, f"{scratch_dir}/manifest.json").columns == ["url", "mandatory"]
