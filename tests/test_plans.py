"""Physical-plan checks: filters reach the scan, no Python in the data path."""

from __future__ import annotations

import pytest

from ledgerkit.plans.admissions import jobs as admissions
from ledgerkit.plans.audit import reports
from ledgerkit.plans.flights import jobs as flights
from ledgerkit.plans.flights.clean import fact_from_landed
from ledgerkit.plans.orders import jobs as orders
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushed_to_scan(spark):
    folder = tables_dir("sf0.001")
    plan = _plan(admissions.run_institute_profile_raw(spark, folder))
    assert "PushedFilters: [IsNotNull(institute_id_sk), EqualTo(institute_id_sk,INS00001005)]" in plan
    plan = _plan(admissions.run_top_interviewees_raw(spark, folder))
    assert "GreaterThan(interview_score,90.0)" in plan


def _landed_fact(spark, folder):
    return fact_from_landed(flights.raw_bookings(spark, folder))


@pytest.mark.parametrize(
    "run",
    [
        _landed_fact,
        flights.run_route_cost,
        flights.run_top_airport_by_year,
        flights.run_speed_distance_corr,
        admissions.run_admission_roster,
        admissions.run_score_shortfall_raw,
        admissions.run_most_declining_institutes_raw,
        reports.run_column_cardinality_profile,
        reports.run_approx_cardinality_profile,
        orders.run_tier_split_reconcile,
    ],
)
def test_no_python_in_plan_and_codegen_used(spark, run):
    df = run(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan
    # An empty result may be planned away entirely; otherwise stages run as generated code.
    assert "isFinalPlan=true" in plan and ("*(" in plan or "EmptyRelation" in plan)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(flights.run_top_airports(spark, tables_dir("sf0.001")))
    assert "ReadSchema" in plan
    plan = _plan(admissions.run_top_interviewees_raw(spark, tables_dir("sf0.001")))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema == "struct<applicant_id_sk:bigint,applicant_name:string,applicant_country:string,interview_score:double>"


def test_questions_read_few_columns_of_stored_tables(spark):
    folder = tables_dir("sf0.001")
    plan = _plan(flights.run_top_countries(spark, folder))
    assert "ReadSchema: struct<passenger_country:string>" in plan and "Window" not in plan
    plan = _plan(admissions.run_institute_cutoff(spark, folder))
    assert "EqualTo(institute_id_sk,INS00001005)" in plan and "Window" not in plan
    assert "Window" not in _plan(admissions.run_score_shortfall_gold(spark, folder))


def test_cli_lists_and_runs_jobs(spark, tmp_path):
    from ledgerkit import cli

    names = cli.jobs()
    assert {"route_cost", "admission_roster_raw", "orders_tier_by_age", "table_row_counts"} <= set(names)
    out = tmp_path / "route_cost"
    assert cli.main(["run", "route_cost", tables_dir("sf0.001"), str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_dimension_broadcast_only_within_limit(spark):
    from ledgerkit.operators.joins import join_dimension

    fact = spark.read.parquet(f"{tables_dir('sf0.001')}/applicant_raw.parquet")
    dim = spark.read.parquet(f"{tables_dir('sf0.001')}/institute_raw.parquet")
    on = fact["institute_id_fk"] == dim["institute_id_sk"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        small = _plan(join_dimension(fact, dim, on))
        big = _plan(join_dimension(fact, dim, on, limit=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in big and "BroadcastHashJoin" not in big
