"""Admissions cleaning, replica and questions against reference SQL, plus edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerkit.plans.admissions import clean as c
from ledgerkit.plans.admissions import jobs
from ledgerkit.plans.admissions import reference_sql as ref
from ledgerkit.plans.admissions import replica as r
from tests.conftest import tables_dir
from tests.compare import assert_same_bag

UNORDERED = set(ref.JOBS)

# Columns each ordered question sorts by; rows tying on all of them may come in any order.
ORDER_KEYS = {
    "admission_roster": ["institute_name", "applicant_name", "applicant_id_sk", "course_name", "admission_date"],
    "qualified_by_institute": ["students_cnt", "institute_name"],
    "score_shortfall": ["institute_name", "applicant_name", "applicant_id_sk"],
    "top_interviewees": ["interview_score", "applicant_name", "applicant_id_sk"],
    "most_declining_institutes": ["declined_no_of_student_pct", "institute_name"],
}


def _base(name: str) -> str:
    for suffix in ("_raw", "_gold"):
        if name.endswith(suffix):
            return name[: -len(suffix)]
    return name


@pytest.mark.parametrize("name", ref.NAMES)
def test_matches_reference(spark, dataset, name):
    folder, con = dataset
    got = getattr(jobs, f"run_{name}")(spark, folder).toPandas()
    want = con.execute(ref.reference_sql(name)).df()
    keys = ORDER_KEYS.get(_base(name))
    assert_same_bag(got, want, places=4, ordered=keys is not None, keys=keys)


def _inst(spark, rows):
    cols = c.INSTITUTE_COLUMNS
    return spark.createDataFrame([tuple(r.get(k) for k in cols) for r in rows], c.INSTITUTE_DDL)


def _apps(spark, rows):
    cols = c.APPLICANT_COLUMNS
    return spark.createDataFrame([tuple(r.get(k) for k in cols) for r in rows], c.APPLICANT_DDL)


def test_institute_survivor_prefers_higher_cutoff(spark):
    inst = _inst(spark, [
        {"institute_id_sk": "INS5", "institute_name": "A", "score_cut_off": 70.0},
        {"institute_id_sk": "INS5", "institute_name": "A", "score_cut_off": 80.0},
        {"institute_id_sk": "INS5", "institute_name": "B", "score_cut_off": 99.0},
    ])
    (row,) = c.dedupe_institutes(inst).collect()
    assert row["institute_name"] == "A" and row["score_cut_off"] == 80.0


def test_orphans_trimmed_key_and_null(spark):
    inst = _inst(spark, [{"institute_id_sk": "INS5", "institute_name": "A"}])
    apps = _apps(spark, [
        {"applicant_id_sk": 1, "institute_id_fk": " INS5"},
        {"applicant_id_sk": 2, "institute_id_fk": None},
        {"applicant_id_sk": 3, "institute_id_fk": "INS6"},
        {"applicant_id_sk": 4, "institute_id_fk": "INS5"},
    ])
    kept = {r["applicant_id_sk"]: r["institute_id_fk"] for r in c.drop_orphans(apps, inst).collect()}
    assert kept == {1: " INS5", 4: "INS5"}
    (chk,) = c.foreign_key_check(apps, inst).collect()
    assert (chk["total_rows"], chk["matched_rows"], chk["orphan_rows"], chk["null_key_rows"]) == (4, 2, 2, 1)
    from ledgerkit.plans.admissions import questions as q
    roster = q.admission_roster(c.drop_orphans(apps, inst), c.dedupe_institutes(inst)).collect()
    assert [x["applicant_id_sk"] for x in roster] == [4]


def test_identity_dedupe_keeps_people_sharing_an_id(spark):
    # Made-up people for the test.
    row = {"applicant_id_sk": 7, "applicant_name": "Ana", "interview_score": 80.0}
    apps = _apps(spark, [row] * 5 + [{"applicant_id_sk": 7, "applicant_name": "Bo"}])
    out = c.dedupe_identities(apps)
    assert out.count() == 2
    once = c.dedupe_identities(_apps(spark, [row, {"applicant_id_sk": 7, "applicant_name": "Bo"}]))
    assert sorted(out.collect()) == sorted(once.collect())


def test_latest_version_keeps_one(spark):
    log = spark.createDataFrame(
        [(7, "Ana", 1), (7, "Bo", 5), (8, "Cy", 2)], "applicant_id_sk long, applicant_name string, row_id long"
    )
    from ledgerkit.operators.ranking import latest_version
    out = {x["applicant_id_sk"]: x["applicant_name"] for x in latest_version(log, "applicant_id_sk").collect()}
    assert out == {7: "Bo", 8: "Cy"}


def test_age_and_cutoff_edges(spark):
    from ledgerkit.plans.admissions import questions as q
    apps = _apps(spark, [
        {"applicant_id_sk": 1, "applicant_dob": dt.datetime(2000, 2, 29), "interview_score": 80.0,
         "institute_id_fk": "I"},
    ])
    (age,) = q.applicant_age(apps, 1, dt.date(2023, 2, 28)).collect()
    assert age["age"] == 22
    inst = _inst(spark, [{"institute_id_sk": "I", "institute_name": "N", "score_cut_off": 80.0}])
    assert q.qualified_by_institute(apps, inst).count() == 0
    assert q.score_shortfall(apps, inst).count() == 0


def test_compare_forms_counts_bags(spark, dataset):
    folder, _ = dataset
    out = {x["query_name"]: x for x in jobs.run_gold_vs_normalized_compare(spark, folder).collect()}
    assert len(out) == 9
    assert out["admission_roster"]["only_normalized"] == 0 and out["admission_roster"]["only_gold"] == 0
    assert all(v["only_normalized"] >= 0 and v["only_gold"] >= 0 for v in out.values())


def test_silver_views_reflect_later_appends(spark, scratch_dir):
    import os

    folder = tables_dir("sf0.001")
    apps = spark.read.parquet(f"{folder}/applicant_versions.parquet")
    insts = spark.read.parquet(f"{folder}/institute_versions.parquet")
    app_log, inst_log = os.path.join(scratch_dir, "app_log"), os.path.join(scratch_dir, "inst_log")
    mid = apps.agg({"row_id": "median"}).first()[0]
    apps.where(f"row_id <= {mid}").write.parquet(f"{app_log}/part=1")
    insts.write.parquet(f"{inst_log}/part=1")
    r.register_silver_views(spark, app_log, inst_log, ("sv_app", "sv_inst"))
    first = spark.table("sv_app").count()
    apps.where(f"row_id > {mid}").write.parquet(f"{app_log}/part=2")
    after = spark.table("sv_app").count()
    want = r.silver_applicants(apps).count()
    assert first < after == want
    assert spark.table("sv_inst").count() == r.silver_institutes(insts).count()
