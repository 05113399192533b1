"""The nine admissions questions, each in normalized and gold form.

Normalized forms take an applicant table and an institute table with one row
per ID: the clean tables, the raw applicants with deduplicated institutes, or
the silver tables. They join on ``institute_id_fk = institute_id_sk`` with the
exact text, so padded or orphan keys drop out. Gold forms read the
denormalised gold table and need no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions import exact_age
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.ranking import keep_first
from ledgerkit.plans.admissions.clean import INSTITUTE_COLUMNS

ROSTER_ORDER = ["institute_name", "applicant_name", "applicant_id_sk", "course_name", "admission_date"]


def _join(applicants: DataFrame, institutes: DataFrame, how: str = "inner") -> DataFrame:
    a = applicants
    if "applicant_high_school_pct" in a.columns:
        a = a.withColumnRenamed("applicant_high_school_pct", "applicant_high_school_GPA")
    return join_dimension(a, institutes, a["institute_id_fk"] == institutes["institute_id_sk"], how)


def _asc(names):
    return [F.col(c).asc_nulls_last() for c in names]


# Q1: roster --------------------------------------------------------------

def _sorted(df: DataFrame, ordered: bool, *order) -> DataFrame:
    return df.orderBy(*order) if ordered else df


def _roster(joined: DataFrame, ordered: bool) -> DataFrame:
    rows = joined.select("applicant_id_sk", "applicant_name", "course_name", "admission_date", "institute_name")
    return _sorted(rows, ordered, *_asc(ROSTER_ORDER))


def admission_roster(applicants: DataFrame, institutes: DataFrame, ordered: bool = True) -> DataFrame:
    """Admitted applicants with course, admission date and institute name.

    ``ordered=False`` skips the final sort (for comparisons as bags).
    """
    return _roster(_join(applicants, institutes), ordered)


def admission_roster_gold(gold: DataFrame, ordered: bool = True) -> DataFrame:
    """Roster of admitted applicants from the gold table."""
    return _roster(gold, ordered)


# Q2: applicant profile ---------------------------------------------------

def _profile(rows: DataFrame) -> DataFrame:
    fee, pct = F.col("institute_fee"), F.col("scholarship_pct")
    return rows.select(
        "applicant_id_sk",
        "applicant_name",
        "applicant_gender",
        "applicant_country",
        F.to_date("applicant_dob").alias("date_of_birth"),
        "applicant_high_school_GPA",
        "applicant_qual_test_score",
        "interview_score",
        "scholarship_grade",
        "scholarship_pct",
        "course_name",
        "admission_date",
        "institute_name",
        "institute_fee",
        (fee - fee * pct / 100).cast("double").alias("final_payable_fee"),
    )


def applicant_profile(applicants: DataFrame, institutes: DataFrame, applicant_id: int) -> DataFrame:
    """Every applicant row with this ID; an orphan keeps NULL institute columns."""
    rows = applicants.where(F.col("applicant_id_sk") == applicant_id)
    return _profile(_join(rows, institutes, "left"))


def applicant_profile_gold(gold: DataFrame, applicant_id: int) -> DataFrame:
    """Profile of one applicant from the gold table (orphans have no row)."""
    return _profile(gold.where(F.col("applicant_id_sk") == applicant_id))


# Q3: qualified applicants per institute name ------------------------------

def _qualified(joined: DataFrame, ordered: bool) -> DataFrame:
    kept = joined.where(F.col("interview_score") > F.col("score_cut_off"))
    counts = kept.groupBy("institute_name").agg(F.count("applicant_id_sk").alias("students_cnt"))
    return _sorted(counts, ordered, F.col("students_cnt").desc(), F.col("institute_name").asc_nulls_last())


def qualified_by_institute(applicants: DataFrame, institutes: DataFrame, ordered: bool = True) -> DataFrame:
    """Applicants scoring strictly above their institute's cut-off, per name."""
    return _qualified(_join(applicants, institutes), ordered)


def qualified_by_institute_gold(gold: DataFrame, ordered: bool = True) -> DataFrame:
    """Applicants above their institute's cut-off, per name, from the gold table."""
    return _qualified(gold, ordered)


# Q4: institute profile ---------------------------------------------------

def institute_profile(institutes: DataFrame, institute_id: str) -> DataFrame:
    """The one institute row with this exact ID, or none."""
    return institutes.where(F.col("institute_id_sk") == institute_id).select(*INSTITUTE_COLUMNS)


def institute_profile_gold(gold: DataFrame, institute_id: str) -> DataFrame:
    """Distinct institute rows for one ID in the gold table."""
    return gold.where(F.col("institute_id_sk") == institute_id).select(*INSTITUTE_COLUMNS).distinct()


# Q5: score shortfall -----------------------------------------------------

def _shortfall(joined: DataFrame, ordered: bool) -> DataFrame:
    kept = joined.where(F.col("interview_score") < F.col("score_cut_off"))
    short_by = F.round(F.col("score_cut_off") - F.col("interview_score"), 2)
    if dict(kept.dtypes)["score_cut_off"].startswith("decimal"):
        short_by = short_by.cast("decimal(6,2)")
    rows = kept.select(
        "applicant_id_sk",
        "applicant_name",
        "institute_name",
        "interview_score",
        "score_cut_off",
        short_by.alias("pct_short_by"),
    )
    return _sorted(rows, ordered, *_asc(["institute_name", "applicant_name", "applicant_id_sk"]))


def score_shortfall(applicants: DataFrame, institutes: DataFrame, ordered: bool = True) -> DataFrame:
    """Applicants strictly below their institute's cut-off, shortfall in points."""
    return _shortfall(_join(applicants, institutes), ordered)


def score_shortfall_gold(gold: DataFrame, ordered: bool = True) -> DataFrame:
    """Applicants below their institute's cut-off, from the gold table."""
    return _shortfall(gold, ordered)


# Q6: applicant age -------------------------------------------------------

def applicant_age(applicants: DataFrame, applicant_id: int, as_of: dt.date) -> DataFrame:
    """Exact age on ``as_of``, country and qualification score for one ID."""
    rows = applicants.where(F.col("applicant_id_sk") == applicant_id)
    return rows.select(
        "applicant_id_sk",
        "applicant_name",
        F.col("applicant_country").alias("country"),
        exact_age("applicant_dob", F.lit(as_of)).alias("age"),
        F.col("applicant_qual_test_score").alias("qualification_score"),
    )


# Q7: institute cut-off ---------------------------------------------------

_CUTOFF = ["institute_id_sk", "institute_name", "institute_reputation", "score_cut_off"]


def institute_cutoff(institutes: DataFrame, institute_id: str) -> DataFrame:
    """Name, reputation and cut-off of one institute."""
    return institutes.where(F.col("institute_id_sk") == institute_id).select(*_CUTOFF)


def institute_cutoff_gold(gold: DataFrame, institute_id: str) -> DataFrame:
    """Distinct name, reputation and cut-off of one institute in the gold table."""
    return gold.where(F.col("institute_id_sk") == institute_id).select(*_CUTOFF).distinct()


# Q8: top interviewees ----------------------------------------------------

def top_interviewees(applicants: DataFrame, threshold: float = 90, ordered: bool = True) -> DataFrame:
    """Applicants with an interview score strictly above ``threshold``, best first."""
    rows = applicants.where(F.col("interview_score") > threshold).select(
        "applicant_id_sk", "applicant_name", "applicant_country", "interview_score"
    )
    return _sorted(rows, ordered, F.col("interview_score").desc(), *_asc(["applicant_name", "applicant_id_sk"]))


# Q9: most declining institutes ----------------------------------------------

def _top_declining(candidates: DataFrame, k: int) -> DataFrame:
    order = [F.col("declined_no_of_student_pct").desc_nulls_first(), F.col("institute_name").asc_nulls_last()]
    if "institute_id_sk" in candidates.columns:
        order.append(F.col("institute_id_sk").asc_nulls_last())
    return candidates.orderBy(*order).limit(k).select("institute_name", "declined_no_of_student_pct")


def most_declining_institutes(institutes: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` institutes (one per ID) by share of declined students."""
    return _top_declining(institutes, k)


def one_institute_per_name(institutes: DataFrame) -> DataFrame:
    """One row per institute name: smallest ID, then highest cut-off, then the rest."""
    rest = [
        c for c in INSTITUTE_COLUMNS if c not in ("institute_id_sk", "institute_name", "score_cut_off")
    ]
    order = [
        F.col("institute_id_sk").asc_nulls_last(),
        F.col("score_cut_off").desc_nulls_last(),
        *_asc(rest),
    ]
    return keep_first(institutes, ["institute_name"], order)


def most_declining_institutes_raw(institutes_raw: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` with one candidate per institute name (raw form)."""
    return _top_declining(one_institute_per_name(institutes_raw), k)


def most_declining_institutes_gold(gold: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` distinct (name, share) pairs among institutes with applicants."""
    return _top_declining(gold.select("institute_name", "declined_no_of_student_pct").distinct(), k)
