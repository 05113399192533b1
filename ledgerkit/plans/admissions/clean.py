"""Cleaning the bulk-loaded admissions tables.

The loads are deliberately dirty: several rows per institute ID, applicant
files loaded more than once, people sharing an ID, and applicants pointing at
institutes that do not exist. Cleaning runs three steps in order:

1. one institute per ID (smallest name, then highest cut-off, then the
   smallest remaining columns, NULL last);
2. drop applicants whose institute key, trimmed of spaces, matches no
   institute ID (NULL keys included); kept rows keep their untrimmed key;
3. one applicant per identity (ID, name, gender, country, birth date), the
   survivor having the smallest remaining columns, NULL last.

Every survivor rule is a complete order, so results never depend on how the
data is partitioned, and cleaning five copies gives what cleaning one gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions import trim_spaces
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.layout import range_sorted
from ledgerkit.operators.ranking import keep_first

INSTITUTE_COLUMNS = [
    "institute_id_sk",
    "institute_name",
    "institute_fee",
    "institute_reputation",
    "institute_campus_job_placement_pct",
    "institute_campus_area",
    "score_cut_off",
    "total_no_of_students",
    "applied_no_of_students",
    "declined_no_of_student_pct",
    "accepted_no_of_student_pct",
]

APPLICANT_COLUMNS = [
    "applicant_id_sk",
    "applicant_name",
    "applicant_gender",
    "applicant_dob",
    "applicant_country",
    "applicant_qual_test_score",
    "applicant_high_school_GPA",
    "scholarship_grade",
    "scholarship_pct",
    "interview_date",
    "interview_score",
    "admission_date",
    "institute_id_fk",
    "course_name",
]

IDENTITY = ["applicant_id_sk", "applicant_name", "applicant_gender", "applicant_country", "applicant_dob"]

INSTITUTE_DDL = (
    "institute_id_sk string, institute_name string, institute_fee double, "
    "institute_reputation double, institute_campus_job_placement_pct double, "
    "institute_campus_area double, score_cut_off double, total_no_of_students bigint, "
    "applied_no_of_students bigint, declined_no_of_student_pct double, "
    "accepted_no_of_student_pct double"
)

APPLICANT_DDL = (
    "applicant_id_sk bigint, applicant_name string, applicant_gender string, "
    "applicant_dob timestamp_ntz, applicant_country string, applicant_qual_test_score double, "
    "applicant_high_school_GPA double, scholarship_grade string, scholarship_pct double, "
    "interview_date date, interview_score double, admission_date timestamp_ntz, "
    "institute_id_fk string, course_name string"
)


def _asc(names):
    return [F.col(c).asc_nulls_last() for c in names]


def institute_order():
    """Survivor order among rows of one institute ID."""
    rest = [c for c in INSTITUTE_COLUMNS if c not in ("institute_id_sk", "institute_name", "score_cut_off")]
    return [
        F.col("institute_name").asc_nulls_last(),
        F.col("score_cut_off").desc_nulls_last(),
        *_asc(rest),
    ]


def dedupe_institutes(institutes: DataFrame) -> DataFrame:
    """One institute row per ``institute_id_sk`` (exact text)."""
    return keep_first(institutes, ["institute_id_sk"], institute_order())


def matches_institute(applicants: DataFrame, institutes: DataFrame) -> DataFrame:
    """Applicants whose trimmed institute key equals some institute ID.

    A semi join against the distinct institute IDs, broadcast when their
    size estimate is within bounds (see :mod:`ledgerkit.operators.joins`).
    """
    ids = institutes.select(F.col("institute_id_sk").alias("_iid")).distinct()
    return join_dimension(applicants, ids, trim_spaces("institute_id_fk") == F.col("_iid"), "left_semi")


def drop_orphans(applicants: DataFrame, institutes: DataFrame) -> DataFrame:
    """Applicants kept by :func:`matches_institute`, rows and copies unchanged."""
    return matches_institute(applicants, institutes)


def applicant_order():
    """Survivor order among rows of one applicant identity."""
    return _asc([c for c in APPLICANT_COLUMNS if c not in IDENTITY])


def dedupe_identities(applicants: DataFrame) -> DataFrame:
    """One applicant row per identity; an ID alone may stay non-unique."""
    return keep_first(applicants, IDENTITY, applicant_order())


def clean(applicants: DataFrame, institutes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The three cleaning steps; returns (clean applicants, clean institutes).

    Deduplicating institutes keeps every ID, so the orphan test runs against
    the loaded institutes' ID set directly, without waiting for the dedupe.
    """
    inst = dedupe_institutes(institutes)
    apps = dedupe_identities(drop_orphans(applicants, institutes))
    return apps, inst


def foreign_key_check(applicants: DataFrame, institutes: DataFrame) -> DataFrame:
    """One row: total, matched, orphan and NULL-key applicant rows.

    Uses the same trimmed-key test as :func:`drop_orphans`; a left join to the
    distinct institute IDs marks each row, and one aggregate counts them, so
    matched + orphan = total by construction.
    """
    ids = institutes.select(F.col("institute_id_sk").alias("_iid")).distinct()
    marked = join_dimension(applicants.select("institute_id_fk"), ids,
                            trim_spaces("institute_id_fk") == F.col("_iid"), "left")
    matched = F.col("_iid").isNotNull()
    return marked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(matched).alias("matched_rows"),
        F.count_if(~matched).alias("orphan_rows"),
        F.count_if(F.col("institute_id_fk").isNull()).alias("null_key_rows"),
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Rows equal in every column that occur more than once, with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def rewrite_institutes(institutes: DataFrame, table) -> DataFrame:
    """Republish ``table`` with one institute per ID (a new version)."""
    table.publish(dedupe_institutes(institutes))
    return table.read()


def rewrite_without_orphans(applicants: DataFrame, institutes: DataFrame, table) -> DataFrame:
    """Republish the applicant ``table`` without orphan rows."""
    table.publish(drop_orphans(applicants, institutes))
    return table.read()


def rewrite_identities(applicants: DataFrame, table) -> DataFrame:
    """Republish the applicant ``table`` with one row per identity."""
    table.publish(dedupe_identities(applicants))
    return table.read()


def clean_stored(
    applicants: DataFrame, institutes: DataFrame, applicant_table, institute_table, by_id: bool = False
) -> DataFrame:
    """Run the three cleaning steps and replace both stored tables together.

    The clean institute table is written first (the orphan test reads it),
    then the clean applicant table; both are published only after both are
    built. ``by_id`` stores each in order of its ID.
    """

    def laid_out(df: DataFrame, key: str) -> DataFrame:
        return range_sorted(df, [key]) if by_id else df

    inst_version = institute_table.stage(laid_out(dedupe_institutes(institutes), "institute_id_sk"))
    clean_inst = institute_table.spark.read.parquet(institute_table.path_of(inst_version))
    try:
        clean_apps = dedupe_identities(drop_orphans(applicants, clean_inst))
        app_version = applicant_table.stage(laid_out(clean_apps, "applicant_id_sk"))
    except Exception:
        from ledgerkit.sources import fs

        fs.remove_own(institute_table.spark, institute_table.path_of(inst_version))
        raise
    institute_table.commit(inst_version)
    applicant_table.commit(app_version)
    return applicant_table.read()
