"""The replicated OLTP tables: version logs -> silver -> gold.

The OLTP tables are replicated as append-only version logs keyed only by an
increasing ``row_id``; a later ``row_id`` for the same entity supersedes the
earlier ones. *Silver* is the current state per entity, evaluated on read so
it reflects later appends. *Gold* is silver applicants joined to silver
institutes on the exact key: one denormalised row per joined applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.ranking import latest_version
from ledgerkit.plans.admissions.clean import INSTITUTE_COLUMNS

SILVER_APPLICANT_COLUMNS = [
    "applicant_id_sk",
    "applicant_name",
    "applicant_gender",
    "applicant_dob",
    "applicant_country",
    "applicant_qual_test_score",
    "applicant_high_school_pct",
    "scholarship_grade",
    "scholarship_pct",
    "interview_date",
    "interview_score",
    "admission_date",
    "institute_id_fk",
    "course_name",
]

GOLD_APPLICANT_COLUMNS = [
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
    "course_name",
]

GOLD_COLUMNS = GOLD_APPLICANT_COLUMNS + INSTITUTE_COLUMNS


def silver_applicants(applicant_log: DataFrame) -> DataFrame:
    """Current applicant rows: highest ``row_id`` per ``applicant_id_sk``."""
    return latest_version(applicant_log, "applicant_id_sk").select(*SILVER_APPLICANT_COLUMNS)


def silver_institutes(institute_log: DataFrame) -> DataFrame:
    """Current institute rows: highest ``row_id`` per ``institute_id_sk``."""
    return latest_version(institute_log, "institute_id_sk").select(*INSTITUTE_COLUMNS)


def gold_from_silver(applicants: DataFrame, institutes: DataFrame) -> DataFrame:
    """Inner join on the exact key: orphans, NULL and padded keys drop out."""
    a = applicants.withColumnRenamed("applicant_high_school_pct", "applicant_high_school_GPA")
    joined = join_dimension(a, institutes, a["institute_id_fk"] == institutes["institute_id_sk"], "inner")
    return joined.select(*[F.col(c) for c in GOLD_COLUMNS])


def gold_build(applicant_log: DataFrame, institute_log: DataFrame) -> DataFrame:
    """Gold from the two version logs."""
    return gold_from_silver(silver_applicants(applicant_log), silver_institutes(institute_log))


def register_silver_views(spark, applicant_log_path: str, institute_log_path: str,
                          names: tuple[str, str] = ("silver_applicant", "silver_institute")) -> None:
    """Session views of the current applicant and institute rows.

    The views are SQL over the log folders, so every read lists the folders
    again and reflects rows appended since the views were defined.
    """
    app_cols = ", ".join(SILVER_APPLICANT_COLUMNS)
    inst_cols = ", ".join(INSTITUTE_COLUMNS)
    for name, path, cols, key in (
        (names[0], applicant_log_path, app_cols, "applicant_id_sk"),
        (names[1], institute_log_path, inst_cols, "institute_id_sk"),
    ):
        spark.sql(
            f"""CREATE OR REPLACE TEMP VIEW {name} AS
            SELECT {cols} FROM (
              SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY row_id DESC) AS _rank
              FROM parquet.`{path}`) WHERE _rank = 1"""
        )


class GoldLayer:
    """The published gold table and its one refresh entry point.

    ``refresh()`` rebuilds gold from the current silver state of the two
    version logs, lays it out clustered on ``institute_id_sk`` and
    ``applicant_id_sk`` with equal weight, writes it beside the previous
    version and switches readers to it in one step. On any error the
    published gold is unchanged and the error is raised.
    """

    def __init__(self, spark, applicant_log_path: str, institute_log_path: str, root: str, bits: int = 8):
        from ledgerkit.sources.tables import VersionedTable

        self.spark = spark
        self.applicant_log_path = applicant_log_path
        self.institute_log_path = institute_log_path
        self.table = VersionedTable(spark, root, "gold")
        self.bits = bits

    def build(self) -> DataFrame:
        apps = self.spark.read.parquet(self.applicant_log_path)
        insts = self.spark.read.parquet(self.institute_log_path)
        return gold_build(apps, insts)

    def refresh(self) -> int:
        from ledgerkit.operators.layout import zordered

        # The layout reads gold several times (bounds, quantiles, range
        # sample, write); keep it for the length of the refresh.
        gold = self.build().persist()
        try:
            laid_out = zordered(gold, ["institute_id_sk", "applicant_id_sk"], self.bits)
            return self.table.publish(laid_out)
        finally:
            gold.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()
