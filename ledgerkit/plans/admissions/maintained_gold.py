"""Silver and gold kept current from updates of the version logs, without reading older log rows again.

Silver keeps the latest version of each applicant and institute with its
``row_id``. An update replaces the versions that it supersedes, and gold gets
new rows for exactly the applicants that this can change: those with a new
version, and all applicants of institutes with a new one. What changed is
stored beside gold as a feed for tables that copy it.

Applicants are dealt to parts by a hash of their id; an update rewrites only
the parts of the applicants that it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.layout import file_count
from ledgerkit.operators.ranking import keep_first
from ledgerkit.plans.admissions.replica import GOLD_COLUMNS, gold_from_silver
from ledgerkit.session import run_dir
from ledgerkit.sources.table_set import PART, TableSet, touched

APPLICANT_DDL = (
    "applicant_id_sk bigint, applicant_name string, applicant_gender string, applicant_dob timestamp_ntz, applicant_country string, "
    "applicant_qual_test_score decimal(5,2), applicant_high_school_pct decimal(5,2), scholarship_grade string, "
    "scholarship_pct decimal(5,2), interview_date date, interview_score decimal(5,2), admission_date timestamp_ntz, "
    "institute_id_fk string, course_name string, row_id bigint"
)
INSTITUTE_DDL = (
    "institute_id_sk string, institute_name string, institute_fee decimal(10,2), institute_reputation string, "
    "institute_campus_job_placement_pct decimal(5,2), institute_campus_area string, score_cut_off decimal(5,2), "
    "total_no_of_students int, applied_no_of_students int, declined_no_of_student_pct decimal(5,2), "
    "accepted_no_of_student_pct decimal(5,2), row_id bigint"
)
KEYS = {"applicant": "applicant_id_sk", "institute": "institute_id_sk"}
DDL = {"applicant": APPLICANT_DDL, "institute": INSTITUTE_DDL}
_TYPES = dict(c.split(" ") for ddl in DDL.values() for c in ddl.split(", "))
_TYPES["applicant_high_school_GPA"] = _TYPES["applicant_high_school_pct"]
GOLD_DDL = ", ".join(f"{c} {_TYPES[c]}" for c in GOLD_COLUMNS)
FEED_DDL = f"change string, {GOLD_DDL}"


def _columns(ddl: str) -> list[str]:
    return [c.split(" ")[0] for c in ddl.split(", ")]


def _same(a: str, b: str, key: str) -> Column:
    """NULL ids are one applicant, as in silver."""
    return F.col(f"{a}.{key}").eqNullSafe(F.col(f"{b}.{key}"))


def superseding(log: DataFrame, silver: DataFrame, kind: str) -> DataFrame:
    """The latest version of each entity in ``log``, where silver has no newer or equal one."""
    key = KEYS[kind]
    latest = keep_first(log.select(*_columns(DDL[kind])), [key], [F.col("row_id").desc()])
    known = (_same("n", "s", key)) & (F.col("s.row_id") >= F.col("n.row_id"))
    return latest.alias("n").join(silver.alias("s"), known, "left_anti")


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two states of gold: ``added`` and ``changed`` with the new row, ``removed`` with the old one."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("applicant_id_sk", F.struct(*GOLD_COLUMNS).alias("row")).alias(name)

    joined = side(old, "o").join(side(new, "n"), _same("o", "n", "applicant_id_sk"), "full")
    differs = joined.where(~F.col("o.row").eqNullSafe(F.col("n.row")))
    change = F.when(F.col("o.row").isNull(), "added").when(F.col("n.row").isNull(), "removed").otherwise("changed")
    return differs.select(change.alias("change"), F.coalesce("n.row", "o.row").alias("row")).select("change", "row.*")


class MaintainedGold:
    """Silver, gold and the feed of gold's changes, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = TableSet(spark, root)

    def current_version(self) -> int | None:
        """Number of the last applied update."""
        return self.tables.current_version()

    def read(self) -> DataFrame:
        """Gold as last published; no rows before the first update."""
        return self.tables.read("gold", GOLD_DDL)

    def silver(self, kind: str) -> DataFrame:
        """Current ``applicant`` or ``institute`` rows with their ``row_id``."""
        return self.tables.read(kind, DDL[kind])

    def changes(self, version: int | None = None) -> DataFrame:
        """What an update (the last one, if none is named) changed in gold."""
        return self.tables.read("feed", FEED_DDL, [version or self.current_version() or 0])

    def apply(self, applicants: DataFrame | None = None, institutes: DataFrame | None = None) -> None:
        """Take in new version-log rows and publish silver, gold and the feed together.

        Rows that silver has already, or has newer versions of, change nothing.
        On any error all tables stay as they were and the error is raised.
        """
        if self.current_version() is None and applicants is not None:
            self.tables = TableSet(self.spark, self.tables.root, max(8, file_count(applicants)))
        part = self.tables.part_of("applicant_id_sk")
        scratch, new = run_dir(self.spark, "gold-update"), {}
        for kind, log in (("applicant", applicants), ("institute", institutes)):
            rows = self.spark.createDataFrame([], DDL[kind]) if log is None else superseding(log, self.silver(kind), kind)
            rows.write.parquet(f"{scratch}/{kind}")
            new[kind] = self.spark.read.schema(DDL[kind]).parquet(f"{scratch}/{kind}")

        moved = self.silver("applicant").join(new["institute"], F.col("institute_id_fk") == F.col("institute_id_sk"), "left_semi")
        affected = new["applicant"].select("applicant_id_sk").union(moved.select("applicant_id_sk")).distinct().withColumn(PART, part)
        affected.write.parquet(f"{scratch}/affected")
        affected = self.spark.read.parquet(f"{scratch}/affected")
        parts, every = touched(affected), list(range(self.tables.state()["parts"]))

        with self.tables.change() as change:
            for kind, key in KEYS.items():
                of_key = self.tables.part_of(key)
                held = touched(new[kind].select(of_key.alias(PART)))
                stored = self.tables.read(kind, DDL[kind], held).alias("s")
                kept = stored.join(new[kind].alias("n"), _same("s", "n", key), "left_anti")
                change.replace(kind, kept.union(new[kind]).withColumn(PART, of_key), held)
            current = change.staged("applicant", APPLICANT_DDL, parts).alias("s")
            rebuilt = gold_from_silver(
                current.join(affected.alias("a"), _same("s", "a", "applicant_id_sk"), "left_semi"), change.staged("institute", INSTITUTE_DDL, every)
            )
            rebuilt.write.parquet(f"{scratch}/gold")
            rebuilt = self.spark.read.schema(GOLD_DDL).parquet(f"{scratch}/gold")
            before, again = self.tables.read("gold", GOLD_DDL, parts).alias("s"), affected.alias("a")
            others = before.join(again, _same("s", "a", "applicant_id_sk"), "left_anti")
            change.replace("gold", others.union(rebuilt).withColumn(PART, part), parts)
            old = before.join(again, _same("s", "a", "applicant_id_sk"), "left_semi")
            change.replace("feed", change_feed(old, rebuilt).withColumn(PART, F.lit(change.version)), [change.version])
            change.commit()
