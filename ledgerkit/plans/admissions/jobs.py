"""Entry points for the admissions workload, each taking ``(spark, tables_dir)``.

Three forms of every question:

* clean - over the stored clean tables (:func:`clean.clean_stored`);
* raw   - over the applicants as loaded, copies kept, with one institute per ID;
* gold  - over the stored gold table built from the replicated version logs.

The first job that needs the clean, silver or gold tables stores them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerkit.plans.admissions import clean as c
from ledgerkit.plans.admissions import questions as q
from ledgerkit.plans.admissions import replica as r
from ledgerkit.session import read_table, run_dir
from ledgerkit.sources.derived import derived
from ledgerkit.sources.tables import VersionedTable, publish_together

VERSION_LOGS = ["applicant_versions", "institute_versions"]

# Lookup parameters of the single-entity questions and the reporting date of
# the age question; pinned so reruns are reproducible.
APPLICANT_ID = 200006
INSTITUTE_ID = "INS00001005"
THRESHOLD = 90
REPORT_DATE = dt.date(2026, 6, 15)


def applicants_raw(spark, tables_dir) -> DataFrame:
    """The applicant rows as loaded, copies included."""
    return read_table(spark, tables_dir, "applicant_raw")


def institutes_raw(spark, tables_dir) -> DataFrame:
    """The institute rows as loaded, several per ID."""
    return read_table(spark, tables_dir, "institute_raw")


def clean_tables(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """(clean applicants, clean institutes), stored in order of their IDs so that lookups skip most files."""

    def build(folder: str) -> None:
        c.clean_stored(
            applicants_raw(spark, tables_dir),
            institutes_raw(spark, tables_dir),
            VersionedTable(spark, f"{folder}/applicants"),
            VersionedTable(spark, f"{folder}/institutes"),
            by_id=True,
        )

    folder = derived(spark, tables_dir, ["applicant_raw", "institute_raw"], "clean-admissions", build)
    return VersionedTable(spark, f"{folder}/applicants").read(), VersionedTable(spark, f"{folder}/institutes").read()


def raw_tables(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """(loaded applicants, institutes reduced to one row per ID)."""
    return applicants_raw(spark, tables_dir), c.dedupe_institutes(institutes_raw(spark, tables_dir))


def silver_tables(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """(silver applicants, silver institutes) of the version logs, stored."""

    def build(folder: str) -> None:
        applicants = r.silver_applicants(read_table(spark, tables_dir, "applicant_versions"))
        institutes = r.silver_institutes(read_table(spark, tables_dir, "institute_versions"))
        publish_together([
            (VersionedTable(spark, f"{folder}/applicants"), applicants),
            (VersionedTable(spark, f"{folder}/institutes"), institutes),
        ])

    folder = derived(spark, tables_dir, VERSION_LOGS, "silver", build)
    return VersionedTable(spark, f"{folder}/applicants").read(), VersionedTable(spark, f"{folder}/institutes").read()


def _gold_layer(spark, tables_dir, folder: str) -> r.GoldLayer:
    applicants, institutes = (os.path.join(tables_dir, f"{name}.parquet") for name in VERSION_LOGS)
    return r.GoldLayer(spark, applicants, institutes, folder)


def gold_table(spark, tables_dir) -> DataFrame:
    """The gold table of the version logs, stored clustered on both IDs."""
    folder = derived(spark, tables_dir, VERSION_LOGS, "gold", lambda root: _gold_layer(spark, tables_dir, root).refresh())
    return _gold_layer(spark, tables_dir, folder).read()


# Cleaning and checks ---------------------------------------------------------

def _stored(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, f"{run_dir(spark, label)}/table")


def run_institute_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the institute table with one row per ID; the rewritten table."""
    return c.rewrite_institutes(institutes_raw(spark, tables_dir), _stored(spark, "institute-dedupe"))


def run_applicant_orphan_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the applicant table without orphans; the rewritten table."""
    return c.rewrite_without_orphans(
        applicants_raw(spark, tables_dir), institutes_raw(spark, tables_dir), _stored(spark, "orphan-delete")
    )


def run_applicant_identity_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the applicant table with one row per identity; the rewritten table."""
    return c.rewrite_identities(applicants_raw(spark, tables_dir), _stored(spark, "identity-dedupe"))


def run_admissions_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both tables and replace them together; the clean applicants."""
    return c.clean_stored(
        applicants_raw(spark, tables_dir),
        institutes_raw(spark, tables_dir),
        _stored(spark, "clean-applicants"),
        _stored(spark, "clean-institutes"),
    )


def run_duplicate_groups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant rows occurring more than once, with their number of copies."""
    return c.duplicate_groups(applicants_raw(spark, tables_dir))


def run_foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant rows whose institute key matches an institute, and orphans."""
    return c.foreign_key_check(applicants_raw(spark, tables_dir), institutes_raw(spark, tables_dir))


def run_silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver applicants (and institutes) as views over the version logs."""
    r.register_silver_views(
        spark,
        os.path.join(tables_dir, "applicant_versions.parquet"),
        os.path.join(tables_dir, "institute_versions.parquet"),
    )
    return spark.table("silver_applicant")


def run_gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build gold from the version logs, publish it z-ordered, and read it back."""
    layer = _gold_layer(spark, tables_dir, f"{run_dir(spark, 'gold')}/gold")
    layer.refresh()
    return layer.read()


# Questions, clean form -------------------------------------------------------

def run_admission_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster of admitted applicants with course, date and institute (clean tables)."""
    return q.admission_roster(*clean_tables(spark, tables_dir))


def run_applicant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of one applicant with institute fee after scholarship (clean tables)."""
    return q.applicant_profile(*clean_tables(spark, tables_dir), APPLICANT_ID)


def run_qualified_by_institute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants beating their institute's cut-off, per institute name (clean tables)."""
    return q.qualified_by_institute(*clean_tables(spark, tables_dir))


def run_institute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All attributes of one institute (clean tables)."""
    return q.institute_profile(clean_tables(spark, tables_dir)[1], INSTITUTE_ID)


def run_score_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants below their institute's cut-off, with the shortfall (clean tables)."""
    return q.score_shortfall(*clean_tables(spark, tables_dir))


def run_applicant_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact age, country and qualification score of one applicant (clean tables)."""
    return q.applicant_age(clean_tables(spark, tables_dir)[0], APPLICANT_ID, REPORT_DATE)


def run_institute_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, reputation and cut-off of one institute (clean tables)."""
    return q.institute_cutoff(clean_tables(spark, tables_dir)[1], INSTITUTE_ID)


def run_top_interviewees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants with an interview score above the threshold, best first (clean tables)."""
    return q.top_interviewees(clean_tables(spark, tables_dir)[0], THRESHOLD)


def run_most_declining_institutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five institutes with the highest share of declined students (clean tables)."""
    return q.most_declining_institutes(clean_tables(spark, tables_dir)[1])


# Questions, raw form ---------------------------------------------------------

def run_admission_roster_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster of admitted applicants, every loaded copy (raw load)."""
    return q.admission_roster(*raw_tables(spark, tables_dir))


def run_applicant_profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of one applicant, every loaded copy (raw load)."""
    return q.applicant_profile(*raw_tables(spark, tables_dir), APPLICANT_ID)


def run_qualified_by_institute_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants beating their institute's cut-off, per name (raw load)."""
    return q.qualified_by_institute(*raw_tables(spark, tables_dir))


def run_institute_profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All attributes of one institute (raw load, one row per ID)."""
    return q.institute_profile(raw_tables(spark, tables_dir)[1], INSTITUTE_ID)


def run_score_shortfall_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants below their institute's cut-off, every copy (raw load)."""
    return q.score_shortfall(*raw_tables(spark, tables_dir))


def run_applicant_age_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact age of one applicant, every loaded copy (raw load)."""
    return q.applicant_age(applicants_raw(spark, tables_dir), APPLICANT_ID, REPORT_DATE)


def run_institute_cutoff_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, reputation and cut-off of one institute (raw load)."""
    return q.institute_cutoff(raw_tables(spark, tables_dir)[1], INSTITUTE_ID)


def run_top_interviewees_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants above the interview threshold, every copy (raw load)."""
    return q.top_interviewees(applicants_raw(spark, tables_dir), THRESHOLD)


def run_most_declining_institutes_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five institutes with the highest declined share, one per name (raw load)."""
    return q.most_declining_institutes_raw(institutes_raw(spark, tables_dir))


# Questions, gold form --------------------------------------------------------

def run_admission_roster_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster of admitted applicants (gold table)."""
    return q.admission_roster_gold(gold_table(spark, tables_dir))


def run_applicant_profile_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of one applicant (gold table)."""
    return q.applicant_profile_gold(gold_table(spark, tables_dir), APPLICANT_ID)


def run_qualified_by_institute_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants beating their institute's cut-off, per name (gold table)."""
    return q.qualified_by_institute_gold(gold_table(spark, tables_dir))


def run_institute_profile_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All attributes of one institute with applicants (gold table)."""
    return q.institute_profile_gold(gold_table(spark, tables_dir), INSTITUTE_ID)


def run_score_shortfall_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants below their institute's cut-off (gold table)."""
    return q.score_shortfall_gold(gold_table(spark, tables_dir))


def run_applicant_age_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact age of one applicant (gold table)."""
    return q.applicant_age(gold_table(spark, tables_dir), APPLICANT_ID, REPORT_DATE)


def run_institute_cutoff_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, reputation and cut-off of one institute (gold table)."""
    return q.institute_cutoff_gold(gold_table(spark, tables_dir), INSTITUTE_ID)


def run_top_interviewees_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants above the interview threshold (gold table)."""
    return q.top_interviewees(gold_table(spark, tables_dir), THRESHOLD)


def run_most_declining_institutes_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five institutes with the highest declined share among those with applicants (gold table)."""
    return q.most_declining_institutes_gold(gold_table(spark, tables_dir))


# Normalized versus gold ---------------------------------------------------------

def _by_value(df: DataFrame) -> DataFrame:
    """Numbers as doubles so equal values of different types compare equal."""
    return df.select(
        *[
            F.col(f.name).cast("double") if isinstance(f.dataType, NumericType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def compare_forms(
    silver_applicants: DataFrame,
    silver_institutes: DataFrame,
    gold: DataFrame,
    applicant_id: int = APPLICANT_ID,
    institute_id: str = INSTITUTE_ID,
    threshold: float = THRESHOLD,
    as_of: dt.date = REPORT_DATE,
) -> DataFrame:
    """Per question: rows only in the normalized answer and only in the gold one."""
    sa, si = silver_applicants, silver_institutes
    pairs = {
        "admission_roster": (q.admission_roster(sa, si, False), q.admission_roster_gold(gold, False)),
        "applicant_profile": (
            q.applicant_profile(sa, si, applicant_id),
            q.applicant_profile_gold(gold, applicant_id),
        ),
        "qualified_by_institute": (
            q.qualified_by_institute(sa, si, False),
            q.qualified_by_institute_gold(gold, False),
        ),
        "institute_profile": (
            q.institute_profile(si, institute_id),
            q.institute_profile_gold(gold, institute_id),
        ),
        "score_shortfall": (q.score_shortfall(sa, si, False), q.score_shortfall_gold(gold, False)),
        "applicant_age": (
            q.applicant_age(sa, applicant_id, as_of),
            q.applicant_age(gold, applicant_id, as_of),
        ),
        "institute_cutoff": (
            q.institute_cutoff(si, institute_id),
            q.institute_cutoff_gold(gold, institute_id),
        ),
        "top_interviewees": (
            q.top_interviewees(sa, threshold, False),
            q.top_interviewees(gold, threshold, False),
        ),
        "most_declining_institutes": (
            q.most_declining_institutes(si),
            q.most_declining_institutes_gold(gold),
        ),
    }
    from ledgerkit.operators.mutations import compare_many

    by_value = {name: (_by_value(a), _by_value(b)) for name, (a, b) in pairs.items()}
    return compare_many(by_value).select(
        F.col("name").alias("query_name"),
        F.col("only_old").alias("only_normalized"),
        F.col("only_new").alias("only_gold"),
    )


def run_gold_vs_normalized_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag differences per question between the silver and gold answers.

    All eighteen answers are compared, unsorted, in one aggregation over the
    stored tables.
    """
    return compare_forms(*silver_tables(spark, tables_dir), gold_table(spark, tables_dir))


# Layout, row ids and replication ------------------------------------------------

def run_admissions_relayout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tables rewritten bucketed and sorted on the join key; the applicant table read back."""
    import uuid

    from ledgerkit.plans.admissions.loading import relayout

    apps, insts = clean_tables(spark, tables_dir)
    database = f"admissions_{uuid.uuid4().hex[:10]}"
    app_name, _ = relayout(spark, apps, insts, database, run_dir(spark, "admissions-relayout"))
    return spark.table(app_name).select(*c.APPLICANT_COLUMNS)


def run_admissions_layout_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of two questions on evenly spread and on key-distributed applicants, and how far they differ."""
    from ledgerkit.operators.layout import even, file_count
    from ledgerkit.operators.mutations import compare_many
    from ledgerkit.plans.admissions.loading import relayout

    root = run_dir(spark, "layout-compare")
    applicants, institutes = clean_tables(spark, tables_dir)
    spread = VersionedTable(spark, f"{root}/even")
    spread.publish(even(applicants, file_count(applicants)))
    keyed, _ = relayout(spark, applicants, institutes, f"layouts_{os.path.basename(root)[-12:]}", f"{root}/keyed")
    answers, counts = {}, []
    for name, ask in (("admission_roster", q.admission_roster), ("score_shortfall", q.score_shortfall)):
        pair = []
        for layout, table in (("even", spread.read()), ("keyed", spark.table(keyed))):
            path = f"{root}/answers/{name}-{layout}"
            ask(table, institutes).write.parquet(path)
            pair.append(spark.read.parquet(path))
        answers[name] = tuple(pair)
        counts.append((name, pair[0].count(), pair[1].count()))
    rows = spark.createDataFrame(counts, "name string, even_rows bigint, keyed_rows bigint")
    return rows.join(compare_many(answers), "name").select(
        F.col("name").alias("query_name"), "even_rows", "keyed_rows",
        F.col("only_old").alias("only_even"), F.col("only_new").alias("only_keyed"),
    )


def run_admission_roster_colocated(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Roster of admitted applicants from tables laid out so that the join moves no data, with the hot institute spread out."""
    from ledgerkit.operators.colocated import join_colocated, write_colocated
    from ledgerkit.operators.layout import file_count

    applicants, institutes = clean_tables(spark, tables_dir)
    folder = run_dir(spark, "colocated-admissions")
    keys = "institute_id_fk", "institute_id_sk"
    names = write_colocated(applicants, keys[0], institutes, keys[1], max(buckets, file_count(applicants)),
                            f"colocated_{folder[-12:]}", folder)
    return q.admission_roster_gold(join_colocated(spark, names[0], keys[0], names[1], keys[1]))


def run_version_log_row_ids(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Applicant rows in stored order with dense row ids from ``start``."""
    from ledgerkit.operators.row_ids import assign_row_id

    return assign_row_id(applicants_raw(spark, tables_dir), start)


def run_oltp_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy both version logs by high-water mark (twice: the second run copies nothing)."""
    from ledgerkit.sources.tables import AppendTable
    from ledgerkit.streaming.replicate import replicate_appends

    root = run_dir(spark, "oltp-replica")
    copies = {}
    for kind in ("institute", "applicant"):
        source = read_table(spark, tables_dir, f"{kind}_versions")
        copies[kind] = AppendTable(spark, f"{root}/{kind}")
        replicate_appends(source, copies[kind])
        replicate_appends(source, copies[kind])
    return copies["applicant"].read()


def run_admissions_skew_report(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Row skew of each admissions table when distributed on its join key.

    Clean institutes on ``institute_id_sk``, clean applicants on
    ``institute_id_fk`` and gold on ``institute_id_sk``, each over
    ``buckets`` slices: 1.0 is perfect balance; a hot institute shows up as
    a high ratio, which tells whether a key-distributed layout pays off.
    """
    from ledgerkit.operators.profile import hash_bucket_skew

    apps, insts = clean_tables(spark, tables_dir)
    parts = [
        ("institute", insts, "institute_id_sk"),
        ("applicant", apps, "institute_id_fk"),
        ("gold", gold_table(spark, tables_dir), "institute_id_sk"),
    ]
    out = None
    for name, df, key in parts:
        one = hash_bucket_skew(df, key, buckets).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*")
        out = one if out is None else out.unionByName(one)
    return out
