"""Reference SQL (DuckDB dialect) for the admissions jobs and questions.

Normalized questions read ``apps`` and ``insts``; gold questions read
``gold``. :func:`reference_sql` binds those names to the clean tables, the raw
applicants with deduplicated institutes, or the gold table built from the
version logs.
"""

from __future__ import annotations

from ledgerkit.plans.admissions.clean import APPLICANT_COLUMNS, IDENTITY, INSTITUTE_COLUMNS
from ledgerkit.plans.admissions.replica import GOLD_COLUMNS, SILVER_APPLICANT_COLUMNS


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


_INST_REST = [c for c in INSTITUTE_COLUMNS if c not in ("institute_id_sk", "institute_name", "score_cut_off")]
_APP_REST = [c for c in APPLICANT_COLUMNS if c not in IDENTITY]

INSTITUTE_DEDUPE = f"""
SELECT {', '.join(INSTITUTE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY institute_id_sk ORDER BY
    institute_name ASC NULLS LAST, score_cut_off DESC NULLS LAST, {_asc(_INST_REST)}) AS rn
  FROM institute_raw) WHERE rn = 1
"""

APPLICANT_ORPHAN_DELETE = """
SELECT * FROM applicant_raw a
WHERE EXISTS (SELECT 1 FROM institute_raw i WHERE i.institute_id_sk = trim(a.institute_id_fk, ' '))
"""


def _identity_dedupe(source: str) -> str:
    return f"""
SELECT {', '.join(APPLICANT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(IDENTITY)} ORDER BY {_asc(_APP_REST)}) AS rn
  FROM ({source})) WHERE rn = 1
"""


APPLICANT_IDENTITY_DEDUPE = _identity_dedupe("SELECT * FROM applicant_raw")

ADMISSIONS_CLEAN = _identity_dedupe(
    f"""SELECT * FROM applicant_raw a
WHERE EXISTS (SELECT 1 FROM ({INSTITUTE_DEDUPE}) i WHERE i.institute_id_sk = trim(a.institute_id_fk, ' '))"""
)

SILVER_APPLICANTS = f"""
SELECT {', '.join(SILVER_APPLICANT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY applicant_id_sk ORDER BY row_id DESC) AS rn
  FROM applicant_versions) WHERE rn = 1
"""

SILVER_INSTITUTES = f"""
SELECT {', '.join(INSTITUTE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY institute_id_sk ORDER BY row_id DESC) AS rn
  FROM institute_versions) WHERE rn = 1
"""

GOLD = f"""
SELECT {', '.join('a.applicant_high_school_pct AS applicant_high_school_GPA' if c == 'applicant_high_school_GPA'
                  else ('i.' + c if c in INSTITUTE_COLUMNS else 'a.' + c) for c in GOLD_COLUMNS)}
FROM ({SILVER_APPLICANTS}) a JOIN ({SILVER_INSTITUTES}) i ON a.institute_id_fk = i.institute_id_sk
"""

# Row ids in stored order (DuckDB preserves the stored order of a scan).
VERSION_LOG_ROW_IDS = "SELECT *, row_number() OVER () AS row_id FROM applicant_raw"

DUPLICATE_GROUPS_REPORT = f"""
SELECT {', '.join(APPLICANT_COLUMNS)}, count(*) AS copies FROM applicant_raw
GROUP BY ALL HAVING count(*) > 1
"""

FOREIGN_KEY_CHECK = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE m) AS matched_rows,
       count(*) FILTER (WHERE NOT m) AS orphan_rows,
       count(*) FILTER (WHERE institute_id_fk IS NULL) AS null_key_rows
FROM (SELECT institute_id_fk,
             EXISTS (SELECT 1 FROM institute_raw i WHERE i.institute_id_sk = trim(a.institute_id_fk, ' ')) AS m
      FROM applicant_raw a)
"""

_ROSTER_ORDER = "ORDER BY institute_name ASC NULLS LAST, applicant_name ASC NULLS LAST, " \
                "applicant_id_sk ASC NULLS LAST, course_name ASC NULLS LAST, admission_date ASC NULLS LAST"
_JOINED = "apps a JOIN insts i ON a.institute_id_fk = i.institute_id_sk"
_PROFILE_COLS = """applicant_id_sk, applicant_name, applicant_gender, applicant_country,
  CAST(applicant_dob AS DATE) AS date_of_birth, applicant_high_school_GPA, applicant_qual_test_score,
  interview_score, scholarship_grade, scholarship_pct, course_name, admission_date, institute_name,
  institute_fee, CAST(institute_fee - institute_fee * scholarship_pct / 100 AS DOUBLE) AS final_payable_fee"""
_AGE = """applicant_id_sk, applicant_name, applicant_country AS country,
  CAST(year(DATE '2026-06-15') - year(applicant_dob)
       - CASE WHEN 615 < month(applicant_dob) * 100 + day(applicant_dob) THEN 1 ELSE 0 END AS INTEGER) AS age,
  applicant_qual_test_score AS qualification_score"""
_SHORT = """applicant_id_sk, applicant_name, institute_name, interview_score, score_cut_off,
  round(score_cut_off - interview_score, 2) AS pct_short_by"""
_SHORT_ORDER = "ORDER BY institute_name ASC NULLS LAST, applicant_name ASC NULLS LAST, applicant_id_sk ASC NULLS LAST"
_TOP_COLS = "applicant_id_sk, applicant_name, applicant_country, interview_score"
_TOP_ORDER = "ORDER BY interview_score DESC, applicant_name ASC NULLS LAST, applicant_id_sk ASC NULLS LAST"
_DECL_ORDER = "ORDER BY declined_no_of_student_pct DESC NULLS FIRST, institute_name ASC NULLS LAST"

NORMALIZED = {
    "admission_roster": f"""
SELECT a.applicant_id_sk, a.applicant_name, a.course_name, a.admission_date, i.institute_name
FROM {_JOINED} {_ROSTER_ORDER}""",
    "applicant_profile": f"""
SELECT {_PROFILE_COLS} FROM (SELECT * FROM apps WHERE applicant_id_sk = 200006) a
LEFT JOIN insts i ON a.institute_id_fk = i.institute_id_sk""",
    "qualified_by_institute": f"""
SELECT institute_name, count(applicant_id_sk) AS students_cnt FROM {_JOINED}
WHERE interview_score > score_cut_off GROUP BY institute_name
ORDER BY students_cnt DESC, institute_name ASC NULLS LAST""",
    "institute_profile": f"""
SELECT {', '.join(INSTITUTE_COLUMNS)} FROM insts WHERE institute_id_sk = 'INS00001005'""",
    "score_shortfall": f"""
SELECT {_SHORT} FROM {_JOINED} WHERE interview_score < score_cut_off {_SHORT_ORDER}""",
    "applicant_age": f"""SELECT {_AGE} FROM apps WHERE applicant_id_sk = 200006""",
    "institute_cutoff": """
SELECT institute_id_sk, institute_name, institute_reputation, score_cut_off FROM insts
WHERE institute_id_sk = 'INS00001005'""",
    "top_interviewees": f"""SELECT {_TOP_COLS} FROM apps WHERE interview_score > 90 {_TOP_ORDER}""",
    "most_declining_institutes": f"""
SELECT institute_name, declined_no_of_student_pct FROM insts
{_DECL_ORDER}, institute_id_sk ASC NULLS LAST LIMIT 5""",
}

GOLD_QUESTIONS = {
    "admission_roster": f"""
SELECT applicant_id_sk, applicant_name, course_name, admission_date, institute_name FROM gold {_ROSTER_ORDER}""",
    "applicant_profile": f"""SELECT {_PROFILE_COLS} FROM gold WHERE applicant_id_sk = 200006""",
    "qualified_by_institute": """
SELECT institute_name, count(applicant_id_sk) AS students_cnt FROM gold
WHERE interview_score > score_cut_off GROUP BY institute_name
ORDER BY students_cnt DESC, institute_name ASC NULLS LAST""",
    "institute_profile": f"""
SELECT DISTINCT {', '.join(INSTITUTE_COLUMNS)} FROM gold WHERE institute_id_sk = 'INS00001005'""",
    "score_shortfall": f"""
SELECT {_SHORT} FROM gold WHERE interview_score < score_cut_off {_SHORT_ORDER}""",
    "applicant_age": f"""SELECT {_AGE} FROM gold WHERE applicant_id_sk = 200006""",
    "institute_cutoff": """
SELECT DISTINCT institute_id_sk, institute_name, institute_reputation, score_cut_off FROM gold
WHERE institute_id_sk = 'INS00001005'""",
    "top_interviewees": f"""SELECT {_TOP_COLS} FROM gold WHERE interview_score > 90 {_TOP_ORDER}""",
    "most_declining_institutes": f"""
SELECT institute_name, declined_no_of_student_pct FROM (
  SELECT DISTINCT institute_name, declined_no_of_student_pct FROM gold) {_DECL_ORDER} LIMIT 5""",
}

MOST_DECLINING_RAW = f"""
SELECT institute_name, declined_no_of_student_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY institute_name ORDER BY institute_id_sk ASC NULLS LAST,
    score_cut_off DESC NULLS LAST, {_asc(_INST_REST)}) AS rn FROM institute_raw) WHERE rn = 1
{_DECL_ORDER}, institute_id_sk ASC NULLS LAST LIMIT 5
"""

_CLEAN_BINDING = f"WITH insts AS ({INSTITUTE_DEDUPE}), apps AS ({ADMISSIONS_CLEAN})"
_RAW_BINDING = f"WITH insts AS ({INSTITUTE_DEDUPE}), apps AS (SELECT * FROM applicant_raw)"
_GOLD_BINDING = f"WITH gold AS ({GOLD})"

JOBS = {
    "institute_dedupe": INSTITUTE_DEDUPE,
    "applicant_orphan_delete": APPLICANT_ORPHAN_DELETE,
    "applicant_identity_dedupe": APPLICANT_IDENTITY_DEDUPE,
    "admissions_clean": ADMISSIONS_CLEAN,
    "silver_build": SILVER_APPLICANTS,
    "gold_build": GOLD,
    "duplicate_groups_report": DUPLICATE_GROUPS_REPORT,
    "foreign_key_check": FOREIGN_KEY_CHECK,
    # Re-laid-out tables keep the clean rows; the replica copies every log row once.
    "admissions_relayout": ADMISSIONS_CLEAN,
    "version_log_row_ids": VERSION_LOG_ROW_IDS,
    "oltp_replicate": "SELECT * FROM applicant_versions",
}


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one admissions job or question form."""
    if name in JOBS:
        return JOBS[name]
    if name == "most_declining_institutes_raw":
        return MOST_DECLINING_RAW
    if name.endswith("_gold"):
        return f"{_GOLD_BINDING}\n{GOLD_QUESTIONS[name[:-5]]}"
    if name.endswith("_raw"):
        return f"{_RAW_BINDING}\n{NORMALIZED[name[:-4]]}"
    return f"{_CLEAN_BINDING}\n{NORMALIZED[name]}"


NAMES = [*JOBS] + [f"{q}{suffix}" for q in NORMALIZED for suffix in ("", "_raw", "_gold")]

_SILVER_AS_APPS = ", ".join(
    "applicant_high_school_pct AS applicant_high_school_GPA" if c == "applicant_high_school_GPA" else c
    for c in APPLICANT_COLUMNS
)

# Each question's clean form on the silver tables against its gold form, as bags.
GOLD_VS_NORMALIZED_COMPARE = (
    f"WITH insts AS ({SILVER_INSTITUTES}), apps AS (SELECT {_SILVER_AS_APPS} FROM ({SILVER_APPLICANTS})), "
    f"gold AS ({GOLD})\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{q}' AS query_name,
  (SELECT count(*) FROM (SELECT * FROM ({NORMALIZED[q]}) EXCEPT ALL SELECT * FROM ({GOLD_QUESTIONS[q]}))) AS only_normalized,
  (SELECT count(*) FROM (SELECT * FROM ({GOLD_QUESTIONS[q]}) EXCEPT ALL SELECT * FROM ({NORMALIZED[q]}))) AS only_gold"""
        for q in NORMALIZED
    )
)

JOBS["gold_vs_normalized_compare"] = GOLD_VS_NORMALIZED_COMPARE
NAMES.append("gold_vs_normalized_compare")

# Both layouts hold the same rows, so each question has its usual answer on either.
JOBS["admissions_layout_compare"] = "\nUNION ALL\n".join(
    f"""SELECT '{q}' AS query_name, count(*) AS even_rows, count(*) AS keyed_rows, 0 AS only_even, 0 AS only_keyed
FROM ({_CLEAN_BINDING}
{NORMALIZED[q]})"""
    for q in ("admission_roster", "score_shortfall")
)
NAMES.append("admissions_layout_compare")

JOBS["admission_roster_colocated"] = f"{_CLEAN_BINDING}\n{NORMALIZED['admission_roster']}"
NAMES.append("admission_roster_colocated")
