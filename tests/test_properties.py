"""Property tests against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerkit.operators.mutations import upsert
from ledgerkit.plans.admissions.clean import APPLICANT_COLUMNS, APPLICANT_DDL, dedupe_identities
from ledgerkit.plans.flights import calendar as cal
from ledgerkit.plans.flights.clean import RAW_COLUMNS, fact_from_landed

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up landed booking lines: a few tickets (some padded or NULL), dates
# (some blank or NULL) and flight numbers spread over a few files.
tickets = st.sampled_from(["T1", " T1", "T2 ", "T3", None, " "])
dates = st.sampled_from(["2024-01-01", "2024-02-01", " 2024-02-01 ", "2023-12-31", "", None])
flights = st.sampled_from(["F1", " F2", "F3", None])
lines = st.lists(st.tuples(st.integers(0, 3), tickets, dates, flights), min_size=1, max_size=14)

T0 = dt.datetime(2024, 1, 1, 1, 0)


def _raw(spark, rows):
    cols = RAW_COLUMNS + ["batch_file", "landed_at"]
    data = []
    for file_no, ticket, date, flight in rows:
        rec = dict.fromkeys(cols)
        rec.update(ticket_no=ticket, travel_date=date, flight_id=flight,
                   batch_file=f"f{file_no}", landed_at=T0 + dt.timedelta(hours=file_no))
        data.append(tuple(rec[c] for c in cols))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", batch_file string, landed_at timestamp_ntz"
    return spark.createDataFrame(data, schema)


def _parse(date):
    text = None if date is None else date.strip(" ")
    return dt.date.fromisoformat(text) if text else None


def _brute_force_fact(rows):
    """Load files one by one: clean each (survivor per trimmed ticket), then upsert."""
    fact = {}
    for file_no in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == file_no and r[1] is not None]
        best = {}
        for r in batch:
            key = r[1].strip(" ")
            d = _parse(r[2])
            flight = None if r[3] is None else r[3].strip(" ")
            raw = tuple(r[1:])
            # Survivor: latest date (NULL last), smallest flight (NULL last), smallest raw text (NULL last).
            rank = (
                (0, -d.toordinal()) if d else (1, 0),
                (0, flight) if flight is not None else (1, ""),
                tuple((0, v) if v is not None else (1, "") for v in (r[3], r[1], r[2])),
            )
            if key not in best or rank < best[key][0]:
                best[key] = (rank, d, flight)
        for key, (_, d, flight) in best.items():
            fact[key] = (None if d is None else int(d.strftime("%Y%m%d")), flight)
    return fact


@SETTINGS
@given(rows=lines)
def test_one_pass_fact_equals_file_by_file_upserts(spark, rows):
    got = {r["ticket_no"]: (r["date_fk"], r["flight_id"]) for r in fact_from_landed(_raw(spark, rows)).collect()}
    assert got == _brute_force_fact(rows)


def _brute_force_calendar(rows):
    start = end = None
    for file_no in sorted({r[0] for r in rows}):
        ds = [d for d in (_parse(r[2]) for r in rows if r[0] == file_no) if d]
        if not ds:
            continue
        mn, mx = min(ds), max(ds)
        if end is None or end < mx:
            start = start or mn
            end = mx + dt.timedelta(days=cal.HORIZON_DAYS)
    return None if end is None else (start, end)


file_dates = st.lists(
    st.tuples(st.integers(0, 5), st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2030, 1, 1)).map(str), st.none()),
    min_size=1, max_size=12,
)


@SETTINGS
@given(rows=file_dates)
def test_calendar_fold_equals_sequential_growth(spark, rows):
    days = cal.sync_range(_raw(spark, rows))
    want = _brute_force_calendar(rows)
    assert (None if days is None else (days.start, days.end)) == want


keyed = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 9)), max_size=8)


@SETTINGS
@given(target=keyed, batch=keyed)
def test_upsert_is_idempotent_and_batch_wins(spark, target, batch):
    batch = list({k: (k, v) for k, v in batch}.values())
    t = spark.createDataFrame(target, "k string, v long")
    b = spark.createDataFrame(batch, "k string, v long")
    once = sorted(upsert(t, b, ["k"]).collect())
    twice = sorted(upsert(upsert(t, b, ["k"]), b, ["k"]).collect())
    assert once == twice
    bk = {k for k, _ in batch}
    want = sorted([r for r in target if r[0] not in bk] + batch)
    assert [tuple(r) for r in once] == want


people = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["Ana", "Bo", None]), st.sampled_from([50.0, 75.5, None])),
    min_size=1, max_size=10,
)


@SETTINGS
@given(rows=people, copies=st.integers(1, 5), parts=st.integers(1, 4))
def test_identity_dedupe_ignores_copies_and_partitioning(spark, rows, copies, parts):
    def frame(data):
        full = []
        for pid, name, score in data:
            rec = dict.fromkeys(APPLICANT_COLUMNS)
            rec.update(applicant_id_sk=pid, applicant_name=name, interview_score=score)
            full.append(tuple(rec[c] for c in APPLICANT_COLUMNS))
        return spark.createDataFrame(full, APPLICANT_DDL)

    def key(r):
        return [(v is None, str(v)) for v in r]

    once = sorted(dedupe_identities(frame(rows)).collect(), key=key)
    many = sorted(dedupe_identities(frame(rows * copies).repartition(parts)).collect(), key=key)
    assert once == many
    assert {r["applicant_id_sk"] for r in once} == {r[0] for r in rows}


line_lengths = st.lists(st.integers(0, 700), min_size=1, max_size=60)
