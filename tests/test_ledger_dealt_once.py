"""The ledger of landed files deals the tickets to tasks only once."""

from __future__ import annotations

from ledgerkit.plans.flights.history import file_ledger


def test_ledger_deals_tickets_once(spark):
    known = spark.createDataFrame([], "ticket_no string")
    lines = spark.createDataFrame([], "batch_file string, landed_at timestamp_ntz, ticket_no string")
    plan = file_ledger(lines.union(spark.sql("SELECT 'a.csv', TIMESTAMP_NTZ'2024-01-01', string(id) FROM range(9)")), known)
    # Besides the tickets: the known ones, lines without a ticket by file, and the totals by file.
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 4
