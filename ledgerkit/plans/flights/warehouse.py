"""The stored calendar and ticket fact, and how landed files get into them.

The fact is dealt to parts by a hash of the ticket. A load rewrites only the
parts that hold its tickets, and publishes the fact and everything derived
from it in one step:

* the ledger says for each landed file what became of its lines, and that it
  was loaded, so no file is ever loaded twice;
* the history keeps every state of a ticket with its period of validity;
* the route summary gets the difference that the changed tickets make.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.layout import file_count
from ledgerkit.operators.mutations import upsert
from ledgerkit.plans.flights import calendar as cal
from ledgerkit.plans.flights import history as hist
from ledgerkit.plans.flights.clean import FACT_COLUMNS, FACT_DDL, clean_each_file, damaged, fact_from_landed
from ledgerkit.session import run_dir
from ledgerkit.sources.table_set import PART, Change, TableSet, touched
from ledgerkit.sources.tables import AppendTable

#: Parts of the stored tables: one for each file's worth of the first load, within these bounds.
FEWEST_PARTS = 8
MOST_PARTS = 4_096
#: Stored bytes of landed lines for each task of a first load. As text in memory, lines take many times as much.
TASK_BYTES = 8 * 1024 * 1024


class DamagedFile(ValueError):
    """A landed file holds a value that does not parse; the files before it are loaded."""


class BookingWarehouse:
    """The calendar, the ticket fact and what is derived from it, stored under ``root``.

    ``with_history`` also keeps the ticket history and the route summary. It
    must be the same for all loads into one warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, with_history: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.with_history = with_history
        self.fact = TableSet(spark, f"{self.root}/tickets")
        self.calendar = AppendTable(spark, f"{self.root}/calendar")

    def read_fact(self) -> DataFrame:
        """The fact as last published; no rows before the first load."""
        return self.fact.read("fact", FACT_DDL)

    def read_history(self) -> DataFrame:
        """Every version of every ticket."""
        return self.fact.read("history", hist.HISTORY_DDL)

    def read_routes(self) -> DataFrame:
        """Tickets, revenue, fuel and highest turbulence by route and month; sums are NULL where no ticket has a value."""
        rows = self.fact.read("routes", hist.ROUTES_DDL)
        return rows.select(
            *hist.ROUTE_KEYS, "tickets", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"),
            F.when(F.col("fuelled") > 0, F.col("fuel_litres")).alias("fuel_litres"), "max_turbulence",
        )

    def read_ledger(self) -> DataFrame:
        """What became of the lines of every loaded file."""
        return self.fact.read("ledger", hist.LEDGER_DDL)

    def files_not_loaded(self, raw: DataFrame) -> DataFrame:
        """``batch_file, landed_at`` of landed files that the fact never took in."""
        files = raw.select("batch_file", "landed_at").distinct()
        return files.join(self.read_ledger(), "batch_file", "left_anti").select("batch_file", "landed_at")

    def read_calendar(self) -> DataFrame:
        """The days added so far."""
        return self.calendar.read(cal.CALENDAR_DDL)

    def calendar_range(self) -> cal.DayRange | None:
        """First and last stored day; None for an empty calendar."""
        row = self.read_calendar().agg(F.min("full_date"), F.max("full_date")).first()
        return None if row[0] is None else cal.DayRange(row[0], row[1])

    def extend_calendar(self, raw: DataFrame) -> None:
        """Append the days that the travel dates in ``raw`` call for; existing days never change."""
        new_days = cal.grow_range(cal.file_bounds(raw), self.calendar_range())
        if new_days is not None:
            self.calendar.append(cal.calendar_days(self.spark, new_days))

    def backfill_calendar(self, raw: DataFrame) -> cal.DayRange | None:
        """Add the days before the calendar's first day down to the earliest travel date in ``raw``.

        Existing days are never rewritten; returns the range added, if any.
        """
        current = self.calendar_range()
        earliest = raw.select(F.min(cal.parsed_travel_date())).first()[0]
        if current is None or earliest is None or earliest >= current.start:
            return None
        days = cal.DayRange(earliest, current.start - dt.timedelta(days=1))
        self.calendar.append(cal.calendar_days(self.spark, days))
        return days

    def _store(self, raw: DataFrame) -> None:
        """Publish the fact and what is derived from it after the files in ``raw``, none of which was loaded before."""
        if self.fact.current_version() is None:
            self.fact = TableSet(self.spark, self.fact.root, min(MOST_PARTS, max(FEWEST_PARTS, file_count(raw))))
        part = self.fact.part_of("ticket_no")
        first_load = not self.fact.folders("fact")
        with self.fact.change() as change:
            parts = list(range(self.fact.state()["parts"]))
            before = self.spark.createDataFrame([], FACT_DDL)
            # A multiple of the parts, so that each task of a first load has rows of one part and they move only once.
            tasks = len(parts) * -(-file_count(raw, TASK_BYTES) // len(parts)) if first_load else None
            rows = (clean_each_file(raw) if self.with_history else fact_from_landed(raw, tasks)).withColumn(PART, part)
            if self.with_history or not first_load:
                # Read several times below, so lines are cleaned only once.
                new = run_dir(self.spark, "cleaned-tickets")
                rows.write.parquet(new)
                rows = self.spark.read.parquet(new)
            if not first_load:
                parts = touched(rows)
                before = self.fact.read("fact", FACT_DDL, parts)
            if self.with_history:
                self._keep_history(change, rows, parts, first_load)
                # A ticket's current version is its row in the fact.
                current = change.staged("history", hist.HISTORY_DDL, parts).where("is_current")
                change.replace("fact", current.select(*FACT_COLUMNS).withColumn(PART, part), parts)
                self._keep_routes(change, before, None if first_load else rows.select("ticket_no").distinct(), parts)
            else:
                rows = rows if first_load else upsert(before.withColumn(PART, part), rows, ["ticket_no"])
                change.replace("fact", rows, parts, dealt=first_load)
            ledger = hist.file_ledger(raw, before)
            change.replace("ledger", ledger.withColumn(PART, F.lit(change.version)), [change.version])
            change.commit()

    def _keep_history(self, change: Change, landed: DataFrame, parts: list[int], first_load: bool) -> None:
        part = self.fact.part_of("ticket_no")
        if first_load:
            rows = hist.extend_history(None, landed)
        else:
            stored = self.fact.read("history", hist.HISTORY_DDL, parts)
            tickets = landed.select("ticket_no").distinct()
            going_on = stored.where("is_current").join(tickets, "ticket_no", "left_semi")
            others = stored.join(tickets.withColumn("is_current", F.lit(True)), ["ticket_no", "is_current"], "left_anti")
            rows = others.select(*hist.HISTORY_COLUMNS).unionByName(hist.extend_history(going_on, landed))
        change.replace("history", rows.withColumn(PART, part), parts)

    def _keep_routes(self, change: Change, before: DataFrame, tickets: DataFrame | None, parts: list[int]) -> None:
        after = change.staged("fact", FACT_DDL, parts)
        gone, come = (df if tickets is None else df.join(tickets, "ticket_no", "left_semi") for df in (before, after))
        path = run_dir(self.spark, "route-changes")
        shares = hist.route_shares(gone, -1).union(hist.route_shares(come, 1))
        hist.summarise_routes(shares).withColumn(PART, self.fact.part_of(*hist.ROUTE_KEYS)).write.parquet(path)
        changes = self.spark.read.parquet(path)
        groups = touched(changes)
        updated = hist.update_routes(self.fact.read("routes", hist.ROUTES_DDL, groups), changes)
        unsure = updated.where("may_have_lost_maximum").select(*hist.ROUTE_KEYS)
        if not self.fact.folders("routes") or unsure.isEmpty():
            rows = updated.select(*hist.ROUTE_COLUMNS)
        else:
            whole = hist.route_shares(change.staged("fact", FACT_DDL, range(self.fact.state()["parts"])), 1)
            whole = whole.alias("w").join(unsure.alias("u"), hist.same_group("w", "u"), "left_semi")
            again = hist.summarise_routes(whole).select(*hist.ROUTE_COLUMNS)
            rows = updated.where("not may_have_lost_maximum").select(*hist.ROUTE_COLUMNS).unionByName(again)
        change.replace("routes", rows.withColumn(PART, self.fact.part_of(*hist.ROUTE_KEYS)), groups)

    def load(self, raw: DataFrame) -> None:
        """Load landed files, each row of ``raw`` with its ``batch_file`` and ``landed_at``.

        The calendar grows first, then the fact is published with all files in
        one step. If a file holds a value that does not parse, exactly the
        files before it are loaded and :class:`DamagedFile` is raised. Files
        that were loaded before are left out.
        """
        if self.fact.current_version() is not None:
            raw = raw.join(self.read_ledger().select("batch_file"), "batch_file", "left_anti").select(*raw.columns)
        place = F.struct("landed_at", "batch_file")
        bad = raw.where(F.col("ticket_no").isNotNull() & damaged()).select(F.min(place).alias("place")).first()["place"]
        if bad is not None:
            landed = F.lit(bad["landed_at"].isoformat(" ")).cast("timestamp_ntz")
            raw = raw.where(place < F.struct(landed.alias("landed_at"), F.lit(bad["batch_file"]).alias("batch_file")))
        if not raw.isEmpty():
            self.extend_calendar(raw)
            self._store(raw)
        if bad is not None:
            raise DamagedFile(f"{bad['batch_file']} holds a value that does not parse; loaded the files before it")
