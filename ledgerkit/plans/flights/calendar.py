"""The date dimension: one row per day, keyed by the integer ``yyyyMMdd``.

The calendar grows as booking files arrive. For each file, in landing order,
take the minimum and maximum travel date that parses; when the file has a
maximum and the calendar is empty or ends before it, append every day from
the calendar's last day + 1 (or the file's minimum when empty) through the
maximum + ``HORIZON_DAYS``.

Each append moves the end forward by more than ``HORIZON_DAYS``, so the number
of appends is bounded by the span of travel dates divided by the horizon. The
fold below therefore runs one small aggregate per append over the per-file
bounds (one row per landed file), never over the booking rows themselves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions import date_key, date_labels, date_parts

# Days added past a batch's latest travel date.
HORIZON_DAYS = 730

CALENDAR_DDL = (
    "date_sk int, full_date date, calendar_year int, calendar_month int, "
    "calendar_day int, calendar_quarter int, day_of_week int, day_name string, "
    "month_name string, is_weekend boolean"
)

# Largest calendar we broadcast to joins: 1,000 years of days.
BROADCAST_MAX_DAYS = 366_000


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of calendar days."""

    start: dt.date
    end: dt.date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def parsed_travel_date() -> F.Column:
    """Travel date for calendar upkeep: values that parse after trimming, else NULL."""
    return F.expr("try_cast(trim(travel_date) AS DATE)")


def file_bounds(raw: DataFrame) -> DataFrame:
    """Per landed file: earliest and latest parseable travel date (all rows)."""
    d = parsed_travel_date()
    return raw.groupBy("landed_at", "batch_file").agg(
        F.min(d).alias("min_date"), F.max(d).alias("max_date")
    )


def _wall_clock(value: dt.datetime) -> F.Column:
    """A zone-less timestamp literal with exactly this wall-clock time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _after(pos_landed, pos_file) -> F.Column:
    landed = _wall_clock(pos_landed)
    return (F.col("landed_at") > landed) | (
        (F.col("landed_at") == landed) & (F.col("batch_file") > F.lit(pos_file))
    )


def _first(df: DataFrame):
    rows = df.orderBy("landed_at", "batch_file").limit(1).collect()
    return rows[0] if rows else None


def grow_range(bounds: DataFrame, current: DayRange | None) -> DayRange | None:
    """Days to append to a calendar covering ``current`` (None when empty).

    ``bounds`` is :func:`file_bounds` output for the newly landed files.
    Returns the inclusive range of new days, or None when nothing is added.
    """
    with_dates = bounds.where(F.col("max_date").isNotNull())
    cached = with_dates.persist()
    try:
        if current is None:
            first = _first(cached)
            if first is None:
                return None
            start = first["min_date"]
            end = first["max_date"] + dt.timedelta(days=HORIZON_DAYS)
            pos = (first["landed_at"], first["batch_file"])
        else:
            start, end, pos = None, current.end, None
        while True:
            later = cached.where(F.col("max_date") > F.lit(end))
            if pos is not None:
                later = later.where(_after(*pos))
            nxt = _first(later)
            if nxt is None:
                break
            if start is None:
                start = current.end + dt.timedelta(days=1)
            end = nxt["max_date"] + dt.timedelta(days=HORIZON_DAYS)
            pos = (nxt["landed_at"], nxt["batch_file"])
        return None if start is None else DayRange(start, end)
    finally:
        cached.unpersist()


def calendar_days(spark: SparkSession, days: DayRange | None) -> DataFrame:
    """The calendar rows for an inclusive day range (empty for None)."""
    if days is None:
        return spark.createDataFrame([], CALENDAR_DDL)
    ids = spark.range(0, days.days)
    full_date = F.date_add(F.lit(days.start), F.col("id").cast("int"))
    base = ids.select(full_date.alias("full_date"))
    return base.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        *[c.cast("int").alias(n) for n, c in date_parts("full_date").items()],
        *[c.alias(n) for n, c in date_labels("full_date").items()],
    )


def sync_range(raw: DataFrame) -> DayRange | None:
    """Days the calendar holds after every landed file, starting empty."""
    return grow_range(file_bounds(raw), None)


def calendar_sync(raw: DataFrame) -> DataFrame:
    """The calendar grown file by file from an empty start."""
    return calendar_days(raw.sparkSession, sync_range(raw))


def backfill_range(raw: DataFrame) -> DayRange | None:
    """Days from the earliest parseable travel date to the grown calendar's end."""
    grown = sync_range(raw)
    if grown is None:
        return None
    earliest = raw.select(F.min(parsed_travel_date())).first()[0]
    return DayRange(min(earliest, grown.start), grown.end)


def calendar_backfill(raw: DataFrame) -> DataFrame:
    """The calendar extended back to the earliest travel date, no gaps."""
    return calendar_days(raw.sparkSession, backfill_range(raw))


def calendar_for_join(calendar: DataFrame, days: DayRange | None) -> DataFrame:
    """Mark the calendar for broadcast when its day count is within bounds."""
    if days is not None and days.days <= BROADCAST_MAX_DAYS:
        return F.broadcast(calendar)
    return calendar
