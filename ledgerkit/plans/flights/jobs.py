"""Entry points for the flight workload, each taking ``(spark, tables_dir)``.

``tables_dir`` holds ``flight_bookings_raw.parquet``: every line of every
landed booking file with its ``batch_file`` and ``landed_at``. The first job
loads these files into a stored calendar and ticket fact; all questions read
those two tables, so they scan a few typed columns and no raw text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.plans.flights import calendar as cal
from ledgerkit.plans.flights import queries as q
from ledgerkit.plans.flights.clean import clean_batch
from ledgerkit.plans.flights.column_profiles import ColumnProfiles
from ledgerkit.plans.flights.warehouse import BookingWarehouse
from ledgerkit.session import read_table, run_dir
from ledgerkit.sources.derived import derived

RAW_TABLE = "flight_bookings_raw"

# Reporting date for the age questions. Pinned so reruns are reproducible;
# pass ``as_of`` to report as of another day.
REPORT_DATE = dt.date(2026, 6, 15)


def raw_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed booking line with its file and landing time."""
    return read_table(spark, tables_dir, RAW_TABLE)


def warehouse(spark: SparkSession, tables_dir: str) -> BookingWarehouse:
    """The stored calendar and fact after every landed file, loaded only once."""
    folder = derived(spark, tables_dir, [RAW_TABLE], "bookings",
                     lambda root: BookingWarehouse(spark, root).load(raw_bookings(spark, tables_dir)))
    return BookingWarehouse(spark, folder)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ticket fact after every landed file."""
    return warehouse(spark, tables_dir).read_fact()


def run_flights_batch_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole landed table cleaned as a single batch."""
    return clean_batch(raw_bookings(spark, tables_dir))


def run_flights_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file not loaded yet, in landing order; the stored fact."""
    return fact(spark, tables_dir)


def warehouse_with_history(spark: SparkSession, tables_dir: str) -> BookingWarehouse:
    """The stored fact with its ticket history and route summary after every landed file."""
    def load(root: str) -> None:
        BookingWarehouse(spark, root, with_history=True).load(raw_bookings(spark, tables_dir))

    return BookingWarehouse(spark, derived(spark, tables_dir, [RAW_TABLE], "bookings-history", load), with_history=True)


def run_ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a ticket had across the landed files, with its period of validity."""
    return warehouse_with_history(spark, tables_dir).read_history()


def run_route_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly summary of every route."""
    return warehouse_with_history(spark, tables_dir).read_routes()


def run_landing_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the lines of every landed file."""
    return warehouse(spark, tables_dir).read_ledger()


def run_landing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every booking column by landing month, merged from the stored profiles of all landed files."""
    folder = derived(spark, tables_dir, [RAW_TABLE], "column-profiles",
                     lambda root: ColumnProfiles(spark, root).add(raw_bookings(spark, tables_dir)))
    return ColumnProfiles(spark, folder).by_month()


def run_calendar_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored calendar, which grew with the landed files."""
    return warehouse(spark, tables_dir).read_calendar()


def run_calendar_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored calendar to which the days back to the earliest travel date were added."""
    store, raw = BookingWarehouse(spark, run_dir(spark, "calendar-backfill")), raw_bookings(spark, tables_dir)
    store.extend_calendar(raw)
    store.backfill_calendar(raw)
    return store.read_calendar()


def _with_calendar(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    store = warehouse(spark, tables_dir)
    return store.read_fact(), cal.calendar_for_join(store.read_calendar(), store.calendar_range())


def run_frequent_flier_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent-flier tickets per calendar year, with the change on the previous year present."""
    return q.frequent_flier_growth(*_with_calendar(spark, tables_dir))


def run_monthly_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fuel per calendar year and month, joined through the date dimension."""
    return q.monthly_fuel(*_with_calendar(spark, tables_dir))


def run_flight_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flight durations in minutes from distance and mean speed."""
    return q.flight_duration(fact(spark, tables_dir))


def run_busiest_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one route carrying the most tickets."""
    return q.busiest_route(fact(spark, tables_dir))


def run_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten airports with the most departures plus arrivals."""
    return q.top_airports(fact(spark, tables_dir))


def run_turbulent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten routes with the highest mean turbulence."""
    return q.turbulent_routes(fact(spark, tables_dir))


def run_speed_distance_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft model with over fifty flights: correlation of speed and distance."""
    return q.speed_distance_corr(fact(spark, tables_dir))


def run_fuel_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty aircraft models with the most distance per litre of fuel."""
    return q.fuel_economy(fact(spark, tables_dir))


def run_engine_rpm_per_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten aircraft models with the lowest engine performance per kilometre."""
    return q.engine_rpm_per_km(fact(spark, tables_dir))


def run_fuel_distance_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall correlation of fuel consumed and distance flown."""
    return q.fuel_distance_corr(fact(spark, tables_dir))


def run_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five passenger countries with the most tickets."""
    return q.top_countries(fact(spark, tables_dir))


def run_tickets_by_age(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Tickets per passenger age band on the reporting date."""
    return q.tickets_by_age(fact(spark, tables_dir), as_of)


def run_class_by_age(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Tickets per passenger age band and travel class."""
    return q.class_by_age(fact(spark, tables_dir), as_of)


def run_route_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ticket cost and tickets sold for every route."""
    return q.route_cost(fact(spark, tables_dir))


def run_monthly_fuel_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fuel per year and month of travel, read off the fact alone."""
    return q.monthly_fuel_direct(fact(spark, tables_dir))


def run_roughest_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one route with the highest recorded turbulence."""
    return q.roughest_route(fact(spark, tables_dir))


def run_top_destination_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per travel year, the destination with the most landings."""
    return q.top_destination_by_year(fact(spark, tables_dir))


def run_top_airport_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the airport with the most departures plus arrivals."""
    return q.top_airport_by_year(fact(spark, tables_dir))
