"""Business questions over the ticket fact (and the calendar where named).

Every function takes the typed fact (``clean.FACT_DDL``) and returns a
DataFrame; nothing is collected. A route is ``(origin_airport,
destination_airport)``. Orders are always completed with the group keys so
results never depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions import band, date_from_key, mean_half_up, pearson, ratio_half_up, year_diff
from ledgerkit.operators.ranking import period_change, top_per_group

ROUTE = ["origin_airport", "destination_airport"]

# Age bands: inclusive upper bounds in years, then labels with and without
# the year range.
AGE_BOUNDS = [23, 38, 55]
AGE_LABELS = ["1. Young", "2. Adult", "3. Senior Adult", "4. Older"]
AGE_LABELS_WITH_RANGE = [
    "1. Young (0-23)",
    "2. Adult (24-38)",
    "3. Senior Adult (39-55)",
    "4. Older (56+)",
]


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def flight_duration(fact: DataFrame) -> DataFrame:
    """Distinct (flight, duration in minutes) pairs; NULL duration at zero speed."""
    rows = fact.where(F.col("distance").isNotNull() & F.col("avg_flight_speed_kmps").isNotNull())
    minutes = ratio_half_up("`distance`", "(`avg_flight_speed_kmps` * 60)", 2, 10)
    return rows.select("flight_id", minutes.alias("flight_duration_mins")).distinct()


def busiest_route(fact: DataFrame) -> DataFrame:
    """The one route with the most tickets."""
    per_route = fact.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("total_passengers"))
    return per_route.orderBy(F.col("total_passengers").desc(), *_asc(*ROUTE)).limit(1)


def top_airports(fact: DataFrame, k: int = 10) -> DataFrame:
    """Airports by departures plus arrivals (rows with a flight number)."""
    airports = fact.select(
        F.explode(F.array("origin_airport", "destination_airport")).alias("city_airport"),
        "flight_id",
    )
    totals = airports.groupBy("city_airport").agg(
        F.count("flight_id").alias("total_unique_flights")
    )
    return totals.orderBy(F.col("total_unique_flights").desc(), *_asc("city_airport")).limit(k)


def turbulent_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """Routes with the highest mean turbulence; a NULL mean ranks first."""
    scores = fact.groupBy(*ROUTE).agg(mean_half_up("turbulence", 2, 5).alias("avg_turbulence_score"))
    return scores.orderBy(F.col("avg_turbulence_score").desc_nulls_first(), *_asc(*ROUTE)).limit(k)


def speed_distance_corr(fact: DataFrame, min_flights: int = 50) -> DataFrame:
    """Per model with more than ``min_flights`` flights: corr(speed, distance)."""
    rows = fact.where(F.col("avg_flight_speed_kmps").isNotNull() & F.col("distance").isNotNull())
    per_model = rows.groupBy("airplane_model").agg(
        F.count_distinct("flight_id").alias("total_unique_flights"),
        pearson("avg_flight_speed_kmps", "distance").cast("decimal(5,4)").alias("correlation_score"),
    )
    return per_model.where(F.col("total_unique_flights") > min_flights).orderBy(
        F.col("correlation_score").desc_nulls_first(), *_asc("airplane_model")
    )


def fuel_economy(fact: DataFrame, k: int = 20) -> DataFrame:
    """Models with the most distance per litre (``fule_economy``, name kept)."""
    rows = fact.where(F.col("distance").isNotNull() & F.col("fuel_consumed_litre").isNotNull())
    per_model = rows.groupBy("airplane_model").agg(
        ratio_half_up("sum(`distance`)", "sum(`fuel_consumed_litre`)", 2, 10).alias("fule_economy"),
        F.count_distinct("flight_id").alias("total_flights"),
    )
    return per_model.orderBy(F.col("fule_economy").desc_nulls_first(), *_asc("airplane_model")).limit(k)


def engine_rpm_per_km(fact: DataFrame, k: int = 10, descending: bool = False) -> DataFrame:
    """Models by engine performance per kilometre, lowest first by default."""
    rows = fact.where(F.col("engine_performance").isNotNull() & F.col("distance").isNotNull())
    per_model = rows.groupBy("airplane_model").agg(
        F.count_distinct("flight_id").alias("total_flights"),
        ratio_half_up("sum(`engine_performance`)", "sum(`distance`)", 2, 10).alias("avg_rpm_per_km"),
    )
    rate = F.col("avg_rpm_per_km")
    first = rate.desc_nulls_last() if descending else rate.asc_nulls_last()
    return per_model.orderBy(first, *_asc("airplane_model")).limit(k)


def fuel_distance_corr(fact: DataFrame) -> DataFrame:
    """One row: Pearson r of fuel and distance over complete pairs."""
    rows = fact.where(F.col("fuel_consumed_litre").isNotNull() & F.col("distance").isNotNull())
    return rows.agg(
        pearson("fuel_consumed_litre", "distance").cast("decimal(5,4)").alias("fuel_distance_correlation")
    )


def top_countries(fact: DataFrame, k: int = 5) -> DataFrame:
    """Passenger countries with the most tickets."""
    per_country = (
        fact.where(F.col("passenger_country").isNotNull())
        .groupBy(F.trim("passenger_country").alias("passenger_country"))
        .agg(F.count(F.lit(1)).alias("tickets_per_country"))
    )
    return per_country.orderBy(F.col("tickets_per_country").desc(), *_asc("passenger_country")).limit(k)


def _age_group(as_of: dt.date, labels: list[str]) -> Column:
    return band(year_diff("passenger_dob", F.lit(as_of)), AGE_BOUNDS, labels)


def tickets_by_age(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickets per age band; age counts calendar-year boundaries up to ``as_of``."""
    rows = fact.where(F.col("passenger_dob").isNotNull())
    return (
        rows.groupBy(_age_group(as_of, AGE_LABELS).alias("age_group"))
        .agg(F.count(F.lit(1)).alias("total_flights_taken"))
        .orderBy("age_group")
    )


def class_by_age(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickets per age band and travel class (class text is case-sensitive)."""
    rows = fact.where(F.col("passenger_dob").isNotNull() & F.col("passenger_flight_class").isNotNull())
    return (
        rows.groupBy(
            _age_group(as_of, AGE_LABELS_WITH_RANGE).alias("age_group"),
            F.trim("passenger_flight_class").alias("passenger_flight_class"),
        )
        .agg(F.count(F.lit(1)).alias("total_tickets"))
        .orderBy("age_group", "passenger_flight_class")
    )


def route_cost(fact: DataFrame) -> DataFrame:
    """Mean ticket cost and tickets sold per route."""
    rows = fact.where(
        F.col("flight_cost").isNotNull()
        & F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
    )
    per_route = rows.groupBy(*ROUTE).agg(
        mean_half_up("flight_cost", 2, 10).alias("avg_route_cost"),
        F.count(F.lit(1)).alias("total_tickets_sold"),
    )
    return per_route.orderBy(
        F.col("origin_airport").asc(), F.col("avg_route_cost").desc(), F.col("destination_airport").asc()
    )


def monthly_fuel(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean fuel per calendar year and month, through the date dimension.

    ``calendar`` should come from ``calendar.calendar_for_join`` so a calendar
    of bounded size is broadcast.
    """
    rows = fact.where(F.col("fuel_consumed_litre").isNotNull()).select("date_fk", "fuel_consumed_litre")
    cal = calendar.select("date_sk", "calendar_year", "calendar_month")
    joined = rows.join(cal, rows["date_fk"] == cal["date_sk"], "inner")
    return (
        joined.groupBy("calendar_year", "calendar_month")
        .agg(mean_half_up("fuel_consumed_litre", 2, 10).alias("avg_fuel_per_yr_mnth"))
        .orderBy("calendar_year", "calendar_month")
    )


def monthly_fuel_direct(fact: DataFrame) -> DataFrame:
    """Mean fuel per year and month of travel, read off ``date_fk`` directly."""
    rows = fact.where(F.col("fuel_consumed_litre").isNotNull() & F.col("date_fk").isNotNull())
    day = date_from_key("date_fk")
    return (
        rows.groupBy(F.year(day).alias("calendar_year"), F.month(day).alias("calendar_month"))
        .agg(mean_half_up("fuel_consumed_litre", 2, 10).alias("avg_fuel_per_month"))
        .orderBy("calendar_year", "calendar_month")
    )


def roughest_route(fact: DataFrame) -> DataFrame:
    """The one route with the highest recorded turbulence."""
    rows = fact.where(
        F.col("turbulence").isNotNull()
        & F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
    )
    per_route = rows.groupBy(*ROUTE).agg(F.max("turbulence").alias("max_turbulence"))
    return per_route.orderBy(F.col("max_turbulence").desc(), *_asc(*ROUTE)).limit(1)


def top_destination_by_year(fact: DataFrame) -> DataFrame:
    """Per travel year, the destination with the most landings."""
    rows = fact.where(F.col("destination_airport").isNotNull() & F.col("date_fk").isNotNull())
    counts = rows.groupBy(
        F.year(date_from_key("date_fk")).alias("travel_year"), "destination_airport"
    ).agg(F.count("flight_id").alias("total_landings"))
    best = top_per_group(
        counts, ["travel_year"], [F.col("total_landings").desc(), F.col("destination_airport").asc()]
    )
    return best.select(
        "travel_year", F.col("destination_airport").alias("busiest_airport"), "total_landings"
    ).orderBy("travel_year")


def top_airport_by_year(fact: DataFrame) -> DataFrame:
    """Per year, the airport with the most departures plus arrivals.

    Departures take their year from ``departure_time``, arrivals from the
    travel day; each side drops only its own NULLs.
    """
    moves = fact.select(
        F.inline(
            F.array(
                F.struct(
                    F.year("departure_time").alias("movement_year"),
                    F.col("origin_airport").alias("airport"),
                    F.col("flight_id").alias("flight_id"),
                ),
                F.struct(
                    F.year(date_from_key("date_fk")).alias("movement_year"),
                    F.col("destination_airport").alias("airport"),
                    F.col("flight_id").alias("flight_id"),
                ),
            )
        )
    ).where(F.col("movement_year").isNotNull() & F.col("airport").isNotNull())
    counts = moves.groupBy("movement_year", "airport").agg(F.count("flight_id").alias("total_movements"))
    best = top_per_group(counts, ["movement_year"], [F.col("total_movements").desc(), F.col("airport").asc()])
    return best.select(
        "movement_year", F.col("airport").alias("busiest_airport"), "total_movements"
    ).orderBy("movement_year")


def frequent_flier_growth(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Frequent-flier tickets per calendar year and change on the previous year present.

    The window runs over the per-year counts only (one row per year), never
    over fact rows.
    """
    rows = fact.where(F.col("frequent_flier_status")).select("date_fk")
    cal = calendar.select("date_sk", "calendar_year")
    per_year = (
        rows.join(cal, rows["date_fk"] == cal["date_sk"], "inner")
        .groupBy(F.col("calendar_year").alias("flight_year"))
        .agg(F.count(F.lit(1)).alias("frequent_fliers_cnt"))
    )
    changed = period_change(per_year, "flight_year", "frequent_fliers_cnt")
    return changed.select(
        "flight_year",
        "frequent_fliers_cnt",
        F.col("prev_frequent_fliers_cnt").alias("prev_year_cnt"),
        F.col("pct_change").alias("yoy_percentage_change"),
    ).orderBy("flight_year")
