"""Reference SQL (DuckDB dialect) for the flight jobs and questions.

Each constant states, in plain SQL over the raw ``flight_bookings_raw`` table,
what the matching Spark job returns; the tests run both and compare. The
fact and calendar are shared sub-queries, combined by :func:`reference_sql`.
Text is trimmed of spaces only (``trim(x, ' ')``), rounding is done with
exact integer arithmetic, and every order states where NULLs go.
"""

from __future__ import annotations

from ledgerkit.plans.flights.clean import FACT_COLUMNS, RAW_COLUMNS

_RAW_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS)


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _blank(c: str) -> str:
    return f"NULLIF(trim({c}, ' '), '')"


def _whole(c: str, typ: str) -> str:
    return f"CAST(CAST(CAST({_blank(c)} AS DECIMAL(38,4)) AS DECIMAL(38,0)) AS {typ})"


def _ratio(num: str, den: str, scale: int = 2, precision: int = 10) -> str:
    """num / den rounded half away from zero, exact, NULL on a zero denominator."""
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    d = f"CAST(({den}) * 10000 AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))"
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({signed} AS DECIMAL(18,0)) * {unit} AS DECIMAL({precision},{scale})) END)"
    )


def _mean(c: str, scale: int = 2, precision: int = 10) -> str:
    return _ratio(f"sum({c})", f"count({c})", scale, precision)


def _pearson(x: str, y: str) -> str:
    x, y = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    return (
        f"CAST(CASE WHEN stddev_pop({x}) = 0 OR stddev_pop({y}) = 0 THEN NULL "
        f"ELSE covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END AS DECIMAL(5,4))"
    )


_TRAVEL = f"CAST({_blank('travel_date')} AS DATE)"


def _datetime(t: str) -> str:
    return f"CAST({_blank('travel_date')} || ' ' || {_blank(t)} AS TIMESTAMP)"


_TYPED = f"""
  {_t('ticket_no')} AS ticket_no,
  {_t('flight_id')} AS flight_id,
  {_whole('itinerary_no', 'BIGINT')} AS itinerary_no,
  CAST(year({_TRAVEL}) * 10000 + month({_TRAVEL}) * 100 + day({_TRAVEL}) AS INTEGER) AS date_fk,
  {_datetime('departure_time')} AS departure_time,
  {_datetime('arrival_time')} AS arrival_time,
  {_t('aircraft_id')} AS aircraft_id,
  {_t('airplane_model')} AS airplane_model,
  {_t('tail_no')} AS tail_no,
  {_t('origin_airport')} AS origin_airport,
  {_t('destination_airport')} AS destination_airport,
  {_t('passenger_name')} AS passenger_name,
  {_t('passenger_country')} AS passenger_country,
  CAST({_blank('passenger_dob')} AS DATE) AS passenger_dob,
  {_t('frequent_flier_no')} AS frequent_flier_no,
  coalesce(upper({_t('frequent_flier')}) IN ('TRUE', '1', 'YES'), false) AS frequent_flier_status,
  {_t('passenger_flight_class')} AS passenger_flight_class,
  CAST({_blank('flight_cost')} AS DECIMAL(10,2)) AS flight_cost,
  CAST({_blank('distance')} AS DECIMAL(10,2)) AS distance,
  CAST({_blank('fuel_consumed_litre')} AS DECIMAL(10,2)) AS fuel_consumed_litre,
  {_whole('taxi_duration_mins', 'INTEGER')} AS taxi_duration_mins,
  CAST({_blank('avg_flight_speed_kmps')} AS DECIMAL(10,2)) AS avg_flight_speed_kmps,
  {_whole('engine_performance', 'INTEGER')} AS engine_performance,
  {_whole('turbulance', 'INTEGER')} AS turbulence,
  CAST({_blank('temp_at_dept')} AS DECIMAL(5,2)) AS temp_at_dept
"""

_SURVIVOR = f"{_TRAVEL} DESC NULLS LAST, {_t('flight_id')} ASC NULLS LAST, {_RAW_ORDER}"

# The whole table as one batch: one typed row per trimmed ticket.
FLIGHTS_BATCH_CLEAN = f"""
SELECT {_TYPED} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_t('ticket_no')} ORDER BY {_SURVIVOR}) AS rn
  FROM flight_bookings_raw WHERE ticket_no IS NOT NULL
) WHERE rn = 1
"""

# The fact after every landed file: the survivor of the last file holding each ticket.
FACT = f"""
SELECT {_TYPED} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {_t('ticket_no')}
    ORDER BY landed_at DESC, batch_file DESC, {_SURVIVOR}) AS rn
  FROM flight_bookings_raw WHERE ticket_no IS NOT NULL
) WHERE rn = 1
"""

# Every state of a ticket: its survivor in each file, where it differs from the one in the file before.
TICKET_HISTORY = f"""
WITH per_file AS (
  SELECT {_TYPED}, batch_file, landed_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {_t('ticket_no')}, landed_at, batch_file ORDER BY {_SURVIVOR}) AS rn
    FROM flight_bookings_raw WHERE ticket_no IS NOT NULL
  ) WHERE rn = 1
), compared AS (
  SELECT *, row_number() OVER w AS k,
         struct_pack({{}}) IS DISTINCT FROM lag(struct_pack({{}})) OVER w AS differs
  FROM per_file WINDOW w AS (PARTITION BY ticket_no ORDER BY landed_at, batch_file)
)
SELECT * EXCLUDE (landed_at, k, differs, batch_file),
       CAST(row_number() OVER v AS INTEGER) AS version_no, batch_file, landed_at AS valid_from,
       lead(landed_at) OVER v AS valid_to, lead(1) OVER v IS NULL AS is_current
FROM compared WHERE k = 1 OR differs
WINDOW v AS (PARTITION BY ticket_no ORDER BY landed_at, batch_file)
""".replace("{}", ", ".join(f"{c} := {c}" for c in FACT_COLUMNS if c != "ticket_no"))

ROUTE_MONTH_SUMMARY = f"""
SELECT origin_airport, destination_airport, CAST(date_fk // 10000 AS INTEGER) AS travel_year,
       CAST(date_fk // 100 % 100 AS INTEGER) AS travel_month, count(*) AS tickets,
       CAST(sum(flight_cost) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(fuel_consumed_litre) AS DECIMAL(20,2)) AS fuel_litres, max(turbulence) AS max_turbulence
FROM ({FACT}) GROUP BY ALL
"""

# Lines of each file: without a ticket, of tickets met for the first time or again, and repeats of these.
LANDING_FILE_LEDGER = f"""
WITH per_file AS (
  SELECT batch_file, landed_at, {_t('ticket_no')} AS ticket, count(*) AS lines FROM flight_bookings_raw GROUP BY ALL
), tickets AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY landed_at, batch_file) AS nth FROM per_file
)
SELECT batch_file, landed_at, CAST(sum(lines) AS BIGINT) AS lines_read,
       CAST(coalesce(sum(lines) FILTER (ticket IS NULL), 0) AS BIGINT) AS no_ticket_lines,
       count(*) FILTER (ticket IS NOT NULL AND nth = 1) AS new_tickets,
       count(*) FILTER (ticket IS NOT NULL AND nth > 1) AS replaced_tickets,
       CAST(coalesce(sum(lines - 1) FILTER (ticket IS NOT NULL), 0) AS BIGINT) AS merged_lines
FROM tickets GROUP BY ALL
"""

# Calendar bounds grown file by file in landing order from an empty start.
_CAL_BOUNDS = """
WITH RECURSIVE files AS (
  SELECT min(TRY_CAST(trim(travel_date, ' ') AS DATE)) AS mn,
         max(TRY_CAST(trim(travel_date, ' ') AS DATE)) AS mx,
         row_number() OVER (ORDER BY landed_at, batch_file) AS k
  FROM flight_bookings_raw GROUP BY landed_at, batch_file
), fold(k, start_day, end_day) AS (
  SELECT 0::BIGINT, NULL::DATE, NULL::DATE
  UNION ALL
  SELECT f.k,
         CASE WHEN fold.end_day IS NULL AND f.mx IS NOT NULL THEN f.mn ELSE fold.start_day END,
         CASE WHEN f.mx IS NOT NULL AND (fold.end_day IS NULL OR fold.end_day < f.mx)
              THEN f.mx + 730 ELSE fold.end_day END
  FROM fold JOIN files f ON f.k = fold.k + 1
)
SELECT start_day, end_day FROM fold ORDER BY k DESC LIMIT 1
"""


def _calendar_from(bounds: str) -> str:
    return f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk,
       d AS full_date,
       CAST(year(d) AS INTEGER) AS calendar_year,
       CAST(month(d) AS INTEGER) AS calendar_month,
       CAST(day(d) AS INTEGER) AS calendar_day,
       CAST(quarter(d) AS INTEGER) AS calendar_quarter,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name,
       monthname(d) AS month_name,
       isodow(d) >= 6 AS is_weekend
FROM (
  SELECT CAST(unnest(generate_series(CAST(start_day AS TIMESTAMP), CAST(end_day AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM ({bounds}) WHERE end_day IS NOT NULL
)
"""


CALENDAR_SYNC = _calendar_from(_CAL_BOUNDS)

CALENDAR_BACKFILL = _calendar_from(
    f"""
SELECT least(b.start_day, m.mn) AS start_day, b.end_day
FROM ({_CAL_BOUNDS}) b,
     (SELECT min(TRY_CAST(trim(travel_date, ' ') AS DATE)) AS mn FROM flight_bookings_raw) m
"""
)

_ASOF = "DATE '2026-06-15'"

# Questions over ``fact`` (and ``calendar``), shared sub-queries named by reference_sql.
QUESTIONS = {
    "flight_duration": f"""
SELECT DISTINCT flight_id,
       {_ratio('distance', '(avg_flight_speed_kmps * 60)')} AS flight_duration_mins
FROM fact WHERE distance IS NOT NULL AND avg_flight_speed_kmps IS NOT NULL
""",
    "busiest_route": """
SELECT origin_airport, destination_airport, count(*) AS total_passengers
FROM fact GROUP BY origin_airport, destination_airport
ORDER BY total_passengers DESC, origin_airport ASC NULLS LAST, destination_airport ASC NULLS LAST
LIMIT 1
""",
    "top_airports": """
SELECT city_airport, count(flight_id) AS total_unique_flights FROM (
  SELECT origin_airport AS city_airport, flight_id FROM fact
  UNION ALL
  SELECT destination_airport, flight_id FROM fact
) GROUP BY city_airport
ORDER BY total_unique_flights DESC, city_airport ASC NULLS LAST LIMIT 10
""",
    "turbulent_routes": f"""
SELECT origin_airport, destination_airport, {_mean('turbulence', 2, 5)} AS avg_turbulence_score
FROM fact GROUP BY origin_airport, destination_airport
ORDER BY avg_turbulence_score DESC NULLS FIRST, origin_airport ASC NULLS LAST,
         destination_airport ASC NULLS LAST
LIMIT 10
""",
    "speed_distance_corr": f"""
SELECT * FROM (
  SELECT airplane_model, count(DISTINCT flight_id) AS total_unique_flights,
         {_pearson('avg_flight_speed_kmps', 'distance')} AS correlation_score
  FROM fact WHERE avg_flight_speed_kmps IS NOT NULL AND distance IS NOT NULL
  GROUP BY airplane_model
) WHERE total_unique_flights > 50
ORDER BY correlation_score DESC NULLS FIRST, airplane_model ASC NULLS LAST
""",
    "fuel_economy": f"""
SELECT airplane_model, {_ratio('sum(distance)', 'sum(fuel_consumed_litre)')} AS fule_economy,
       count(DISTINCT flight_id) AS total_flights
FROM fact WHERE distance IS NOT NULL AND fuel_consumed_litre IS NOT NULL
GROUP BY airplane_model
ORDER BY fule_economy DESC NULLS FIRST, airplane_model ASC NULLS LAST LIMIT 20
""",
    "engine_rpm_per_km": f"""
SELECT airplane_model, count(DISTINCT flight_id) AS total_flights,
       {_ratio('sum(engine_performance)', 'sum(distance)')} AS avg_rpm_per_km
FROM fact WHERE engine_performance IS NOT NULL AND distance IS NOT NULL
GROUP BY airplane_model
ORDER BY avg_rpm_per_km ASC NULLS LAST, airplane_model ASC NULLS LAST LIMIT 10
""",
    "fuel_distance_corr": f"""
SELECT {_pearson('fuel_consumed_litre', 'distance')} AS fuel_distance_correlation
FROM fact WHERE fuel_consumed_litre IS NOT NULL AND distance IS NOT NULL
""",
    "top_countries": """
SELECT trim(passenger_country, ' ') AS passenger_country, count(*) AS tickets_per_country
FROM fact WHERE passenger_country IS NOT NULL
GROUP BY trim(passenger_country, ' ')
ORDER BY tickets_per_country DESC, passenger_country ASC LIMIT 5
""",
    "tickets_by_age": f"""
SELECT age_group, count(*) AS total_flights_taken FROM (
  SELECT CASE WHEN a <= 23 THEN '1. Young' WHEN a <= 38 THEN '2. Adult'
              WHEN a <= 55 THEN '3. Senior Adult' ELSE '4. Older' END AS age_group
  FROM (SELECT year({_ASOF}) - year(passenger_dob) AS a FROM fact WHERE passenger_dob IS NOT NULL)
) GROUP BY age_group ORDER BY age_group
""",
    "class_by_age": f"""
SELECT age_group, passenger_flight_class, count(*) AS total_tickets FROM (
  SELECT CASE WHEN a <= 23 THEN '1. Young (0-23)' WHEN a <= 38 THEN '2. Adult (24-38)'
              WHEN a <= 55 THEN '3. Senior Adult (39-55)' ELSE '4. Older (56+)' END AS age_group,
         passenger_flight_class
  FROM (SELECT year({_ASOF}) - year(passenger_dob) AS a, trim(passenger_flight_class, ' ') AS passenger_flight_class
        FROM fact WHERE passenger_dob IS NOT NULL AND passenger_flight_class IS NOT NULL)
) GROUP BY age_group, passenger_flight_class ORDER BY age_group, passenger_flight_class
""",
    "route_cost": f"""
SELECT origin_airport, destination_airport, {_mean('flight_cost')} AS avg_route_cost,
       count(*) AS total_tickets_sold
FROM fact
WHERE flight_cost IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
ORDER BY origin_airport ASC, avg_route_cost DESC, destination_airport ASC
""",
    "monthly_fuel": f"""
SELECT c.calendar_year, c.calendar_month, {_mean('f.fuel_consumed_litre')} AS avg_fuel_per_yr_mnth
FROM fact f JOIN calendar c ON f.date_fk = c.date_sk
WHERE f.fuel_consumed_litre IS NOT NULL
GROUP BY c.calendar_year, c.calendar_month ORDER BY 1, 2
""",
    "monthly_fuel_direct": f"""
SELECT CAST(date_fk // 10000 AS INTEGER) AS calendar_year,
       CAST((date_fk // 100) % 100 AS INTEGER) AS calendar_month,
       {_mean('fuel_consumed_litre')} AS avg_fuel_per_month
FROM fact WHERE fuel_consumed_litre IS NOT NULL AND date_fk IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
""",
    "roughest_route": """
SELECT origin_airport, destination_airport, max(turbulence) AS max_turbulence
FROM fact
WHERE turbulence IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
ORDER BY max_turbulence DESC, origin_airport, destination_airport LIMIT 1
""",
    "top_destination_by_year": """
SELECT travel_year, destination_airport AS busiest_airport, total_landings FROM (
  SELECT *, row_number() OVER (PARTITION BY travel_year
                               ORDER BY total_landings DESC, destination_airport ASC) AS rn
  FROM (SELECT CAST(date_fk // 10000 AS INTEGER) AS travel_year, destination_airport,
               count(flight_id) AS total_landings
        FROM fact WHERE destination_airport IS NOT NULL AND date_fk IS NOT NULL
        GROUP BY 1, 2)
) WHERE rn = 1 ORDER BY travel_year
""",
    "top_airport_by_year": """
SELECT movement_year, airport AS busiest_airport, total_movements FROM (
  SELECT *, row_number() OVER (PARTITION BY movement_year
                               ORDER BY total_movements DESC, airport ASC) AS rn
  FROM (SELECT movement_year, airport, count(flight_id) AS total_movements FROM (
          SELECT CAST(year(departure_time) AS INTEGER) AS movement_year, origin_airport AS airport, flight_id
          FROM fact WHERE origin_airport IS NOT NULL AND departure_time IS NOT NULL
          UNION ALL
          SELECT CAST(date_fk // 10000 AS INTEGER), destination_airport, flight_id
          FROM fact WHERE destination_airport IS NOT NULL AND date_fk IS NOT NULL)
        GROUP BY 1, 2)
) WHERE rn = 1 ORDER BY movement_year
""",
    "frequent_flier_growth": """
SELECT flight_year, frequent_fliers_cnt, prev_year_cnt,
       round(CASE WHEN prev_year_cnt IS NULL OR prev_year_cnt = 0 THEN NULL
                  ELSE (frequent_fliers_cnt - prev_year_cnt) / CAST(prev_year_cnt AS DOUBLE) * 100 END,
             2) AS yoy_percentage_change
FROM (
  SELECT flight_year, frequent_fliers_cnt,
         lag(frequent_fliers_cnt) OVER (ORDER BY flight_year) AS prev_year_cnt
  FROM (SELECT c.calendar_year AS flight_year, count(*) AS frequent_fliers_cnt
        FROM fact f JOIN calendar c ON f.date_fk = c.date_sk
        WHERE f.frequent_flier_status GROUP BY c.calendar_year)
) ORDER BY flight_year
""",
}


LOADS = {"ticket_history": TICKET_HISTORY, "route_month_summary": ROUTE_MONTH_SUMMARY, "landing_file_ledger": LANDING_FILE_LEDGER}


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one flight job or question, by its name."""
    if name in LOADS:
        return LOADS[name]
    if name == "flights_batch_clean":
        return FLIGHTS_BATCH_CLEAN
    if name == "flights_daily_load":
        return FACT
    if name == "calendar_sync":
        return CALENDAR_SYNC
    if name == "calendar_backfill":
        return CALENDAR_BACKFILL
    body = QUESTIONS[name]
    return f"WITH fact AS ({FACT}), calendar AS ({CALENDAR_SYNC})\n{body}"


NAMES = ["flights_batch_clean", "flights_daily_load", "calendar_sync", "calendar_backfill", *LOADS, *QUESTIONS]
