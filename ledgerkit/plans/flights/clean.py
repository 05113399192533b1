"""Typing and deduplication of landed booking rows into the ticket fact.

A landed booking file has 25 text columns. Cleaning keeps one row per ticket
(the ticket text with leading and trailing spaces removed) and types it:

* survivor: latest parsed ``travel_date`` (NULL last), then smallest trimmed
  ``flight_id`` (NULL last), then the smallest raw row compared column by
  column as text (NULL last), so the choice never depends on partitioning;
* text columns are trimmed of spaces and keep ``''``; number and date columns
  that are blank after trimming become NULL; anything else that does not
  parse fails the job (strict ANSI casts).

Landed files are applied in ``(landed_at, batch_file)`` order and each file
upserts its survivors over the stored fact. The result after the last file is
therefore: per ticket, the survivor among the rows of the *last file holding
that ticket*. :func:`fact_from_landed` computes exactly that in one shuffle on
the ticket key, instead of replaying the files one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions import (
    blank_to_null,
    combine_date_time,
    date_key,
    parse_bool,
    parse_int,
    parse_typed,
    trim_spaces,
)
from ledgerkit.sources.csv import all_strings

# The 25 columns of a landed booking file, in file order ('turbulance' is
# spelled as in the files).
RAW_COLUMNS = [
    "departure_time",
    "arrival_time",
    "flight_id",
    "aircraft_id",
    "itinerary_no",
    "ticket_no",
    "flight_cost",
    "origin_airport",
    "destination_airport",
    "frequent_flier",
    "travel_date",
    "airplane_model",
    "frequent_flier_no",
    "passenger_name",
    "passenger_country",
    "tail_no",
    "distance",
    "turbulance",
    "temp_at_dept",
    "fuel_consumed_litre",
    "taxi_duration_mins",
    "avg_flight_speed_kmps",
    "engine_performance",
    "passenger_dob",
    "passenger_flight_class",
]

# File columns that identify the landed file a row came from.
FILE_COLUMNS = ["batch_file", "landed_at"]

FACT_DDL = (
    "ticket_no string, flight_id string, itinerary_no bigint, date_fk int, "
    "departure_time timestamp_ntz, arrival_time timestamp_ntz, aircraft_id string, "
    "airplane_model string, tail_no string, origin_airport string, "
    "destination_airport string, passenger_name string, passenger_country string, "
    "passenger_dob date, frequent_flier_no string, frequent_flier_status boolean, "
    "passenger_flight_class string, flight_cost decimal(10,2), distance decimal(10,2), "
    "fuel_consumed_litre decimal(10,2), taxi_duration_mins int, "
    "avg_flight_speed_kmps decimal(10,2), engine_performance int, turbulence int, "
    "temp_at_dept decimal(5,2)"
)

FACT_COLUMNS = [part.strip().split(" ")[0] for part in FACT_DDL.split(", ")]

TICKET_KEY = "_ticket_key"
#: A whole line as one text, see :func:`_with_line`, and the task that it was dealt to.
LINE, TASK = "_line", "_task"
#: Each field of a line starts with a mark and ends with END; an END in a value is followed by IN_VALUE.
VALUE, NOTHING, IN_VALUE, END = "\x02", "\x03", "\x04", "\x00"


def all_strings_schema():
    """Schema of a landed booking file: the 25 columns, all text."""
    return all_strings(RAW_COLUMNS)


def travel_date(raw_col: str = "travel_date") -> Column:
    """The parsed travel date (strict: unparsable text fails the job)."""
    return parse_typed(raw_col, "date")


def _survivor_order() -> list[Column]:
    """Sort order that puts a ticket's surviving line first within one file."""
    return [F.col("_day").desc_nulls_last(), F.col("_flight").asc_nulls_last(), F.col(LINE).asc()]


def typed_columns() -> list[Column]:
    """The 25 fact columns typed from raw text, in fact column order."""
    t = trim_spaces
    return [
        t("ticket_no").alias("ticket_no"),
        t("flight_id").alias("flight_id"),
        parse_int("itinerary_no", "bigint").alias("itinerary_no"),
        date_key(travel_date()).alias("date_fk"),
        combine_date_time("travel_date", "departure_time").alias("departure_time"),
        combine_date_time("travel_date", "arrival_time").alias("arrival_time"),
        t("aircraft_id").alias("aircraft_id"),
        t("airplane_model").alias("airplane_model"),
        t("tail_no").alias("tail_no"),
        t("origin_airport").alias("origin_airport"),
        t("destination_airport").alias("destination_airport"),
        t("passenger_name").alias("passenger_name"),
        t("passenger_country").alias("passenger_country"),
        parse_typed("passenger_dob", "date").alias("passenger_dob"),
        t("frequent_flier_no").alias("frequent_flier_no"),
        parse_bool("frequent_flier").alias("frequent_flier_status"),
        t("passenger_flight_class").alias("passenger_flight_class"),
        parse_typed("flight_cost", "decimal(10,2)").alias("flight_cost"),
        parse_typed("distance", "decimal(10,2)").alias("distance"),
        parse_typed("fuel_consumed_litre", "decimal(10,2)").alias("fuel_consumed_litre"),
        parse_int("taxi_duration_mins", "int").alias("taxi_duration_mins"),
        parse_typed("avg_flight_speed_kmps", "decimal(10,2)").alias("avg_flight_speed_kmps"),
        parse_int("engine_performance", "int").alias("engine_performance"),
        parse_int("turbulance", "int").alias("turbulence"),
        parse_typed("temp_at_dept", "decimal(5,2)").alias("temp_at_dept"),
    ]


def damaged() -> Column:
    """True for a row with a field that does not parse, on which :func:`typed_columns` would fail."""

    def fails(text: Column, *types: str) -> Column:
        value = text
        for t in types:
            value = value.try_cast(t)
        return text.isNotNull() & value.isNull()

    day = blank_to_null("travel_date")
    out = fails(day, "date") | fails(blank_to_null("passenger_dob"), "date")
    for clock in ("departure_time", "arrival_time"):
        out |= fails(F.concat(day, F.lit(" "), blank_to_null(clock)), "timestamp_ntz")
    for amount in ("flight_cost", "distance", "fuel_consumed_litre", "avg_flight_speed_kmps"):
        out |= fails(blank_to_null(amount), "decimal(10,2)")
    for whole in ("taxi_duration_mins", "engine_performance", "turbulance"):
        out |= fails(blank_to_null(whole), "decimal(38,0)", "int")
    out |= fails(blank_to_null("itinerary_no"), "decimal(38,0)", "bigint")
    return out | fails(blank_to_null("temp_at_dept"), "decimal(5,2)")


def _all_parse() -> Column:
    """True for every row whose fields all have their type; others fail the job, whether or not they are kept."""
    return F.hash(*typed_columns()).bitwiseAND(F.lit(0)) == 0


def _with_line(lines: DataFrame) -> DataFrame:
    """``lines`` with all fields in one text, which sorts as the fields do one after the other, NULL last.

    It takes about half the room of 25 columns, on the way to another task and while lines are sorted.
    """

    def field(name: str) -> list[Column]:
        value = F.when(F.col("_has_end"), F.replace(name, F.lit(END), F.lit(END + IN_VALUE))).otherwise(F.col(name))
        return [F.coalesce(F.concat(F.lit(VALUE), value), F.lit(NOTHING)), F.lit(END)]

    marked = lines.withColumn("_has_end", F.contains(F.concat_ws("", *RAW_COLUMNS), F.lit(END)))
    return marked.withColumn(LINE, F.concat(*[part for name in RAW_COLUMNS for part in field(name)]))


def _with_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with the 25 columns that :func:`_with_line` put together."""
    has_end = F.col("_has_end")

    def value(i: int) -> Column:
        field = F.col("_fields")[i]
        text = F.substring(field, 2, 2**31 - 1)
        return F.when(field != NOTHING, F.when(has_end, F.replace(text, F.lit(END + IN_VALUE), F.lit(END))).otherwise(text))

    fields = F.when(has_end, F.split(LINE, f"{END}(?!{IN_VALUE})")).otherwise(F.split(LINE, END))
    return lines.withColumn("_fields", fields).withColumns({name: value(i) for i, name in enumerate(RAW_COLUMNS)})


def _first_lines(raw: DataFrame, keys: list[str], order: list[Column], tasks: int | None = None) -> DataFrame:
    """The first line by ``order`` for each ticket and ``keys``, its fields in their columns; dealt by ticket.

    Lines are dealt before they are sorted, since those of a large file don't
    fit in memory for a sort of their own, and would go through the disk.
    With ``tasks``, the task is the hash of the ticket modulo this number.
    """
    keyed = raw.where(F.col("ticket_no").isNotNull()).where(_all_parse())
    files = [c for c in FILE_COLUMNS if c in raw.columns]
    lines = _with_line(keyed).select(
        trim_spaces("ticket_no").alias(TICKET_KEY), *files, travel_date().alias("_day"), trim_spaces("flight_id").alias("_flight"), "_has_end", LINE
    )
    if tasks is None:
        lines = lines.repartition(TICKET_KEY)
    else:
        keys = [TASK, *keys]
        lines = lines.withColumn(TASK, F.pmod(F.xxhash64(TICKET_KEY), F.lit(tasks)).cast("int")).repartitionById(tasks, TASK)
    place = Window.partitionBy(*keys, TICKET_KEY).orderBy(*order)
    return _with_fields(lines.withColumn("_rank", F.row_number().over(place)).where(F.col("_rank") == 1))


def clean_batch(raw: DataFrame) -> DataFrame:
    """Clean one batch: NULL tickets dropped, one typed row per trimmed ticket."""
    return _first_lines(raw, [], _survivor_order()).select(*typed_columns())


def clean_each_file(raw: DataFrame) -> DataFrame:
    """One typed row for each ticket and landed file, with the file's ``batch_file`` and ``landed_at``; dealt by ticket."""
    first = _first_lines(raw, FILE_COLUMNS, _survivor_order())
    return first.select(F.col(TICKET_KEY).alias("ticket_no"), *typed_columns()[1:], *FILE_COLUMNS)


def fact_from_landed(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """The fact after upserting every landed file in ``(landed_at, batch_file)`` order.

    Equal to cleaning the files one at a time and upserting each (a later
    file's row replaces the stored one even with an older travel date), but
    computed as one windowed pass keyed on the ticket. With ``tasks``, a row is
    made by the task whose number is the ``xxhash64`` of its ticket modulo ``tasks``.
    """
    order = [F.col("landed_at").desc(), F.col("batch_file").desc(), *_survivor_order()]
    return _first_lines(raw, [], order, tasks).select(*typed_columns())
