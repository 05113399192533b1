"""What landed files did to the tickets: every state of a ticket, route summaries and a ledger of the files.

All three are kept current from what a load changes, and never by reading the
whole fact or old files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions import trim_spaces
from ledgerkit.plans.flights.clean import FACT_COLUMNS, FACT_DDL

HISTORY_DDL = f"{FACT_DDL}, version_no int, batch_file string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
HISTORY_COLUMNS = [part.strip().split(" ")[0] for part in HISTORY_DDL.split(", ")]

ROUTE_KEYS = ["origin_airport", "destination_airport", "travel_year", "travel_month"]
ROUTES_DDL = (
    "origin_airport string, destination_airport string, travel_year int, travel_month int, tickets bigint, "
    "revenue decimal(20,2), priced bigint, fuel_litres decimal(20,2), fuelled bigint, max_turbulence int"
)
ROUTE_COLUMNS = [part.strip().split(" ")[0] for part in ROUTES_DDL.split(", ")]

LEDGER_DDL = (
    "batch_file string, landed_at timestamp_ntz, lines_read bigint, no_ticket_lines bigint, new_tickets bigint, "
    "replaced_tickets bigint, merged_lines bigint"
)


def extend_history(open_versions: DataFrame | None, landed: DataFrame) -> DataFrame:
    """New states of the landed tickets, and their open versions, closed where a new one follows.

    ``open_versions`` holds the current version of some tickets (others than
    the landed ones must not be among them; None for no versions), ``landed`` one typed row for each
    ticket and file. A row that repeats the state before it opens no version.
    """
    new = landed.select(*FACT_COLUMNS, F.lit(None).cast("int").alias("version_no"), "batch_file", F.col("landed_at").alias("valid_from"))
    every = new if open_versions is None else open_versions.select(*new.columns).unionByName(new)
    # The stored version comes first: it was loaded before, whenever its file landed.
    in_order = Window.partitionBy("ticket_no").orderBy(F.col("version_no").asc_nulls_last(), "valid_from", "batch_file")
    state = F.struct(*[c for c in FACT_COLUMNS if c != "ticket_no"])
    opens = F.col("version_no").isNotNull() | F.lag(F.lit(1)).over(in_order).isNull() | ~state.eqNullSafe(F.lag(state).over(in_order))
    opened = every.withColumn("opens", opens).where("opens")
    first = F.coalesce(F.first("version_no").over(in_order), F.lit(1))
    following = F.lead("valid_from").over(in_order)
    return opened.select(
        *FACT_COLUMNS, (first + F.row_number().over(in_order) - 1).cast("int").alias("version_no"), "batch_file", "valid_from",
        following.alias("valid_to"), F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )


def route_shares(tickets: DataFrame, sign: int) -> DataFrame:
    """What each ticket adds to its route and month (``sign`` 1) or takes from it (-1)."""
    day = F.col("date_fk")
    return tickets.select(
        "origin_airport", "destination_airport", F.floor(day / 10000).cast("int").alias("travel_year"),
        (F.floor(day / 100) % 100).cast("int").alias("travel_month"), F.lit(sign).alias("sign"), "flight_cost", "fuel_consumed_litre", "turbulence",
    )


def summarise_routes(shares: DataFrame) -> DataFrame:
    """Signed totals by route and month; ``max_lost`` is the highest turbulence taken away."""
    sign = F.col("sign")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.col(column) * sign), F.lit(0)).cast("decimal(20,2)")

    def known(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), sign).otherwise(0))

    return shares.groupBy(*ROUTE_KEYS).agg(
        F.sum(sign).alias("tickets"), total("flight_cost").alias("revenue"), known("flight_cost").alias("priced"),
        total("fuel_consumed_litre").alias("fuel_litres"), known("fuel_consumed_litre").alias("fuelled"),
        F.max(F.when(sign > 0, F.col("turbulence"))).alias("max_turbulence"),
        F.max(F.when(sign < 0, F.col("turbulence"))).alias("max_lost"),
    )


def same_group(a: str, b: str) -> Column:
    """Join condition of two aliases on the route and month, NULL equal to NULL."""
    condition = F.lit(True)
    for key in ROUTE_KEYS:
        condition &= F.col(f"{a}.{key}").eqNullSafe(F.col(f"{b}.{key}"))
    return condition


def update_routes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored summary rows after the signed ``changes``; ``may_have_lost_maximum`` marks those whose maximum can't be told."""
    s, c = stored.alias("s"), changes.alias("c")
    keys = [F.coalesce(f"s.{k}", f"c.{k}").alias(k) for k in ROUTE_KEYS]
    sums = [(F.coalesce(f"s.{n}", F.lit(0)) + F.coalesce(f"c.{n}", F.lit(0))).cast(kind).alias(n) for n, kind in (
        ("tickets", "bigint"), ("revenue", "decimal(20,2)"), ("priced", "bigint"), ("fuel_litres", "decimal(20,2)"), ("fuelled", "bigint"))]
    kept, added, lost = F.col("s.max_turbulence"), F.col("c.max_turbulence"), F.col("c.max_lost")
    unsure = F.coalesce((lost >= kept) & (added.isNull() | (added < kept)), F.lit(False))
    joined = s.join(c, same_group("s", "c"), "full")
    return joined.select(*keys, *sums, F.greatest(kept, added).alias("max_turbulence"), unsure.alias("may_have_lost_maximum")).where("tickets > 0")


def file_ledger(raw: DataFrame, known: DataFrame) -> DataFrame:
    """For each landed file, what became of its lines; ``known`` holds the tickets of earlier files."""
    files = ["batch_file", "landed_at"]
    # Dealt by ticket at once, which serves the counts by file and ticket, the order of files and the known tickets alike.
    named = raw.where("ticket_no is not null").select(*files, trim_spaces("ticket_no").alias("ticket_no")).repartition("ticket_no")
    lines = named.groupBy(*files, "ticket_no").agg(F.count("*").alias("lines"))
    in_order = Window.partitionBy("ticket_no").orderBy("landed_at", "batch_file")
    tickets = lines.withColumn("first", F.row_number().over(in_order) == 1)
    tickets = tickets.join(known.select("ticket_no", F.lit(True).alias("known")), "ticket_no", "left")
    is_new = (F.col("first") & F.col("known").isNull()).cast("long")
    counted = tickets.select("batch_file", "landed_at", "lines", F.lit(0).alias("missing"), is_new.alias("new"), (1 - is_new).alias("old"))
    without = raw.where("ticket_no is null").groupBy(*files).agg(F.count("*").alias("lines"))
    without = without.select(*files, "lines", F.col("lines").alias("missing"), F.lit(0), F.lit(0))
    total = {name: F.sum(name).cast("bigint") for name in ("lines", "missing", "new", "old")}
    return counted.union(without).groupBy("batch_file", "landed_at").agg(
        total["lines"].alias("lines_read"), total["missing"].alias("no_ticket_lines"), total["new"].alias("new_tickets"),
        total["old"].alias("replaced_tickets"), (total["lines"] - total["missing"] - total["new"] - total["old"]).alias("merged_lines"),
    )
