"""Mixing sources to target weights by whole documents.

Each source gets a target in words. Documents are counted by exact length; a
source takes all its documents as often as the target allows, an even share
of every length for most of the rest, and a bounded-knapsack search over the
leftover documents for the last words. A seeded lottery then picks as many
documents of each length as the counts ask for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.stored import stored
from ledgerkit.operators.joins import join_dimension

#: Words: what runs of anything but ASCII white space count as.
WORD = r"[^\x20\x09-\x0D]+"
#: The search settles the last so many words exactly.
EXACT_WORDS = 20_000
#: Leading bits of the lottery number by which a length's documents are counted in parts, so that no task ranks them all.
PART_BITS = 10
#: No document is taken more often than this.
MAX_COPIES = 2


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Weights go round the sources in code-point order, null last. Together the
    targets are ``share`` times all sizes; none exceeds twice its source, and
    what a full source can't use goes to the others by weight.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    all_sources = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * MAX_COPIES)
        .withColumn("need", F.col("most") / F.col("weight"))
        .withColumn("rate", (F.sum("source_size").over(all_sources) * share - full_before) / F.sum("weight").over(after))
        # Sources fill up in order of need; the first that doesn't sets the rate for the rest.
        .withColumn("open_at", F.min(F.when(F.col("need") > F.col("rate"), F.col("need"))).over(all_sources))
        .withColumn("final", F.max(F.when(F.col("need") == F.col("open_at"), F.col("rate"))).over(all_sources))
        .select(
            "source", "source_size",
            F.least(F.col("most"), F.coalesce(F.col("final") * F.col("weight"), F.col("most"))).cast("double").alias("target"),
        )
    )


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``, or just below."""
    total = int(lengths @ counts)
    take = np.zeros(len(lengths), np.int64)
    if budget <= 0 or total == 0:
        return take
    take = np.minimum(counts, (counts * (budget / total)).astype(np.int64))
    left = budget - int(take @ lengths)
    for i in np.argsort(-lengths):
        if left > EXACT_WORDS and lengths[i]:
            more = min(int(counts[i] - take[i]), (left - EXACT_WORDS // 2) // int(lengths[i]))
            take[i] += max(0, more)
            left -= max(0, more) * int(lengths[i])
    # Bit w of `reach` is set when some choice of leftover documents has w words.
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in np.argsort(-lengths):
        length, spare, part = int(lengths[i]), int(counts[i] - take[i]), 1
        while length and spare and length <= left and not reach >> left & 1:
            part = min(part, spare)
            steps.append((i, part, reach))
            reach |= reach << length * part & mask
            spare, part = spare - part, part * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(lengths[i])
    return take


def length_plan(sized: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """For each source and length: copies of every document, and the lottery numbers that win one more.

    ``sized`` has ``source`` (a struct, so that null sources match), ``size``
    and ``lottery``.
    """
    part = F.shiftrightunsigned("lottery", 63 - PART_BITS).cast("int")
    key = ["source", "size"]
    counts = stored(sized.groupBy(*key, part.alias("part")).count(), "length-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    targets = source_targets(totals.select("source.source", "source_size"), weights, share)
    targets = targets.select(F.struct("source").alias("source"), "source_size", "target")
    histogram = counts.groupBy(*key).agg(F.sum("count").alias("docs")).join(targets, "source")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        copies = min(MAX_COPIES, int(target // total)) if total else 1
        budget = round(target - copies * total) if copies < MAX_COPIES else 0
        winners = fill_budget(group["size"].to_numpy(), group["docs"].to_numpy(), budget)
        return group[["size", "source_size", "target"]].assign(
            source=group["source_name"], copies=copies, winners=winners
        )

    flat = histogram.select(F.col("source.source").alias("source_name"), "size", "docs", "source_size", "target")
    schema = "size long, source_size long, target double, source string, copies int, winners long"
    plans = stored(
        flat.groupBy("source_name").applyInPandas(plan, schema).withColumn("source", F.struct("source")), "length-plan"
    )

    # The winners are the lowest lottery numbers: find the part that holds the last of them, then rank only that part.
    upto = F.sum("count").over(Window.partitionBy(*key).orderBy("part"))
    last = (
        counts.withColumn("upto", upto)
        .join(plans.select(*key, "winners"), key)
        .where("upto >= winners and upto - count < winners")
        .select(*key, "part", (F.col("winners") - F.col("upto") + F.col("count")).alias("place"))
    )
    rank = F.row_number().over(Window.partitionBy(*key, "part").orderBy("lottery"))
    cutoffs = (
        sized.withColumn("part", part).join(last, [*key, "part"]).withColumn("rank", rank)
        .where("rank = place").select(*key, F.col("lottery").alias("cutoff"))
    )
    return stored(plans.join(cutoffs, key, "left"), "length-plan")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    seed: int = 11,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How often each document enters the mix.

    Returns a struct ``row`` of the columns in ``keep``, with ``id, size`` (in
    words), ``source_size, target`` and ``copies`` (0 to 2). A null text has no
    words; documents without words enter as often as their source's base.
    Null sources form a source of their own. Rows that share an id share its
    lottery number, so they win or lose together. The same rows and seed
    always give the same mix.
    """
    row = F.struct(*keep) if keep else F.struct(F.col(id_col))
    positive = F.lit(2**63 - 1)
    rows = docs.select(
        row.alias("row"),
        F.col(id_col).alias("id"),
        F.struct(F.col(source_col).cast("string").alias("source")).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col).bitwiseAND(positive).alias("lottery"),
    )
    sized = stored(rows.select("source", "size", "lottery", "id"), "document-sizes")
    plans = length_plan(sized, weights, share)
    joined = (rows if keep else sized.withColumn("row", F.struct("id"))).alias("d")
    wins = F.coalesce((F.col("lottery") <= F.col("cutoff")).cast("int"), F.lit(0))
    return join_dimension(joined, plans, ["source", "size"]).select(
        "row", "id", "size", "source_size", "target", (F.col("copies") + wins).alias("copies")
    )
