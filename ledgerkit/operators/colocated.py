"""Two tables laid out for a join that moves no data, however skewed the key.

Bucketing on the join key alone puts all rows of a hot key into one bucket.
Here every row has a ``slot``, and the tables are bucketed on that. A light key
has one slot, its hash. A heavy key has one in each of as many buckets as level
the load, and its dimension row is copied to each of them.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT = "slot"
#: A key is heavy with more than this share of a bucket's mean number of rows. So there are at most
#: ``1 / HEAVY_SHARE`` heavy keys for each bucket.
HEAVY_SHARE = 0.02


def slot_values(spark: SparkSession, buckets: int, each: int) -> dict[int, list[int]]:
    """For each bucket, at least ``each`` numbers that Spark's bucketing puts there."""
    tried = spark.range(buckets * (2 * each + 40)).groupBy(bucket_of(F.col("id"), buckets)).agg(F.collect_list("id"))
    return dict(tried.collect())


def bucket_of(slot: Column, buckets: int) -> Column:
    """The bucket that Spark puts a slot in."""
    return F.pmod(F.hash(slot), F.lit(buckets))


def level(loads: list[int], heavy: Iterable[tuple[object, int]]) -> dict[object, list[tuple[float, int]]]:
    """Deal heavy keys over buckets that already hold ``loads`` rows.

    Each key gets a list of ``(share up to here, bucket)``. A key goes to the
    emptiest bucket, and what exceeds the mean there to the next one.
    """
    heavy = sorted(heavy, key=lambda kn: (-kn[1], str(kn[0])))
    mean = -(-(sum(loads) + sum(n for _, n in heavy)) // len(loads))
    queue = [(n, b) for b, n in enumerate(loads)]
    heapq.heapify(queue)
    dealt = {}
    for key, rows in heavy:
        left, pieces = rows, []
        while left:
            load, bucket = heapq.heappop(queue)
            # Small overhangs stay, so that no key is split for a few rows.
            room = mean - load
            taken = left if left <= room + HEAVY_SHARE * mean else max(1, room)
            left -= taken
            pieces.append(((rows - left) / rows, bucket))
            heapq.heappush(queue, (load + taken, bucket))
        dealt[key] = pieces
    return dealt


def write_colocated(
    facts: DataFrame, fact_key: str, dimension: DataFrame, dimension_key: str, buckets: int, database: str, location: str
) -> tuple[str, str]:
    """Write both tables, bucketed on ``slot`` and sorted on the key; returns their names.

    The facts keep their rows. Those without a key are spread evenly. A
    dimension row is stored once for each bucket that holds facts of its key.
    Read the facts from stored files: a row's place within them decides where
    rows of a heavy key go.
    """
    spark = facts.sparkSession
    own = F.xxhash64("key")
    counts = facts.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("key")).agg(F.count("*").alias("rows")).persist()
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    is_heavy = F.col("rows") > HEAVY_SHARE * total / buckets
    light = dict(counts.where(~is_heavy).groupBy(bucket_of(own, buckets)).agg(F.sum("rows")).collect())
    dealt = level([light.get(b, 0) for b in range(buckets)], [tuple(r) for r in counts.where(is_heavy).collect()])
    counts.unpersist()

    used = Counter(b for found in dealt.values() for _, b in found)
    free = slot_values(spark, buckets, max(used.values(), default=0))
    kind = facts.schema[fact_key].dataType.simpleString()
    pieces = spark.createDataFrame(
        [(k, [(upto, free[b].pop()) for upto, b in found]) for k, found in dealt.items()],
        f"key {kind}, pieces array<struct<upto: double, slot: long>>",
    )

    placed = facts.withColumn("key", F.col(fact_key)).withColumn("draw", F.rand(11)).join(F.broadcast(pieces), "key", "left")
    mine = F.filter("pieces", lambda p: p["upto"] > F.col("draw"))[0]["slot"]
    anywhere = F.when(F.col("key").isNull(), F.xxhash64("draw"))
    rows = placed.withColumn(SLOT, F.coalesce(mine, anywhere, own)).select(SLOT, *facts.columns)

    copied = dimension.withColumn("key", F.col(dimension_key)).join(F.broadcast(pieces), "key", "left")
    copies = copied.withColumn(SLOT, F.explode(F.coalesce("pieces.slot", F.array(own)))).select(SLOT, *dimension.columns)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = f"{database}.facts", f"{database}.dimension"
    for name, table, key in zip(names, (rows, copies), (fact_key, dimension_key), strict=True):
        writer = table.repartition(buckets, SLOT).write.format("parquet").bucketBy(buckets, SLOT).sortBy(SLOT, key)
        writer.saveAsTable(name)
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    return names


def join_colocated(spark: SparkSession, facts: str, fact_key: str, dimension: str, dimension_key: str) -> DataFrame:
    """Facts with their dimension row, bucket by bucket and without an exchange."""
    f, d = spark.table(facts), spark.table(dimension).hint("merge")
    # The tables are bucketed on the slot alone, so that has to be the only key of the join. Two keys with equal slots
    # are told apart by comparing, in a form that doesn't make the keys a part of it.
    same = (f[fact_key] <= d[dimension_key]) & (f[fact_key] >= d[dimension_key])
    return f.join(d, (f[SLOT] == d[SLOT]) & same).drop(SLOT)
