"""A join without an exchange over tables with a hot key."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerkit.operators.colocated import HEAVY_SHARE, bucket_of, join_colocated, level, write_colocated


def test_a_hot_key_is_spread_and_joined_in_place(spark, scratch_dir):
    # Key 0 has 40% of all rows, one row in fifty has no key, and keys above 499 have no dimension row.
    key = F.when(F.col("id") % 5 < 2, 0).when(F.col("id") % 50 == 4, None).otherwise(F.pmod(F.xxhash64("id"), F.lit(600)))
    source = os.path.join(scratch_dir, "facts")
    spark.range(40_000).select("id", F.when(key.isNotNull(), F.concat(F.lit("k"), key)).alias("fk")).write.parquet(source)
    facts = spark.read.parquet(source)
    dimension = spark.range(500).select(F.concat(F.lit("k"), "id").alias("pk"), F.col("id").alias("value"))
    names = write_colocated(facts, "fk", dimension, "pk", 8, "colocated_test", os.path.join(scratch_dir, "db"))
    rows = [r[0] for r in spark.table(names[0]).groupBy(bucket_of(F.col("slot"), 8)).count().select("count").collect()]
    assert len(rows) == 8 and sum(rows) == 40_000 and max(rows) < 1.5 * 40_000 / 8
    joined = join_colocated(spark, names[0], "fk", names[1], "pk")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    plain = facts.join(dimension, facts["fk"] == dimension["pk"])
    assert joined.exceptAll(plain.select(*joined.columns)).isEmpty() and joined.count() == plain.count()


def test_tables_without_rows(spark, scratch_dir):
    facts, dimension = spark.createDataFrame([], "id long, fk string"), spark.createDataFrame([("a", 1)], "pk string, value int")
    names = write_colocated(facts, "fk", dimension, "pk", 4, "colocated_empty", os.path.join(scratch_dir, "db"))
    assert join_colocated(spark, names[0], "fk", names[1], "pk").isEmpty()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 100), min_size=2, max_size=12), st.lists(st.integers(1, 2_000), max_size=10))
def test_dealing_levels_the_load(loads, heavy):
    dealt = level(loads, enumerate(heavy))
    after = Counter(dict(enumerate(loads)))
    for key, pieces in dealt.items():
        assert pieces[-1][0] == 1
        for before, (upto, bucket) in zip([0, *(p[0] for p in pieces)], pieces, strict=False):
            after[bucket] += round((upto - before) * heavy[key])
    assert sum(after.values()) == sum(loads) + sum(heavy)
    mean = sum(after.values()) / len(loads)
    assert max(after.values()) <= max(max(loads), (1 + HEAVY_SHARE) * (mean + 1) + 1)
