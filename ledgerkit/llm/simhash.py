"""Near-duplicate documents by SimHash fingerprints.

Every fingerprint has a table row of its Hamming distances to a set of fixed
reference fingerprints. Two fingerprints within ``d`` bits differ by at most
``d`` in each of these distances, so pairs with a larger difference anywhere
are discarded and only the survivors are compared bit by bit. Pairs worth that
look are those that agree on some bands of bits: with ``d + k`` bands, ``d``
differing bits leave at least ``k`` bands equal.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.stored import stored, with_text_columns

#: Shingles hashed at a time.
BLOCK = 65_536
#: Fingerprints that share a band key and are still joined as plain pairs.
SMALL_GROUP = 32
#: Fingerprints of a larger group that are compared in one task.
GROUP_BLOCK = 8_192
#: Reference fingerprints for the distance table, drawn once from a fixed seed.
REFERENCES = np.random.default_rng(20).integers(-(2**63), 2**63, 12, dtype=np.int64)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of ``text`` over word shingles, as a signed integer.

    ASCII letters count as lower case, words lie between ASCII white space, a
    text with fewer than ``shingle`` words is one shingle. Bit i is set when
    it is set in more than half of the shingles' XXH64 hashes. No words: 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(shingle, len(found))
    n = len(found) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = found[start : start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        digests = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(seed))), np.uint8)
        ones += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints linked within ``max_bits``, directly or by others.

    A breadth-first search gives each fingerprint at most one link to an
    earlier one, so a dense group yields a tree instead of all its pairs.
    """
    prints = prints.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    table = np.bitwise_count(prints[:, None] ^ REFERENCES.view(np.uint64)[None, :]).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.abs(table[left] - table[at]).max(1) <= max_bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
            links += [(at, x) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def _band_keys(bits: Column, n: int, max_bits: int) -> Column:
    """One key per set of bands that two close fingerprints may have in common.

    The number of equal bands asked for grows with ``n``, the number of
    fingerprints, so that a key stays rare among unrelated ones.
    """
    equal = next((k for k in range(1, 5) if 2 ** (64 * k // (max_bits + k)) >= n), 5)
    edges = np.linspace(0, 64, max_bits + equal + 1).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [m - 2**64 if m >= 2**63 else m for m in (sum(c) for c in combinations(masks, equal))]
    return F.array(*(F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) at most ``max_bits`` apart.

    All pairs of small groups are given; a group whose fingerprints share a
    key in large numbers gives a spanning tree, which connects the same ones.
    """
    n = prints.count()
    keyed = prints.select("bits", F.explode(_band_keys(F.col("bits"), n, max_bits)).alias("key"))
    sizes = stored(keyed.groupBy("key").count().where("count > 1"), "band-sizes")

    # The distance table is filled in after the rows have moved to their keys.
    distances = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(int(r)))).alias(f"d{i}") for i, r in enumerate(REFERENCES)]
    few = keyed.join(sizes.where(F.col("count") <= SMALL_GROUP).select("key"), "key").select("key", "bits", *distances)
    a, b = few.alias("a"), few.alias("b")
    close = F.col("a.bits") < F.col("b.bits")
    for i in range(len(REFERENCES)):
        close &= F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_bits
    close &= F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & close).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))

    blocks = F.ceil(F.col("count") / GROUP_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    many = (
        keyed.join(sizes.where(F.col("count") > SMALL_GROUP), "key")
        .select("key", "bits", blocks.alias("blocks"))
        .select("key", "bits", own.alias("own"), other)
        .select("key", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        bits = group["bits"].to_numpy()
        links = np.array(spanning_links(bits, max_bits), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": bits[links[:, 0]], "b": bits[links[:, 1]]})

    return pairs.union(many.groupBy("key", "i", "j").applyInPandas(tree, "a long, b long"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Every row of ``docs`` by id, with its fingerprint and the smallest id of its near-duplicate group.

    Returns ``id, bits`` (signed) and ``component``. Documents are linked when
    their fingerprints differ in at most ``max_bits`` bits; a group holds all
    that links reach. Null and blank texts have fingerprint 0 and are linked
    like any other. Repeated ids give repeated rows; null ids never name a
    group unless all its ids are null.
    """

    def hashed(texts: list) -> dict:
        return {"bits": np.array([fingerprint(t, shingle) for t in texts], dtype=np.int64)}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(with_text_columns(texts, "text", "bits long", hashed), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits), "a", "b")
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    names = grouped.groupBy("root").agg(F.min("least").alias("component"))
    named = stored(grouped.join(names, "root").select("bits", "component"), "fingerprint-groups")
    return prints.join(named, "bits").select("id", "bits", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are one document, of which one row stays. Rows
    without an id can't be told apart, so all of them stay.
    """
    found = near_duplicates(docs, id_col, text_col)
    kept = found.where("id = component").select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    one = rows.join(kept, "id", "left_semi").groupBy("id").agg(F.min_by("row", "hash").alias("row"))
    return one.select("row.*").union(docs.where(F.col(id_col).isNull()))
