"""Fingerprints of texts that stay alike when texts are edited.

A random walk goes over the characters of a text: at each step it writes the
character it stands on, then a coin decides whether it moves on. The coin
depends on the step and the character only, so all texts share it, and two
walks that an insertion or a deletion has put out of step meet again soon
afterwards. Few edits therefore change few of the written characters.

Now and then two walks take long to meet, so every text gets two independent
ones, and the one that agrees better counts.

A fingerprint samples what the walks wrote, at steps that are equal for texts
of equal length and mostly equal for texts of similar length. Near-duplicates
share the samples of some band, and are then compared by all their samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.stored import stored, with_text_columns

SEED = 20_240_229
WALKS = 2
#: Samples of a walk, and of all.
WALK_SAMPLES = 64
SAMPLES = WALKS * WALK_SAMPLES
#: Bands of each walk, of so many samples: texts with 0.8 of a walk's samples in common share a band of it with a probability of 0.96, with 0.9 of 0.999.
BANDS = 8
BAND_SAMPLES = 5
#: Coins repeat after so many steps (a power of two), and are the same for characters of one kind.
STEPS = 1_024
KINDS = 64
#: Characters walked over at a time, and walks from which on it is faster to take them a step at a time together.
BLOCK = 256
TOGETHER = 32
#: Texts no longer than this many steps are sampled over all their length.
LONGEST = 1 << 44
#: Fingerprints that share a band are compared as pairs in a join up to this number, beyond it in blocks.
SMALL_GROUP = 32
GROUP_BLOCK = 4_096


def _stays(draw: np.random.Generator) -> np.ndarray:
    """Steps that the walk stays on a character, by the character's kind and the step it arrives at."""
    moves = draw.random((KINDS, STEPS)) < 0.5
    out = np.zeros((KINDS, STEPS), dtype=np.int64)
    for kind, coins in enumerate(moves):
        heads = np.flatnonzero(coins)
        heads = np.append(heads, heads[0] + STEPS)
        steps = np.arange(STEPS)
        out[kind] = heads[np.searchsorted(heads, steps)] - steps + 1
    return out.ravel()


def _sampled_steps(draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The step that each sample takes, by length: sorted steps, and for each the number of its sample.

    The last of a sample's steps before the end of a walk is equally likely
    anywhere in the walk, and the same for most walks of similar length.
    """
    steps, samples = [], []
    for sample in range(WALK_SAMPLES):
        step = 0
        while step < LONGEST:
            steps.append(step)
            samples.append(sample)
            step = int((step + 1) / (1 - draw.random()))
            step += step == steps[-1]
    order = np.argsort(steps, kind="stable")
    return np.array(steps)[order], np.array(samples)[order]


_draw = np.random.default_rng(SEED)
STAYS = np.concatenate([_stays(_draw) for _ in range(WALKS)])
STAYS_LIST = STAYS.tolist()
SAMPLED, SAMPLE = _sampled_steps(_draw)


def _characters(text: str) -> np.ndarray:
    """A number below 256 for each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 128, points, 128 + (points * np.uint32(2_654_435_761) >> np.uint32(25))).astype(np.uint8)


def _arrivals(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The step at which each walk arrives at each character, and at the one after the last.

    ``rows`` says for each walk and character where its coins are in ``STAYS``.
    """
    mask = STEPS - 1
    if len(rows) >= TOGETHER:
        out = np.empty((rows.shape[1] + 1, len(rows)), dtype=np.int64)
        out[0] = steps
        at = np.empty(len(rows), dtype=np.int64)
        for now, after, coins in zip(out, out[1:], np.ascontiguousarray(rows.T), strict=False):
            np.bitwise_and(now, mask, out=at)
            np.add(at, coins, out=at)
            np.add(now, STAYS.take(at), out=after)
        return np.ascontiguousarray(out.T)
    stays, out = STAYS_LIST, []
    for coins, step in zip(rows, steps.tolist(), strict=True):
        arrived = [step]
        for row in coins.tolist():
            step += stays[row + (step & mask)]
            arrived.append(step)
        out.append(arrived)
    return np.array(out, dtype=np.int64).reshape(len(rows), -1)


def text_fingerprints(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of each text, a sample a byte, walk by walk; zeros for null and empty texts."""
    out = np.zeros((len(texts), WALKS, WALK_SAMPLES), dtype=np.uint8)
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    characters = [_characters(texts[i]) for i in order]
    lengths = np.array(list(map(len, characters)), dtype=np.int64)
    steps = np.zeros((len(order), WALKS), dtype=np.int64)
    begin = 0
    while len(order) and begin < lengths[0]:
        n = int(np.searchsorted(-lengths, -begin))  # texts that go on; they come first
        block = np.zeros((n, BLOCK + 1), dtype=np.uint8)
        for row, text in zip(block, characters, strict=False):
            part = text[begin : begin + BLOCK + 1]
            row[: len(part)] = part
        # Each character is written with the next one, so that few are equal by chance.
        written = block[:, :-1] * np.uint8(31) + block[:, 1:]
        coins = (block[:, None, :-1] % KINDS).astype(np.int64) * STEPS + np.arange(WALKS)[None, :, None] * (KINDS * STEPS)
        arrived = _arrivals(coins.reshape(n * WALKS, BLOCK), steps[:n].ravel())
        ends = np.repeat(np.minimum(lengths[:n] - begin, BLOCK), WALKS)
        last = arrived[np.arange(n * WALKS), ends]
        a, b = np.searchsorted(SAMPLED, arrived[:, 0]), np.searchsorted(SAMPLED, last)
        walk = np.repeat(np.arange(n * WALKS), b - a)
        sampled = np.arange(len(walk)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[walk]
        # One search in the arrivals of all walks, each moved behind those of the walk before.
        apart = int(last.max(initial=0)) + 3 * STEPS * BLOCK
        flat = (arrived + np.arange(n * WALKS)[:, None] * apart).ravel()
        at = np.searchsorted(flat, SAMPLED[sampled] + walk * apart, side="right") - 1 - walk * (BLOCK + 1)
        out[np.array(order)[walk // WALKS], walk % WALKS, SAMPLE[sampled]] = written[walk // WALKS, at]  # a sample's last step stays
        steps[:n] = last.reshape(n, WALKS)
        begin += BLOCK
    return [x.tobytes() for x in out]


def fingerprints(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its text column in place of that column.

    Equal texts have equal fingerprints. Null and empty texts have one of
    zeros. All rows and other columns stay.
    """
    return with_text_columns(docs, text_col, f"`{fingerprint_col}` binary", lambda texts: {fingerprint_col: text_fingerprints(texts)})


def _samples(prints: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(prints), dtype=np.uint8).reshape(-1, WALKS, WALK_SAMPLES)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples of the walk that agrees best."""
    return (a == b).mean(axis=2).max(axis=1)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of samples that two fingerprints have in common, in the walk that agrees better; null if one is null."""
    both = a.notna() & b.notna()
    out = np.full(len(a), np.nan)
    out[both] = _alike(_samples(a[both]), _samples(b[both]))
    return pd.Series(out).astype("Float64").mask(~both.to_numpy())


def _spanning_links(prints: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links between fingerprints with a likeness of ``least`` or more that connect all that such links connect."""
    left = np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _alike(prints[left], prints[at]) >= least
            yield from ((at, x) for x in left[near])
            queue += list(left[near])
            left = left[~near]


def near_duplicates(prints: DataFrame, min_likeness: float = 0.8, id_col: str = "doc_id", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``id, fingerprint, component`` of every row: the smallest id of all that links reach.

    Fingerprints that share all samples of a band are compared, and linked if
    they are alike enough. Equal fingerprints are one, so copies cost nothing.
    Null fingerprints are left out; null ids name a group only if it has no other.
    """
    rows = prints.where(F.col(fingerprint_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(fingerprint_col).alias("fingerprint"))
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.min("id").alias("least")).withColumn("node", F.xxhash64("fingerprint")), "distinct-prints"
    )
    taken = [w * WALK_SAMPLES + i for w in range(WALKS) for i in range(BANDS * BAND_SAMPLES)]
    taken = np.reshape(taken, (-1, BAND_SAMPLES))  # samples are independent of each other, so neighbours will do
    bands = F.array(*(
        F.xxhash64(F.lit(i), *(F.substring("fingerprint", int(k) + 1, 1) for k in band)) for i, band in enumerate(taken)
    ))
    keyed = distinct.select("node", F.explode(bands).alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = keyed.join(shared, "key").join(distinct.select("node", "fingerprint"), "node")
    few = members.where(F.col("n") <= SMALL_GROUP)
    a, b = few.select("key", F.col("node").alias("a"), F.col("fingerprint").alias("x")), few.select("key", F.col("node").alias("b"), F.col("fingerprint").alias("y"))
    pairs = a.join(b, "key").where("a < b").dropDuplicates(["a", "b"]).where(likeness("x", "y") >= min_likeness).select("a", "b")

    blocks = F.ceil(F.col("n") / GROUP_BLOCK).cast("int")
    own = F.pmod(F.col("node"), blocks).cast("int")
    many = members.where(F.col("n") > SMALL_GROUP).select("key", "node", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    many = many.select("key", "node", "fingerprint", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        links = np.array(list(_spanning_links(_samples(group["fingerprint"]), min_likeness)), dtype=np.int64).reshape(-1, 2)
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    links = pairs.union(many.groupBy("key", "i", "j").applyInPandas(tree, "a long, b long"))
    roots = connected_components(links, "a", "b")
    grouped = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component"))
    return rows.join(grouped.join(names, "root").select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")
