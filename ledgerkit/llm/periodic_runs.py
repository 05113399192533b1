"""Stretches of text that repeat themselves periodically, and texts without the repetition.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends, long enough to count. Documents are
cut into tiles, one set for each octave of periods, whose windows overlap and
grow with the period, so that a very long document is solved by many tasks:

* each tile looks across the boundary in its middle. Z-functions of its two
  halves tell, for every period of the octave, how far words repeat to the
  right and to the left of the boundary;
* any run crosses at least one boundary of its octave with a whole period to
  spare, and fragments from neighbouring tiles overlap by a period or more. A
  shuffle by document and period therefore stitches them into whole runs.

Tiles without any repeated sequence of words hold no run and are never made.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerkit.llm.stored import SLICE, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least this many words and periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words in the sequences whose repetition calls for a tile. A run repeats some after each period, as it is longer than a period by twice as many.
GRAM = 8
#: Largest period of the first octave; each later one goes up to twice the period before.
FIRST_OCTAVE = 8
#: Tiles passed on at a time.
TILES = 2_000


def z_function(words: list[int], n: int) -> list[int]:
    """For each of the first ``n`` positions, how many words from there on equal the beginning of ``words``."""
    z, left, right, end = [len(words)] + [0] * (n - 1), 0, 0, len(words)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < end and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def fragments(tile: list[int], middle: int, low: int, high: int) -> list[tuple[int, int, int]]:
    """``period, start, end`` of the runs, as far as the tile shows them, that cross its middle with a period over ``low`` up to ``high``.

    A stretch whose smallest period is shorter belongs to that period only.
    """
    high = min(high, len(tile) - middle)
    if high < 1:
        return []
    ahead = z_function(tile[middle:], high + 1)
    # Backwards from the middle, compared with backwards from a period after it.
    back = tile[:middle][::-1]
    behind = z_function([*back, -1, *tile[: middle + high][::-1]], len(back) + high + 2)
    found: dict[int, tuple[int, int]] = {}
    for q in range(1, high + 1):
        start = middle - behind[len(back) + 1 + high - q]
        end = middle + q + ahead[q]
        if end - start >= max(2 * q, MIN_WORDS) and all(q % p or found[p] != (start, end) for p in found):
            found[q] = (start, end)
    return [(q, *at) for q, at in found.items() if q > low]


def half_width(high: int) -> int:
    """How far a tile for periods up to ``high`` reaches on each side of its middle; twice the distance between middles."""
    return 2 * max(high, 2 * FIRST_OCTAVE)


def tile_middles(previous: np.ndarray, n: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``low, high, middles`` of the tiles of each octave that may hold a run of a document with ``n`` words.

    ``previous`` is the distance from each sequence of GRAM words back to the
    same one, or 0. A tile is left out if it has no such distance within the
    octave's periods, or if one shorter period runs through all of it.
    """
    low, high = 0, FIRST_OCTAVE
    changes = np.concatenate(([0], np.cumsum(previous[1:] != previous[:-1]), [0]))
    changes[-1] = changes[-2]
    while MIN_PERIODS * max(low + 1, 1) <= n:
        half = half_width(high)
        near = np.concatenate(([0], np.cumsum((previous > 0) & (previous <= high))))
        middles = np.arange(0, n, half // 2)
        a = np.clip(middles - half, 0, len(previous))
        b = np.clip(middles + half - GRAM + 1, 0, len(previous))
        wanted = near[b] > near[a]
        same = (b > a) & (changes[np.maximum(b - 1, 0)] == changes[np.minimum(a, len(changes) - 1)])
        first = previous[np.minimum(a, len(previous) - 1)]
        wanted &= ~(same & (first > 0) & (first <= low))
        yield low, high, middles[wanted]
        low, high = high, 2 * high


def _previous_distances(ids: np.ndarray) -> np.ndarray:
    """Distance from every sequence of GRAM words back to the same sequence, or 0."""
    n = len(ids) - GRAM + 1
    if n < 2:
        return np.zeros(0, dtype=np.int64)
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM):
        hashes = (hashes ^ ids[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(n, dtype=np.int64)
    out[order[1:][same]] = (order[1:] - order[:-1])[same]
    return out


def _tiles(text: str | None) -> Iterator[tuple[int, int, int, int, bytes]]:
    """``offset, middle, low, high, words`` of every tile of a text that may hold a run, words as packed numbers."""
    words = WORD.findall(text or "")
    if len(words) < MIN_WORDS:
        return
    number: defaultdict[str, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int32, count=len(words))
    if len(number) == len(words):
        return
    previous = _previous_distances(ids)
    if not previous.any():
        return
    for low, high, middles in tile_middles(previous, len(ids)):
        half = half_width(high)
        for middle in middles.tolist():
            offset = max(0, middle - half)
            yield offset, middle - offset, low, high, ids[offset : middle + half].tobytes()


def describe(text: str | None, runs: list[tuple[int, int, int]]) -> tuple:
    """Digest columns of a text and its runs, each ``start, length, period``."""
    words = WORD.findall(text or "")
    if not runs:
        best, kept = (None,) * 4, words
    else:
        runs = sorted((s, n, q) for s, n, q in runs)
        s, n, q = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
        best = s, n, q, 1000 * n // q
        keep = np.ones(len(words) + 1, dtype=np.int64)
        for s, n, q in runs:
            keep[s + q : s + n] = 0
        kept = [w for w, k in zip(words, keep.tolist(), strict=False) if k]
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), " ".join(kept)


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", collapsed_col: str = "collapsed", digest: bool = False
) -> DataFrame:
    """Every row of ``docs`` by id, with the periodic runs of its words and its text without their repetition.

    Returns ``id_col`` and

    * ``n_runs``; ``start, length, period, exponent_milli`` of the run with the most periods
      (then the first, then the shortest period), null without a run;
    * ``runs_sha256``: of ``start,length,period`` of all runs, a line each, by start and period;
    * ``collapsed_col``: the words joined by one space, without those that only repeat a period of some run;
      with ``digest``, the SHA-256 of that text, so that texts without runs are never stored.

    Words lie between ASCII white space and are numbered from 0. Null, blank
    and short texts have no runs. Rows that share an id are texts of their own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    finish = (lambda text: hashlib.sha256(text.encode()).hexdigest()) if digest else str
    made = StructType.fromDDL("has_tiles boolean, offset long, middle int, low int, high int, words binary")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tiles of each text as rows without text, and each text: as it is if it has tiles, else in its final form."""

        def tiles(row: int) -> pa.RecordBatch:
            n, columns = len(waiting), list(zip(*waiting, strict=True))
            fixed = [pa.nulls(n, batch.schema.field("id").type), pa.array([row] * n, pa.int64()), pa.nulls(n, pa.string()), pa.nulls(n, pa.bool_())]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays(fixed + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        names = ["id", "row", "text", *made.names]
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            with_tiles, kept = [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                waiting, any_tile = [], False
                for tile in _tiles(text):
                    any_tile = True
                    waiting.append(tile)
                    if len(waiting) == TILES:
                        yield tiles(row)
                        waiting = []
                if waiting:
                    yield tiles(row)
                with_tiles.append(any_tile)
                kept.append(text if any_tile else finish(" ".join(WORD.findall(text or ""))))
            n = batch.num_rows
            rest = [pa.nulls(n, t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(kept, pa.string()), pa.array(with_tiles), *rest], names=names)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                (row, q, offset + start, offset + end)
                for row, offset, middle, low, high, words in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for q, start, end in fragments(np.frombuffer(words, np.int32).tolist(), middle, low, high)
            ]
            columns = np.array(out, dtype=np.int64).reshape(-1, 4).T.copy()
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["row", "period", "start", "end"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            runs = [[(r["start"], r["length"], r["period"]) for r in rs or []] for rs in batch.column("runs").to_pylist()]
            found = [(*x, finish(text)) for *x, text in map(describe, batch.column("text").to_pylist(), runs)]
            found = list(zip(*found, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(found, kinds, strict=True))], names=["id", *digests.names])

    scanned = stored(texts.mapInArrow(scan, StructType([*texts.schema, *made])), "run-tiles")
    tiles = scanned.where("words is not null").select("row", "offset", "middle", "low", "high", "words")
    # Long documents leave many tiles in one task's file, so they are dealt out anew.
    pieces = tiles.repartition("row", "offset").mapInArrow(solve, "row long, period long, start long, end long")

    by_start = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new_run = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("long")
    numbered = pieces.distinct().withColumn("new", new_run).withColumn("run", F.sum("new").over(by_start))
    whole = numbered.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    long_enough = whole.where((length >= MIN_WORDS) & (length >= MIN_PERIODS * F.col("period")))
    runs = long_enough.groupBy("row", "start", length.alias("length")).agg(F.min("period").alias("period"))
    listed = runs.groupBy("row").agg(F.collect_list(F.struct("start", "length", "period")).alias("runs"))

    digests = StructType.fromDDL(f"n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, `{collapsed_col}` string")
    kept = scanned.where("has_tiles is not null")
    joined = kept.where("has_tiles").select("id", "row", "text").join(listed, "row", "left").select("id", "text", "runs")
    nothing = [F.lit(0).cast("long"), *[F.lit(None).cast("long")] * 4, F.lit(hashlib.sha256(b"").hexdigest()), F.col("text")]
    without = kept.where("not has_tiles").select("id", *(c.alias(n) for c, n in zip(nothing, digests.names, strict=True)))
    return joined.mapInArrow(summarise, StructType([texts.schema["id"], *digests])).union(without).withColumnRenamed("id", id_col)
