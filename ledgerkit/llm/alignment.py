"""Which tokens of two tokenizers stand for the same bytes, and how often the corpus pairs them.

Both tokenizers cut a text into tokens that cover its bytes. Where a token of
each ends at the same byte, a *group* ends; tokens of one group are linked.
Each tokenizer becomes a token-byte incidence matrix in compressed sparse rows,
and products of such matrices find the links:

* tokens by bytes, times bytes by tokens: which tokens overlap;
* token ids by groups, times groups by token ids: which ids share groups.

A word's last token never goes on into the space after it, so each distinct word
is tokenised and multiplied once; a document then adds up its words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerkit.llm.stored import SLICE, stored

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words that a worker remembers before it starts afresh, and the bytes of new words multiplied at a time.
MAX_UNITS = 400_000
MAX_BYTES = 500_000
#: Pair counts looked up where documents are read: those of at least this share of all, so at most the inverse in number.
MIN_SHARE = 2e-6
SPACE_MARK = "▁"


class Csr(NamedTuple):
    """A sparse matrix: row ``i`` has the columns and values from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def csr(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Csr:
    """A matrix from entries in any order; entries at the same place add up."""
    order = np.lexsort((columns, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    first = np.flatnonzero(new)
    summed = np.add.reduceat(values, first) if len(first) else values
    return Csr(np.searchsorted(rows[first], np.arange(n_rows + 1)), columns[first], summed)


def product(a: Csr, b: Csr) -> Csr:
    """``a`` times ``b``, row by row: a row of the result adds up the rows of ``b`` that the row of ``a`` names."""
    sizes = np.diff(b.starts)[a.columns]
    entry = np.repeat(np.arange(len(a.columns)), sizes)
    at = np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + b.starts[a.columns][entry]
    rows = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))[entry]
    return csr(rows, b.columns[at], a.values[entry] * b.values[at], len(a.starts) - 1)


def token_bytes(lengths: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens of these lengths one after the other."""
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return Csr(ends, np.arange(ends[-1]), np.ones(ends[-1], dtype=np.int64))


def bytes_token(lengths: np.ndarray) -> Csr:
    """The transpose of :func:`token_bytes`: each byte has one token."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return Csr(np.arange(len(owner) + 1), owner, np.ones(len(owner), dtype=np.int64))


def overlaps(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Csr:
    """Tokens of one text by tokens of the other: the number of bytes that both cover."""
    return product(token_bytes(a_lengths), bytes_token(b_lengths))


def groups_of(links: Csr) -> tuple[np.ndarray, np.ndarray]:
    """The group of every row and column of an overlap matrix of two tokenisations of the same bytes."""
    rows = np.repeat(np.arange(len(links.starts) - 1), np.diff(links.starts))
    # Links come in byte order. A group ends where the next link has a new token on both sides.
    both = (np.diff(rows) > 0) & (np.diff(links.columns) > 0)
    group = np.concatenate(([0], np.cumsum(both)))[: len(rows)]
    n_columns = int(links.columns[-1]) + 1 if len(links.columns) else 0
    return group[links.starts[:-1]], group[np.searchsorted(links.columns, np.arange(n_columns))]


class Aligned(NamedTuple):
    """Words and their alignment; ``pairs`` has the linked ids of word ``i`` from ``starts[i]`` to ``starts[i + 1]``."""

    counts: np.ndarray
    texts: list[str | None]
    starts: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns words under two tokenizers; a pair of ids is packed as ``a << 32 | b``."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        # Byte-level entries spell each byte as one printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in set(plain))}
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(map(spelled.get, t)) if all(map(spelled.__contains__, t)) else b"" for t in map(names.get, range(max(names) + 1), repeat(""))]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), dtype=np.int64) for x in (self.a_bytes, self.b_bytes))
        self.space = self.b.piece_to_id(SPACE_MARK)
        # A unit is a word with the white space before it. It goes on after white space that some piece joins to what is before.
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b_bytes))]
        joined = "".join(sorted({c for p in pieces if len(p) > 1 for c in re.findall(rf"[{_SPACE}]", p)}))
        if " " in joined or any(re.search(rf"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces):
            raise ValueError("this tokenizer has pieces that go on after a space, so words can't be aligned apart")
        more = rf"(?:[{re.escape(joined)}][{_SPACE}]*[^{_SPACE}]*)*" if joined else ""
        self.units = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+{more}|[{_SPACE}]+")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes((int(piece[3:5], 16),)) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def _b_ids(self, words: list[str]) -> list[list[int]]:
        # The tokenizer puts a space before each text: the word's own first one, or one to take off again.
        found = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [[self.space] if w == " " else ids if w[0] == " " else ids[1:] for w, ids in zip(words, found, strict=True)]

    def align(self, words: list[str]) -> Aligned:
        """Tokens, groups and linked ids of each word. Where a tokenizer doesn't give the word's bytes back, its text is None."""
        ids = [[e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)], self._b_ids(words)]
        raw = [w.encode() for w in words]
        flat, lengths, word_of, good = self._flat(ids, raw)
        if not all(good):
            ids = [[x if ok else [] for x, ok in zip(side, good, strict=True)] for side in ids]
            flat, lengths, word_of, _ = self._flat(ids, [w if ok else b"" for w, ok in zip(raw, good, strict=True)])
        a_group, b_group = groups_of(overlaps(*lengths))
        n_groups = int(a_group[-1]) + 1 if len(a_group) else 0

        # Rows are the ids of a word, so that repeated links within it add up.
        rows, row = np.unique(word_of[0] << 32 | flat[0], return_inverse=True)
        a_ids = csr(row, a_group, np.ones(len(row), dtype=np.int64), len(rows))
        b_ids = csr(b_group, flat[1], np.ones(len(b_group), dtype=np.int64), n_groups)
        shared = product(a_ids, b_ids)
        link_row = rows[np.repeat(np.arange(len(rows)), np.diff(shared.starts))]
        link_word = link_row >> 32

        group_word = np.zeros(n_groups, dtype=np.int64)
        group_word[a_group] = word_of[0]
        n = len(words)
        links = np.bincount(link_word, shared.values, n).astype(np.int64)
        counts = np.stack([*(np.bincount(w, minlength=n) for w in word_of), np.bincount(group_word, minlength=n), links], axis=1)
        return Aligned(counts, self._spell(flat, (a_group, b_group), word_of, good), np.searchsorted(link_word, np.arange(n + 1)),
                       (link_row & 0xFFFFFFFF) << 32 | shared.columns, shared.values)

    def _flat(self, ids: list[list[list[int]]], raw: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids, byte lengths and words of all tokens of each side, and whether both sides give a word's bytes back."""
        numbers, sizes = np.arange(len(raw)), np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        flat, lengths, word_of, whole = [], [], [], True
        for side, table, length in zip(ids, (self.a_bytes, self.b_bytes), (self.a_lengths, self.b_lengths), strict=True):
            every = list(chain.from_iterable(side))
            flat.append(np.array(every, dtype=np.int64))
            lengths.append(length[flat[-1]])
            word_of.append(np.repeat(numbers, np.fromiter(map(len, side), dtype=np.int64, count=len(side))))
            whole &= bool((np.bincount(word_of[-1], lengths[-1], len(raw)) == sizes).all())
            whole = whole and b"".join(map(table.__getitem__, every)) == b"".join(raw)
        if whole:
            return flat, lengths, word_of, [True] * len(raw)
        a, b = ([b"".join(map(t.__getitem__, x)) for x in side] for side, t in zip(ids, (self.a_bytes, self.b_bytes), strict=True))
        return flat, lengths, word_of, [x == y == w for x, y, w in zip(a, b, raw, strict=True)]

    @staticmethod
    def _spell(ids: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray], word_of: list[np.ndarray], good: list[bool]) -> list[str | None]:
        """The groups of each word as ``a1,a2|b1;a3|b2``."""
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        group, word, every = np.concatenate(groups), np.concatenate(word_of), np.concatenate(ids)
        order = np.lexsort((np.arange(len(every)), side, group))
        group, word, side, every = group[order], word[order], side[order], every[order]
        # What follows a token: "," within its side of the group, "|" between the sides, ";" after the group.
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        after = np.where(last, ";", np.where(np.append(side[1:] != side[:-1], True)[: len(side)], "|", ","))
        parts = [f"{i}{x}" for i, x in zip(every.tolist(), after.tolist(), strict=True)]
        ends = np.searchsorted(word, np.arange(len(good) + 1)).tolist()
        return ["".join(parts[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], good, strict=False)]


class Words(dict):
    """Word to its number in the aligned words of a worker; aligned when first met."""

    def __init__(self, aligner: Aligner):
        super().__init__()
        self.aligner = aligner
        self.known = aligner.align([])

    def learn(self, new: list[str]) -> None:
        """Align more words, a bounded number of bytes at a time."""
        parts, batch, size = [self.known], [], 0
        for i, word in enumerate(new):
            self[word] = len(self)
            batch.append(word)
            size += len(word)
            if size > MAX_BYTES or i == len(new) - 1:
                parts.append(self.aligner.align(batch))
                batch, size = [], 0
        shift = np.cumsum([0] + [len(p.pairs) for p in parts])
        self.known = Aligned(
            np.concatenate([p.counts for p in parts]), [t for p in parts for t in p.texts],
            np.concatenate([p.starts[:-1] + s for p, s in zip(parts, shift, strict=False)] + [shift[-1:]]),
            np.concatenate([p.pairs for p in parts]), np.concatenate([p.links for p in parts]),
        )


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


class _Worker:
    """The words that a Python worker has aligned so far."""

    words: Words | None = None

    @classmethod
    def for_texts(cls, aligner: Aligner, units: set[str]) -> Words:
        if cls.words is None or cls.words.aligner is not aligner or len(cls.words) > MAX_UNITS:
            cls.words = Words(aligner)
        new = [u for u in units if u not in cls.words]
        if new:
            cls.words.learn(new)
        return cls.words


def _documents(texts: list[str | None], aligner: Aligner) -> dict[str, pa.Array]:
    """Counts, spelled groups and distinct linked ids of each text."""
    units = [aligner.units.findall(f" {t}") if t else [] for t in texts]
    words = _Worker.for_texts(aligner, {u for found in units for u in found})
    known = words.known
    spelled, at, times, doc = [], [], [], []
    for i, found in enumerate(units):
        numbers = list(map(words.__getitem__, found))
        parts = list(map(known.texts.__getitem__, numbers))
        if not parts or None in parts:
            spelled.append("")
            continue
        spelled.append("".join(parts)[:-1])
        counted = Counter(numbers)
        at.extend(counted)
        times.extend(counted.values())
        doc.extend([i] * len(counted))
    at, times, doc = (np.array(x, dtype=np.int64) for x in (at, times, doc))
    counts = np.zeros((len(texts), 4), dtype=np.int64)
    np.add.at(counts, doc, known.counts[at] * times[:, None])
    # Documents by words, times words by pairs.
    of_words = Csr(np.searchsorted(doc, np.arange(len(texts) + 1)), at, times)
    by_pair = product(of_words, Csr(known.starts, known.pairs, known.links))
    starts = pa.array(by_pair.starts, pa.int32())
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts.T.copy()), strict=True)) | {
        "groups": pa.array(spelled, pa.large_string()),
        "pairs": pa.ListArray.from_arrays(starts, pa.array(by_pair.columns)),
        "times": pa.ListArray.from_arrays(starts, pa.array(by_pair.values)),
    }


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose texts are Python objects at the same time."""
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE // 2):
            yield batch.slice(i, SLICE // 2)


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` by id, with the alignment of its text under two tokenizers.

    ``a_path`` is a byte-level definition for the ``tokenizers`` library, which
    gets the text after a space; ``b_path`` a model for ``sentencepiece``, which
    adds that space itself. Returns ``id_col`` and

    * ``n_a, n_b, n_groups, n_links``: tokens of each, groups, and linked pairs of tokens;
    * ``groups``: token ids by group, as ``a1,a2|b1;a3|b2``, hashed by SHA-256 (empty without tokens);
    * ``n_best``: links whose pair of ids is in as many documents as any pair of its first id;
    * ``count_sum``: over all links, the number of documents that link their pair of ids.

    Null and empty texts, and texts whose bytes a tokenizer doesn't give back,
    have no tokens. Rows with one id are documents of their own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in _slices(batches):
            found = _documents(batch.column("text").to_pylist(), aligner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), *(x.cast(pa.string()) if k == "groups" else x for k, x in found.items())],
                names=["id", "row", *found],
            )

    found = StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    parts = texts.mapInArrow(aligned, StructType([texts.schema["id"], texts.schema["row"], *found]))
    spelled = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    parts = stored(parts.withColumn("groups", spelled), "alignments")

    in_documents = parts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counted = stored(in_documents, "pair-counts")
    first = F.shiftright("pair", 32)
    most = counted.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    ranked = stored(
        counted.join(most, first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "ranked-pairs"
    )
    total = counted.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= total * MIN_SHARE
    frequent = ranked.where(often).orderBy("pair").toPandas()
    keys, n, best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
            at = np.searchsorted(keys, pairs)
            here = np.flatnonzero(at < len(keys))
            here = here[keys[at[here]] == pairs[here]]
            known = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(known[0], row[here], times[here] * best[at[here]])
            np.add.at(known[1], row[here], times[here] * n[at[here]])
            rare = np.ones(len(pairs), dtype=bool)
            rare[here] = False
            starts = pa.array(np.searchsorted(row[rare], np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(x[rare])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, known), *lists], names=["row", "n_best", "count_sum", "pairs", "times"])

    sums = parts.select("row", "pairs", "times").mapInArrow(looked_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")
    sums = stored(sums, "pair-sums")
    rare = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    rest = rare.join(ranked.where(~often), F.col("pairs") == F.col("pair")).select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    summed = sums.select("row", "n_best", "count_sum").union(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return parts.drop("pairs", "times").join(summed, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"
    )
