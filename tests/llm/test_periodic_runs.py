"""Periodic runs against a search of every period."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np

from ledgerkit.llm.periodic_runs import WORD, periodic_runs, z_function


def brute_force(text):
    words = WORD.findall(text or "")
    n, runs = len(words), {}
    for q in range(1, n // 3 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i + q - start
                if length >= max(24, 3 * q):
                    runs.setdefault((start, length), q)  # a longer period of the same stretch isn't its smallest
                start = i + 1
    found = sorted((s, n, q) for (s, n), q in runs.items())
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found)]
    best = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(found, key=lambda r: (r[0], r[2])))
    top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return len(found), *top, hashlib.sha256(listed.encode()).hexdigest(), " ".join(kept)


def texts():
    draw = np.random.default_rng(5)

    def some(n, of):
        return [str(x) for x in draw.integers(0, of, n)]

    yield from (None, "", " \t\n", "a", "a " * 23, "a " * 24, "a\x0bb\x1cc " * 40, "\xa0 x " * 30)
    yield " ".join(["x"] * 1000 + some(50, 1000) + ["y", "z"] * 300)
    for _ in range(100):
        parts = []
        for _ in range(draw.integers(1, 5)):
            unit = some(draw.integers(1, 60), draw.integers(2, 500))
            times = draw.integers(1, 9)
            parts += some(draw.integers(0, 40), 500) + (unit * times)[: draw.integers(1, len(unit) * times + 1)]
        if draw.random() < 0.3:
            parts = parts * 3  # runs within the period of a longer run
        yield " ".join(parts)
    for _ in range(20):
        yield " ".join(some(300, 2))


def test_runs_equal_brute_force(spark):
    every = list(texts())
    rows = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(every)], "doc_id long, text string, words string, row int, id string")
    found = {r.doc_id: tuple(r)[1:] for r in periodic_runs(rows).collect()}
    assert len(found) == len(every)
    for i, text in enumerate(every):
        assert found[i] == brute_force(text), text
    assert sum(r[0] for r in found.values()) > 100


def test_no_rows_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "b " * 30)] * 2, "doc_id long, text string")
    assert [r.period for r in periodic_runs(rows).collect()] == [1, 1]
    assert periodic_runs(rows.limit(0)).count() == 0


def test_z_function():
    words = [1, 1, 2, 1, 1, 2, 1, 3]
    assert z_function(words, 8) == [8, 1, 0, 4, 1, 0, 1, 0]
