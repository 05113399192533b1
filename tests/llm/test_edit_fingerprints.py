"""Edit fingerprints: equal for equal texts, alike after edits, and grouped like a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerkit.llm import edit_fingerprints as ef


def prose(draw, n):
    letters = np.array(list("etaoinshrdlu     "))
    return "".join(draw.choice(letters, n))


def alike(a, b):
    a, b = (np.frombuffer(x, np.uint8).reshape(ef.WALKS, -1) for x in ef.text_fingerprints([a, b]))
    return (a == b).mean(axis=1).max()


def test_few_edits_change_few_samples():
    draw = np.random.default_rng(2)
    for n in (300, 3_000, 100_000):
        near = []
        for _ in range(15):
            text, other = prose(draw, n), prose(draw, n)
            place = int(draw.integers(1, n))
            near.append(alike(text, text[:place] + "put" + text[place + 1 :]))
            assert alike(text, text) == 1
            assert 0.3 < alike(text, text[: n // 2] + other[n // 2 :]) < 0.8
            assert alike(text, other) < 0.2
        assert np.median(near) > 0.85 and np.mean(np.array(near) >= 0.8) > 0.6


def test_odd_texts(spark):
    texts = [None, "", "a", "ab", "é", "🙂🙂", " ", "x" * 200_000, "a"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: bytes(r.fingerprint) for r in ef.fingerprints(rows).collect()}
    assert len(found) == len(texts) and {len(x) for x in found.values()} == {ef.SAMPLES}
    assert found[0] == found[1] == bytes(ef.SAMPLES) and found[2] == found[8] != found[3]
    assert ef.fingerprints(rows.limit(0)).count() == 0


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ef, "GROUP_BLOCK", 20)
    draw = np.random.default_rng(4)
    texts = [None, "", "short", "short"]
    for copies in (1, 2, 5, 60):
        text = prose(draw, 2_000)
        for _ in range(copies):
            p = int(draw.integers(0, 2_000))
            texts.append(text[:p] + "edit" + text[p:])
    prints = ef.fingerprints(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = {r.id: r.component for r in ef.near_duplicates(prints).collect()}
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(texts[i], texts[j]) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root))
    assert ef.near_duplicates(prints.limit(0)).count() == 0


def test_likeness_of_null(spark):
    rows = spark.createDataFrame([(bytes(128), bytes(128)), (None, bytes(128))], "a binary, b binary")
    assert [r[0] for r in rows.select(ef.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, None]


def test_fingerprint_equals_a_walk_step_by_step():
    draw = np.random.default_rng(8)
    texts = [prose(draw, int(n)) for n in (1, 2, 255, 256, 257, 513, 5_000, *draw.integers(1, 600, 60))]
    for text, found in zip(texts, ef.text_fingerprints(texts), strict=True):
        numbers = ef._characters(text).tolist()
        for w in range(ef.WALKS):
            written = []
            for i, kind in enumerate(numbers):
                stay = ef.STAYS[(w * ef.KINDS + kind % ef.KINDS) * ef.STEPS + len(written) % ef.STEPS]
                written += [(kind * 31 + (numbers[i + 1] if i + 1 < len(numbers) else 0)) % 256] * stay
            for sample in range(0, ef.WALK_SAMPLES, 7):
                step = max(s for s in ef.SAMPLED[sample == ef.SAMPLE] if s < len(written))
                assert found[w * ef.WALK_SAMPLES + sample] == written[step]
