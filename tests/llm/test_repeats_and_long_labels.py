"""Vectors that share an id, many cells, empty tables, and labelled texts of any length."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from ledgerkit.llm import embedding_dups
from ledgerkit.llm.labelled import MAX_TRAINING_CHARS, held_out, training_sample

VECTORS = "vec_id long, embedding array<double>, label int"


def test_vectors_under_one_id_have_their_own_links(spark):
    rows = [(7, [1.0, 0.0], 0), (7, [0.0, 1.0], 0), (3, [0.0, 2.0], 0), (9, [1.0, 0.01], 0), (9, [1.0, 0.01], 0)]
    found = embedding_dups.near_duplicates(spark.createDataFrame(rows, VECTORS))
    assert sorted(tuple(r) for r in found.collect()) == [(3, 1, 3), (7, 1, 3), (7, 2, 7), (9, 2, 7), (9, 2, 7)]


def test_no_vectors(spark):
    found = embedding_dups.near_duplicates(spark.createDataFrame([], VECTORS))
    assert found.columns == ["id", "n_links", "component"] and found.isEmpty()


def test_cells_in_small_steps_are_the_same(monkeypatch):
    points = embedding_dups.unit(np.random.default_rng(1).standard_normal((200, 8)))
    whole = embedding_dups.fit_centres(points, 20)
    monkeypatch.setattr(embedding_dups, "COSINES", 60)
    assert np.allclose(embedding_dups.fit_centres(points, 20), whole)


def test_long_labelled_texts_train_from_beginning_to_end(spark):
    long = "".join(f"{i:09d} " for i in range(100_000))
    ids = [r.id for r in spark.range(20).where(~held_out("id")).collect()]
    docs = spark.createDataFrame([(ids[0], long), (ids[1], "short"), (ids[2], None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in ids[:3]], "doc_id long, toxic int")
    texts = sorted(training_sample(docs, labels, "toxic", 10)["text"], key=len)
    assert texts[:2] == ["", "short"] and len(texts[2]) == MAX_TRAINING_CHARS
    assert texts[2].startswith(long[:4_000]) and texts[2].endswith(long[-4_000:])


def test_embeddings_are_stored_once_however_many_cells_they_are_compared_in(spark, monkeypatch):
    monkeypatch.setattr(embedding_dups, "CELL_VECTORS", 20)
    monkeypatch.setattr(embedding_dups, "BLOCK", 16)
    held = []

    def stored(df, label):
        table = keep(df, label)
        if "nodes" in table.columns:
            held.append(table.agg(F.sum(F.length("nodes") / 8)).first()[0])
        elif "vector" in table.columns:
            held.append(table.count())
        return table

    keep = embedding_dups.stored
    monkeypatch.setattr(embedding_dups, "stored", stored)
    points = np.random.default_rng(2).standard_normal((200, 16))
    points[100:] = points[:100] * 3 + 0.01
    found = embedding_dups.near_duplicates(spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], VECTORS))
    assert {(r.id, r.n_links, r.component) for r in found.collect()} == {(i, 1, i % 100) for i in range(200)}
    assert held and max(held) == 200
