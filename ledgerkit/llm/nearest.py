"""Nearest neighbours with randomly rotated one-bit codes.

A vector's direction is rotated at random and kept as one sign bit per
dimension, with two scalars: its norm, and how well the bits point its way.
From these the distance to a query is estimated with an error bound. Only
vectors that can still be among the nearest by that bound are compared in
full.

Queries meet vectors in blocks: every block of queries sees every block of
vectors once, and each meeting passes on no more than ``k`` rows a query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.stored import stored
from ledgerkit.llm.vectors import count_by_length, matrix, usable

#: Vectors and queries that meet in one task.
VECTOR_BLOCK = 8_192
QUERY_BLOCK = 1_024


@lru_cache(maxsize=4)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, norms, and the cosine between each vector and its code."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors @ rotation(vectors.shape[1], seed) / norms[:, None]
    aligned = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, aligned


def distance_bounds(
    queries: np.ndarray, bits: np.ndarray, norms: np.ndarray, aligned: np.ndarray, seed: int, error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distance of every query to every coded vector."""
    dims = queries.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=dims) * 2.0 - 1) / np.sqrt(dims)
    turned = queries @ rotation(dims, seed)
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    inner = turned @ signs.T * (norms / aligned)
    slack = error * lengths * norms * np.sqrt(np.maximum(1 / aligned**2 - 1, 0) / max(dims - 1, 1))
    middle = lengths**2 + norms**2 - 2 * inner
    return middle - 2 * slack, middle + 2 * slack


def nearest(
    base: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    error: float = 3.0,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest vectors of ``base`` for each query, by Euclidean distance.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller id. ``error`` scales the bound: 3 misses a true neighbour about
    once in a thousand comparisons at worst, more is safer and slower. Vectors
    that are null, zero, or hold null or non-finite components take no part,
    nor do rows without an id; vectors meet only those of equal length. A
    query never finds its own id. Rows that repeat an id count once, with the
    smallest vector.
    """

    def clean(df: DataFrame) -> DataFrame:
        kept = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return kept.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))

    def coded(batches):
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].str.len()):
                bits, norms, aligned = encode(matrix(same["vector"]), seed)
                yield same.assign(code=[b.tobytes() for b in bits], norm=norms, aligned=aligned)

    index = stored(
        clean(base).mapInPandas(coded, "id long, vector array<double>, code binary, norm double, aligned double"),
        "vector-codes",
    )
    asked = stored(clean(queries), "vector-queries")

    def blocks(counts: dict[int, int], size: int):
        most = max(counts.values(), default=1)
        return max(1, -(-most // size))

    n_base, n_asked = blocks(count_by_length(index, "vector"), VECTOR_BLOCK), blocks(count_by_length(asked, "vector"), QUERY_BLOCK)

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            "*", F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    def meet(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(asking):
            vectors = vectors.sort_values("id")
            ids, full, wanted = vectors["id"].to_numpy(), matrix(vectors["vector"]), matrix(asking["vector"])
            bits = np.frombuffer(b"".join(vectors["code"]), np.uint8).reshape(len(ids), -1)
            scalars = vectors["norm"].to_numpy(), vectors["aligned"].to_numpy()
            for at in range(0, len(wanted), 64):
                low, high = distance_bounds(wanted[at : at + 64], bits, *scalars, seed, error)
                for query, vector, lower, upper in zip(asking["id"][at : at + 64], wanted[at : at + 64], low, high, strict=True):
                    others = ids != query
                    upper = upper[others]
                    limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
                    rerank = np.flatnonzero(others & (lower <= limit))
                    exact = np.sqrt(((full[rerank] - vector) ** 2).sum(1))
                    best = np.argsort(exact, kind="stable")[:k]
                    found += zip([query] * len(best), ids[rerank[best]], exact[best], strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["dims", "base_block", "query_block"]
    met = (
        spread(index, "base_block", n_base, "query_block", n_asked).groupBy(*key)
        .cogroup(spread(asked, "query_block", n_asked, "base_block", n_base).groupBy(*key))
        .applyInPandas(meet, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
