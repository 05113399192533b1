"""Near-duplicate embeddings, compared in blocks that follow the cells of a spherical k-means.

Vectors of one label are sorted by the cell of their nearest centre and packed
into blocks. Every two blocks of a label are compared once, but only those
vectors of one that could be close to the other: all of a block lies within an
angle of its middle, so anything farther from there than that and the angle of
a link has no link to it. No link is lost. Packed blocks are read again for
each comparison and never copied, so disk use grows with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.stored import stored
from ledgerkit.llm.vectors import matrix, usable
from ledgerkit.operators.layout import file_count

#: Vectors that the centres are fitted on: this many, and more where there are many cells.
FIT_VECTORS = 8_192
FIT_VECTORS_PER_CELL = 16
#: Vectors of a label in a cell to aim for. There are as many cells as that takes for the labels that most vectors have.
CELL_VECTORS = 10_000
#: Cosines between vectors and centres held at a time.
COSINES = 4_000_000
#: Vectors on either side of a comparison.
BLOCK = 2_048
#: Files of packed blocks: at least so many, and more where they would be larger than this. Tasks hold one file.
FEWEST_FILES = 12
BLOCK_FILE_BYTES = 32 * 1024 * 1024
#: Angles within which links are looked for are this much wider than needed, for rounding.
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length one."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of a spherical k-means: unit vectors, each the direction of its members' sum."""
    centres = vectors[np.random.default_rng(5).permutation(len(vectors))[:cells]]
    step = max(1, COSINES // len(centres))
    for _ in range(rounds):
        nearest = np.concatenate([(vectors[i : i + step] @ centres.T).argmax(1) for i in range(0, len(vectors), step)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def within_reach(vectors: np.ndarray, others: np.ndarray, min_cosine: float) -> np.ndarray:
    """Places of the vectors that could have a cosine of ``min_cosine`` with any of the others."""
    middle = others.sum(0)
    norm = np.linalg.norm(middle)
    if norm < 1e-9:
        return np.arange(len(vectors))
    middle /= norm
    spread = np.arccos(np.clip((others @ middle).min(), -1, 1))
    reach = min(np.pi, spread + np.arccos(np.clip(min_cosine, -1, 1)) + SLACK)
    return np.flatnonzero(vectors @ middle >= np.cos(reach) - SLACK**2)


def linked_pairs(first: np.ndarray, second: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``first`` and in ``second`` that may have links, and the table of links between these."""
    rows = within_reach(first, second, min_cosine)
    cols = within_reach(second, first[rows], min_cosine) if len(rows) else rows
    # Single precision discards nearly all pairs; its error stays below this for vectors of length one.
    error = (first.shape[1] + 8) * 1e-7
    close = first[rows].astype(np.float32) @ second[cols].astype(np.float32).T >= min_cosine - error
    rows, cols = rows[close.any(1)], cols[close.any(0)]
    return rows, cols, first[rows] @ second[cols].T >= min_cosine


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a bipartite table that connect what all of them connect, at most one per row and column."""
    sides = (linked, linked.T)
    left = [np.ones(n, dtype=bool) for n in linked.shape]
    links = []
    for start in range(len(linked)):
        queue = [(0, start)] if left[0][start] else []
        left[0][start] = False
        while queue:
            side, at = queue.pop()
            new = np.flatnonzero(sides[side][at] & left[1 - side])
            left[1 - side][new] = False
            links += [(x, at) if side else (at, x) for x in new.tolist()]
            queue += [(1 - side, x) for x in new.tolist()]
    return links


def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted vectors as blocks: one row for up to ``BLOCK`` vectors of a label and length."""
    for batch in batches:
        change = (batch[["label", "dims"]] != batch[["label", "dims"]].shift()).any(axis=1).cumsum()
        for _, same in batch.groupby(change.to_numpy(), sort=False):
            for some in (same.iloc[i : i + BLOCK] for i in range(0, len(same), BLOCK)):
                yield pd.DataFrame({
                    "label": some["label"].iloc[:1].array, "dims": some["dims"].iloc[:1].array, "block": [some["node"].iloc[0]],
                    "nodes": [some["node"].to_numpy().tobytes()], "copies": [some["copies"].to_numpy().tobytes()],
                    "vectors": [np.stack(some["vector"].to_list()).tobytes()],
                })


def links_between(nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, others: np.ndarray, other_copies: np.ndarray,
                  other_vectors: np.ndarray, min_cosine: float) -> Iterator[tuple[int, int, int]]:
    """``a, b, links``: for a = b how many vectors a node is linked to, else a link; these connect all that is linked.

    The two blocks may be the same one.
    """
    rows, cols, linked = linked_pairs(vectors, other_vectors, min_cosine)
    first, second = nodes[rows], others[cols]
    if nodes[0] == others[0]:
        itself = first[:, None] == second[None, :]
        counts = (linked | itself) @ other_copies[cols] - 1
        yield from zip(first[counts > 0], first[counts > 0], counts[counts > 0], strict=True)
    elif linked.any():
        for some, counts in ((first, linked @ other_copies[cols]), (second, copies[rows] @ linked)):
            yield from zip(some[counts > 0], some[counts > 0], counts[counts > 0], strict=True)
    yield from ((first[x], second[y], 0) for x, y in forest(linked) if first[x] != second[y])


def near_duplicates(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = 0.98
) -> DataFrame:
    """``id, n_links, component`` for every row: vectors linked to it, and the smallest id that links reach.

    Two vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is at least ``min_cosine``. Vectors that are
    null, zero or hold null or non-finite components, and rows without an id,
    have no links. Rows that repeat an id are vectors of their own under one
    name: each has its own links.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    # Single precision stays as it is stored, which takes half the room; cosines are computed in double precision.
    single = isinstance(rows.schema["vector"].dataType.elementType, FloatType)
    vector_type, kind = ("array<float>", np.float32) if single else ("array<double>", np.float64)
    rows = rows.withColumn("vector", F.col("vector").cast(vector_type))
    linkable = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    # Equal vectors of a label are compared once, under a number of their own.
    once = rows.where(linkable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(once.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    per_label = distinct.groupBy("label").agg(F.count("*").cast("double").alias("n"))
    common = per_label.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0
    cells = max(1, int(common) // CELL_VECTORS)
    fitted = max(FIT_VECTORS, FIT_VECTORS_PER_CELL * cells)
    sample = distinct.orderBy(F.xxhash64("vector"), "id").limit(fitted).select("vector").toPandas()
    by_dims = sample.groupby(sample["vector"].str.len())["vector"]
    centres = {d: fit_centres(unit(matrix(v)), cells) for d, v in by_dims}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby(batch["vector"].str.len()):
                known = centres.get(dims, np.eye(1, dims))
                step = max(1, COSINES // len(known))
                for some in (same.iloc[i : i + step] for i in range(0, len(same), step)):
                    yield some.assign(dims=dims, cell=(unit(matrix(some["vector"])) @ known.T).argmax(1))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group = batch[["label", "dims"]]
            runs = (group != group.shift()).any(axis=1).cumsum().to_numpy()
            for _, same in batch.groupby(runs):
                for some in (same.iloc[i : i + BLOCK] for i in range(0, len(same), BLOCK)):
                    yield some.iloc[:1][["label", "dims"]].assign(
                        block=some["node"].iloc[0], nodes=some["node"].to_numpy(np.int64).tobytes(),
                        copies=some["copies"].to_numpy(np.int64).tobytes(), vectors=matrix(some["vector"]).astype(kind).tobytes(),
                    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                sides = ((pair.nodes_a, pair.copies_a, pair.vectors_a), (pair.nodes_b, pair.copies_b, pair.vectors_b))
                blocks = []
                for nodes, copies, vectors in sides:
                    whole = np.frombuffer(vectors, kind).reshape(-1, pair.dims).astype(np.float64)
                    blocks += [np.frombuffer(nodes, np.int64), np.frombuffer(copies, np.int64), unit(whole)]
                yield pd.DataFrame(links_between(*blocks, min_cosine), columns=["a", "b", "links"])

    label = distinct.schema["label"].dataType.simpleString()
    placed = distinct.drop("id").mapInPandas(assign, f"label {label}, vector {vector_type}, node long, copies long, dims int, cell int")
    files = max(FEWEST_FILES, file_count(distinct, BLOCK_FILE_BYTES))
    in_order = placed.repartitionByRange(files, "label", "dims", "cell", "node").sortWithinPartitions("label", "dims", "cell")
    packed_type = f"label {label}, dims int, block long, nodes binary, copies binary, vectors binary"
    packed = stored(in_order.mapInPandas(pack, packed_type), "vector-blocks")
    a, b = (packed.select("label", "dims", *[F.col(c).alias(f"{c}_{side}") for c in packed.columns[2:]]) for side in "ab")
    # Each task reads two files of blocks; a shuffle would store every block once for each that it meets.
    pairs = a.join(b.hint("shuffle_replicate_nl"), ["label", "dims"]).where("block_a <= block_b").drop("label")
    found = stored(pairs.mapInPandas(compare, "a long, b long, links long"), "vector-links")

    totals = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    groups = distinct.select("node", "id").join(connected_components(found, "a", "b"), "node")
    smallest = groups.groupBy("root").agg(F.min("id").alias("root_id"))
    named = totals.join(groups.join(smallest, "root").select("node", "root_id"), "node", "left")
    kept = rows.withColumn("label", F.when(linkable, F.col("label")))
    known = kept.join(distinct.select("label", "vector", "node", F.col("id").alias("least")), ["label", "vector"], "left")
    return known.select("id", "node", "least").join(named, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root_id", "least", "id").alias("component")
    )
