"""Labelled documents to train on."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A model trains on pieces of longer texts, as many characters from all over each; they are scored whole like any other.
MAX_TRAINING_CHARS = 200_000
PIECE = 4_000


def held_out(id_col: str) -> Column:
    """Whether a row's id falls into the fifth of all ids that is never trained on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def spread_pieces(text: Column) -> Column:
    """The text, or at most ``MAX_TRAINING_CHARS`` of it in pieces at equal distances from its beginning to its end."""
    pieces = MAX_TRAINING_CHARS // PIECE
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.floor(i * (F.length(text) - PIECE) / (pieces - 1)).cast("int") + 1)
    joined = F.array_join(F.transform(starts, lambda at: F.substr(text, at, F.lit(PIECE))), "")
    return F.when(F.length(text) <= MAX_TRAINING_CHARS, text).otherwise(joined)


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside the held-out fifth, drawn by a hash of the id."""
    drawn = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(drawn), "id").select("id", spread_pieces(F.col("text")).alias("text"), "label").toPandas()
    pa.default_memory_pool().release_unused()
    return found.sort_values(["id", "label", "text"], ignore_index=True)[["text", "label"]]
