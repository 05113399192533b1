"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that its predecessor kept and returns
documents with the same columns; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import byte_bpe, mixing, quality, simhash, surrogates
from ledgerkit.llm.labelled import training_sample
from ledgerkit.llm.queries import QUALITY_ROWS, SURROGATE_SECRET, tokenizer_file
from ledgerkit.llm.stored import stored
from ledgerkit.session import read_table

#: Documents with a lower quality score go.
MIN_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(training_sample(docs, read_table(spark, tables_dir, "labels"), "quality", QUALITY_ROWS))
    scored = quality.score(docs, model, score_col="quality score", keep_text=True)
    return scored.where(F.col("quality score") >= MIN_QUALITY).drop("quality score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    replaced = surrogates.replace_personal_data(docs, SURROGATE_SECRET)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(docs, keep=tuple(docs.columns))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as their packed token ids, with the text that these decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(docs, ranks, decoded_col="text")
    return encoded.select(*docs.columns, "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("byte-level tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
