"""The corpus operators applied to whole stored tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import alignment, byte_bpe, embedding_dups, mixing, page_text, quality, simhash, surrogates, toxicity
from ledgerkit.llm.labelled import held_out, training_sample
from ledgerkit.llm.nearest import nearest
from ledgerkit.llm.token_counts import token_counts
from ledgerkit.session import read_table

#: Keys the surrogates of the jobs below; set CORPUS_SECRET in production.
SURROGATE_SECRET = os.environ.get("CORPUS_SECRET", "ledgerkit")

#: Labelled documents that the models are fitted on, at most.
QUALITY_ROWS = 3_000
TOXICITY_ROWS = 8_000


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of 2,048."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    hexed = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), hexed.alias("fingerprint"), F.col("component").alias("component_id"))


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(documents, ranks, decoded_col="text").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, compared within its label."""
    found = embedding_dups.near_duplicates(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates, and how many passages that were."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, SURROGATE_SECRET, count_col="n_replaced")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model of the labelled ones outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = training_sample(documents, read_table(spark, tables_dir, "labels"), "quality", QUALITY_ROWS)
    found = quality.score(documents, quality.fit(sample))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model of the labelled ones outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = training_sample(documents, read_table(spark, tables_dir, "labels"), "toxic", TOXICITY_ROWS)
    found = toxicity.score(documents, toxicity.fit(sample))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its piece tokens."""
    documents = read_table(spark, tables_dir, "documents")
    found = alignment.align(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
