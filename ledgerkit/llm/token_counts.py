"""Token counts per document, with every distinct word tokenised once.

The corpus is split at white space into words. Each distinct word goes
through the tokenizer once; documents then add up the piece counts of their
word frequencies, so token ids never exist per document. Word frequencies are
very uneven: words above a fixed share of the corpus, at most
``1 / min_share`` of them, are looked up in the task that reads the document,
and only the rest is shuffled to be joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerkit.llm.stored import stored

#: Words in a task's running count before it is passed on.
MAX_COUNTED = 500_000
#: Longer words are never sent to every task.
MAX_FREQUENT_CHARS = 64
#: Separators that str.split() knows and Unicode's White_Space does not.
_NOT_SPACE = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def words(text: str) -> list[str]:
    """The parts of ``text`` between Unicode white space."""
    if _NOT_SPACE.search(text):
        return [w for w in _SPACE.split(text) if w]
    return text.split()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _check_drops_space(tokenizer: Tokenizer) -> None:
    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    if count("a b") != count("a") + count("b") or count(" "):
        raise ValueError("this tokenizer gives white space pieces of its own, so words can't be counted apart")


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 2048,
    min_share: float = 1e-6,
) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed ``limit``.

    ``tokenizer_path`` is a definition for the ``tokenizers`` library that
    drops white space. Returns ``id_col, n_bytes, n_tokens, over_limit``. A
    null text counts as empty. Rows that share an id (null included) are parts
    of one document: their counts are added up.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    _check_drops_space(Tokenizer.from_str(definition))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def corpus_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counts() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words(text))
                if len(seen) > MAX_COUNTED:
                    yield counts()
                    seen.clear()
        yield counts()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            found = tokenizer.encode_batch_fast(list(batch["word"]), add_special_tokens=False)
            yield batch.assign(word=batch["word"].astype(object), pieces=[len(e) for e in found])

    vocabulary = stored(
        docs.where("text is not null")
        .select("text")
        .mapInPandas(corpus_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .mapInPandas(pieces, "word string, n long, pieces long"),
        "vocabulary",
    )
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    often = (F.col("n") >= total * min_share) & (F.length("word") <= MAX_FREQUENT_CHARS)
    frequent = vocabulary.where(often).select("word", "pieces").toPandas()
    known = dict(zip(frequent["word"], frequent["pieces"].tolist(), strict=True))

    def document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, sure, rare, times = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                pieces_known, rest = 0, []
                for word, n in Counter(words(text)).items():
                    if (k := known.get(word)) is None:
                        rest.append((word, n))
                    else:
                        pieces_known += k * n
                # A key with a space matches no word; many different ones spread these rows.
                for k, (word, n) in enumerate(rest or [(f" {i}", 0)]):
                    at.append(i if k == 0 else -i - 1)
                    sure.append(0 if k else pieces_known)
                    rare.append(word)
                    times.append(n)
            rows = np.array(at, dtype=np.int64)
            first = rows >= 0
            rows = np.where(first, rows, -rows - 1)
            sizes = np.where(first, batch.column("n_bytes").to_numpy()[rows], 0)
            arrays = [batch.column("id").take(pa.array(rows)), pa.array(sizes), pa.array(sure, pa.int64()),
                      pa.array(rare, pa.string()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n_bytes", "known", "word", "times"])

    schema = T.StructType([docs.schema["id"]])
    for name, kind in (("n_bytes", "long"), ("known", "long"), ("word", "string"), ("times", "long")):
        schema = schema.add(name, kind)
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    n_tokens = F.sum(F.col("known") + F.col("times") * F.coalesce("pieces", F.lit(0)))
    return (
        parts.mapInArrow(document_words, schema)
        .join(vocabulary.where(~often).select("word", "pieces"), "word", "left")
        .groupBy("id")
        .agg(F.sum("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
