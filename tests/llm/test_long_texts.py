"""Very long texts of one kind, which recursive patterns don't survive, and words split at odd separators."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from ledgerkit.llm import surrogates
from ledgerkit.llm.token_counts import token_counts


def test_personal_data_in_a_megabyte_of_one_kind(spark):
    # Made up for the test.
    texts = ["x@" + "a." * 500_000 + "com", "1." * 500_000, "12 " * 300_000, "AB " * 300_000, "Ab " * 300_000, "." * 1_000_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert len(found) == len(texts) and found[0] != texts[0] and found[5] == texts[5]


def test_separators_that_are_not_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), ["x\x1cy", "x\x1f y", "x y　z", "\x1d"]
    found = {r.doc_id: r.n_tokens for r in token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    assert found == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
