"""Cross-tokenizer alignment against tokens compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerkit.llm import alignment

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up for the test: odd white space, marks, special tokens' strings, a space mark and control characters.
TEXTS = [
    None, "", " ", "  ", "a", "a ", " a  b\n\n c\t", "line\nline\r\n  indented\n \n", "don't WE'LL x\x1cy \x00 z", "１２ é̀ Σας 🙂🙂 日本語の文",
    "<|endoftext|> <s> </s> <unk> <0x41>", "already▁marked", "\xa0hard spaces ​", "x" * 3000, "the the the", "the the the",
    "unbelievable antidisestablishmentarianism counterrevolutionaries", "\ttab", "if (x) {\r\n  y();\r\n}\r\n\r\r z\r", "Ein Schiff, das fährt. ¿Qué?", "﻿mark",
]


def byte_decoder():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


def brute_force(texts):
    """Groups of every text as lists of ids, found with byte offsets of whole texts."""
    a, b = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a.encode_special_tokens = True
    spelled, out = byte_decoder(), []
    for text in texts:
        out.append([])
        if not text:
            continue
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        a_raw = [bytes(spelled[c] for c in a.id_to_token(i)) for i in a_ids]
        b_raw = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_raw) == b"".join(b_raw) == f" {text}".encode():
            continue
        ends = sorted(set(np.cumsum([len(x) for x in a_raw]).tolist()) & set(np.cumsum([len(x) for x in b_raw]).tolist()))
        groups = [([], []) for _ in ends]
        for side, ids, raw in ((0, a_ids, a_raw), (1, b_ids, b_raw)):
            for i, end in zip(ids, np.cumsum([len(x) for x in raw]), strict=True):
                groups[int(np.searchsorted(ends, end))][side].append(i)
        out[-1] = groups
    return out


def expected(texts):
    found = brute_force(texts)
    linked = [Counter((x, y) for g, h in groups for x in g for y in h) for groups in found]
    in_documents = Counter(pair for pairs in linked for pair in pairs)
    most = defaultdict(int)
    for (x, _), n in in_documents.items():
        most[x] = max(most[x], n)
    for groups, pairs in zip(found, linked, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), pairs.total(),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(n for p, n in pairs.items() if in_documents[p] == most[p[0]]), sum(n * in_documents[p] for p, n in pairs.items()),
        )


def align(spark, texts):
    rows = spark.createDataFrame([(i, t, "id", 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, id string, row int, pairs int")
    found = alignment.align(rows, A_PATH, B_PATH).collect()
    assert len(found) == len(texts)
    return {r.doc_id: tuple(r)[1:] for r in found}


def test_alignment_equals_brute_force(spark):
    assert align(spark, TEXTS) == dict(enumerate(expected(TEXTS)))


def test_rare_pairs_are_joined(spark, monkeypatch):
    monkeypatch.setattr(alignment, "MIN_SHARE", 0.02)
    assert align(spark, TEXTS) == dict(enumerate(expected(TEXTS)))


def test_no_rows_and_repeated_rows(spark):
    assert align(spark, []) == {}
    rows = spark.createDataFrame([(None, "some words"), (None, "some words")], "doc_id long, text string")
    assert [r.count_sum for r in alignment.align(rows, A_PATH, B_PATH).collect()] == [4, 4]


def test_products_equal_dense_ones():
    draw = np.random.default_rng(3)
    a, b = draw.integers(0, 3, (7, 9)), draw.integers(0, 3, (9, 5))

    def sparse(x):
        rows, columns = np.nonzero(x)
        return alignment.csr(rows, columns, x[rows, columns], len(x))

    found, dense = alignment.product(sparse(a), sparse(b)), np.zeros((7, 5), dtype=int)
    dense[np.repeat(np.arange(7), np.diff(found.starts)), found.columns] = found.values
    assert (dense == a @ b).all()
