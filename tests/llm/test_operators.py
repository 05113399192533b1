"""The corpus operators on small rows, against brute force, exact round trips or held-out rows."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerkit.llm import byte_bpe, embedding_dups, mixing, page_text, quality, simhash, surrogates, toxicity
from ledgerkit.llm.components import connected_components
from ledgerkit.llm.nearest import nearest
from ledgerkit.llm.token_counts import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Made up for the test: odd white space, control characters, marks, emoji and a special token's string.
ODD = [None, "", " ", "a  b\n\n c\t", "don't WE'LL x\x1cy", "１２ é̀ Σας 🙂🙂", "<|endoftext|> end", "x" * 3000, "the the the", "the the the"]
COLUMNS = "doc_id long, text string, id string, row string, bits int, size int"


def documents(spark, texts):
    """Documents with extra columns that share names with the operators' own."""
    return spark.createDataFrame([(i, t, "i", "r", 1, None) for i, t in enumerate(texts)], COLUMNS)


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_counts(documents(spark, ODD), path, limit=5).collect()}
    for i, text in enumerate(ODD):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 5)
    assert token_counts(documents(spark, ODD).limit(0), path).count() == 0


def test_byte_bpe_equals_merging_by_rank_and_round_trips(spark):
    ranks = byte_bpe.read_ranks(RANKS)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    merging = tiktoken.Encoding("merging", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(1)
    words = [t.decode() for t in ranks if t.isalpha()]
    texts = ODD + ["".join(draw.choice(words, 4)) for _ in range(500)]
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == merging.encode_ordinary(text) and r.text == text
    ids = np.array(merging.encode_ordinary("🙂é"), dtype="<u4")
    assert "".join(byte_bpe.decode_stream(([i] for i in ids.reshape(-1, 1)[:0]), {})) == ""
    assert "".join(byte_bpe.decode_stream((ids[i : i + 1] for i in range(len(ids))), {v: k for k, v in ranks.items()})) == "🙂é"


def test_byte_bpe_states_are_bounded_by_the_ranks_and_not_by_the_texts(monkeypatch):
    ranks = {token: i for i, token in enumerate([b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca", b"abab"])}
    merging = tiktoken.Encoding("small", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "MAX_PAIRS", 5)
    transducer = byte_bpe.Transducer(ranks)
    for word in map("".join, itertools.product("abc", repeat=7)):
        assert transducer.encode(word.encode()) == merging.encode_ordinary(word)
    assert len(transducer._states) <= len({token[:i] for token in ranks for i in range(len(token) + 1)})


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*ODD, *(base.replace(f"w{i} ", f"v{i} ") for i in range(40)), "another text altogether with some words"]
    got = {r.id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            near = [root[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4]
            root[i] = min(near)
    assert {i: r.component for i, r in got.items()} == root
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and kept.columns[0] == "doc_id"


def test_spanning_links_connect_a_dense_group_with_a_tree():
    prints = np.array([0, 1, 3, 7, 15, 31, 63, 2**40 - 1], dtype=np.int64)
    assert len(simhash.spanning_links(prints, 1)) == 6


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = dict(tuple(r) for r in connected_components(links, "a", "b").collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    points = draw.standard_normal((300, 16))
    points[100:150] = points[:50] + draw.standard_normal((50, 16)) * 0.05
    points[150:160] = points[0]
    rows = [(i, p.tolist(), i % 3 // 2) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    return points, spark.createDataFrame([*rows, *((900 + i, v, 0) for i, v in enumerate(odd)), (990, rows[0][1], None)],
                                         "vec_id long, embedding array<double>, label int")


def test_nearest_vectors_have_high_recall(spark, vectors):
    points, table = vectors
    base = table.where("vec_id < 900")
    got = nearest(base, table.where("vec_id % 10 = 0 and vec_id != 990"), k=5).toPandas()
    assert got.groupby("query_id").size().eq(5).all() and got["query_id"].nunique() == 30
    hits = 0
    for query, found in got.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != query][:5]
        hits += len(set(order) & set(found["vec_id"]))
        assert np.allclose(found["score"], distance[found["vec_id"]])
    assert hits >= 0.9 * len(got)


def test_embedding_duplicates_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dups, "CELL_VECTORS", 40)
    points, table = vectors
    got = {r.id: r for r in embedding_dups.near_duplicates(table).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.arange(300) % 3 // 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    assert all(got[i].n_links == linked[i].sum() - 1 for i in range(300))
    assert all(got[i].component == np.flatnonzero(linked[i]).min() for i in range(160))
    assert all(got[i].n_links == 0 and got[i].component == i for i in (900, 901, 902, 903, 904, 990))


def test_mix_meets_its_targets(spark):
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(n)), s) for i, (n, s) in enumerate(zip(draw.integers(0, 90, 600), draw.choice(["a", "b", "c"], 600)))]
    rows += [(1000, None, None), (1001, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).toPandas()
    assert len(got) == 602 and got["copies"].between(0, 2).all()
    taken = (got["copies"] * got["size"]).groupby(got["target"]).sum()
    assert all(abs(words - target) <= 2 for target, words in taken.items())
    assert mixing.mix(docs).toPandas().sort_values("id")["copies"].tolist() == got.sort_values("id")["copies"].tolist()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_surrogates_keep_format_identity_and_other_text(spark):
    # Made up for the test: no real people, numbers or addresses.
    texts = ["Maria Lopez <m.lopez@example.org> +1 (415) 555-0100. Lopez paid with 4111 1111 1111 1111 from 10.1.2.3",
             "write to m.lopez@example.org or Иван Петров", "nothing personal in 2024, 3 items", None, ""]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(documents(spark, texts), "key", count_col="n").collect()}
    assert [got[i].n for i in range(5)] == [6, 2, 0, 0, 0]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]
    name, surname = got[0].text.split()[:2]
    assert name in surrogates.GIVEN_NAMES["latin_female"] and name != "Maria" and f". {surname} paid" in got[0].text
    assert "Lopez" not in got[0].text and "lopez" not in got[0].text and "0100" not in got[0].text
    mail = got[0].text.split("<")[1].split(">")[0]
    assert mail in got[1].text and mail.endswith(".org")
    card = [int(c) for c in got[0].text.split("with ")[1].split(" from")[0] if c.isdigit()]
    assert sum(sum(divmod(d * 2, 10)) if i % 2 == 0 else d for i, d in enumerate(card)) % 10 == 0 and len(card) == 16
    numbers = spark.range(3000).select(F.format_string("10.0.%d.%d", (F.col("id") / 250).cast("int"), F.col("id") % 250).alias("ip"))
    assert numbers.select(surrogates.surrogate(F.col("ip"), "key").alias("s")).distinct().count() == 3000


def test_names_in_context_and_national_formats_are_replaced(spark):
    # Made up for the test: no real people, numbers or addresses.
    hidden = {
        "Kevin Smith called": "Kevin Smith", "by José García today": "José García", "ask Dr. Weber now": "Weber", "Dear Xochitl,\nhello": "Xochitl",
        "Best regards,\nXochitl Quill": "Xochitl Quill", "From: Xochitl Quill <office@example.org>": "Xochitl Quill", "Patrick O'Brien left": "Patrick O'Brien",
        "call 06 12 34 56 78 now": "06 12 34 56 78", "call 0171/2345678": "0171/2345678", "host 2001:db8::8a2e:370:7334 is up": "2001:db8::8a2e:370:7334",
    }
    kept = ["Hello World!", "on 01.02.2024 10:30", "Sunset Dr. The house", "std::vector at 12:30:45", "Dear Sir, thank you"]
    got = [r.text for r in surrogates.replace_personal_data(documents(spark, [*hidden, *kept]), "key").orderBy("doc_id").collect()]
    for text, (original, name) in zip(got, hidden.items(), strict=False):
        before, after = original.split(name)
        assert not any(word in text for word in name.split() if len(word) > 2), text
        assert text.startswith(before.split("<")[0]) and text.endswith(after.split("office")[0][-5:] if "<" not in after else ".org>"), text
    assert got[len(hidden):] == kept
    names = [n for names in surrogates.GIVEN_NAMES.values() for n in names.split()]
    assert len(names) == len(set(names))


def test_a_surname_has_one_surrogate_however_many_collide(spark):
    # Made up for the test: so many short surnames that surrogates collide.
    surnames = [a + b + c for a in "BCDFGHKLMN" for b in "aeiou" for c in "aeiou"]
    texts = [f"{given} {s} wrote. {s} left." for s in surnames for given in ("Anna", "Peter")]
    got = [r.text.split() for r in surrogates.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert all(words[1] == words[3] for words in got)
    assert all(a[1] == b[1] for a, b in zip(got[::2], got[1::2], strict=True))
    new = {words[1] for words in got}
    assert len(new) == len(surnames) and not new & set(surnames)


def test_page_text_is_the_article(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">menu</a></nav><div class="cookie notice">ok?</div>'
            "<article><h1>Head &amp; more</h1><script>var x='</p>'</script><p>One\n <b>two</b><br>three<p>Four {}</p>"
            '<section id="comments"><p>first!</p></section></article><footer>&copy; x</footer></body></html>')
    rows = [(i, f"http://a.example/{i}", page.format(i), "x") for i in range(5)]
    rows += [(10, None, None, "x"), (11, "http://b.example/", "<p>Bare text", "x"), (12, "http://b.example/2", "", None)]
    got = {r.page_id: r for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert all(got[i].text == f"Head & more\nOne two three\nFour {i}" for i in range(5))
    assert (got[10].text, got[11].text, got[12].text) == ("", "Bare text", "")


def test_page_text_without_article_elements_keeps_all_that_varies(spark):
    box = '<div class="box"><h2>About us</h2><p>The same on all pages.</p><p>This too.</p></div>'
    body = "<h1>Head {0}</h1><p>First {0}</p><ul><li>Item {0}</li><li>Other {0}</li></ul><blockquote>Quote {0}</blockquote>"
    table = "<table><tr><th>Year</th><td>1999</td></tr></table>"
    pages = [f'<html><body><div class="text">{body.format(i)}{"<p>More</p>" * (i % 3)}{table if i == 4 else ""}</div>{box}</body></html>'
             for i in range(12)]
    rows = [(i, f"http://c.example/{i}", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text.split("\n") for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        expected = [f"Head {i}", f"First {i}", f"Item {i}", f"Other {i}", f"Quote {i}", *["More"] * (i % 3)]
        assert got[i] == expected + (["Year", "1999"] if i == 4 else [])


@pytest.mark.parametrize(("before", "after"), [
    ('<body class="no-sidebar"><div>', "</div></body>"),
    ('<body><article class="post comments-open">', "</article></body>"),
    ('<body><form id="main-form"><div class="has-sidebar">', "</div></form></body>"),
])
def test_names_do_not_mark_what_holds_the_text(before, after):
    page = f'{before}<p>The text of the page.</p><div class="sidebar"><p>Aside</p></div>{after}'
    assert page_text.page_text(page, []) == "The text of the page."


@pytest.mark.parametrize(("part", "kept"), [
    ('<section class="related-work">{}</section>', True),
    ('<div class="ad-hoc">{}</div>', True),
    ('<div id="noticePeriod">{}</div>', True),
    ('<ol class="comment-list">{}</ol>', False),
    ('<div class="relatedPosts">{}</div>', False),
    ("<form>{}</form>", False),
])
def test_a_part_is_left_out_by_what_its_whole_name_says(part, kept):
    short = "<p>A short article of a few words.</p>"
    inner = "<p>Words of the part.</p>" * (1 if "Posts" in part else 9)
    found = page_text.page_text(f"<body><article>{short}{part.format(inner)}</article></body>", []).split("\n")
    assert found[0] == "A short article of a few words." and (len(found) > 1) == kept


def test_text_after_very_deep_nesting_stays_in_its_article():
    deep = "<div>" * 100 + "Deep" + "</div>" * 100
    page = f"<body><div><article><p>Before</p>{deep}<p>After</p></article></div><div><p>Outside</p></div></body>"
    assert page_text.page_text(page, ["body/div/article"]) == "Before\nDeep\nAfter"


def labelled(n: int, seed: int, spoil) -> pd.DataFrame:
    """Made-up sentences of which every third is spoilt."""
    draw = np.random.default_rng(seed)
    words = "the river runs past an old mill where people meet and talk about work".split()
    texts = [" ".join(draw.choice(words, 60)) + "." for _ in range(n)]
    return pd.DataFrame({"text": [spoil(t, i) if i % 3 == 0 else t for i, t in enumerate(texts)], "spoilt": [i % 3 == 0 for i in range(n)]})


def test_quality_model_tells_held_out_texts_apart(spark):
    def spoil(text, i):
        return text.replace(" ", "!!! ").upper()

    train, test = labelled(150, 1, spoil), labelled(60, 2, spoil)
    model = quality.fit(train.assign(label=(~train["spoilt"]).astype(int)), steps=80)
    scores = [r.score for r in quality.score(documents(spark, [*test["text"], None, ""]), model).orderBy("doc_id").collect()]
    assert ((np.array(scores[:60]) > 0.5) == ~test["spoilt"]).mean() >= 0.95 and 0 <= scores[60] == scores[61] <= 1


def test_quality_gradients_match_differences():
    model, draw = quality.AttentionModel(), np.random.default_rng(0)
    x, starts, labels = draw.random((7, quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        h, _, _, logits = model.encode(x)
        p = model.probabilities(h, logits, starts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, starts, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = model.w[name][at]
        model.w[name][at] = before + 1e-5
        up = loss()
        model.w[name][at] = before - 1e-5
        assert gradient[at] == pytest.approx((up - loss()) / 2e-5, rel=1e-3)
        model.w[name][at] = before


def test_toxicity_learns_words_beyond_its_lexicon(spark):
    def spoil(text, i):
        return text.replace("river", "idiot" if i % 2 else "zorgling")

    train, test = labelled(300, 1, spoil), labelled(60, 2, spoil)
    weights = toxicity.fit(train.assign(label=train["spoilt"].astype(int)))
    scores = [r.score for r in toxicity.score(documents(spark, [*test["text"], None]), weights).orderBy("doc_id").collect()]
    assert ((np.array(scores[:60]) >= 0.5) == test["spoilt"]).mean() >= 0.95 and scores[60] < 0.5
    assert toxicity.fit(train.iloc[:0].assign(label=0))[""] < 0


def test_toxic_phrases_count_when_scoring(spark):
    # Made up for the test: each word of the phrase is also in harmless sentences.
    def spoil(text, i):
        return text.replace("river", "shut up")

    train = labelled(300, 1, spoil)
    train["text"] = [t if s else t.replace("river", "shut it").replace("mill", "up") for t, s in zip(train["text"], train["spoilt"], strict=True)]
    weights = toxicity.fit(train.assign(label=train["spoilt"].astype(int)))
    got = toxicity.score(documents(spark, ["people shut up and talk", "people shut and talk up"]), weights).orderBy("doc_id").collect()
    assert weights[r"\bshut up\b"] > 0 and got[0].score > 0.5 > got[1].score


def test_words_split_like_the_counter():
    assert Counter(simhash.fingerprint(t) for t in (None, "", " \n")) == {0: 3}
