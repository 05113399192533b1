"""Main text of web pages, by the page template that a host's pages share.

Markup tokens (elements with their place in the page) that occur equally often
on the same pages form an equivalence class. Classes that are large, cover
enough of a host's pages and lie within one place of the classes around them
are its template. Between their tokens are the slots that pages fill: an
article element if there is one, otherwise every slot whose text differs from
page to page. That text, less the boilerplate inside it, is the page's text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from enum import IntEnum
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.stored import stored, with_text_columns
from ledgerkit.operators.joins import join_dimension

#: Comments, elements whose content is never text, declarations, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|iframe|object|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")
#: Words of a name, also where only a capital parts them.
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag that ends an open element of its own kind.
REPEATED = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that hold a page's text whatever their names say.
TEXT_HOLDERS = ARTICLE | {"html", "body"}
#: Elements, and names in class, id or role, of parts that are no article text. A named part is text all the same when it
#: holds most of the page's text, and a form when it holds all of it. Reader comments never are.
BOILERPLATE_ELEMENTS = frozenset("head nav footer aside button menu dialog".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
READER_COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that may stand beside such a name, as in "related-posts" or "left-sidebar". With any other word it means
#: something else: "related-work", "no-sidebar".
NAME_PARTS = frozenset(
    "area bar block body bottom box button buttons container content header inner item items left link links list "
    "main outer page posts right section site slot thread title top unit wrap wrapper".split()
)
#: A class belongs to the template when it occurs on this share of a host's pages.
MIN_SUPPORT = 0.2
#: Text is the template's when it is the same on this share of a host's pages, and on this many.
FIXED_SUPPORT = 0.5
FIXED_PAGES = 3
#: Bounds of a text's checksum on pages without text.
NO_TEXT = (2**32, -1)
#: Deeper elements have the place of the element at this depth.
MAX_DEPTH = 64


def boilerplate_words(name: str) -> set[str]:
    """The words of a class, id or role that mark boilerplate; none if the name has words of another meaning."""
    words = {w.lower() for w in NAME_WORD.findall(name)}
    return words & BOILERPLATE_NAMES if words <= BOILERPLATE_NAMES | NAME_PARTS else set()


class Part(IntEnum):
    """How sure it is that a part is boilerplate."""

    NAMED = 1
    FORM = 2
    SURE = 3


@lru_cache(maxsize=4096)
def _element(name: str, attributes: str) -> tuple[str, Part | None]:
    """Label of an element (its name, and first class), and whether it begins a part that may be boilerplate."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    first = (found.get("class", "").replace("\0", " ").split() or [""])[0]
    label = f"{name}.{first}" if first else name
    words = set().union(*map(boilerplate_words, [name, *" ".join(found.values()).split()]))
    if name in TEXT_HOLDERS or not (words or name in BOILERPLATE_ELEMENTS):
        return label, None
    if name in BOILERPLATE_ELEMENTS or words & READER_COMMENTS:
        return label, Part.SURE
    return label, Part.FORM if "form" in words else Part.NAMED


def _boilerplate(parts: list[tuple[int, Part]], chars: Counter) -> list[bool]:
    """Whether each of ``parts`` is boilerplate, from the part around it and how sure its element makes it.

    ``chars`` has the length of the text in each part, without the parts inside it.
    """

    def totals(left_out: set[int]) -> Counter:
        total = Counter(chars)
        for i in range(len(parts) - 1, 0, -1):
            if i not in left_out:
                total[parts[i][0]] += total[i]
        return total

    sure = {i for i, (_, kind) in enumerate(parts) if i and kind == Part.SURE}
    total = totals(sure)
    sure |= {i for i, (_, kind) in enumerate(parts) if i and kind == Part.FORM and total[i] < total[0]}
    total = totals(sure)
    skip = [False]
    for i, (around, kind) in enumerate(parts[1:], 1):
        skip.append(skip[around] or i in sure or (kind == Part.NAMED and 2 * total[i] <= total[0]))
    return skip


def blocks(page: str) -> list[tuple[str, bool, str]]:
    """``place, boilerplate, text`` of each element opened (text empty) and each block of text, in page order.

    The place is the path of block elements around it. Missing end tags are
    made up for by the next tag that implies them.
    """
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    opened: Counter = Counter()
    parts: list[tuple[int, Part]] = [(0, Part.NAMED)]
    chars: Counter = Counter()
    found: list[tuple[str, int, str]] = []
    text: list[str] = []
    end = 0

    def block() -> None:
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if joined:
            _, place, part = stack[-1]
            chars[part] += len(joined)
            found.append((place, part, joined))

    def close(name: str) -> None:
        """Close the innermost open element of this name, and all inside it."""
        while opened[name]:
            closed = stack.pop()[0]
            opened[closed] -= 1
            if closed == name:
                return

    for tag in MARKUP.finditer(page):
        text.append(page[end : tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if name in ("br", "hr"):
            text.append(" ")
        if not name or name in INLINE or name in VOID:
            continue
        block()
        if tag[2]:
            close(name)
            continue
        if name in REPEATED and stack[-1][0] == name:
            close(name)
        if name == "body":
            while opened["head"]:
                close("head")
        _, place, part = stack[-1]
        label, kind = _element(name, tag[4] or "")
        if name == "header" and not any(opened[n] for n in ARTICLE):
            kind = Part.SURE
        if kind:
            parts.append((part, kind))
            part = len(parts) - 1
        if len(stack) <= MAX_DEPTH:
            place = f"{place}/{label}" if place else label
        stack.append((name, place, part))
        opened[name] += 1
        found.append((stack[-1][1], stack[-1][2], ""))
    text.append(page[end:])
    block()
    skip = _boilerplate(parts, chars)
    return [(place, skip[part], text) for place, part, text in found]


def _within(place: str, places: Container[str]) -> str:
    """The innermost of ``places`` that is ``place`` or around it; empty without any."""
    while place and place not in places:
        place = place.rpartition("/")[0]
    return place


def template_slots(group: pd.DataFrame) -> dict[str, list[str]]:
    """The slots of a host's template, each with all places whose text fills it.

    ``group`` has one row per markup token: its ``place``, the ``pages`` it is
    on, and the ``vector`` that stands for its occurrences on each page. A
    class of equal vectors is valid when it has several tokens, covers enough
    pages and nests: all of it lies in one slot of the classes around it.
    Tokens outside valid classes belong to the text of the slot they are in.
    """
    classes = group.groupby("vector").agg(place=("place", list), pages=("pages", "max")).reset_index(drop=True)
    classes = classes[(classes["pages"] >= MIN_SUPPORT * group["pages"].max()) & (classes["place"].map(len) > 1)]
    outermost = classes["place"].map(lambda places: min(p.count("/") for p in places))
    template: set[str] = set()
    for places in classes.assign(depth=outermost).sort_values(["pages", "depth"], ascending=[False, True])["place"]:
        if len({_within(p, template) for p in places}) == 1:
            template.update(places)
    slots: dict[str, list[str]] = {}
    for place in group["place"]:
        slots.setdefault(_within(place, template), []).append(place)
    return slots


def fixed_places(group: pd.DataFrame) -> list[str]:
    """The places whose text is part of a host's template, as it is the same wherever their slot occurs.

    Besides the columns for ``template_slots``, ``group`` has the number of
    pages with ``texts`` right in the place, and the ``low`` and ``high``
    bounds of these texts' checksums.
    """
    least = max(FIXED_PAGES, FIXED_SUPPORT * group["pages"].max())
    rows = {r.place: r for r in group.itertuples()}
    fixed = []
    for slot, places in template_slots(group).items():
        filled = [rows[p] for p in places if rows[p].texts]
        if slot and rows[slot].pages >= least and all(r.low == r.high and r.texts == rows[slot].pages for r in filled):
            fixed += [r.place for r in filled]
    return sorted(fixed)


def article_places(group: pd.DataFrame) -> list[str]:
    """The outermost article elements that enough of a host's pages have."""
    common = group[group["pages"] >= MIN_SUPPORT * group["pages"].max()].sort_values("place")
    named = [p for p in common["place"] if p.rsplit("/", 1)[-1].split(".")[0] in ARTICLE]
    return [p for p in named if not any(p != q and p.startswith(q + "/") for q in named)]


def page_text(page: str, places: list[str], fixed: Container[str] = ()) -> str:
    """Blocks of ``page`` inside ``places``, one a line; outside boilerplate only.

    A page that has none of these is read by its own article elements, and
    without these as a whole, less the text in ``fixed`` places.
    """
    kept = [(place, text) for place, skip, text in blocks(page) if text and not skip]
    inside = [text for place, text in kept if any(place == p or place.startswith(p + "/") for p in places)]
    if not inside:
        inside = [text for place, text in kept if ARTICLE & {x.split(".")[0] for x in place.split("/")}]
    if not inside:
        inside = [text for place, text in kept if place not in fixed]
    return "\n".join(inside or [text for _, text in kept])


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the html column replaced by the page's main text.

    Every row is kept. A null or blank page has an empty text; pages without a
    host in their address share one template. All pages count for a template,
    also repeated ones. Other columns pass through, but one named ``text_col``
    would be replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^\w+://([^/?#]+)", 1))
    other = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(F.struct(*other).alias("row"), host.alias("host"), F.col(html_col).alias("html"))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host_name, number, page in zip(batch["host"], batch["number"], batch["html"], strict=True):
                times: Counter = Counter()
                texts: dict[str, int] = {}
                for place, skip, text in blocks(page):
                    if not text:
                        times[place] += 1
                    elif not skip:
                        texts[place] = zlib.crc32(text.encode("utf-8", "replace"), texts.get(place, 0))
                found += [
                    (host_name, p, 1, n * number, int(p in texts), texts.get(p, NO_TEXT[0]), texts.get(p, NO_TEXT[1]))
                    for p, n in times.items()
                ]
            # Rows of one host are summed up here already; few places differ between its pages.
            made = pd.DataFrame(found, columns=["host", "place", "pages", "vector", "texts", "low", "high"])
            how = {"pages": "sum", "vector": "sum", "texts": "sum", "low": "min", "high": "max"}
            yield made.groupby(["host", "place"], as_index=False).agg(how)

    # Each page has a random number; a token's sum of them, times its count on the page, tells occurrence vectors apart.
    number = F.pmod(F.xxhash64("row", "html"), F.lit(2**31))
    counted = (
        rows.where("html is not null")
        .select("host", number.alias("number"), "html")
        .mapInPandas(tokens, "host string, place string, pages long, vector long, texts long, low long, high long")
        .groupBy("host", "place")
        .agg(F.sum("pages").alias("pages"), F.sum(F.col("vector").cast("decimal(38,0)")).cast("string").alias("vector"),
             F.sum("texts").alias("texts"), F.min("low").alias("low"), F.max("high").alias("high"))
    )

    def deduce(group: pd.DataFrame) -> pd.DataFrame:
        places = "\n".join(article_places(group)) + "\0" + "\n".join(fixed_places(group))
        return pd.DataFrame({"host": group["host"].iloc[:1], "places": [places]})

    templates = stored(counted.groupBy("host").applyInPandas(deduce, "host string, places string"), "page-templates")
    placed = join_dimension(rows, templates, "host", "left")

    # The template travels in front of the page, so that one column holds what a page's text depends on.
    both = F.concat(F.coalesce("places", F.lit("\0")), F.lit("\0"), F.coalesce("html", F.lit("")))

    def texts(values: list) -> dict:
        parts = (v.split("\0", 2) for v in values)
        return {"text": [page_text(page, places.split(), set(fixed.split())) for places, fixed, page in parts]}

    return with_text_columns(placed.select("row", both.alias("text")), "text", "text string", texts).select(
        "row.*", F.col("text").alias(text_col)
    )
