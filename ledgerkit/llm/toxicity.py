"""Toxicity by weak supervision.

Many voters look for one thing each: a word of a lexicon, a turn of phrase, or
a beginning of words that marks toxic texts among the labelled ones. A
generative model learns from their votes how accurate each one is and how far
voters repeat each other, and gives every training text a posterior label. A
linear classifier learns from these labels and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerkit.llm.stored import with_text_columns

#: Insults and contempt in English, French, German and Spanish.
LEXICON = (
    "idiot moron stupid dumb loser clown scum trash pathetic worthless disgusting filth vermin imbecile retard bastard "
    "bitch asshole whore slut crap freak pervert coward "
    "connard salope abruti débile ordure crétin "
    "arschloch trottel depp abschaum schlampe missgeburt "
    "imbécil estúpido cabrón puta basura escoria"
).split()
#: Turns of phrase.
PATTERNS = (
    r"\byou(?:'re| are) (?:an? |such an? |so )?\w+",
    r"\bshut up\b",
    r"\b(?:kill|hate|hurt) (?:you|them|yourself)\b",
    r"\bgo (?:to hell|die)\b",
    r"\b(?:all|those|these) \w+ (?:are|should be) \w+",
)
#: Lengths of the word beginnings that may become voters and features.
BEGINNINGS = (4, 5, 6, 7)
#: A beginning becomes a voter with this many toxic texts, and this share of toxic texts among all that have it.
MIN_TOXIC_TEXTS = 4
MIN_PRECISION = 0.8
#: Distinct words that a worker remembers.
MAX_WORDS = 300_000
_WORD = re.compile(r"\w+")


def marks(chunk: str) -> set[str]:
    """The words in ``chunk``, marked by ``=``, and their beginnings."""
    found = set()
    for word in _WORD.findall(chunk.lower()):
        found.add("=" + word)
        found.update(word[:n] for n in BEGINNINGS if len(word) >= n)
    return found


def phrases(lower: str, patterns: Iterable[str] = PATTERNS) -> set[str]:
    """Those of ``patterns`` that occur in a text in lower case."""
    return {p for p in patterns if re.search(p, lower)}


def marks_of(text: str) -> set[str]:
    """All marks of a text, and the phrases found in it."""
    lower = text.lower()
    return set().union(*map(marks, set(lower.split())), phrases(lower))


def telling_marks(texts: pd.Series, toxic: np.ndarray) -> set[str]:
    """Marks that may come to tell toxic texts apart, counted one text at a time; the many others needn't be kept."""
    yes = Counter(m for t in texts[toxic] for m in marks_of(t))
    yes = {m: n for m, n in yes.items() if n >= MIN_TOXIC_TEXTS}
    no = Counter(m for t in texts[~toxic] for m in marks_of(t) if m in yes)
    return {m for m, n in yes.items() if n / (n + no[m]) >= MIN_PRECISION / 2}


def learned_marks(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Marks that are common in toxic texts and rare elsewhere, most telling first."""
    yes = Counter(m for t, y in zip(texts, toxic, strict=True) if y for m in t)
    yes = {m: n for m, n in yes.items() if n >= MIN_TOXIC_TEXTS}
    no = Counter(m for t, y in zip(texts, toxic, strict=True) if not y for m in t if m in yes)
    good = [m for m, n in yes.items() if n / (n + no[m]) >= MIN_PRECISION]
    return sorted(good, key=lambda m: (no[m] - yes[m], m))


def table(texts: list[set[str]], names: list[str]) -> np.ndarray:
    """A row per text with 1 for each of ``names`` that it has."""
    return np.array([[n in t for n in names] for t in texts], dtype=np.float64).reshape(len(texts), len(names))


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each text is toxic, given all votes.

    Expectation-maximisation over a model in which a voter fires with one
    probability on toxic and another on other texts, and abstains otherwise;
    that all voters abstain is evidence of its own. Voters that agree beyond
    what the label explains share one vote: each counts by one over the sum of
    its remaining correlations. ``start`` holds the beliefs before any vote,
    such as labels that may be wrong now and then.
    """
    votes = np.column_stack([votes, votes.sum(1) == 0])
    belief = start.astype(np.float64)
    for _ in range(rounds):
        yes = (belief @ votes + 0.1) / (belief.sum() + 1)
        no = ((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 1)
        rest = votes - belief[:, None] * yes - (1 - belief)[:, None] * no
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        correlation = rest.T @ rest / len(rest) / spread / spread[:, None]
        np.fill_diagonal(correlation, 1)
        weight = 1 / np.where(correlation > 0.2, correlation, 0).sum(0)
        odds = np.log(start / (1 - start)) + votes @ (weight * np.log(yes / no))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(x: np.ndarray, labels: np.ndarray, ridge: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    damp = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + damp * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(damp), slope)
    return w


def fit(sample: pd.DataFrame) -> dict[str, float]:
    """Weights by mark (``""``: the intercept) from ``text`` and 0/1 ``label`` columns.

    Without rows there are no weights but a low intercept, so nothing is toxic.
    """
    if not len(sample):
        return {"": -3.0}
    labels = sample["label"].to_numpy() == 1
    useful = telling_marks(sample["text"], labels) | {"=" + w for w in LEXICON} | set(PATTERNS)
    texts = [marks_of(t) & useful for t in sample["text"]]
    learned = learned_marks(texts, labels)
    voters = sorted({*learned, *("=" + w for w in LEXICON), *PATTERNS})
    labels = posterior_labels(table(texts, voters), np.where(labels, 0.95, 0.05))
    # The classifier may use other marks than the voters, wherever they go with the posterior labels.
    names = sorted({*learned_marks(texts, labels > 0.5), *("=" + w for w in LEXICON)})
    weights = fit_linear(table(texts, names), labels)
    return {"": float(weights[-1])} | {n: float(w) for n, w in zip(names, weights, strict=False) if abs(w) > 1e-4}


class _Found(dict):
    """Marks with a weight for each chunk of text between spaces."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, chunk: str) -> frozenset[str]:
        found = frozenset(m for m in marks(chunk) if m in self.weights)
        if len(self) >= MAX_WORDS:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = found
        return found


def score(docs: DataFrame, weights: dict[str, float], text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with the probability of being toxic, from the whole text, in place of the text (or beside it).

    Every row is kept; null and empty texts have the score of a text without any mark.
    """

    def scores(texts: list) -> dict:
        known = _Found(weights)
        weighed = [p for p in PATTERNS if p in weights]
        out = []
        for text in texts:
            lower = (text or "").lower()
            found = phrases(lower, weighed).union(*filter(None, map(known.__getitem__, set(lower.split()))))
            out.append(weights[""] + sum(weights[m] for m in found))
        return {score_col: 1 / (1 + np.exp(-np.clip(np.array(out, dtype=np.float64), -30, 30)))}

    return with_text_columns(docs, text_col, f"`{score_col}` double", scores, keep_text)
