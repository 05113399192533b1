"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from the shapes of
its characters and how often its words repeat; a gated attention weighs the
encoded passages, and the weighted sum is scored. Only documents carry labels:
the encoder, the attention and the score are learned together from them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerkit.llm.stored import with_text_columns

#: Bytes of a passage.
PASSAGE = 1_024
#: Passages encoded at a time.
BLOCK = 4_096
HIDDEN = 24

#: Characters that count as one shape; all others in ASCII share one, and so do all beyond ASCII.
SHAPES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",;:", "!?", "'\"", "()[]{}", "-_", "|/\\", "#$%&*+=@^~<>")
KINDS = 16
_SHAPE_OF = np.full(256, len(SHAPES), np.uint8)
_SHAPE_OF[128:] = len(SHAPES) + 1
for _number, _letters in enumerate(SHAPES):
    _SHAPE_OF[[ord(c) for c in _letters]] = _number
FEATURES = KINDS * KINDS + 2


def passages(text: str | None) -> list[bytes]:
    """The text in passages; an empty one for a text that is null or empty."""
    data = (text or "").encode()
    return [data[i : i + PASSAGE] for i in range(0, len(data), PASSAGE)] or [b""]


def features(parts: list[bytes]) -> np.ndarray:
    """A row per passage: frequencies of neighbouring shapes, share of distinct words, and fill."""
    out = np.zeros((len(parts), FEATURES), np.float32)
    for row, part in zip(out, parts, strict=True):
        shapes = _SHAPE_OF[np.frombuffer(part, np.uint8)]
        if len(shapes) > 1:
            row[:-2] = np.sqrt(np.bincount(shapes[:-1] * KINDS + shapes[1:], minlength=KINDS * KINDS) / len(shapes))
        if words := part.split():
            row[-2] = len(set(words)) / len(words)
        row[-1] = len(part) / PASSAGE
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and score over bags of passages."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed).standard_normal
        self.w = {
            "encode": draw((FEATURES, HIDDEN)) / 4, "encode0": np.zeros(HIDDEN),
            "look": draw((HIDDEN, HIDDEN)) / 5, "gate": draw((HIDDEN, HIDDEN)) / 5, "weigh": draw(HIDDEN) / 5,
            "score": draw(HIDDEN) / 5, "score0": np.zeros(1),
        }

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encoded passages, the two sides of their attention, and its logits."""
        w = self.w
        h = np.tanh(x @ w["encode"] + w["encode0"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        return h, look, gate, (look * gate) @ w["weigh"]

    def pool(self, h: np.ndarray, logits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights within each bag, and the weighted sum of its passages."""
        sizes = np.diff(np.append(starts, len(h)))
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        weights = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        return weights, np.add.reduceat(h * weights[:, None], starts)

    def probabilities(self, h: np.ndarray, logits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _sigmoid(self.pool(h, logits, starts)[1] @ self.w["score"] + self.w["score0"])

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over bags."""
        w = self.w
        h, look, gate, logits = self.encode(x)
        weights, z = self.pool(h, logits, starts)
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(h))))
        d_score = (_sigmoid(z @ w["score"] + w["score0"]) - labels) / len(labels)
        d_z = d_score[:, None] * w["score"]
        d_logits = weights * (((h - z[bag]) * d_z[bag]).sum(1))
        d_look = d_logits[:, None] * w["weigh"] * gate * (1 - look**2)
        d_gate = d_logits[:, None] * w["weigh"] * look * gate * (1 - gate)
        d_h = (weights[:, None] * d_z[bag] + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ d_h, "encode0": d_h.sum(0), "look": h.T @ d_look, "gate": h.T @ d_gate,
            "weigh": (look * gate).T @ d_logits, "score": z.T @ d_score, "score0": d_score.sum(keepdims=True),
        }


def fit(sample: pd.DataFrame, steps: int = 300, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """A model for ``text`` and 0/1 ``label`` columns, by Adam on random batches of documents.

    Without rows the model is untrained: its scores are defined but mean nothing.
    """
    model = AttentionModel()
    bags = [features(passages(t)) for t in sample["text"]]
    labels = sample["label"].to_numpy(dtype=np.float64)
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    draw = np.random.default_rng(4)
    for step in range(1, steps + 1 if bags else 1):
        picked = draw.permutation(len(bags))[:512]
        x = np.concatenate([bags[i] for i in picked])
        starts = np.cumsum([0] + [len(bags[i]) for i in picked[:-1]])
        for k, g in model.gradients(x, starts, labels[picked]).items():
            g = g + decay * model.w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            model.w[k] = model.w[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def score(docs: DataFrame, model: AttentionModel, text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with the probability of label 1, from the whole text, in place of the text (or beside it).

    Every row is kept; null and empty texts are scored as one empty passage.
    """

    def scores(texts: list) -> dict:
        out: list[float] = []
        encoded, logits, starts = [], [], []
        parts: list[bytes] = []

        def encode() -> None:
            for i in range(0, len(parts), BLOCK):
                h, _, _, logit = model.encode(features(parts[i : i + BLOCK]))
                encoded.append(h)
                logits.append(logit)
            parts.clear()

        count = 0
        for text in texts:
            starts.append(count)
            new = passages(text)
            count += len(new)
            parts += new
            if len(parts) >= BLOCK:
                encode()
        encode()
        if starts:
            out = model.probabilities(np.concatenate(encoded), np.concatenate(logits), np.array(starts)).tolist()
        return {score_col: out}

    return with_text_columns(docs, text_col, f"`{score_col}` double", scores, keep_text)
