"""Byte-level BPE with a finite-state transducer, and streaming decoding.

The merge ranks are compiled into a transducer that reads bytes and writes,
after each, the tokens that end there. Its states are the beginnings of
tokens, so their number is bounded by the ranks and not by the texts; each is
made when first met. Of the tokens written at a byte, exactly one ends a valid
tokenisation of the bytes so far. Read back from the last byte, these give the
ids.

Why this equals merging by rank: the ids of a text's prefix are a prefix of
some valid tokenisation, and a sequence of ids is valid exactly when every two
neighbours are. Two neighbours are valid when no merge across their border
comes earlier than the merges that built them.
"""

from __future__ import annotations

import base64
import codecs
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame

from ledgerkit.llm.stored import with_text_columns

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How texts are split before merging; white space is Unicode's White_Space.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Coarser parts that no piece crosses: a word with the space before it, or white space.
UNITS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pairs of neighbours and words that a worker remembers before it forgets old ones.
MAX_PAIRS = 1_000_000
MAX_UNITS = 300_000
#: Ids decoded at a time.
DECODE_BLOCK = 8_192

NEVER = 1 << 62
_BYTES = [bytes((i,)) for i in range(256)]


class Follows(dict):
    """Whether a token can follow another, by the other's rank; found when first asked for."""

    __slots__ = ("token", "find")

    def __init__(self, token: int, find: Callable[[int, int], bool]):
        self.token, self.find = token, find

    def __missing__(self, last: int) -> bool:
        valid = self.find(last, self.token)
        self[last] = valid
        return valid


class State(dict):
    """Moves by byte to the next state, found when first asked for, and the tokens that end here, longest first."""

    __slots__ = ("begun", "ended", "find")

    def __init__(self, begun: bytes, ended: list[tuple[int, int, Follows]], find: Callable[[State, int], State]):
        self.begun, self.ended, self.find = begun, ended, find

    def __missing__(self, byte: int) -> State:
        to = self[byte] = self.find(self, byte)
        return to


class Transducer:
    """Bytes to token ids by merge ranks, one transition per byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._begun = {token[:i] for token in ranks for i in range(len(token) + 1)}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: tuple[dict[int, list[tuple[bytes, int]]], ...] = ({}, {})
        self._follows: dict[int, Follows] = {}
        self._pairs = 0
        self._states: dict[bytes, State] = {}
        self._start = self._state(b"")

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            text, found = self.tokens[token], None
            for i in range(1, len(text)):
                a, b = self.ranks.get(text[:i], NEVER), self.ranks.get(text[i:], NEVER)
                if a < token and b < token and self._apart(a, b, token):
                    found = (a, b)
                    break
            self._halves[token] = found
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Tokens at one end of ``token`` while it is built, with the rank that merges each away."""
        if (known := self._edges[side].get(token)) is None:
            known = [(self.tokens[token], NEVER)]
            if (parts := self._parts(token)) is not None:
                known += [(self.tokens[parts[side]], token), *self._edge(parts[side], side)[1:]]
            self._edges[side][token] = known
        return known

    def _apart(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge below rank ``before`` crosses the border of ``a`` and ``b``."""
        ranks, right = self.ranks, self._edge(b, 0)
        for x, x_until in self._edge(a, 1):
            for y, y_until in right:
                # Of two equal merges the left one comes first.
                if (merge := ranks.get(x + y)) is not None and merge < before and merge < x_until and merge <= y_until:
                    return False
        return True

    def _valid(self, last: int, token: int) -> bool:
        """Whether ``token`` can be built by merges and follow ``last`` (negative: nothing)."""
        if self._pairs >= MAX_PAIRS:
            self._pairs = 0
            for known in self._follows.values():
                known.clear()
        self._pairs += 1
        built = len(self.tokens[token]) == 1 or self._parts(token) is not None
        return built and (last < 0 or self._apart(last, token))

    def _state(self, begun: bytes) -> State:
        """The state in which ``begun`` is the longest beginning of a token that the bytes so far end with."""
        if (state := self._states.get(begun)) is None:
            ended = []
            for i in range(len(begun)):
                if (rank := self.ranks.get(begun[i:])) is not None:
                    follows = self._follows.setdefault(rank, Follows(rank, self._valid))
                    ended.append((len(begun) - i, rank, follows))
            state = self._states[begun] = State(begun, ended, self._move)
        return state

    def _move(self, state: State, byte: int) -> State:
        """The state after ``byte``."""
        begun = state.begun + _BYTES[byte]
        while begun not in self._begun:
            begun = begun[1:]
        return self._state(begun)

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token stays whole."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        at, lasts = self._start, [-1]  # the last token of the first n bytes, for each n
        for end, byte in enumerate(piece, 1):
            at = at[byte]
            for size, rank, follows in at.ended:
                if follows[lasts[end - size]]:
                    lasts.append(rank)
                    break
        ids, end, tokens = [], len(piece), self.tokens
        while end:
            ids.append(lasts[end])
            end -= len(tokens[lasts[end]])
        ids.reverse()
        return ids


class Encoder(dict):
    """Texts to packed ids; remembers the ids of words and pieces already met."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)

    def __missing__(self, unit: str) -> bytes:
        pieces = PIECES.findall(unit)
        if len(pieces) > 1:
            packed = b"".join([self[piece] for piece in pieces])
        else:
            ids = self.transducer.encode(unit.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(unit) <= 64:
            if len(self) >= MAX_UNITS:
                for old in list(islice(self, MAX_UNITS // 2)):
                    del self[old]
            self[unit] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, UNITS.findall(text)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of base64 tokens and their ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def decode_stream(blocks: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text for each block of ids; a character cut by a block's end comes with the next one."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in blocks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield decoder.decode(b"", final=True)


def decode_packed(ids: bytes | None, tokens: dict[int, bytes]) -> str:
    """The text of packed ids."""
    values = np.frombuffer(ids or b"", dtype="<u4")
    return "".join(decode_stream((values[i : i + DECODE_BLOCK] for i in range(0, len(values), DECODE_BLOCK)), tokens))


def encode(
    docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """``docs`` with its text column replaced by the token ids of the whole text.

    Ids are packed as little-endian unsigned 32-bit integers. A null text has
    no ids, as an empty one. Every row is kept, repeated ones included, and an
    earlier column called ``ids_col`` or ``decoded_col`` is replaced; the file
    at ``ranks_path`` must be readable wherever tasks run. With
    ``decoded_col``, the text that the ids decode to comes along from the same
    task, so a round trip needs one Python worker and not two.
    """

    def compute(texts: list) -> dict:
        encoder = _encoder(ranks_path)
        found = {ids_col: [encoder.encode(t or "") for t in texts]}
        if decoded_col:
            found[decoded_col] = [decode_packed(ids, encoder.transducer.tokens) for ids in found[ids_col]]
        return found

    fields = f"`{ids_col}` binary" + (f", `{decoded_col}` string" if decoded_col else "")
    return with_text_columns(docs, text_col, fields, compute)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its packed ids added as ``text_col``; null ids give an empty text."""

    def compute(packed: list) -> dict:
        tokens = _tokens(ranks_path)
        return {ids_col: packed, text_col: [decode_packed(ids, tokens) for ids in packed]}

    return with_text_columns(encoded, ids_col, f"`{ids_col}` binary, `{text_col}` string", compute)
