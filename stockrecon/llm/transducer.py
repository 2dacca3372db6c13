"""Byte-level byte-pair encoding by a finite-state transducer.

Tokens that stand side by side are a text's encoding exactly if each pair of neighbours
is the encoding of its joined bytes.  So the merges become an automaton that reads bytes:
a hypothesis is a token in the making, after tokens that can stand before it.  A state of
the transducer is the set of all hypotheses that the bytes so far allow.  What their
tokens have in common is certain and is emitted; no hypothesis outlives the longest
token, which bounds how far the transducer has to look ahead.  States are made when a
text first leads there.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockrecon.llm.batches import Step, append_steps
from stockrecon.llm.byte_bpe import chunks
from stockrecon.llm.decoding import text_decoder

RANKS = "byte_bpe_multi_50k.tiktoken"
# how text is cut into the pieces that are encoded on their own
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# what a worker keeps of each kind; what comes first is the most common, so it stays
STATES = 80_000
PAIRS = 250_000
REMEMBERED = 350_000
KEPT = 120_000


def ranks_path(path: str | None = None) -> str:
    """``path``, or the many-language rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens with their ids; a lower id is merged first."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge(ranks: dict[bytes, int], piece: bytes, below: int | None = None) -> list[bytes]:
    """The tokens of a short piece by its merges, the lowest rank first; with ``below``, only
    by merges of lower rank."""
    parts, none = [piece[i:i + 1] for i in range(len(piece))], len(ranks) + 256 if below is None else below
    while len(parts) > 1:
        found = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        if (least := min(found)) >= none:
            break
        i = found.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class State:
    """A set of hypotheses ``(tokens not yet emitted, last token, node of the trie)``.

    ``end`` holds the tokens still to come if the piece ends here.
    """

    __slots__ = ("end", "hypotheses", "steps")

    def __init__(self, hypotheses: tuple, end: tuple[int, ...]):
        self.hypotheses, self.end, self.steps = hypotheses, end, {}


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.none = ranks, max(ranks.values(), default=0) + 1
        self.tokens = {i: t for t, i in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        # what stands at a token's left and right edge while it is being merged, byte to token
        self.left: dict[int, tuple[int, ...]] = {}
        self.right: dict[int, tuple[int, ...]] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            parts = merge(ranks, token, rank)
            if len(parts) > 2 or not self.left.keys() >= {ranks[p] for p in parts if p != token}:
                continue  # no merges lead to it
            self.left[rank] = (*self.left[ranks[parts[0]]], rank) if len(parts) == 2 else (rank,)
            self.right[rank] = (*self.right[ranks[parts[1]]], rank) if len(parts) == 2 else (rank,)
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = rank
        self.apart: dict[int, bool] = {}
        self.start = State((((), -1, 0),), ())
        self.states: dict[tuple, State] = {}

    def _stay_apart(self, first: int, second: int) -> bool:
        """Whether two tokens side by side are the encoding of their joined bytes.

        They are not if, while both are being merged, what touches between them merges
        before either side grows.  Of equal merges the leftmost comes first.
        """
        a, b, tokens, none = self.right[first], self.left[second], self.tokens, self.none
        i = j = 0
        known = True
        while True:
            grows_left = a[i + 1] if i + 1 < len(a) else none
            grows_right = b[j + 1] if j + 1 < len(b) else none
            joined = self.ranks.get(tokens[a[i]] + tokens[b[j]], none)
            if joined < grows_left and joined <= grows_right and joined < none:
                known = False
                break
            if grows_left == grows_right == none:
                break
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1
        if len(self.apart) < PAIRS:
            self.apart[first << 32 | second] = known
        return known

    def _step(self, state: State, byte: int) -> tuple[State, bytes]:
        """Follows every hypothesis by one byte; exactly one of them completes a token."""
        children, tokens, apart = self.children, self.token, self.apart.get
        after, complete = [], None
        for pending, last, node in state.hypotheses:
            if (child := children[node].get(byte)) is None:
                continue
            if children[child]:
                after.append((pending, last, child))
            if complete is None and (token := tokens[child]) >= 0:
                if last < 0 or ((known := apart(last << 32 | token)) is None and self._stay_apart(last, token)) or known:
                    complete = *pending, token
        if complete is None:
            raise ValueError(f"the vocabulary cannot encode byte {byte}")
        after.append((complete, complete[-1], 0))
        emitted = b""
        if after[0][0]:  # otherwise the oldest hypothesis leaves nothing certain
            sure = 0
            for place, token in enumerate(complete):
                if any(len(pending) <= place or pending[place] != token for pending, _, _ in after):
                    break
                sure += 1
            if sure:
                emitted, complete = pack(f"<{sure}i", *complete[:sure]), complete[sure:]
                after = [(pending[sure:], last, node) for pending, last, node in after]
        hypotheses = tuple(after)
        if (reached := self.states.get(hypotheses)) is None:
            reached = State(hypotheses, complete)
            if len(self.states) >= STATES:
                return reached, emitted  # used once and forgotten
            self.states[hypotheses] = reached
        state.steps[byte] = found = reached, emitted
        return found

    def encode(self, piece: bytes) -> bytes:
        """The ids of a piece as 32-bit numbers."""
        if (whole := self.ranks.get(piece)) is not None:
            return pack("<i", whole)  # also where no merges lead to it
        state, out = self.start, []
        for byte in piece:
            state, emitted = state.steps.get(byte) or self._step(state, byte)
            if emitted:
                out.append(emitted)
        out.append(pack(f"<{len(state.end)}i", *state.end))
        return b"".join(out)


class TextEncoder:
    """Ids of whole texts; remembers those of chunks of text."""

    def __init__(self, path: str, pieces: str):
        import regex

        self.pieces, self.transducer = regex.compile(pieces).findall, Transducer(read_ranks(path))
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        new = set(parts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(islice(self.known.items(), KEPT))
            new = set(parts).difference(self.known)
        known, encode = self.known, self.transducer.encode
        for chunk in new:
            # a piece may have come before as a chunk of its own
            known[chunk] = b"".join([known.get(piece) or encode(piece.encode()) for piece in self.pieces(chunk)])

    def encode(self, text: str) -> bytes:
        parts = chunks(text)
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            self._learn(parts)
            return b"".join(map(self.known.__getitem__, parts))

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        ids = [self.encode(t) if t else b"" for t in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))]


@lru_cache(maxsize=1)
def text_encoder(path: str, pieces: str) -> TextEncoder:
    """The encoder of a worker process, which later tasks find with the states made so far."""
    return TextEncoder(path, pieces)


def encoding_step(text: str = "text", ids: str = "ids", path: str | None = None, pieces: str = PIECES) -> Step:
    """What ``encode`` does, to be joined with other steps."""
    path = ranks_path(path)
    return Step(text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], lambda: text_encoder(path, pieces))


def decoding_step(ids: str = "ids", text: str = "decoded", path: str | None = None) -> Step:
    """What ``decode`` does, to be joined with other steps."""
    path = ranks_path(path)
    return Step(ids, [T.StructField(text, T.StringType())],
                lambda: text_decoder({i: t for t, i in read_ranks(path).items()}))


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None, pieces: str = PIECES) -> DataFrame:
    """``docs`` with ``ids``, the tokens of every whole text under a file of ranks.

    Each match of ``pieces``, which must cut like the default between a visible character
    and a space, is encoded on its own, as the ``tiktoken`` library does; there are no
    special tokens.  A null or empty text has no tokens.  Repeated rows each keep their own
    ids; a column already named like ``ids`` is replaced.
    """
    return append_steps(docs, [encoding_step(text, ids, path, pieces)])


def decode(tokens: DataFrame, ids: str = "ids", text: str = "decoded", path: str | None = None) -> DataFrame:
    """``tokens`` with ``text``, decoded from the ids; null ids give the empty text."""
    return append_steps(tokens, [decoding_step(ids, text, path)])
