"""Byte-level byte-pair vocabularies in the JSON format of the ``tokenizers`` library.

The file's own pre-tokenizer cuts text into words; this module merges them.  Tokens are
strings with one character for each UTF-8 byte (code points 0 to 255).
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache

VOCABULARY = "byte_bpe_50k.json"

# a run of western letters with closing punctuation: two words under the byte-level split
_PLAIN = re.compile(r" ?([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_SPACE_BEFORE_SPACE = re.compile(r"\s ")
# bytes up to which looking at all neighbours again is faster than keeping a heap
SHORT = 64


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def as_bytes(text: str) -> str:
    """Text with one character for each of its UTF-8 bytes."""
    return text if text.isascii() else text.encode().decode("latin-1")


class Vocabulary:
    """Ranks and ids of a vocabulary file, its split of text and plain merging of a word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a byte-level byte-pair vocabulary")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        # the file writes printable Latin-1 bytes as themselves, the others from 256 on
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        written = {chr(b): chr(b) for b in own}
        written |= {chr(256 + i): chr(b) for i, b in enumerate(b for b in range(256) if b not in own)}
        assert set(written) == set(ByteLevel.alphabet())
        plain = str.maketrans(written)
        self.ids: dict[str, int] = {t.translate(plain): i for t, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a.translate(plain), b.translate(plain)): i for i, (a, b) in enumerate(pairs)}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def segments(self, text: str) -> list[str]:
        """The text cut at special tokens; every second element is one of them."""
        if self.specials is None or not self.specials.search(text):
            return [text]
        return re.split(f"({self.specials.pattern})", text)

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk, as the file's pre-tokenizer cuts them."""
        if m := _PLAIN.fullmatch(chunk):
            return [chunk[: m.end(1)], m[2]] if m[2] else [chunk]
        return [chunk[start:end] for _, (start, end) in self.split(chunk)]

    def merge(self, word: str) -> list[str]:
        """The tokens of a word, given as bytes, by its merges in order of rank, the leftmost first."""
        if len(word) > SHORT:
            return self._merge_long(word)
        parts, rank, none = list(word), self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
            if (least := min(ranks)) == none:
                break
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The same with neighbours in a heap: time grows with n log n, not n squared."""
        parts: list = list(word)
        ranks, n = self.ranks, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= n or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            if (p := before[i]) >= 0 and (r := ranks.get((parts[p], parts[i]))) is not None:
                heapq.heappush(heap, (r, p))
        return [p for p in parts if p is not None]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary's strings that come out as one token when encoded alone."""
    known = vocabulary(path)
    return frozenset(t for t in known.ids if known.merge(t) == [t])


def chunks(segment: str) -> list[str]:
    """Cuts text before spaces that follow a visible character.

    No word of a byte-level split reaches over such a place, so each chunk can be cut
    into words on its own.  The joined chunks are the text.
    """
    first, *rest = segment.split(" ")
    parts = [first, *[" " + p for p in rest]]
    if first and not _SPACE_BEFORE_SPACE.search(segment):
        return parts
    out: list[str] = []
    for p in parts:
        if out and (not out[-1] or out[-1][-1].isspace()):
            out[-1] += p
        else:
            out.append(p)
    return [p for p in out if p]
