"""Byte-pair encoding that encodes shared beginnings of words once, and decoding.

If a word's encoding ends in token t, the tokens before t are the encoding of the word
without t.  So one token for each prefix holds its whole encoding.  Sorted words are
the leaves of their trie in depth-first order: walking them, the last tokens of the
common beginning stay on a stack, and only the new characters are looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockrecon.llm.batches import Step, append_steps
from stockrecon.llm.byte_bpe import Vocabulary, as_bytes, chunks, vocabulary, vocabulary_path, whole_tokens
from stockrecon.llm.decoding import text_decoder

# chunks and pairs of tokens that a worker remembers; when there are more, it forgets the
# pairs and all chunks but the first, which are the most common
REMEMBERED = 400_000
KEPT = 200_000
# bytes of text encoded at once: the more words there are, the more beginnings they share
SLICE_BYTES = 8 << 20
# letters at a token's end by which the possible lengths of a last token are looked up
ENDING = 3


class TrieEncoder:
    """Encodes words by a depth-first walk through their trie."""

    def __init__(self, known: Vocabulary, whole: frozenset[str]):
        self.known, self.whole = known, whole
        self.apart: dict[tuple[str, str], bool] = {}
        lengths: dict[str, set[int]] = {}
        for token in (t for t in whole if len(t) >= ENDING):
            lengths.setdefault(token[-ENDING:], set()).add(len(token))
        # the longest first: it is the last token more often than a shorter one
        self.lengths = {end: sorted(own, reverse=True) for end, own in lengths.items()}

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens side by side are the encoding of their joined text."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        joined = "".join(pair)
        found = self.apart[pair] = joined not in self.whole and self.known.merge(joined) == [*pair]
        return found

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its ids, in sorted order."""
        ids, whole, lengths, apart, check = self.known.ids, self.whole, self.lengths.get, self.apart.get, self._stay_apart
        none, short = (), range(ENDING - 1, 0, -1)
        last, previous = [""], ""  # last[n] is the last token of the first n characters
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in chain(lengths(word[end - ENDING:end], none) if end >= ENDING else none, short):
                    if size <= end and (token := word[end - size:end]) in whole:
                        if size == end or ((known := apart(pair := (last[end - size], token))) is None and check(pair)) or known:
                            last.append(token)
                            break
                else:
                    raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")
            previous, found, end = word, [], len(word)
            while end:
                found.append(ids[last[end]])
                end -= len(last[end])
            yield word, found[::-1]


class TextEncoder:
    """Ids of whole texts; remembers the ids of chunks that came more than once."""

    def __init__(self, path: str):
        self.known = vocabulary(path)
        self.trie = TrieEncoder(self.known, whole_tokens(path))
        self.ids: dict[str, bytes] = {}  # as 32-bit numbers

    def _learn(self, new: Iterable[str]) -> None:
        ids = self.ids
        words = {c: self.known.words(c) for c in new}
        # a word may have come before as a chunk of its own
        missing = {as_bytes(w): w for w in chain.from_iterable(words.values()) if w not in ids}
        found = {missing[w]: pack(f"{len(i)}i", *i) for w, i in self.trie.encode(missing)}
        for c, own in words.items():
            ids[c] = b"".join([found.get(w) or ids[w] for w in own])

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        if len(self.ids) > REMEMBERED:
            self.ids = dict(islice(self.ids.items(), KEPT))
        cut = [self.known.segments(text or "") for text in texts]
        counts = Counter(chain.from_iterable(chunks(s) for segments in cut for s in segments[::2]))
        new = [c for c in counts if c not in self.ids]
        self._learn(new)
        out = []
        for segments in cut:
            out.append(b"".join(pack("i", self.known.special[s]) if i % 2 else b"".join(map(self.ids.__getitem__, chunks(s)))
                                for i, s in enumerate(segments)))
        for c in new:
            if counts[c] == 1:
                del self.ids[c]
        ends = np.cumsum([0, *map(len, out)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), dtype=np.int32)))]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a worker process, which later tasks find with all that it remembers."""
    return TextEncoder(path)


def encoding_step(text: str = "text", ids: str = "ids", path: str | None = None) -> Step:
    """What ``encode`` does, to be joined with other steps."""
    path = vocabulary_path(path)
    return Step(text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], lambda: text_encoder(path))


def decoding_step(ids: str = "ids", text: str = "decoded", path: str | None = None) -> Step:
    """What ``decode`` does, to be joined with other steps."""
    path = vocabulary_path(path)

    def make():
        known = vocabulary(path)
        return text_decoder({i: t.encode("latin-1") for t, i in known.ids.items()} | {i: t.encode() for t, i in known.special.items()})

    return Step(ids, [T.StructField(text, T.StringType())], make)


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the tokens of every whole text under a byte-level vocabulary.

    The ids are those of the ``tokenizers`` library for the same file: its special
    strings inside a text are tokens, and nothing is added, cut or padded.  A null or
    empty text has no tokens.  Repeated rows each keep their own ids; a column already
    named like ``ids`` is replaced.
    """
    return append_steps(docs, [encoding_step(text, ids, path)], SLICE_BYTES)


def decode(tokens: DataFrame, ids: str = "ids", text: str = "decoded", path: str | None = None) -> DataFrame:
    """``tokens`` with ``text``, decoded from the ids; special tokens give their strings.

    Bytes that are no valid UTF-8 become replacement characters, as for ids cut within
    a character.  Null ids decode to the empty text.
    """
    return append_steps(tokens, [decoding_step(ids, text, path)])
