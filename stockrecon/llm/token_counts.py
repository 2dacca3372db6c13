"""Counts the tokens of texts without encoding most of their words.

Most words of a text are single entries of the vocabulary.  Which entries come out
whole when encoded alone is a property of the vocabulary, proved once before the job;
such words count one, and only the rest are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.batches import append_columns
from stockrecon.llm.byte_bpe import Vocabulary, as_bytes, chunks, vocabulary, vocabulary_path, whole_tokens

# chunks whose counts a task remembers; it forgets all of them when there are more
REMEMBERED = 800_000


def merger(known: Vocabulary) -> Callable[[str], list[int]]:
    """Merges one word with the vocabulary's own ranks in compiled code."""
    import tiktoken

    ranks = {t.encode("latin-1"): i for t, i in sorted(known.ids.items(), key=lambda x: x[1])}
    encoding = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary


class TextCounter:
    def __init__(self, path: str, whole: frozenset[str]):
        self.known, self.whole = vocabulary(path), whole
        self.merge = merger(self.known)
        self.counts: dict[str, int] = {}

    def _learn(self, parts: list[str]) -> None:
        new = set(parts).difference(self.counts)
        if len(self.counts) + len(new) > REMEMBERED:
            self.counts.clear()
            new = set(parts)
        whole, merge = self.whole, self.merge
        for chunk in new:
            self.counts[chunk] = sum(1 if as_bytes(w) in whole else len(merge(w)) for w in self.known.words(chunk))

    def count(self, text: str) -> int:
        segments = self.known.segments(text)
        parts = list(chain.from_iterable(map(chunks, segments[::2])))
        try:
            n = sum(map(self.counts.__getitem__, parts))
        except KeyError:
            self._learn(parts)
            n = sum(map(self.counts.__getitem__, parts))
        return n + len(segments) // 2

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([self.count(t) if t else 0 for t in texts], pa.int64())]


def count_tokens(docs: DataFrame, text: str = "text", tokens: str = "n_tokens", path: str | None = None) -> DataFrame:
    """``docs`` with the number of tokens of every whole text under a byte-level vocabulary.

    Special strings inside a text count one each, nothing is added or cut.  A null or
    empty text has none.  A column already named like ``tokens`` is replaced.
    """
    path = vocabulary_path(path)
    # at most one entry for each string of the vocabulary
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(path))
    return append_columns(docs, text, [T.StructField(tokens, T.LongType())], lambda: TextCounter(path, whole.value))


def text_bytes(text: str = "text"):
    """Length of a text in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint")
