"""Removes passages that occur more than once in a collection, byte for byte.

Sorting every suffix of a collection would put repeated windows of ``length`` bytes side by
side.  Only their equality matters, so nothing is sorted: windows are grouped by hashes of
their text, and a group that has become a single window is dropped at once.

1. A window's anchor is the smallest hash among its grams.  Equal windows have equal
   anchors, and neighbouring windows share theirs, so one row stands for a run of them,
   about ``length / 3`` long;
2. runs that are still together are grouped by the text around the anchor that a block of
   ``BLOCK`` windows has in common;
3. blocks that are still together, by the remaining bytes of each single window.

At each step, runs or blocks whose joined text is equal are repeated as a whole and need
no further step.  Groups are counted by aggregation and the rows of a large one are dealt
over several tasks, so no task holds a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.batches import slices
from stockrecon.session import checkpoint_root, written

BLOCK = 32
# about as many rows of one group are joined in one task
SHARE = 10_000
# window starts that are looked at together; positions within them fit 16 bits
STRIDE = 1 << 15
LOW = np.uint64(0xFFFF)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Windows:
    """Hashes of all windows of ``length`` bytes in a stretch of text."""

    def __init__(self, length: int):
        self.length, self.gram = length, max(8, length // 3)
        self.span = length - self.gram + 1  # grams in a window
        self.up, self.down = _powers(BASE, STRIDE + length + 1), _powers(INVERSE, STRIDE + length + 1)

    def sums(self, raw: bytes) -> np.ndarray:
        """Prefix sums from which ``piece`` reads the hash of any piece of 8 bytes or more."""
        grams = _mix(np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,)))
        out = np.zeros(len(grams) + 1, dtype=np.uint64)
        np.cumsum(grams * self.up[: len(grams)], out=out[1:])
        return out

    def piece(self, sums: np.ndarray, start, end) -> np.ndarray:
        return _mix((sums[end - 7] - sums[start]) * self.down[start])

    def anchors(self, sums: np.ndarray) -> np.ndarray:
        """For each window the smallest gram hash, with its leftmost position in the low 16 bits."""
        n = len(sums) + 7 - self.gram
        at = np.arange(n)
        low = self.piece(sums, at, at + self.gram) & ~LOW | at.astype(np.uint64)
        size = 1
        while size * 2 <= self.span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        rest = self.span - size
        return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def stretches(raw: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Overlapping stretches of a text; each window lies in exactly one of them."""
    for start in range(0, len(raw) - length + 1, STRIDE):
        yield start, raw[start:start + STRIDE + length - 1]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """``(k1, k2, lo, hi, digit, whole)``: runs of windows with one anchor at one place."""

    def run(batches):
        windows = Windows(length)
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for k1, k2, raw in zip(*(part.column(c).to_pylist() for c in ("k1", "k2", "text"))):
                    raw = raw.encode()
                    for offset, stretch in stretches(raw, length):
                        sums = windows.sums(stretch)
                        low = windows.anchors(sums)
                        lo = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
                        hi = np.append(lo[1:], len(low)) - 1
                        found.append((np.full(len(lo), k1), np.full(len(lo), k2), lo + offset, hi + offset,
                                      (low[lo] >> np.uint64(16)).view(np.int64), windows.piece(sums, lo, hi + length).view(np.int64)))
                if found:
                    k1, k2, lo, hi, digit, whole = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k1, pa.int64()), pa.array(k2, pa.int32()), pa.array(lo, pa.int32()), pa.array(hi, pa.int32()),
                         pa.array(digit, pa.int64()), pa.array(whole, pa.int64())], names=["k1", "k2", "lo", "hi", "digit", "whole"])

    return docs.select("k1", "k2", "text").mapInArrow(run, "k1 bigint, k2 int, lo int, hi int, digit bigint, whole bigint")


def _blocks(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``(k1, k2, lo, hi, digit, before, after)``: the runs cut into blocks of suffixes.

    Blocks count from the anchor, so that equal windows lie at the same place of equal
    blocks.  ``digit`` is the hash of the text that all suffixes of a block share;
    ``before`` and ``after`` are the bytes around it that only some of them cover.
    """
    lists = runs.groupBy("k1", "k2").agg(F.collect_list(F.struct("lo", "hi")).alias("runs"))

    def cut(batches):
        windows = Windows(length)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for k1, k2, text, own in zip(*(part.column(c).to_pylist() for c in ("k1", "k2", "text", "runs"))):
                    raw = text.encode()
                    for run in own:
                        lo, hi = run["lo"], run["hi"]
                        stretch = raw[lo:hi + length]
                        sums = windows.sums(stretch)
                        at = np.arange(windows.span)
                        anchor = int(np.argmin(windows.piece(sums, at, at + windows.gram) & ~LOW))
                        # the block's last suffix starts at ``last``, relative to the run
                        last = np.arange(anchor % BLOCK, hi - lo + BLOCK, BLOCK)
                        digit = windows.piece(sums, last, last - BLOCK + 1 + length).view(np.int64).tolist()
                        for end, d in zip(last.tolist(), digit):
                            first, final = max(0, end - BLOCK + 1), min(end, hi - lo)
                            rows.append((k1, k2, lo + first, lo + final, d, stretch[first:end],
                                         stretch[end - BLOCK + 1 + length:final + length]))
                if rows:
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=["k1", "k2", "lo", "hi", "digit", "before", "after"])

    return (docs.join(lists, ["k1", "k2"]).select("k1", "k2", "text", "runs")
            .mapInArrow(cut, "k1 bigint, k2 int, lo int, hi int, digit bigint, before binary, after binary"))


def _members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows that belong to one of ``groups``: its key columns and ``n``, its size at most.

    A passage can stand in most texts.  Groups of more than ``SHARE`` rows are few, so every
    task knows them and deals their rows over parts of about that size.
    """
    keys = [c for c in groups.columns if c != "n"]
    groups = groups.select(*keys, F.expr(f"int(n div {SHARE})").alias("last"))
    part = F.when(F.col("last").isNull(), 0).otherwise(F.pmod(F.hash(*rows.columns), F.col("last") + 1))
    parts = groups.select(*keys, F.explode(F.sequence(F.lit(0), "last")).alias("part"))
    return (rows.join(F.broadcast(groups.where("last > 0")), keys, "left").withColumn("part", part)
            .join(parts, [*keys, "part"], "left_semi").select(*rows.columns))


def _together(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits pieces into repeated ones and those that the next digit has to tell apart.

    Most pieces have a digit of their own and are dropped first.  Pieces with equal
    ``whole`` are repeated entirely.  One piece for each ``whole`` goes on, if another
    ``whole`` has the same digit.
    """
    n = F.count(F.lit(1)).alias("n")
    pieces = written(_members(pieces, pieces.groupBy("digit").agg(n).where("n > 1")), "repeat-groups")
    others = [c for c in pieces.columns if c not in ("digit", "whole")]
    wholes = pieces.groupBy("digit", "whole").agg(F.min(F.struct(*others)).alias("one")).select("digit", "one.*")
    equal = pieces.groupBy("digit", "whole").agg(n).where("n > 1")
    several = pieces.groupBy("digit").agg(n, F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b").select("digit", "n")
    repeated = _members(pieces.select("k1", "k2", "lo", "hi", "digit", "whole"), equal).select("k1", "k2", "lo", "hi")
    return repeated, _members(wholes, several)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``(k1, k2, lo, hi)``: ranges of starts of windows that occur more than once.

    ``docs`` has the text under a two-part key; rows with equal keys are equal texts.
    """
    runs = written(_runs(docs, length), "repeat-runs")
    whole_runs, open_runs = _together(runs)
    blocks = written(_blocks(docs, open_runs, length).withColumn("whole", F.xxhash64("digit", "before", "after")), "repeat-blocks")
    whole_blocks, open_blocks = _together(blocks)
    # the suffix ``j`` of a block covers the last BLOCK - 1 - j bytes before the shared text and j after it
    single = (open_blocks.withColumn("j", F.explode(F.sequence(F.lit(BLOCK - 1) - F.octet_length("before"), F.octet_length("after"))))
              .withColumn("digit", F.xxhash64("digit", "j", F.expr(f"substring(before, length(before) - {BLOCK - 2} + j, {BLOCK - 1} - j)"),
                                              F.expr("substring(after, 1, j)")))
              .select("k1", "k2", (F.col("lo") + F.col("j") - F.lit(BLOCK - 1) + F.octet_length("before")).alias("lo"), "digit"))
    twice = single.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    windows = _members(single, twice).select("k1", "k2", "lo", F.col("lo").alias("hi"))
    return whole_runs.union(whole_blocks).union(windows)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: each text without its repeated passages.

    Removed is every UTF-8 byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same or another row; ``n_spans`` counts the unbroken
    removed stretches and ``kept`` holds the remaining bytes.  Strings are judged on the
    input, so all occurrences go.  Null and short texts stay whole; a null counts as
    empty.  Repeated rows repeat each other's text.  Other columns are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    # a key of the whole row, as ids may repeat; rows that share it have the same text
    keyed = docs.select(F.xxhash64(id_col, body).alias("k1"), F.hash(body, id_col).alias("k2"),
                        F.col(id_col).alias("id"), body.alias("text"))
    ranges = (repeated_windows(keyed.where(F.octet_length("text") >= length), length)
              .groupBy("k1", "k2").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges")))
    joined = keyed.join(ranges, ["k1", "k2"], "left").select("id", "text", "ranges")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, removed, spans, kept = [], [], [], []
                for raw, own in zip(part.column("text").to_pylist(), part.column("ranges")):
                    raw = raw.encode()
                    gone = _merged(own.values, length) if own.is_valid else np.zeros((0, 2), np.int64)
                    edges = [0, *gone.ravel().tolist(), len(raw)]
                    left = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]
                    sizes.append(len(raw))
                    kept.append(b"".join(left))
                    removed.append(len(raw) - len(kept[-1]))
                    spans.append(len(gone))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                    names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = joined.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _merged(ranges: pa.StructArray, length: int) -> np.ndarray:
    """Ranges of window starts as unbroken stretches of bytes ``[start, end)``."""
    lo, hi = (ranges.field(c).to_numpy().astype(np.int64) for c in ("lo", "hi"))
    order = np.argsort(lo, kind="stable")
    lo, end = lo[order], np.maximum.accumulate(hi[order] + length)
    first = np.concatenate([[True], lo[1:] > end[:-1]])
    return np.stack([lo[first], end[np.append(np.flatnonzero(first)[1:] - 1, len(end) - 1)]], axis=1)
