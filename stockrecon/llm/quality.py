"""Grades texts with an ordinal cumulative-link regression over hashed text features.

One set of weights gives every text a score; ordered thresholds cut the scores into
grades.  So all grades share what is learned about words, and a grade's probability never
contradicts that of the next.  Results are the expected grade and the probability of
reaching a wanted grade.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.batches import append_columns

FEATURES = 1 << 14
# rated rows of each grade that the weights are learned from
TRAINING_ROWS = 2000
STEPS = 150
RIDGE = 0.01
# features that vary less than this count as if they varied so much
RARE = 0.03
# longer runs without white space count as several words of this length
LONGEST = 40
REMEMBERED = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % (FEATURES - 2)


def word_slots(word: str) -> tuple[int, int, int]:
    """Hashed features of a word: its text, its beginning and its shape.

    In the shape, runs of letters are ``A``, ``Aa`` or ``a`` and other characters stay.
    """
    shape = LETTERS.sub(lambda m: "A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a", word)
    lower = word.lower()
    return _slot("w" + lower), _slot("b" + lower[:4]), _slot("s" + shape)


class Words:
    """Numbers words, so that a text's features are looked up once for each word."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.slots: list[tuple[int, int, int]] = []

    def numbers(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if max(map(len, words), default=0) > LONGEST:
            words = [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
        for w in set(words).difference(self.number):
            self.number[w] = len(self.slots)
            self.slots.append(word_slots(w))
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))

    @property
    def full(self) -> bool:
        return len(self.slots) > REMEMBERED


def text_features(words: Words, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text and the share of its words in each.

    The last two slots hold the share of words that repeat the one before, and how short
    the text is.
    """
    numbers = words.numbers(text)
    n = max(1, len(numbers))
    found, counts = np.unique(numbers, return_counts=True)
    slots = np.array([words.slots[i] for i in found.tolist()], dtype=np.int64).reshape(-1, 3)
    again = float((numbers[1:] == numbers[:-1]).sum()) / n
    return (np.concatenate([slots.ravel(), [FEATURES - 2, FEATURES - 1]]),
            np.concatenate([np.repeat(counts / n, 3), [again, 1 / n]]))


@dataclass(frozen=True)
class Grader:
    """Weights of the features and the thresholds between grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score the probability of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds[None, :], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, share: np.ndarray, steps: int = STEPS) -> Grader:
    """Maximum likelihood with a small ridge, by gradient steps of adapted size.

    Thresholds are a first value plus positive gaps, which keeps them in order.
    """
    top = int(grades.max())
    row = np.repeat(np.arange(len(rows)), [len(s) for s, _ in rows])
    slot, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    scale = np.sqrt(np.bincount(slot, value * value, FEATURES) / len(rows)) + RARE
    value = value / scale[slot]
    weights, first, gaps = np.zeros(FEATURES), 0.0, np.zeros(max(0, top - 1))
    moments = [np.zeros(FEATURES + top), np.zeros(FEATURES + top)]
    for step in range(1, steps + 1):
        limits = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        scores = np.bincount(row, value * weights[slot], len(rows))
        inner = 1 / (1 + np.exp(-np.clip(scores[:, None] - limits[None, :], -30, 30)))
        reach = np.concatenate([np.ones((len(rows), 1)), inner, np.zeros((len(rows), 1))], axis=1)
        at = np.arange(len(rows))
        chance = np.maximum(reach[at, grades] - reach[at, grades + 1], 1e-9)
        slope = reach * (1 - reach)
        by_score = share * (slope[at, grades] - slope[at, grades + 1]) / chance
        by_limit = np.zeros((len(rows), top + 2))
        by_limit[at, grades] -= share * slope[at, grades] / chance
        by_limit[at, grades + 1] += share * slope[at, grades + 1] / chance
        limit = by_limit[:, 1:-1].mean(axis=0)
        later = np.cumsum(limit[::-1])[::-1]
        gradient = np.concatenate([np.bincount(slot, value * by_score[row], FEATURES) / len(rows) - RIDGE * weights,
                                   [later[0]], later[1:] * np.exp(gaps)])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        change = 0.05 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-6)
        weights, first, gaps = weights + change[:FEATURES], first + change[FEATURES], gaps + change[FEATURES + 1:]
    return Grader(weights / scale, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def learn(docs: DataFrame, ratings: DataFrame, grade: Column, id_col: str = "doc_id", text: str = "text",
          training_rows: int = TRAINING_ROWS) -> Grader | None:
    """Learns from at most ``training_rows`` rated rows of each grade, 0, 1 and so on.

    The rows are those with the smallest hash of their id; weights bring back the grades'
    true shares.  None if there are not two grades.
    """
    known = (ratings.select(F.col(id_col).alias("id"), grade.cast("int").alias("grade"))
             .where(F.col("id").isNotNull() & (F.col("grade") >= 0)))
    sizes = {r["grade"]: r["n"] for r in known.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    chosen = None
    for g in sorted(sizes):
        few = known.where(F.col("grade") == g).orderBy(F.xxhash64("id"), "id").limit(training_rows)
        chosen = few if chosen is None else chosen.union(few)

    def make():
        words = Words()

        def run(texts):
            found = [text_features(words, t) for t in texts]
            return [pa.array([f[i].tolist() for f in found], pa.list_(kind)) for i, kind in ((0, pa.int32()), (1, pa.float64()))]
        return run

    sample = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("text", "grade")
    fields = [T.StructField("slots", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.DoubleType()))]
    rows = append_columns(sample, "text", fields, make).select("grade", "slots", "shares").toArrow()  # bounded by the sample
    if not rows.num_rows:
        return None
    grades = rows.column("grade").to_numpy()
    levels = np.array(sorted(sizes))
    numbers = np.searchsorted(levels, grades)
    counts = np.bincount(numbers, minlength=len(levels))
    share = np.array([sizes[g] for g in levels.tolist()]) / sum(sizes.values()) * len(grades) / np.maximum(1, counts)
    lists = [(s.values.to_numpy().astype(np.int64), v.values.to_numpy()) for s, v in zip(rows.column("slots"), rows.column("shares"))]
    return fit(lists, numbers, share[numbers]) if len(set(numbers.tolist())) == len(levels) else None


def grade(docs: DataFrame, grader: Grader | None, wanted: int, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, that of grade ``wanted`` or more.

    Every whole text is read.  Null and empty texts are graded like a text without words.
    Without a grader both results are null.  Columns already named so are replaced.
    """
    fields = [T.StructField("expected_grade", T.DoubleType()), T.StructField("tail_probability", T.DoubleType())]

    def make():
        if grader is None:
            return lambda texts: [pa.nulls(len(texts), pa.float64())] * 2
        state = {"words": Words(), "weights": np.zeros(0)}

        def score(text: str | None) -> float:
            words = state["words"]
            numbers = words.numbers(text)
            if (known := len(state["weights"])) < len(words.slots):
                new = grader.weights[np.array(words.slots[known:])].sum(axis=1)
                state["weights"] = np.concatenate([state["weights"], new])
            n = max(1, len(numbers))
            again = (numbers[1:] == numbers[:-1]).sum() / n
            return state["weights"][numbers].sum() / n + again * grader.weights[-2] + grader.weights[-1] / n

        def run(texts):
            if state["words"].full:
                state.update(words=Words(), weights=np.zeros(0))
            tails = grader.tails(np.array([score(t) for t in texts]))
            return [pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])]
        return run

    return append_columns(docs, text, fields, make)
