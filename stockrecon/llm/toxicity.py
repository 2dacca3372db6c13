"""Scores texts for abuse: misspelled terms are caught, quoted ones count less.

The lexicon is a set of word beginnings that labelled abusive texts use far more often
than others.  A Levenshtein automaton walks the lexicon's trie along each word and finds
terms with up to one misspelling; words that look alike but that clean texts use are no
finds.  The window of text around a find tells whether the term is quoted or reported, or
thrown at somebody.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.batches import append_columns, slices
from stockrecon.session import written

LETTERS = re.compile(r"[^\W\d_]+")
# digits and signs can stand for letters
WORD = re.compile(r"[@$]?[^\W_]+(?:[@$!*#+|]+[^\W_]+)*")
STEM_LENGTHS = range(4, 13)
# labelled rows of each kind that the lexicon is learned from, about so many if there are more
LEXICON_ROWS = 100_000
# labelled rows of each kind that the features' weights are learned from
TRAINING_ROWS = 3000
# chance that the lexicon holds any term that is no more common in abusive texts
CHANCE = 0.01
# a misspelling is accepted in terms of this length and more
FUZZY_LENGTH = 5
# how much a misspelled find counts against an exact one
MISSPELLED_SHARE = 0.8
WINDOW = 60
QUOTED_SHARE = 0.3
REMEMBERED = 400_000
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|quote[sd]?|word|term|insult|dijo|dice|palabra|sagte|nannte|wort|dit|mot|appelé)\b", re.I)
QUOTES = re.compile(r"""["“”„«»]""")


class FuzzyLexicon:
    """Finds terms at the beginning of words, with at most one edit.

    A state is a set of (trie node, edits so far): the automaton for one edit and the trie
    advance together.  States are built when a text first needs them.  Spellings in
    ``ordinary`` are words of their own and no misspelled terms.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.reach = [0]  # length of the longest term below a node
        for term in terms:
            node = 0
            for c in term:
                self.reach[node] = max(self.reach[node], len(term))
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.reach.append(0)
                node = self.children[node][c]
            self.term[node] = term
            self.reach[node] = max(self.reach[node], len(term))
        self.letters = {c for t in terms for c in t}
        self.start = self._close({(0, 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in state if not edits and node for child in self.children[node].values()
                   if self.reach[child] >= FUZZY_LENGTH}
        return frozenset(state | skipped)

    def _step(self, state: frozenset, c: str) -> frozenset:
        after = set()
        for node, edits in state:
            if (child := self.children[node].get(c)) is not None:
                after.add((child, edits))
            # only a digit or a sign stands for a first letter
            if not edits and (node or c == "#") and self.reach[node] >= FUZZY_LENGTH:
                after.update((other, 1) for other in self.children[node].values() if self.reach[other] >= FUZZY_LENGTH)
                if node:
                    after.add((node, 1))
        return self._close(after) if after else frozenset()

    def match(self, word: str) -> tuple[str, int, str] | None:
        """The term that the word begins with, its edits and its spelling; the longest exact term comes first.

        More letters can follow a misspelled term only if its last letter is right.
        """
        state, exact, best = self.start, None, None
        for end, letter in enumerate(word, 1):
            known = self.steps.setdefault(state, {})
            c = letter if letter in self.letters else "" if letter.isalpha() else "#"
            if (after := known.get(c)) is None:
                after = known[c] = self._step(state, c)
            state = after
            if not state:
                break
            for node, edits in state:
                if not (term := self.term[node]):
                    continue
                if not edits:
                    exact = term, 0, term
                elif len(term) >= FUZZY_LENGTH and (end == len(word) or letter == term[-1]) and word[:end] not in self.ordinary:
                    best = min(best or (term, 1, word[:end]), (term, 1, word[:end]))
        return exact or best

    def find(self, word: str) -> tuple[str, int] | None:
        """The term in a word and its edits; parts between digits and signs count as words too."""
        parts = [word] if word.isalpha() else [word, *LETTERS.findall(word)]
        return min((m[:2] for p in parts if (m := self.match(p))), key=lambda m: m[1], default=None)


@dataclass(frozen=True)
class Model:
    """Terms with their weights, the weights of a text's features, and ordinary words like terms."""

    terms: dict[str, float]
    weights: tuple[float, ...]
    ordinary: frozenset[str] = frozenset()


class Finder:
    """Turns texts into features; remembers what it found for each word."""

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.terms, self.lexicon = terms, FuzzyLexicon(terms, ordinary)
        self.words: dict[str, tuple[str, int] | None] = {}

    def features(self, text: str | None) -> list[float]:
        """Finds, finds among 100 words and finds close together.

        Each find counts by its term's weight, less where it is misspelled, quoted or reported.
        """
        lower = (text or "").lower()
        words = WORD.findall(lower)
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = set(words)
        for w in new:
            self.words[w] = self.lexicon.find(w)
        found = {w for w in set(words) if self.words[w]}
        if not found:
            return [0.0] * 3
        total = close = 0.0
        before = -10 * WINDOW
        for m in WORD.finditer(lower):
            if m[0] not in found:
                continue
            term, edits = self.words[m[0]]
            weight = self.terms[term] * (QUOTED_SHARE if self._quoted(lower, *m.span()) else 1)
            if edits:
                weight *= MISSPELLED_SHARE
            total += weight
            close += weight * (m.start() - before <= 2 * WINDOW)
            before = m.start()
        return [math.log1p(total), math.log1p(100 * total / len(words)), math.log1p(close)]

    @staticmethod
    def _quoted(text: str, start: int, end: int) -> bool:
        """Whether the window around a word quotes or reports it."""
        before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
        return bool(len(QUOTES.findall(before)) % 2 and QUOTES.search(after) or REPORTING.search(before[-WINDOW // 2:]))


def _stem_counts(sample: DataFrame) -> DataFrame:
    """``(stem, toxic, clean)``: texts of each kind with a word that begins so."""

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for part in slices(batch, "text"):
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    words = set(LETTERS.findall((text or "").lower()))
                    seen[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
        stems = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(stems), 100_000):
            own = stems[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), *(pa.array([seen[k][s] for s in own], pa.int64()) for k in (1, 0))],
                                             names=["stem", "toxic", "clean"])

    return (sample.select("text", "toxic").mapInArrow(count, "stem string, toxic bigint, clean bigint")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _ordinary(sample: DataFrame, terms: dict[str, float], n_toxic: int, n_clean: int) -> frozenset[str]:
    """Spellings one edit from a term that are at least as common in clean texts.

    One clean text alone can hold a misspelled term itself.
    """

    def count(batches):
        lexicon, words = FuzzyLexicon(terms), {}
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for part in slices(batch, "text"):
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    own = set(LETTERS.findall((text or "").lower()))
                    if len(words) > REMEMBERED:
                        words.clear()
                    words.update((w, lexicon.match(w)) for w in own.difference(words))
                    seen[toxic].update({m[2] for w in own if (m := words[w]) and m[1]})
        found = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([seen[k][s] for s in found], pa.int64()) for k in (1, 0))],
                                         names=["spelling", "toxic", "clean"])

    counts = (sample.select("text", "toxic").mapInArrow(count, "spelling string, toxic bigint, clean bigint")
              .groupBy("spelling").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    common = F.col("clean") * F.lit(n_toxic) >= F.col("toxic") * F.lit(n_clean)
    return frozenset(r["spelling"] for r in counts.where((F.col("clean") > 1) & common).collect())


def _distinct(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` with one row for each text and kind: copies of a text are no further evidence."""
    hashed = docs.select("id", F.xxhash64("text").alias("hash"))
    return hashed.join(known, "id").groupBy("hash", "toxic").agg(F.min("id").alias("id")).select("id", "toxic")


def _choose(stems: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """The stems that are surely more common in abusive texts.

    For a stem that has nothing to do with abuse, the chance of so many abusive texts among
    those that hold it is at most exp(-evidence).  With every stem tested, the limit makes
    it unlikely that any such stem passes.  Of stems that begin the same words, only the
    longest is taken: misspelling shows in whole words.
    """
    toxic, clean, share = F.col("toxic"), F.col("clean"), n_toxic / (n_toxic + n_clean)
    part = lambda k, s: F.when(k > 0, k * F.log(k / ((toxic + clean) * F.lit(s)))).otherwise(0.0)
    evidence = part(toxic, share) + part(clean, 1 - share)
    limit = math.log(max(1, stems.count()) / CHANCE)
    best = (stems.where(toxic * F.lit(n_clean) > 3 * clean * F.lit(n_toxic)).withColumn("evidence", evidence)
            .where(F.col("evidence") > limit).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").collect())
    terms: dict[str, float] = {}
    covered = set()
    for stem, k, other in ((r["stem"], r["toxic"], r["clean"]) for r in best):
        if (stem, k, other) not in covered:
            terms[stem] = math.log((k + 0.5) / (n_toxic + 1) / ((other + 0.5) / (n_clean + 1)))
            covered.update((stem[:n], k, other) for n in range(1, len(stem)))
    return terms


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the first column is the constant."""
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge)
    keep[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (weight * (y - p)) - keep * w)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
          training_rows: int = TRAINING_ROWS, lexicon_rows: int = LEXICON_ROWS) -> Model:
    """Learns the lexicon from ``lexicon_rows`` labelled rows of each kind, and weights from
    ``training_rows``.

    Hashes of their ids choose the rows.  These bounds keep the chosen ids small enough to
    send to every executor, so that no text is moved to meet its label.  Terms are counted
    there; the features of the rows for the weights, a few numbers a row, are fitted here.
    Without rows of both kinds the model finds nothing and scores everything 0.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Model({}, ())
    few = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(training_rows) for k in (0, 1)]
    chosen = few[0].union(few[1])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    sample = written(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-sample")
    taken = {k: min(n, training_rows) for k, n in sizes.items()}
    share = F.when(F.col("toxic") == 1, lexicon_rows / sizes[1]).otherwise(lexicon_rows / sizes[0])
    for_terms = known.where(F.pmod(F.xxhash64(F.lit("terms"), "id"), F.lit(1 << 30)) < share * (1 << 30))
    distinct = written(_distinct(texts, F.broadcast(for_terms)), "toxicity-texts")
    counted = {r["toxic"]: r["n"] for r in distinct.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counted) < 2:
        return Model({}, ())
    terms = _choose(written(_stem_counts(texts.join(F.broadcast(distinct), "id")), "toxicity-stems"), counted[1], counted[0])
    ordinary = _ordinary(sample, terms, taken[1], taken[0]) if terms else frozenset()
    rows = _with_features(sample, terms, ordinary).select("toxic", "features").collect()  # bounded by the sample
    if not terms or len({r["toxic"] for r in rows}) < 2:
        return Model({}, ())
    x = np.array([[1.0, *r["features"]] for r in rows])
    y = np.array([r["toxic"] for r in rows], dtype=float)
    # the sample has as many rows of each kind; weights bring back their true shares
    share = {k: sizes[k] / sum(sizes.values()) * len(y) / max(1, (y == k).sum()) for k in (0, 1)}
    return Model(terms, tuple(_fit(x, y, np.where(y == 1, share[1], share[0])).tolist()), ordinary)


def _with_features(docs: DataFrame, terms: dict[str, float], ordinary: frozenset[str], text: str = "text") -> DataFrame:
    def make():
        finder = Finder(terms, ordinary)
        return lambda texts: [pa.array([finder.features(t) for t in texts], pa.list_(pa.float64()))]

    return append_columns(docs, text, [T.StructField("features", T.ArrayType(T.DoubleType()))], make)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is abusive, between 0 and 1.

    Every whole text is read, and only the text.  Null and empty texts get the score of a
    text without any find.  A column already named like ``name`` is replaced.
    """
    def make():
        finder = Finder(model.terms, model.ordinary)
        weights = np.array(model.weights or (-30.0, 0, 0, 0))

        def run(texts):
            x = np.array([[1.0, *finder.features(t)] for t in texts])
            return [pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))]
        return run

    return append_columns(docs, text, [T.StructField(name, T.DoubleType())], make)
