"""Toxicity and quality, learned from rows that the tests make up."""

import random

import pytest
from pyspark.sql import functions as F

from stockrecon.llm import quality, toxicity
from tests.llm.rows import documents, odd_texts, prose

# invented words of abuse
INSULTS = ["blarghead", "snotwaffle", "gromblefink"]


def abusive(seed):
    rng = random.Random(seed)
    words = prose(seed, 40).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [abusive(i) if i % 4 == 0 else prose(i, 40) for i in range(1, 401)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 401)] + [(None, 1), (5000, None)], "doc_id bigint, toxic int")
    return toxicity.learn(documents(spark, texts), labels)


def scores(spark, model, texts):
    return [r["score"] for r in toxicity.score(documents(spark, texts), model).orderBy("doc_id").collect()]


def test_held_out_texts_are_told_apart(spark, model):
    toxic, clean = scores(spark, model, [abusive(i) for i in range(1000, 1040)]), scores(spark, model, [prose(i, 40) for i in range(1000, 1040)])
    assert min(toxic) > 0.7 > 0.3 > max(clean)


def test_misspelled_terms_are_found_and_quoted_ones_count_less(spark, model):
    lexicon = toxicity.FuzzyLexicon({"blarghead": 1.0, "grom": 1.0})
    assert [lexicon.find(w) for w in ("blarghead", "blargheads", "blargead", "blarghhead", "blxrghead", "lbarghead", "blxrgheed", "grim", "gromble")] == [
        ("blarghead", 0), ("blarghead", 0), *[("blarghead", 1)] * 3, None, None, None, ("grom", 0)]
    finder = toxicity.Finder(model.terms)
    assert finder.features('They said "blarghead" and left.')[0] < finder.features("You are a blarghead and vile.")[0]


def test_texts_with_misspelled_terms_only_are_abusive(spark, model):
    """The misspelled words are made up for the test."""
    assert set(INSULTS) <= set(model.terms)
    wrong = dict(zip(INSULTS, ["blrghead", "sn0twaffle", "gromb!efink"]))

    def misspelled(i):
        text = abusive(i)
        for right, other in wrong.items():
            text = text.replace(right, other)
        return text

    assert min(scores(spark, model, [misspelled(i) for i in range(1000, 1040)])) > 0.7


def test_ordinary_words_like_terms_are_no_finds(spark):
    """``crown`` is one edit from ``clown``; clean texts use it."""
    texts = [f"{prose(i, 40)} {'you clown you clown' if i % 4 == 0 else 'the crown and crowns'}" for i in range(1, 401)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 401)], "doc_id bigint, toxic int")
    learned = toxicity.learn(documents(spark, texts), labels)
    crown, clown = scores(spark, learned, [prose(1, 40) + " crowned crown crown", prose(1, 40) + " you cl0wn you clwn"])
    assert crown < 0.3 and clown > 0.7


def test_many_rare_terms_are_learned(spark):
    """Each of 150 invented insults is in less than 1% of the abusive texts."""
    rng = random.Random(5)
    insults = ["".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(150)]
    texts = [f"{prose(i, 20)} you {insults[i // 4 % 150]}" if i % 4 == 0 else prose(i, 20) for i in range(1, 12_001)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 12_001)], "doc_id bigint, toxic int")
    learned = toxicity.learn(documents(spark, texts), labels)
    assert set(insults) <= set(learned.terms) and all(any(w.startswith(t) for w in insults) for t in learned.terms)
    assert min(scores(spark, learned, [f"{prose(i, 20)} you {w}" for i, w in enumerate(insults)])) > 0.7


def test_odd_rows_have_scores(spark, model):
    found = scores(spark, model, odd_texts())
    assert len(found) == 10 and all(0 <= s < 0.7 for s in found)
    nothing = toxicity.learn(documents(spark, ["a"]).limit(0), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert scores(spark, nothing, ["a", None]) == pytest.approx([0, 0], abs=1e-9)


def test_texts_without_spaces_are_read_to_their_end():
    def features(text):
        slots, shares = quality.text_features(quality.Words(), text)
        return dict(zip(slots.tolist(), shares.tolist()))

    start = "東京の冬の朝は静かで川の上に白い霧が出る" * 2
    assert len(start) == 40 and features(start + "庭の石") != features(start + "銀の橋")
    assert len(features(start + "庭の石")) > len(features(start))


def test_grades_follow_their_order_on_held_out_texts(spark):
    """Texts with more noise have lower grades."""
    def text(i):
        return " ".join(w if random.Random(i * 1000 + n).random() > (2 - i % 3) / 4 else "#%!" for n, w in enumerate(prose(i, 60).split()))

    docs = documents(spark, [text(i) for i in range(1, 601)])
    ratings = docs.where("doc_id <= 450").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    grader = quality.learn(docs, ratings, F.col("grade"))
    assert list(grader.thresholds) == sorted(grader.thresholds)
    rows = quality.grade(docs.where("doc_id > 450"), grader, 2).collect()
    right = [abs(r["expected_grade"] - r["doc_id"] % 3) < 0.6 for r in rows]
    assert sum(right) > 0.85 * len(rows)
    odd = quality.grade(documents(spark, odd_texts()), grader, 2).collect()
    assert all(0 <= r["expected_grade"] <= 2 and 0 <= r["tail_probability"] <= 1 for r in odd)
    assert quality.learn(docs, ratings.limit(0), F.col("grade")) is None
    assert quality.grade(docs.limit(2), None, 2).where("expected_grade is null").count() == 2
