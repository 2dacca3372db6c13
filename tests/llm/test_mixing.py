import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockrecon.llm import mixing, queries
from stockrecon.llm.token_counts import count_tokens
from tests.llm.rows import DOCS, documents, odd_texts


def test_weights_fit_every_target(spark):
    tokens = np.array([[50, 10], [5, 20], [1, 14]], dtype=float)
    cells = spark.createDataFrame([(str(i), str(j), int(tokens[i, j])) for i in range(3) for j in range(2)], "a string, b string, tokens bigint")
    rows, columns = [0.2, 0.5, 0.3], [0.6, 0.4]
    target = lambda name, shares: spark.createDataFrame([(str(i), s) for i, s in enumerate(shares)], f"{name} string, target double")
    fitted = mixing.rake(cells, {"a": target("a", rows), "b": target("b", columns)}).toPandas()
    plain = tokens / 100
    for _ in range(200):
        plain *= (np.array(rows) / plain.sum(axis=1))[:, None]
        plain *= np.array(columns) / plain.sum(axis=0)
    got = (fitted.weight * fitted.tokens / 100).to_numpy()
    assert got == pytest.approx([plain[int(a), int(b)] for a, b in zip(fitted.a, fitted.b)], rel=1e-3)


def test_sample_keeps_the_wanted_tokens_and_follows_the_targets(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"))
    wanted = {"source": spark.createDataFrame([("big", 0.6), ("small", 0.4)], "source string, target double")}
    mixed = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), keep=0.4, targets=wanted)
    kept = {r["source"]: r["n"] for r in mixed.where("sampled").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert sum(kept.values()) == pytest.approx(8000, rel=0.05)
    assert kept["small"] / sum(kept.values()) == pytest.approx(0.4, abs=0.03)


def test_rare_values_reach_their_targets(spark):
    """A value with a fiftieth of the tokens and a fifth of the target needs copies."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, "big").otherwise("rare").alias("source"))
    wanted = {"source": spark.createDataFrame([("big", 0.8), ("rare", 0.2)], "source string, target double")}
    mixed = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), keep=0.75, targets=wanted)
    kept = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert sum(kept.values()) == pytest.approx(15_000, rel=0.02)
    assert kept["rare"] / sum(kept.values()) == pytest.approx(0.2, abs=0.01)
    assert mixed.where("sampled != (copies > 0)").count() == 0


def test_tokens_are_counted_not_estimated(spark, scratch_dir):
    """Both languages have as many bytes, but one has many more tokens."""
    texts = ["the garden window " * 50, "x7#q9!z2%k4&w8@v5 " * 50]
    rows = [(i, texts[i % 2], ["en", "xx"][i % 2], "s", 900) for i in range(40)]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    got = {r["lang"]: r["tokens"] for r in queries.mix_sources(spark, scratch_dir).collect()}
    exact = {r["lang"]: r["n_tokens"] for r in count_tokens(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == exact and exact["xx"] > 2 * exact["en"]


def test_odd_rows(spark):
    docs = documents(spark, odd_texts()).withColumn("weight", F.lit("clash"))
    mix = lambda d: mixing.mix(d, {"source": F.col("source"), "lang": F.col("lang")}, F.col("tokens"), counted=mixing.with_tokens(d))
    rows = mix(docs.union(docs)).collect()
    assert len(rows) == 20 and all(0 < r["probability"] <= 1 for r in rows)
    assert len({(r["doc_id"], r["sampled"]) for r in rows}) == 10
    assert mix(docs.limit(0)).count() == 0
