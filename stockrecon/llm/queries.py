"""The operators of this package over a folder of tables, one function for each."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm import (encoding, mixing, neighbours, quality, repeats, secrets, simhash, token_counts, topk,
                            toxicity, transducer)
from stockrecon.llm.batches import Step, append_steps
from stockrecon.session import written

TOXIC_SCORE = 0.7
TOKEN_LIMIT = 512
# labels of these rows are for checking results, not for learning
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"
GOOD_GRADE = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~F.expr(HELD_OUT))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds and all spans."""
    found = secrets.find_secrets(_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(secrets.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in secrets.BASE_KINDS],
                        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans")).alias("spans"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is abusive, learned from the labels that are not held out."""
    docs = _documents(spark, data_dir)
    scored = toxicity.score(docs, toxicity.learn(docs, _training_labels(spark, data_dir)))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight and draw of every document, balanced by source, language and topic."""
    docs = mixing.with_tokens(table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text"))
    docs = docs.select("doc_id", "source", "lang", mixing.topic(F.col("text")).alias("topic"), "tokens")
    return mixing.mix(written(docs, "mixing-tokens"), {p: F.col(p) for p in ("source", "lang", "topic")}, F.col("tokens"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is likely good enough to keep.

    Grades: 0 poor text, 1 good text that is abusive, 2 good text.
    """
    docs = _documents(spark, data_dir)
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    grader = quality.learn(docs, _training_labels(spark, data_dir).where("quality is not null"), rating)
    return (quality.grade(docs, grader, GOOD_GRADE)
            .select("doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("keep")))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest whole-number inner product for every fiftieth vector."""
    return topk.top_products(table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    found = repeats.remove_repeats(_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    done = append_steps(_documents(spark, data_dir), [encoding.encoding_step(), encoding.decoding_step()], encoding.SLICE_BYTES)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a model's limit."""
    counted = token_counts.count_tokens(_documents(spark, data_dir))
    return counted.select("doc_id", token_counts.text_bytes().alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def encode_many_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under the many-language vocabulary, and of the text
    decoded from them."""
    def digests(ids):
        data, ends = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B"), np.cumsum([0, *ids.value_lengths().to_pylist()]) * 4
        return [pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])])]

    digest = Step("ids", [T.StructField("ids_sha256", T.StringType())], lambda: digests)
    done = append_steps(_documents(spark, data_dir), [transducer.encoding_step(), digest, transducer.decoding_step()])
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256",
                       F.sha2("decoded", 256).alias("decoded_sha256"))
