"""Turns raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm import encoding, mixing, secrets, simhash, toxicity
from stockrecon.llm.batches import slices
from stockrecon.llm.queries import TOXIC_SCORE, table
from stockrecon.session import written


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage whose working columns cannot clash with further columns of the documents.

    Those columns have neutral names during the stage and come back unchanged.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = docs.columns
        neutral = docs.toDF(*[n if n in COLUMNS else f"_further_{i}" for i, n in enumerate(names)])
        return stage(spark, neutral, sf_dir).toDF(*names)

    return run


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is unlikely to be abusive, judged by all labelled documents.

    Null and empty texts have nothing abusive and stay; copies of a text share their fate.
    Without labels of both kinds every document stays.
    """
    model = toxicity.learn(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, name="_score").where(F.col("_score") < TOXIC_SCORE).drop("_score")


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows without an id stay.  Where rows share that id, each different text stays once.
    """
    groups = simhash.near_duplicates(docs.where(F.col("doc_id").isNotNull()))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = (docs.join(first, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text"]).select(docs.columns))
    return kept.union(docs.where(F.col("doc_id").isNull()))


@keeps_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their text replaced by a mark.

    Null and empty texts stay as they are, and repeated rows stay repeated.
    """
    columns = docs.columns
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))  # ids may repeat
    found = secrets.find_secrets(keyed, "_row").where(F.size("spans") > 0).dropDuplicates(["_row"]).select("_row", F.col("spans").alias("_found"))
    joined = keyed.join(found, "_row", "left").select(*columns, "_found")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                at = part.schema.get_field_index("text")
                texts = secrets.redact(part.column("text").to_pylist(), part.column("_found").to_pylist())
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).select(columns)

    return joined.mapInArrow(run, docs.schema).withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of documents whose tokens are balanced by source, language and topic.

    No document is in it twice, so very rare kinds can stay below their targets.
    """
    text = F.col("text")
    mixed = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(text)},
                       F.col("tokens"), repeat=False, counted=mixing.with_tokens(docs.select("source", "lang", "text")))
    return mixed.where("sampled").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with what is needed to batch them.

    Null and empty texts have no ids; repeated rows get a row each.
    """
    return (encoding.encode(docs).select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
