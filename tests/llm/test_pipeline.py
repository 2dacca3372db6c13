import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockrecon.llm import encoding
from tests.llm.rows import documents, odd_texts, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_keep_clean_documents_and_act_on_the_others(spark, scratch_dir):
    copy = prose(40, 300)
    # the key is made up for the test
    texts = [*odd_texts(), copy, copy + " end", "here api_key=abcdef123456 there", *[prose(s, 100) for s in range(50, 70)]]
    documents(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    assert stages["toxicity"](spark, docs, scratch_dir).count() == len(texts)
    single = stages["near duplicates"](spark, docs, scratch_dir)
    assert single.columns == docs.columns
    kept = {r["doc_id"] for r in single.select("doc_id").collect()}
    assert {11, 13, *range(14, 34)} <= kept and 12 not in kept and 6 not in kept
    clean = stages["secrets"](spark, docs, scratch_dir)
    rows = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert clean.columns == docs.columns and rows == dict(enumerate(texts, 1)) | {9: "[credential]", 13: "here [credential] there"}
    result = corpus_pipeline.run(spark, scratch_dir)
    assert 0 < result.count() <= len(kept) and set(result.columns) == {"doc_id", "source", "lang", "n_tokens", "ids"}


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_further_columns_come_back_unchanged(spark, scratch_dir, name):
    """Columns named like those that the stages work with."""
    clashing = ["_score", "score", "spans", "_row", "_found", "_text", "fingerprint", "weight", "probability", "copies", "sampled", "tokens", "id"]
    texts = [*odd_texts(), *[prose(s, 60) for s in range(80, 100)]]
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i > 28)) for i in range(11, 31)], "doc_id bigint, quality int, toxic int").write.parquet(
        os.path.join(scratch_dir, "labels.parquet"))
    marked = docs.select(*[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in clashing], "*")
    result = dict(corpus_pipeline.STAGES)[name](spark, marked, scratch_dir)
    rows = result.collect()
    assert result.columns == marked.columns and rows
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in clashing)


def test_empty_tables_give_an_empty_result(spark, scratch_dir):
    documents(spark, ["a"]).limit(0).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_encoding_gives_the_ids_of_every_row(spark, scratch_dir):
    texts = [*odd_texts(), "the same words", "the same words"]
    got = {r["doc_id"]: r for r in dict(corpus_pipeline.STAGES)["encoding"](spark, documents(spark, texts), scratch_dir).collect()}
    assert len(got) == len(texts) and got[1]["ids"] == got[2]["ids"] == [] and got[11]["ids"] == got[12]["ids"]
    decoded = encoding.decode(spark.createDataFrame([(i, r["ids"]) for i, r in got.items()], "doc_id bigint, ids array<int>")).collect()
    assert {r["doc_id"]: r["decoded"] for r in decoded} == {i: t or "" for i, t in enumerate(texts, 1)}
    assert all(r["n_tokens"] == len(r["ids"]) for r in got.values())
