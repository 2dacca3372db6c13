from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockrecon.llm import repeats
from tests.llm.rows import documents, odd_texts, prose


def plain(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if seen[raw[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def removed(spark, texts, length):
    rows = repeats.remove_repeats(documents(spark, texts), length=length).orderBy("doc_id").collect()
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows]


@pytest.mark.parametrize("length", [50, 400])
def test_equals_a_count_of_all_windows(spark, length):
    shared, edge = prose(9, 120), prose(10, 60)[:length]
    texts = [*[t for t in odd_texts() if len(t or "") < 25_000], "é" + shared + "before", "other " + shared[3:], shared[: length - 1],
             edge, "x" + edge, edge[1:], "ab" * 600, prose(11, 50) + shared[-length:] + prose(12, 50)]
    assert removed(spark, texts, length) == plain(texts, length)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text("abé", max_size=150), max_size=8))
def test_short_alphabets(spark, texts):
    assert removed(spark, [*texts, "a"], 40) == plain([*texts, "a"], 40)


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, [prose(3, 100)])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert [r["kept"] for r in repeats.remove_repeats(docs.union(docs)).collect()] == [b"", b""]


def test_rows_of_a_very_common_passage_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARE", 20)
    shared = prose(13, 120)[:600]
    texts = [f"{i:06d}{shared}" for i in range(300)]
    # small tables would be joined without a shuffle, or in one partition
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        repeats.checkpoint_root(spark)
        docs = documents(spark, texts).select(F.col("doc_id").alias("k1"), F.lit(0).alias("k2"), "text")
        found = repeats.repeated_windows(docs, 400).groupBy("lo", "hi", F.spark_partition_id().alias("task")).count()
        assert found.agg(F.max("count")).first()[0] < 150
        assert removed(spark, texts, 400) == plain(texts, 400)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
