import numpy as np
import pytest
from pyspark.sql import functions as F

from stockrecon.llm import neighbours, topk, vectors

NAN, INF = float("nan"), float("inf")


def table(spark, x, extra=()):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + list(extra)
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("id", F.lit("clash"))


def ranked(df):
    return [tuple(r) for r in df.orderBy("query_id", "rank").select("query_id", "vec_id", "score").collect()]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 32))
    x[100:160] = x[100]  # a large group of copies, the query among them
    x[200:260] = x[100] + 1e-3
    return x


def test_products_equal_all_products(spark, points, monkeypatch):
    # several blocks on both sides, and several tiles in each
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 20 * 32 * 8)
    monkeypatch.setattr(vectors, "TILE_ROWS", 7)
    monkeypatch.setattr(vectors, "TILE_QUERIES", 3)
    odd = [(5000, None), (5001, [NAN] * 32), (5002, [None] * 32), (5003, [INF] * 32), (5050, [0.0] * 32)]
    got = ranked(topk.top_products(table(spark, points, odd), F.col("id") % 50 == 0))
    x = np.floor(256 * np.vstack([points, np.zeros(32)])).astype(int)
    ids = np.array([*range(1500), 5050])
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        want += [(ids[q], ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if j != q][:5]
    assert got == want


def test_products_beyond_doubles_are_exact(spark):
    x = [[2.0 ** 22, 1 / 256], [2.0 ** 22, 2 / 256], [2.0 ** 22, 0]]
    assert ranked(topk.top_products(table(spark, x), F.col("id") == 0)) == [(0, 1, 2 ** 60 + 2), (0, 2, 2 ** 60)]


def test_neighbours_reach_nine_tenths_with_exact_distances(spark, points):
    got = ranked(neighbours.nearest(table(spark, points), F.col("id") % 25 == 0))
    hits = 0
    for q in range(0, 1500, 25):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        want = [j for j in np.lexsort((np.arange(1500), distance)) if j != q][:10]
        own = [r for r in got if r[0] == q]
        assert len(own) == 10 and all(s == distance[j] for _, j, s in own)
        hits += len({j for _, j, _ in own} & set(want))
        if q == 100:
            assert [j for _, j, _ in own] == want == list(range(101, 111))
    assert hits >= 0.9 * 600


def test_blocks_follow_memory_and_tasks():
    assert vectors.block_counts(0, 0, 0, 16) == (1, 1)
    assert vectors.block_counts(50_000, 500, 64, 16) == (13, 1)
    assert vectors.block_counts(10 ** 9, 10 ** 7, 64, 2000) == (15259, 153)


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [3.0, 0.0])], "vec_id bigint, embedding array<double>")
    asked = F.col("id") == 0
    assert ranked(topk.top_products(rows, asked, scale=1)) == [(0, 1, 3), (0, 1, 2)]
    assert ranked(neighbours.nearest(rows, asked)) == [(0, 1, 1.0), (0, 1, 2.0)]


def test_few_and_unusable_vectors(spark):
    rows = table(spark, [[1, 0], [0, 1], [0, 0]], [(3, None), (4, [NAN, 1.0])])
    assert ranked(neighbours.nearest(rows, F.col("id") >= 0)) == [(0, 1, 2 ** 0.5), (1, 0, 2 ** 0.5)]
    assert neighbours.nearest(rows.limit(0), F.col("id") >= 0).count() == 0
    assert topk.top_products(rows.limit(0), F.col("id") >= 0).count() == 0
