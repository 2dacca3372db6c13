import numpy as np
import pytest
from pyspark.sql import functions as F

from stockrecon.llm import negatives

ROWS = "vec_id bigint, embedding array<float>, label int, score int, id int"


def plain(rows, anchors):
    """All results by scoring every pair."""
    whole = {i: (label, [int(np.floor(256 * float(np.float32(c)))) for c in v]) for i, v, label in rows}
    out = set()
    for a in anchors:
        score = lambda i: sum(x * y for x, y in zip(whole[a][1], whole[i][1]))
        ordered = sorted((i for i in whole if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in ordered if whole[i][0] == whole[a][0]][:5]:
            fit = [i for i in ordered if whole[i][0] != whole[a][0] and 30 * score(p) <= 100 * score(i) <= 90 * score(p)][:10]
            out |= {(a, p, rank, i, score(p), score(i)) for rank, i in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 1e6])  # the larger products need whole numbers beyond doubles
def test_equals_a_full_search(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 3)
    rng = np.random.default_rng(3)
    # one label has most rows, many vectors are equal, and one is shorter
    rows = [(i, (size * np.round(rng.normal(size=12), 1 if i % 3 else 0)).tolist(), int(min(rng.integers(6), 2))) for i in range(400)]
    rows[5] = (5, rows[5][1][:7], 1)
    odd = [(900, None, 1), (910, [1.0, None], 1), (920, [float("nan")] * 12, 1), (930, [float("inf")] * 12, 2), (940, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], ROWS)
    got = [tuple(r) for r in negatives.mine(df.drop("id"), F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == plain(rows, range(0, 400, 10))


def test_empty_tables_and_lonely_labels_give_nothing(spark):
    df = spark.createDataFrame([(10, [1.0], 1, 0, 0), (20, [1.0], 2, 0, 0)], ROWS)
    assert negatives.mine(df, F.col("id") % 10 == 0).count() == negatives.mine(df.limit(0), F.col("id") % 10 == 0).count() == 0
