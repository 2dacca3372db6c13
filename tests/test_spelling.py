import random

from stockrecon import schemas
from stockrecon.operators import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    text = lambda: "".join(rng.choice("ABÀ🙂 ") for _ in range(rng.randrange(5)))
    left, right = sorted({text() for _ in range(150)}), sorted({text() for _ in range(150)} | {"A" * 3000, "A" * 3001})
    left.append("A" * 2999)
    got = spelling.one_edit_apart(spark.createDataFrame([(t,) for t in left], "a string"), spark.createDataFrame([(t,) for t in right], "b string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {(a, b) for a in left for b in right if one_edit(a, b)}


def test_orphans_are_counted_once_a_movement(spark):
    move = lambda i, sku: (i, 2025, sku, None, None, None, None, None)
    moves = [move(1, "AB12 "), move(1, "AB12 "), move(2, "AB12 "), move(3, "AB12"), move(4, "XB12"), move(5, "zz"), move(6, None)]
    articles = [(i, s, None, None, None, None, None) for i, s in enumerate(["AB12", "AB12", "AB13", "CB12"])]
    got = spelling.mistyped_skus(spark.createDataFrame(moves, schemas.MOVEMENTS), spark.createDataFrame(articles, schemas.ARTICLES))
    assert {tuple(r) for r in got.collect()} == {("AB12 ", "AB12", 1, 2), ("XB12", "AB12", 2, 1), ("XB12", "CB12", 2, 1)}
