"""Small document tables for the tests, with nulls, repeats and long texts."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone garden market window letter morning winter paper silver bridge candle harbour meadow".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(100)) if rng.random() < 0.3 else "") for _ in range(n))


def documents(spark, texts: list[str | None], first: int = 1):
    rows = [(i, t, ["en", None, "de"][i % 3], f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts() -> list[str | None]:
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "word", prose(2, 80), prose(2, 80), "Ünïcode – “quotes” 東京 🙂 é", long, "a" * 20_000, "   x"]
