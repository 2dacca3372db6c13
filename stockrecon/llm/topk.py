"""Exact top-k search by inner product with block-at-a-time pruning.

Dimensions are the terms of an inverted index and rows its documents.  For each range of
rows the index keeps every term's largest and smallest value; with the query's values
they bound the scores in the range.  A query visits ranges from the highest bound down,
scores their rows from the range's own rows, and stops where the bound is below its
k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.vectors import best_rows, search_blocks, usable

RANGE_ROWS = 32
EXACT = float(1 << 53)


def pruned_scores(q: np.ndarray, x: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Inner products of queries and rows; minus infinity where a bound ruled a range out."""
    starts = np.arange(0, len(x), RANGE_ROWS)
    highest, lowest = np.maximum.reduceat(x, starts), np.minimum.reduceat(x, starts)
    bounds = np.maximum(q, 0) @ highest.T + np.minimum(q, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(q), len(starts) * RANGE_ROWS), -np.inf)
    padded = np.zeros((len(starts) * RANGE_ROWS, x.shape[1]))
    padded[: len(x)] = x
    ranges = padded.reshape(len(starts), RANGE_ROWS, -1)
    own = np.full(len(starts) * RANGE_ROWS, -1, dtype=np.int64)
    own[: len(x)] = ids
    real = np.arange(len(own)) < len(x)
    best = np.full((len(q), k), -np.inf)
    active = np.arange(len(q))
    for step in range(len(starts)):
        block = order[active, step]
        going = bounds[active, block] >= best[active, 0]
        active, block = active[going], block[going]
        if not len(active):
            break
        found = np.matmul(ranges[block], q[active][:, :, None])[:, :, 0]
        at = block[:, None] * RANGE_ROWS + np.arange(RANGE_ROWS)[None, :]
        found = np.where(real[at] & (own[at] != query_ids[active][:, None]), found, -np.inf)
        scores[active[:, None], at] = found
        best[active] = np.partition(np.concatenate([best[active], found], axis=1), RANGE_ROWS, axis=1)[:, RANGE_ROWS:]
        best[active] = np.sort(best[active], axis=1)
    return scores[:, : len(x)]


def top_products(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector: str = "embedding", k: int = 5,
                 scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query row.

    Components are first turned into whole numbers, ``floor(scale * x)``.  ``queries`` is
    a condition on the column ``id``.  Ties go to the smaller id and a row is not its own
    result.  Vectors that are null or not finite take no part.
    """
    whole = (usable(vectors, id_col, vector)
             .withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))))

    def find(query_ids, q, ids, x):
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] >= EXACT:
            # beyond what doubles hold exactly: Python's whole numbers
            exact = np.array([[int(v) for v in row] for row in q], dtype=object) @ np.array([[int(v) for v in row] for row in x], dtype=object).T
            picked = [sorted((-s, i, j) for j, (s, i) in enumerate(zip(row, ids.tolist())) if i != own)[:k] for row, own in zip(exact, query_ids.tolist())]
            rows = [(own, i, -s) for own, found in zip(query_ids.tolist(), picked) for s, i, _ in found]
            return tuple(zip(*rows)) if rows else ([], [], [])
        scores = pruned_scores(q, x, query_ids, ids, k)
        at, row = best_rows(query_ids, ids, -scores, k)
        return query_ids[at], ids[row], scores[at, row].astype(np.int64)

    return search_blocks(whole, queries, k, True, "bigint", find)
