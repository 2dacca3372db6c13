"""Searches a set of query vectors against all vectors of a table, block by block.

Both sides are cut into blocks by a hash of their id, and each task gets one block of
vectors and one of queries.  So memory is bounded at any size, common vectors spread
evenly, and only the best few of each block leave a task.

Every block is sent once for each block of the other side, so blocks are as large as a
task's memory allows; within a task they are compared in small tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# vectors of one side in a task, as doubles
BLOCK_BYTES = 32 << 20
# vectors and queries compared at once
TILE_ROWS = 4096
TILE_QUERIES = 2048


def usable(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """``(id, v)`` as double arrays, without vectors that are null or not finite throughout."""
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v")).where(v.isNotNull() & ~bad & F.col("id").isNotNull())


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)] = flat
    return out


def first_copies(ids: np.ndarray, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows without those that ``most`` equal vectors with smaller ids precede.

    Ties go to smaller ids, so the others cannot be among the best ``most - 1`` of a query
    even if one of the copies is the query itself.
    """
    x = x + 0.0  # one zero, not two
    order = np.lexsort((ids, np.unique(x.view(f"V{x.itemsize * x.shape[1]}").ravel(), return_inverse=True)[1]))
    x, ids = x[order], ids[order]
    new = np.concatenate([[True], (x[1:] != x[:-1]).any(axis=1)])
    place = np.arange(len(x)) - np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
    return ids[place < most], x[place < most]


def block_counts(rows: int, queries: int, width: int, tasks: int) -> tuple[int, int]:
    """Blocks of vectors and of queries: as few as their memory allows, but enough blocks of
    vectors to keep ``tasks`` busy as long as each fills a tile."""
    largest = max(1, BLOCK_BYTES // (8 * max(1, width)))
    return max(1, -(-rows // largest), min(-(-rows // TILE_ROWS), tasks)), max(1, -(-queries // largest))


def _best(found: list[tuple], k: int, highest: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of each query among the results of several tiles."""
    query, row, score = (np.concatenate([np.asarray(f[i]) for f in found if len(f[0])] or [np.array([], dtype=np.int64)]) for i in range(3))
    order = np.lexsort((row, -score if highest else score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], row[kept], score[kept]


def search_blocks(vectors: DataFrame, queries: Column, k: int, highest: bool, kind: str,
                  find: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the best ``k`` rows for each query row.

    ``vectors(id, v)`` are searched, those for which ``queries`` holds are the queries.
    ``find(query ids, query matrix, ids, matrix)`` returns query ids, ids and scores with
    at least the best ``k`` of a tile for each query, but not the query's own row.  The
    best scores are the ``highest`` or the lowest.
    """
    size = vectors.agg(F.count(F.lit(1)), F.count(F.when(queries, 1)), F.max(F.size("v"))).first()
    blocks, parts = block_counts(size[0], size[1], size[2] or 0, 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    place = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.withColumn("block", place(blocks, 1)).withColumn("part", every(parts))
    right = vectors.where(queries).withColumn("part", place(parts, 2)).withColumn("block", every(blocks))

    def task(rows: pa.Table, asked: pa.Table) -> pa.Table:
        names, types = ["query_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.int64() if kind == "bigint" else pa.float64()]
        if not rows.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in types], names=names)
        width = max(int(t.column("v").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (rows, asked))
        query_ids, q = asked.column("id").to_numpy(), as_matrix(asked.column("v"), width)
        ids, x = first_copies(rows.column("id").to_numpy(), as_matrix(rows.column("v"), width), k + 1)
        found = []
        for i in range(0, len(q), TILE_QUERIES):
            some = slice(i, i + TILE_QUERIES)
            found.append(_best([find(query_ids[some], q[some], ids[j:j + TILE_ROWS], x[j:j + TILE_ROWS])
                                for j in range(0, len(x), TILE_ROWS)], k, highest))
        return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), types)], names=names)

    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(task, f"query_id bigint, vec_id bigint, score {kind}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if highest else F.asc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(query_ids: np.ndarray, ids: np.ndarray, costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices ``(query, row)`` of each query's ``k`` lowest costs, ties to smaller ids.

    ``costs`` has a row for each query; infinite costs and the query's own id are left out.
    """
    order = np.argsort(ids, kind="stable")
    costs = np.where(ids[order][None, :] == query_ids[:, None], np.inf, costs[:, order])
    if costs.shape[1] > k:
        # everything as good as the k-th, so that ties are settled by id
        worst = np.partition(costs, k - 1, axis=1)[:, k - 1:k]
        q, row = np.nonzero((costs <= worst) & np.isfinite(costs))
    else:
        q, row = np.nonzero(np.isfinite(costs))
    by = np.lexsort((row, costs[q, row], q))
    q, row = q[by], row[by]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], order[row[place < k]]
