"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products, found by a vertical scan.  A block of rows is kept by column,
and an anchor reads the columns in order of its own largest components.  After each few,
the least and the most that the remaining columns can add bound every row's score, and rows
that cannot be among the results leave the candidates.  What is left at the end has been
scored exactly.

Rows and anchors meet in blocks, so memory is bounded; positives are only looked for among
rows of the anchor's label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockrecon.llm.vectors import as_matrix
from stockrecon.session import written

BLOCK_ROWS = 8192
ANCHOR_ROWS = 8192
# columns read between two looks at the bounds
STEP = 8
EXACT = float(1 << 53)
ANY = (-(1 << 63), (1 << 63) - 1)


def vertical_scan(columns: np.ndarray, ids: np.ndarray, anchor: np.ndarray, allowed: np.ndarray,
                  windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(places, scores)`` for each window: the ``k`` highest scores from its low to its high
    end, ties to smaller ids."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.sort(np.stack([weights * columns.min(axis=1)[order], weights * columns.max(axis=1)[order]]), axis=0)
    least, most = (np.concatenate([np.cumsum(e[::-1])[::-1], [0]]) for e in ends)  # of the columns from a place on
    alive = np.flatnonzero(allowed)
    scores = np.zeros(len(alive), dtype=columns.dtype)
    for start in range(0, len(order), STEP):
        end = min(start + STEP, len(order))
        scores = scores + weights[start:end] @ columns[np.ix_(order[start:end], alive)]
        low, high = scores + least[end], scores + most[end]
        keep = np.zeros(len(alive), dtype=bool)
        for lowest, highest in windows:
            inside = low[(low >= lowest) & (high <= highest)]
            if len(inside) >= k:  # so many rows are surely results at least as good as the k-th of them
                lowest = max(lowest, np.partition(inside, -k)[-k])
            keep |= (high >= lowest) & (low <= highest)
        alive, scores = alive[keep], scores[keep]
    found, scores = [], scores.astype(np.int64)
    for lowest, highest in windows:
        at = np.flatnonzero((scores >= lowest) & (scores <= highest))
        at = at[np.lexsort((ids[alive[at]], -scores[at]))[:k]]
        found.append((alive[at], scores[at]))
    return found


def _search(rows: DataFrame, anchors: DataFrame, within: list[str], k: int, band: tuple[int, int]) -> DataFrame:
    """``(anchor_id, place, id, score)``: the best rows for each anchor.

    With ``label`` in ``within``, rows of the anchor's label are searched, otherwise all
    others, once for each of the anchor's ``scores``, whose ``band`` must hold the row's.  Both sides are dealt by hash of their id, so equal vectors and a frequent label
    spread over blocks.
    """
    share = lambda df, size: max(1, -(-(df.groupBy(*within).count().agg(F.max("count")).first()[0] or 0) // size))
    blocks, parts = share(rows, BLOCK_ROWS), share(anchors, ANCHOR_ROWS)
    place = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.withColumn("block", place(blocks, 1)).withColumn("part", every(parts))
    right = anchors.withColumn("part", place(parts, 2)).withColumn("block", every(blocks))
    same = bool(within)

    def task(own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if own.num_rows and asked.num_rows:
            width = max(int(t.column("v").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (own, asked))
            x, q = as_matrix(own.column("v"), width), as_matrix(asked.column("v"), width)
            if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * width >= EXACT:  # beyond what doubles hold exactly
                x, q = (np.array([[int(c) for c in row] for row in m], dtype=object) for m in (x, q))
            columns, ids, labels = np.ascontiguousarray(x.T), own.column("id").to_numpy(), own.column("label").to_numpy()
            for i, label, vector, positives in zip(asked.column("id").to_pylist(), asked.column("label").to_pylist(), q, asked.column("scores").to_pylist()):
                allowed = (ids != i) if same else (labels != label)
                # whole numbers between the ends of the band, rounded inwards
                windows = [ANY] if same else [(-(-s * band[0] // 100), s * band[1] // 100) for s in positives]
                for number, (at, scores) in enumerate(vertical_scan(columns, ids, vector, allowed, windows, k)):
                    out += [(i, number, n, int(s)) for n, s in zip(ids[at].tolist(), scores.tolist())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, [pa.int64(), pa.int32(), pa.int64(), pa.int64()])],
                        names=["anchor_id", "place", "id", "score"])

    keys = [*within, "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(task, "anchor_id bigint, place int, id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are turned into whole numbers, ``floor(scale * x)``, and scores are their
    inner products.  An anchor's positives are the ``positives`` best other rows of its
    label.  For each, the best ``negatives`` rows of other labels are returned whose score
    is between ``band`` per cent of the positive's; closer ones are often unlabelled
    positives.  Ties go to the smaller id.  ``anchors`` is a condition on the column ``id``.

    Rows without id or label, and vectors that are null or not finite throughout, take no
    part.  Shorter vectors end in zeros.  Rows that share an id each count as rows, but make
    one anchor, and are not each other's positives.
    """
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), v.alias("v"))
            .where(v.isNotNull() & ~bad & F.col("id").isNotNull() & F.col("label").isNotNull())
            .withColumn("v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))))
    asked = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*")
    asked = written(asked, "anchors")  # also sets its columns apart from those of ``rows``
    near = written(_search(rows, asked.withColumn("scores", F.lit(None).cast("array<bigint>")), ["label"], positives, band)
                   .select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    found = _search(rows, asked.join(scores, F.col("id") == F.col("anchor_id")).drop("anchor_id"), [], negatives, band)
    return (found.withColumn("place", F.col("place") + 1).join(near, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
