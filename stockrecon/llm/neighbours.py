"""Nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, turns unit
vectors; the hash is the signed axis that a turned vector is nearest to.  Near vectors
often share an axis.  Each of several tables has its own rotation, a query also looks at
its next-best axes, and all candidates are ranked by their exact distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.vectors import best_rows, search_blocks, usable

TABLES = 16
# share of a table's signed axes that a query looks at, nearest first
PROBED = 0.04
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row; the width is a power of two."""
    x, width, half = x.copy(), x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x


def rotations(x: np.ndarray, tables: int) -> list[np.ndarray]:
    """Each row turned by each table's rotation: three rounds of sign flips and transforms."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 3, width))
    out = []
    for flips in signs:
        turned = x
        for flip in flips:
            turned = hadamard(turned * flip)
        out.append(turned)
    return out


def nearest_axis(turned: np.ndarray) -> np.ndarray:
    """The signed axis nearest to each row: axis number, plus the width if negative."""
    axis = np.abs(turned).argmax(axis=1)
    return axis + turned.shape[1] * (turned[np.arange(len(turned)), axis] < 0)


def candidate_distances(q: np.ndarray, x: np.ndarray, tables: int, probed: float) -> np.ndarray:
    """Squared distances of each query to the rows in its probed buckets, infinite to others.

    Queries and rows of one bucket are compared at once, and only they.  The values are
    good enough to choose by, but carry the rounding of the fast formula.
    """
    q_size, x_size = (q * q).sum(axis=1), (x * x).sum(axis=1)
    found = np.full((len(q), len(x)), np.inf)
    for turned_q, turned_x in zip(rotations(_unit(q), tables), rotations(_unit(x), tables)):
        axes = np.concatenate([turned_q, -turned_q], axis=1)
        count = max(1, round(probed * axes.shape[1]))
        probes = np.argpartition(-axes, count - 1, axis=1)[:, :count].ravel()
        buckets = nearest_axis(turned_x)
        by_probe, by_bucket = np.argsort(probes, kind="stable"), np.argsort(buckets, kind="stable")
        edges = np.arange(axes.shape[1] + 1)
        asked, held = np.searchsorted(probes[by_probe], edges), np.searchsorted(buckets[by_bucket], edges)
        for n in np.flatnonzero((np.diff(asked) > 0) & (np.diff(held) > 0)):
            i, j = by_probe[asked[n]:asked[n + 1]] // count, by_bucket[held[n]:held[n + 1]]
            found[i[:, None], j] = _squared(q[i], x[j], q_size[i], x_size[j])
    return found


def _squared(q: np.ndarray, x: np.ndarray, q_size: np.ndarray, x_size: np.ndarray) -> np.ndarray:
    return np.maximum(0, q_size[:, None] + x_size[None, :] - 2 * q @ x.T)


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows at length 1; the largest component is taken out first, so that no square overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector: str = "embedding", k: int = 10,
            tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` nearest rows of each query row.

    ``queries`` is a condition on the column ``id``.  ``score`` is the Euclidean distance
    of the original vectors; ties go to the smaller id and a row is not its own neighbour.
    Every row is indexed.  Vectors that are null, zero or not finite take no part.  A
    query with fewer than ``k`` candidates in a tile is compared with the whole tile.
    """
    known = usable(vectors, id_col, vector).where(F.exists("v", lambda x: x != 0))

    def find(query_ids, q, ids, x):
        rough = candidate_distances(q, x, tables, probed)
        few = np.flatnonzero(np.isfinite(rough).sum(axis=1) <= k)
        rough[few] = _squared(q[few], x, (q[few] ** 2).sum(axis=1), (x * x).sum(axis=1))
        at, row = best_rows(query_ids, ids, rough, 2 * k)
        return query_ids[at], ids[row], np.sqrt(((q[at] - x[row]) ** 2).sum(axis=1))

    return search_blocks(known, queries, k, False, "double", find)
