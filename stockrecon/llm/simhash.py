"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in some of their bit blocks, which brings
candidates together.  A table of distances to fixed reference fingerprints then drops
most candidates: by the triangle inequality, two fingerprints cannot be closer than the
difference of their distances to any reference.  The rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.batches import append_columns
from stockrecon.operators.components import connected_components
from stockrecon.session import checkpoint_root

BITS = 64
HASH_SEED = 42
# bit blocks beyond the allowed distance: so many blocks are equal in every close pair
EQUAL_BLOCKS = 3
# reference fingerprints of the distance table, drawn once from a fixed seed
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 24, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, rows, repeat(HASH_SEED)), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed bigint."""

    def make():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))]

    return append_columns(docs, text, [T.StructField("fingerprint", T.LongType())], make)


def distance_table(fingerprints: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to the reference fingerprints."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def tie_together(fingerprints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links ``(i, j)`` that join all fingerprints connected by steps of at most ``distance``.

    One link for each fingerprint but the first of its set, not one for each close pair.
    """
    table = distance_table(fingerprints)
    left = np.arange(len(fingerprints))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            i = reached.pop()
            near = np.abs(table[left] - table[i]).max(axis=1) <= distance
            maybe = np.flatnonzero(near)
            close = maybe[np.bitwise_count(fingerprints[left[maybe]] ^ fingerprints[i]) <= distance]
            found = left[close]
            yield from ((int(first), int(j)) for j in found)
            reached.extend(found)
            left = np.delete(left, close)


def _block_keys(fingerprint: str, distance: int) -> list:
    """One key for each choice of equal blocks: the choice's number above the blocks' bits."""
    blocks = distance + EQUAL_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), EQUAL_BLOCKS)):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), F.col(fingerprint).bitwiseAND(F.lit(signed))))
    return keys


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``nodes(node, fingerprint)`` within ``distance``.

    Fingerprints must be distinct.  Each goes to every choice of blocks that a close
    partner may share with it; equal keys are neighbours after sorting.
    """
    keyed = (nodes.select("node", "fingerprint", F.explode(F.array(*_block_keys("fingerprint", distance))).alias("key"))
             .repartition(F.col("key")).sortWithinPartitions("key"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "node", "fingerprint")]
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now)]
            last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            rest = [x[last:] for x in now]
            yield from _tied([x[:last] for x in now], distance)
        if rest is not None:
            yield from _tied(rest, distance)

    return keyed.select("key", "node", "fingerprint").mapInArrow(links, "a bigint, b bigint")


def _tied(rows: list[np.ndarray], distance: int) -> Iterator[pa.RecordBatch]:
    key, node, fingerprints = rows
    if len(key) < 2:
        return
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    ends = np.append(starts[1:], len(key))
    several = ends - starts > 1
    a, b = [], []
    for start, end in zip(starts[several].tolist(), ends[several].tolist()):
        own = node[start:end]
        for i, j in tie_together(fingerprints[start:end].view(np.uint64), distance):
            a.append(own[i])
            b.append(own[j])
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and the
    component is the smallest id that links reach, the row's own included.  Equal
    fingerprints are one node, so a group of copies is never compared with itself.
    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated ids
    give a row each; rows without an id take no part in naming a component.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), "text", shingle)
    marked = marked.select("id", "fingerprint").checkpoint()
    nodes = marked.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").cast("bigint").alias("node"))
    links = fingerprint_links(nodes, distance)
    components = connected_components(links)
    found = (nodes.join(components, nodes["node"] == components["node"], "left")
             .select("fingerprint", F.coalesce("component", nodes["node"]).alias("component_id")))
    return marked.join(found, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")
