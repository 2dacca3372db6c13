"""A tamper-proof manifest of a table: every row can be checked against one digest.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of
the last tree.  The store keeps one record for each inner node: its digest and those of
its children.  To prove leaves, requests descend from the root: at each level the digits
of a leaf's rank select a child, and the children not selected are collected.  Read in
reverse, these segments lead from the leaf back to the root.

Leaves below one node share its segments, so a level has one request for each node that
is wanted there, not for each leaf.  No text is moved: only digests leave the first pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.operators.running import deal_by_range, running
from stockrecon.session import written

BITS = 4
FAN = 1 << BITS
SEGMENTS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as text that cannot run into the next one: its length in bytes, then itself."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


@dataclass(frozen=True)
class Trees:
    """``leaves`` with ``group, size, rank, leaf``, the store's ``records`` with ``level,
    digest, children``, and ``roots`` with ``group, size, digest``; ``levels`` above the leaves."""

    leaves: DataFrame
    records: DataFrame
    roots: DataFrame
    levels: int


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of a level from those below it, for groups that have several there."""
    children = F.transform(F.array_sort(F.collect_list(F.struct("index", "digest"))), lambda c: c["digest"])
    return (nodes.where(F.col("size") > FAN ** (level - 1)).groupBy("group", "size", F.shiftright("index", BITS).alias("index"))
            .agg(children.alias("children"))
            .select(F.lit(level).alias("level"), "group", "size", "index", "children", digest(F.array_join("children", "")).alias("digest")))


def build(leaves: DataFrame, order: list[str]) -> Trees:
    """One tree for each ``group`` (not null) over its ``leaf`` digests in ``order``.

    While a group has several nodes, every ``FAN`` consecutive ones get a parent.  Ranks
    are running counts over ranges, so a group can hold most of the rows.  Rows that tie
    on ``order`` are ordered by their digest.
    """
    order = [*order, "leaf"]
    ranked = running(deal_by_range(leaves, "group", order), "group", order, place=("sum", F.lit(1)), size=("all", F.lit(1)))
    ranked = written(ranked.withColumn("rank", F.col("place") - 1).drop("_range", "place"), "manifest-leaves")
    largest = ranked.agg(F.max("size")).first()[0] or 0
    levels = next(n for n in count() if FAN ** n >= largest)
    # the first level is written; all above it together are a fifteenth of its size
    nodes = written(_parents(ranked.select("group", "size", F.col("rank").alias("index"), F.col("leaf").alias("digest")), 1), "manifest-nodes")
    above = [nodes]
    for level in range(2, levels + 1):
        above.append(_parents(above[-1], level))
    if levels > 1:
        nodes = nodes.unionByName(written(reduce(DataFrame.unionByName, above[1:]), "manifest-nodes"))
    alone = ranked.where("size = 1").select("group", "size", F.col("leaf").alias("digest"))
    tops = nodes.where((F.col("size") <= F.pow(F.lit(FAN), "level")) & (F.col("index") == 0)).select("group", "size", "digest")
    # equal digests have equal children, so the store needs only one of them
    return Trees(ranked, nodes.select("level", "digest", "children").dropDuplicates(["level", "digest"]), alone.unionByName(tops), levels)


def _descend(wanted: DataFrame, opened: DataFrame) -> DataFrame:
    """``wanted(group, index, ...)`` with the digest that the node or leaf of that index has in
    its parent, and the path to it."""
    place = (F.col("index") % FAN).cast("int")
    join = lambda first, count: F.array_join(F.slice("children", first, count), "")
    segment = F.struct(join(F.lit(1), place).alias("before"), join(place + 2, F.lit(FAN)).alias("after"))
    return (wanted.withColumn("parent", F.shiftright("index", BITS)).join(opened, ["group", "parent"])
            .select(*wanted.columns, "top", F.col("children")[place].alias("digest"), F.concat("path", F.array(segment)).alias("path")))


def prove(trees: Trees, roots: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests(group, size, rank, ...)`` with ``top``, the root of their tree, and ``path``:
    the children not selected on the way to the leaf of that rank.

    ``roots`` has ``group, size, digest`` and the ``path`` that leads to each root.
    """
    opened = None  # nodes of the level above with their children, where a request lies below
    for level in range(trees.levels, 0, -1):
        # trees of this height start here
        here = (roots.where((F.col("size") > FAN ** (level - 1)) & (F.col("size") <= FAN ** level))
                .select("group", F.lit(0).cast("bigint").alias("index"), F.col("digest").alias("top"), "digest", "path"))
        if opened is not None:
            wanted = requests.where(F.col("size") > FAN ** level).select("group", F.shiftright("rank", BITS * level).alias("index")).distinct()
            here = here.unionByName(_descend(wanted, opened))
        records = trees.records.where(F.col("level") == level).select("digest", "children")
        opened = here.join(records, "digest").select("group", F.col("index").alias("parent"), "top", "children", "path")
    # a tree of one leaf is its own root
    alone = (requests.where("size = 1").join(roots.select("group", F.col("digest").alias("top"), "path"), "group")
             .select(*requests.columns, "top", "path"))
    if opened is None:
        return alone
    below = _descend(requests.where("size > 1").withColumn("index", F.col("rank")), opened)
    return below.select(*requests.columns, "top", "path").unionByName(alone)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the other children on its path."""
    return F.aggregate(F.reverse(path), leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_text(path: Column) -> Column:
    """The digests of a path from the leaf up to the root, left to right in each level."""
    return F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["before"], s["after"])), "")


def manifest(rows: DataFrame, group: str, order: str, columns: list[str], now: dict[str, Column] | None = None) -> DataFrame:
    """Every row of a table with its place in the manifest and the proof of it.

    A row's leaf covers ``columns`` (null differs from empty text); trees are made for each
    value of ``group``, in byte order with null first, over rows by ``order``.  Returned are
    ``<order>, leaf, subroot, root, path`` and ``folded_root``: the root recomputed from the
    row and its path.  ``now`` gives the present values of columns that may have changed since
    the manifest was made.  Repeated rows are leaves of their own.  An empty table has no rows here.
    """
    changed = [(now or {}).get(c, F.col(c)) for c in columns]
    leaves = rows.select(field(F.col(group)).alias("group"), F.col(group).alias("name"), F.col(order).alias("key"),
                         digest(*[field(F.col(c)) for c in columns]).alias("leaf"), digest(*map(field, changed)).alias("now"))
    own = build(leaves, ["key"])
    names = own.leaves.where("rank = 0").select("group", "name")
    members = own.roots.join(names, "group").select(
        F.lit("").alias("group"), F.struct(F.col("name").isNotNull(), "name").alias("name"),
        F.col("group").alias("member"), F.col("size").alias("rows"), F.col("digest").alias("leaf"))
    last = build(members, ["name"])
    start = last.roots.withColumn("path", F.array().cast(SEGMENTS))
    roots = written(prove(last, start, last.leaves).select(F.col("member").alias("group"), F.col("rows").alias("size"),
                                                           F.col("leaf").alias("digest"), "path"), "manifest-roots")
    root = last.roots.first()  # one digest, or nothing for an empty table
    proved = prove(own, roots, own.leaves.select("group", "size", "rank", "key", "leaf", "now"))
    return proved.select(F.col("key").alias(order), "leaf", F.col("top").alias("subroot"), F.lit(root and root["digest"]).alias("root"),
                         "path", fold(F.col("now"), F.col("path")).alias("folded_root"))
