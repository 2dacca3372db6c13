import hashlib

import pytest
from pyspark.sql import functions as F

from stockrecon.llm import manifest
from tests.llm.rows import documents, odd_texts


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    """A tree level by level, from its leaves up."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    found = []
    for nodes in tree[:-1]:
        run = place // 16 * 16
        found.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        place //= 16
    return found


def plain_manifest(rows):
    """``{doc_id: (leaf, subroot, root, proof, folded root)}``, one row at a time."""
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaf = lambda r, body: sha(*map(text, [r["doc_id"], r["source"], r["lang"], r["n_chars"], body]))
    trees = {s: levels([leaf(r, r["text"]) for r in groups[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    out = {}
    for i, s in enumerate(names):
        for j, r in enumerate(groups[s]):
            path = siblings(trees[s], j) + siblings(top, i)
            node = leaf(r, r["text"] and "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"]))
            for before, after in path:
                node = sha(before, node, after)
            out[r["doc_id"]] = (trees[s][0][j], trees[s][-1][0], top[-1][0], "".join(a + b for a, b in path), node)
    return out


def found(docs):
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    got = manifest.manifest(docs, "source", "doc_id", ["doc_id", "source", "lang", "n_chars", "text"], {"text": lower})
    return got.select("doc_id", "leaf", "subroot", "root", manifest.proof_text(F.col("path")), "folded_root")


@pytest.mark.parametrize("n", [1, 2, 16, 17, 300])
def test_proofs_equal_a_plain_tree(spark, n):
    texts = [*odd_texts(), "ÀB", "Upper"]
    docs = documents(spark, [texts[i % len(texts)] for i in range(n)])
    if n == 300:  # one group holds most rows, and there are more groups than a node has children
        docs = docs.withColumn("source", F.when(F.col("doc_id") > 40, F.lit("hot")).otherwise(F.concat(F.col("source"), F.col("doc_id") % 20)))
        docs = docs.withColumn("path", F.lit(1)).withColumn("group", F.lit(2))
    got = [tuple(r) for r in found(docs).collect()]
    assert len(got) == n and {r[0]: r[1:] for r in got} == plain_manifest(docs.collect())


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["same"] * 40)
    twice = docs.union(docs).withColumn("source", F.lit(None).cast("string"))
    rows = found(twice).collect()
    assert len(rows) == 80 and all(r["folded_root"] == r["root"] for r in rows)
    assert found(docs.limit(0)).count() == 0
