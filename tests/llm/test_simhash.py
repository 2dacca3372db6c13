import numpy as np
import xxhash

from stockrecon.llm import simhash
from tests.llm.rows import documents, odd_texts, prose


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """``rows`` maps ids to fingerprints; every pair is compared."""
    names = {i: i for i in rows}
    while True:
        after = {i: min(names[j] for j in rows if (rows[i] ^ rows[j]).bit_count() <= 3) for i in rows}
        if after == names:
            return names
        names = after


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark):
    base = prose(5, 400)
    near = [" ".join(w if i != n * 7 else "changed" for i, w in enumerate(base.split())) for n in range(12)]
    texts = [*odd_texts(), base, *near, base.upper(), *[prose(s, 60) for s in range(20)]]
    got = {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    names = plain_components(prints)
    assert got == {i: (prints[i], names[i]) for i in prints}
    assert len({names[i] for i in range(11, 24)}) < 13


def test_links_find_every_distance_up_to_the_limit(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for n in range(60):
        one = int(rng.integers(0, 1 << 63)) * 2
        other = one ^ sum(1 << int(b) for b in rng.choice(64, n % 6, replace=False)) if n % 6 else one ^ 1
        expected[2 * n] = ((one ^ other).bit_count() <= 3)
        rows += [(2 * n, one - (1 << 64) if one >> 63 else one), (2 * n + 1, other - (1 << 64) if other >> 63 else other)]
    nodes = spark.createDataFrame(rows, "node bigint, fingerprint bigint")
    pairs = {(min(r), max(r)) for r in map(tuple, simhash.fingerprint_links(nodes, 3).collect())}
    assert pairs == {(i, i + 1) for i, near in expected.items() if near}


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "same text here"), (7, "same text here"), (7, "same text here"), (9, "same text here")],
                                 "doc_id bigint, text string")
    assert [r["component_id"] for r in simhash.near_duplicates(docs).collect()] == [7] * 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
