"""A small hand-made shop and ledger with known answers for each decision:
flag signs, blank flags, year scoping, unlinked rows, unset values, exact VAT,
newest SKU attribute and the never-insert rule for price attributes."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockrecon import schemas
from stockrecon.operators import catalogue, drift, ledger, shop
from stockrecon.operators import mirror as mirror_ops
from stockrecon.plans import publish

YEAR = 2024


@pytest.fixture(scope="module")
def case(spark):
    causes = spark.createDataFrame(
        [("IN", "NNN+", None), ("OUT", "NNN-", None), ("SHORT", "NNN", None), ("BLANK", "NNN ", None),
         ("ODD", "NNNX", None)], schemas.CAUSES)
    articles = spark.createDataFrame(
        [(i + 1, s, f"name {s}", "PZ", D(p), None, None) for i, (s, p) in
         enumerate([("A", "10.00"), ("B", "9.99"), ("C", "5.00"), ("D", "20.00"), ("E", "1.00"), ("F", "2.00"),
                    ("G", "3.00")])], schemas.ARTICLES)
    barcodes = spark.createDataFrame([(1, "111"), (1, "112")], schemas.BARCODES)
    moves = [("A", "W1", "IN", 10, 2024), ("A", "W2", "OUT", 3, 2024), ("A", "W1", "SHORT", 50, 2024),
             ("A", "W1", "ODD", 9, 2024), ("A", "W1", "IN", 99, 2023), ("B", "W1", "IN", 4, 2024),
             ("C", "W1", "IN", 6, 2024), ("D", "W1", "IN", 8, 2024), ("D", "W1", "BLANK", 2, 2024),
             ("F", "W1", "OUT", 1, 2024), ("Z", "W1", "UNKNOWN", 5, 2024)]
    rows = []
    for i, (sku, wh, cause, qty, year) in enumerate(moves):
        at = dt.datetime(year, 3, 1, 12, 0) + dt.timedelta(hours=i)
        rows.append((i + 1, year, sku, wh, cause, D(qty), at, at))
    rows.append(rows[0])  # a replayed copy of the first movement counts once
    movements = spark.createDataFrame(rows, schemas.MOVEMENTS)
    mirror = spark.createDataFrame(
        [(101, "A", D("5"), D("12.20")), (102, "B", D("4"), D("9.99")), (105, "E", D("3"), D("1.22")),
         (None, "F", D("0"), D("2.44")), (109, "X", D("1"), D("1.00"))], schemas.MIRROR)
    posts = spark.createDataFrame(
        [(101, "product", "publish", None), (102, "product", "publish", None), (103, "product", "draft", None),
         (105, "product", "trash", None), (200, "page", "publish", None)], schemas.POSTS)
    postmeta = spark.createDataFrame(
        [(1, 101, "_sku", "A"), (2, 102, "_sku", "B"), (3, 103, "_sku", "OLDC"), (4, 103, "_sku", "C"),
         (5, 105, "_sku", "E"), (6, 102, "_price", "9.99"), (7, 200, "_sku", "Q")], schemas.POSTMETA)
    aligned = mirror_ops.reconcile_mirror(mirror, posts, postmeta)
    return dict(causes=causes, articles=articles, barcodes=barcodes, movements=movements, mirror=mirror,
                posts=posts, postmeta=postmeta, aligned=aligned)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_reconcile_drops_gone_registers_new_keeps_unlinked(case):
    got = rows(case["aligned"], "shop_id", "sku")
    assert got == sorted([(101, "A"), (102, "B"), (105, "E"), (None, "F"), (103, "C")], key=repr)


def test_balances_skip_blank_and_short_flags_and_other_years(case):
    got = dict(rows(ledger.stock_balance(case["movements"], case["causes"], YEAR), "sku", "qty"))
    assert got == {"A": D("7"), "B": D("4"), "C": D("6"), "D": D("8"), "F": D("-1")}


def test_stock_drift(case):
    c = case
    got = rows(drift.stock_drift(c["movements"], c["causes"], c["articles"], c["aligned"], YEAR),
               "shop_id", "sku", "old_qty", "new_qty")
    assert got == sorted([(101, "A", D("5.000"), D("7.000")), (None, "F", D("0.000"), D("-1.000"))], key=repr)
    unset = rows(drift.stock_drift(c["movements"], c["causes"], c["articles"], c["aligned"], YEAR, True),
                 "shop_id", "sku")
    assert (103, "C") in unset and len(unset) == 3


def test_price_drift_is_exact(case):
    got = rows(drift.price_drift(case["articles"], case["aligned"]), "shop_id", "sku", "old_price", "new_price")
    assert got == [(102, "B", D("9.990000"), D("12.187800"))]
    unset = rows(drift.price_drift(case["articles"], case["aligned"], include_unset=True), "shop_id", "new_price")
    assert (103, D("6.100000")) in unset and len(unset) == 2


def test_new_products_count_blank_flags_and_keep_unknown_skus(case):
    c = case
    got = rows(catalogue.new_products(c["movements"], c["causes"], c["articles"], c["aligned"], YEAR),
               "sku", "net_price", "qty")
    assert got == sorted([("D", D("20.0000"), D("10.000")), ("Z", None, None)], key=repr)


def test_prices_written_only_into_existing_attributes(case):
    c = case
    out = publish.publish_prices(c["articles"], c["aligned"], c["postmeta"])
    before = dict(rows(c["postmeta"], "meta_id", "meta_value"))
    after = dict(rows(out, "meta_id", "meta_value"))
    changed = {k for k in before if before[k] != after[k]}
    assert changed == {6} and after[6] == "12.1878" and out.count() == c["postmeta"].count()


def test_shop_skus_newest_first(case):
    got = [tuple(r) for r in shop.shop_skus(case["posts"], case["postmeta"]).collect()]
    assert got == [(101, "A", 1), (102, "B", 2), (103, "C", 4), (103, "OLDC", 3), (105, "E", 5)]


def test_empty_listing_refuses_to_delete(case, spark):
    no_posts = case["posts"].where(F.lit(False))
    with pytest.raises(mirror_ops.EmptyShopListing):
        mirror_ops.reconcile_mirror(case["mirror"], no_posts, case["postmeta"])
    kept = mirror_ops.mirror_delete_stale(case["mirror"], shop.shop_product_ids(no_posts, case["postmeta"]),
                                          allow_empty=True)
    assert rows(kept, "sku") == [("F",)]


def test_reconcile_is_idempotent(case):
    once = case["aligned"]
    twice = mirror_ops.reconcile_mirror(once, case["posts"], case["postmeta"])
    assert rows(once, "shop_id", "sku", "qty", "price") == rows(twice, "shop_id", "sku", "qty", "price")


def test_applying_drift_leaves_no_linked_drift(case):
    c = case
    changes = drift.stock_drift(c["movements"], c["causes"], c["articles"], c["aligned"], YEAR)
    nxt = mirror_ops.mirror_set_qty(c["aligned"], changes)
    again = drift.stock_drift(c["movements"], c["causes"], c["articles"], nxt, YEAR)
    assert rows(again.where(F.col("shop_id").isNotNull()), "sku") == []
    assert rows(again, "sku") == [("F",)]  # unlinked rows are reported every run


class _Frames:
    """The tables one sync cycle reads, held as DataFrames."""

    def __init__(self, **frames):
        self.__dict__.update(frames)


def _publish(spark, frames, mirror_rows, posts, postmeta, next_id):
    """A shop that accepts every request: linked stock and price changes reach the
    mirror (and price attributes), each create gets a new id, a product post, a
    ``_sku`` attribute and a mirror row echoing the quantity and price sent."""
    nxt = [tuple(r) for r in mirror_ops.conform(frames.next_mirror()).collect()]
    price = frames.price.where(F.col("shop_id").isNotNull())
    postmeta = spark.createDataFrame(mirror_ops.postmeta_set_price(postmeta, price).collect(), schemas.POSTMETA)
    new_posts, new_meta = [], []
    meta_id = max(r["meta_id"] for r in postmeta.collect()) + 1
    for r in frames.created.collect():
        nxt.append((next_id, r["sku"], r["qty"], r["net_price"]))
        new_posts.append((next_id, "product", "draft", None))
        new_meta.append((meta_id, next_id, "_sku", r["sku"]))
        next_id, meta_id = next_id + 1, meta_id + 1
    posts = posts.unionByName(spark.createDataFrame(new_posts, schemas.POSTS))
    postmeta = postmeta.unionByName(spark.createDataFrame(new_meta, schemas.POSTMETA))
    return spark.createDataFrame(nxt, schemas.MIRROR), posts, postmeta, next_id


def test_third_cycle_has_nothing_to_publish(spark, case):
    from stockrecon.plans import cycle
    c = case
    mirror, posts, postmeta, next_id = c["mirror"], c["posts"], c["postmeta"], 1000
    logs = []
    for _ in range(3):
        frames = cycle.plan_cycle(_Frames(movements=c["movements"], causes=c["causes"], articles=c["articles"],
                                          mirror=mirror, posts=posts, postmeta=postmeta), YEAR)
        logs.append(rows(frames.change_log(), "action", "shop_id", "sku"))
        mirror, posts, postmeta, next_id = _publish(spark, frames, mirror, posts, postmeta, next_id)
    first, second, third = logs
    assert {a for a, _, _ in first} == {"remove", "register", "stock", "price", "create"}
    # the second run may still publish: creates carry net price and an opening stock
    # that counts blank flags, which the stock and price rules then correct
    linked = {(a, sku) for a, shop_id, sku in second if shop_id is not None and shop_id >= 1000}
    assert linked == {("stock", "D"), ("price", "D")}
    # the unlinked row is reported every run and is all that is left
    assert third == [("stock", None, "F")]
    assert ("stock", None, "F") in first and ("stock", None, "F") in second


def test_backfill_twice_adds_nothing(spark, case):
    listed = spark.createDataFrame(
        [(101, "A", D("5"), D("12.20")), (300, "N", D("1"), D("3.00")), (301, None, None, None)], schemas.MIRROR)
    once = mirror_ops.backfill_mirror(case["mirror"], listed)
    twice = mirror_ops.backfill_mirror(once, listed)
    assert rows(once, "shop_id", "sku") == rows(case["mirror"].unionByName(listed.where("shop_id >= 300")),
                                              "shop_id", "sku")
    assert rows(twice, "shop_id", "sku", "qty", "price") == rows(once, "shop_id", "sku", "qty", "price")
