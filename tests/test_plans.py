"""End-to-end runs with their side effects, in a scratch store."""

import json
import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockrecon import jobs, schemas
from stockrecon.operators import drift
from stockrecon.operators.mirror import EmptyShopListing
from stockrecon.plans import cycle, day, ingest, mirror, publish
from stockrecon.plans.versions import read_latest, save
from stockrecon.sources.tables import Tables, read_table
from tests.conftest import data_root


def sf(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_sync_cycle_run_writes_everything(spark, scratch_dir):
    paths = cycle.run_sync_cycle(spark, sf(), scratch_dir, run_id="1")
    log = spark.read.parquet(paths["changes"])
    assert log.count() == jobs.sync_cycle(spark, sf()).count()
    counts = {r["step"]: r["n"] for r in spark.read.parquet(paths["counts"]).collect()}
    assert set(counts) == set(cycle.STEPS)
    assert counts["restocked"] == log.where(F.col("action") == "stock").count()
    mirror = spark.read.parquet(paths["mirror"])
    # the next mirror carries no linked stock or price drift any more
    t = Tables(spark, sf())
    again = cycle.plan_cycle(t, aligned=mirror)
    assert again.stock.where(F.col("shop_id").isNotNull()).count() == 0
    assert again.price.where(F.col("shop_id").isNotNull()).count() == 0
    requests = spark.read.json(paths["outbox"]).collect()
    for r in requests:
        json.loads(r["body"])
    n_linked = log.where(F.col("action").isin("stock", "price") & F.col("shop_id").isNotNull()).count()
    assert sum(1 for r in requests if r["method"] == "PUT") == n_linked


def test_publish_stock_applies_only_acknowledged(spark, scratch_dir):
    def sender(batch: pd.DataFrame) -> pd.DataFrame:
        # a made-up shop that refuses every odd product id
        return pd.DataFrame({"shop_id": batch["shop_id"], "ok": batch["shop_id"] % 2 == 0})
    paths = publish.run_publish_stock(spark, sf(), scratch_dir, sender, run_id="1")
    acks = spark.read.parquet(paths["acks"])
    assert acks.count() == jobs.publish_stock(spark, sf()).count()
    t = Tables(spark, sf())
    left = jobs.stock_drift(spark, sf()).where(F.col("shop_id").isNotNull())
    after = drift.stock_drift(t.movements, t.causes, t.articles, spark.read.parquet(paths["mirror"]))
    linked_after = {r["shop_id"] for r in after.where(F.col("shop_id").isNotNull()).collect()}
    assert linked_after == {r["shop_id"] for r in left.collect() if r["shop_id"] % 2 == 1}


def test_ingest_is_idempotent(spark, scratch_dir):
    raw = read_table(spark, sf("odd"), "movements")
    first = ingest.run_ingest_movements(spark, raw, scratch_dir)
    ledger = spark.read.schema(schemas.MOVEMENTS).parquet(first["ledger"])
    n = ledger.count()
    assert n == ledger.select("movement_id").distinct().count() == jobs.ingest_movements(spark, sf("odd")).count()
    assert first["replayed_rows"] == raw.count() - raw.select("movement_id").distinct().count()
    ingest.run_ingest_movements(spark, raw, scratch_dir)
    assert spark.read.schema(schemas.MOVEMENTS).parquet(first["ledger"]).count() == n
    quarantine = spark.read.parquet(first["quarantine"])
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() == quarantine.select("movement_id").distinct().count()


def test_clean_ledger_gives_same_balances(spark, scratch_dir):
    raw = read_table(spark, sf(), "movements")
    paths = ingest.run_ingest_movements(spark, raw, scratch_dir)
    clean = spark.read.schema(schemas.MOVEMENTS).parquet(paths["ledger"])
    from stockrecon.operators.ledger import stock_balance
    causes = read_table(spark, sf(), "causes")
    a = {tuple(r) for r in stock_balance(clean, causes, unique=True).collect()}
    valid_raw = ingest.clean_movements(raw)
    b = {tuple(r) for r in stock_balance(valid_raw, causes).collect()}
    assert a == b


def test_create_drafts_never_repeat_a_sku(spark, scratch_dir):
    first = publish.run_create_drafts(spark, sf(), scratch_dir, run_id="1")
    assert spark.read.parquet(first["bodies"]).count() > 0
    second = publish.run_create_drafts(spark, sf(), scratch_dir, run_id="2")
    assert spark.read.parquet(second["bodies"]).count() == 0
    retry = publish.run_create_drafts(spark, sf(), scratch_dir, run_id="1")
    assert retry == first
    # once the replies are in, products that the shop did not create are offered again
    publish.run_record_created(spark, sf(), scratch_dir)
    third = publish.run_create_drafts(spark, sf(), scratch_dir)
    offered = {r["sku"] for r in spark.read.parquet(third["products"]).collect()}
    outcome = jobs.create_products(spark, sf())
    assert offered == {r["sku"] for r in outcome.where("outcome = 'offer'").collect()}


def test_record_created_appends_new_ids(spark, scratch_dir):
    paths = publish.run_record_created(spark, sf(), scratch_dir, run_id="1")
    m = spark.read.parquet(paths["mirror"])
    base = read_table(spark, sf(), "mirror")
    assert m.count() >= base.count()
    assert m.where(F.col("shop_id").isNotNull()).groupBy("shop_id").count().where("count > 1").count() == \
        base.where(F.col("shop_id").isNotNull()).groupBy("shop_id").count().where("count > 1").count()


def test_publish_prices_run(spark, scratch_dir):
    paths = publish.run_publish_prices(spark, sf(), scratch_dir, run_id="1")
    pm = spark.read.parquet(paths["postmeta"])
    assert pm.count() == read_table(spark, sf(), "postmeta").count()
    unlinked = spark.read.parquet(paths["unlinked"])
    assert unlinked.where(F.col("shop_id").isNotNull()).count() == 0


def accept_all(batch: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shop_id": batch["shop_id"], "ok": True})


def test_jobs_build_on_each_other(spark, scratch_dir):
    """A day's jobs leave no linked drift, give the expected mirror, and a sync cycle then finds nothing."""
    t = Tables(spark, sf())
    mirror.run_reconcile_mirror(spark, sf(), scratch_dir)
    publish.run_publish_stock(spark, sf(), scratch_dir, accept_all)
    publish.run_publish_prices(spark, sf(), scratch_dir)
    now = mirror.current_mirror(spark, sf(), scratch_dir)
    linked = F.col("shop_id").isNotNull()
    assert drift.stock_drift(t.movements, t.causes, t.articles, now).where(linked).count() == 0
    assert drift.price_drift(t.articles, now).where(linked).count() == 0
    first = cycle.run_sync_cycle(spark, sf(), scratch_dir)
    publish.run_record_created(spark, sf(), scratch_dir)
    expected, got = jobs.current_mirror(spark, sf()), read_latest(spark, scratch_dir, "mirror")
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    assert spark.read.parquet(first["changes"]).where(linked & F.col("action").isin("remove", "register")).count() == 0


def test_a_second_sync_cycle_finds_no_linked_change(spark, scratch_dir):
    cycle.run_sync_cycle(spark, sf(), scratch_dir)
    second = cycle.run_sync_cycle(spark, sf(), scratch_dir)
    assert spark.read.parquet(second["changes"]).where(F.col("shop_id").isNotNull()).count() == 0


def test_newest_version_goes_by_number_and_retries_write_once(spark, scratch_dir):
    one = lambda n: spark.range(n)
    first = save(one(1), scratch_dir, "numbers", "zz")
    save(one(2), scratch_dir, "numbers", "aa")
    assert read_latest(spark, scratch_dir, "numbers").count() == 2
    assert save(one(3), scratch_dir, "numbers", "zz") == first and spark.read.parquet(first).count() == 1
    assert read_latest(spark, scratch_dir, "numbers", "aa").count() == 1
    assert read_latest(spark, scratch_dir, "numbers", "zz") is None


def test_reconcile_and_backfill_write_versions_and_counts(spark, scratch_dir):
    paths = mirror.run_reconcile_mirror(spark, sf(), scratch_dir)
    ids = lambda df: {r["shop_id"] for r in df.select("shop_id").collect()} - {None}
    before, after = ids(read_table(spark, sf(), "mirror")), ids(spark.read.parquet(paths["mirror"]))
    assert {r["step"]: r["n"] for r in spark.read.parquet(paths["counts"]).collect()} == {"added": len(after - before), "removed": len(before - after)}
    filled = mirror.run_backfill_mirror(spark, sf(), scratch_dir)
    assert ids(spark.read.parquet(filled["mirror"])) >= after
    assert spark.read.parquet(filled["quarantine"]).count() == jobs.quarantined_pages(spark, sf()).count()


def test_an_empty_shop_listing_writes_nothing(spark, scratch_dir):
    for name in ("mirror", "posts", "postmeta"):
        table = read_table(spark, sf(), name)
        (table if name == "mirror" else table.limit(0)).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    with pytest.raises(EmptyShopListing):
        mirror.run_reconcile_mirror(spark, scratch_dir, os.path.join(scratch_dir, "store"))
    assert read_latest(spark, os.path.join(scratch_dir, "store"), "mirror") is None


def write_tables(spark, folder, **changed):
    """The tables of the small data set with some replaced; returns the folder."""
    for name in schemas.TABLES:
        changed.get(name, read_table(spark, sf("sf0.001"), name)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_a_second_price_run_keeps_what_the_first_one_wrote(spark, scratch_dir):
    first = publish.run_publish_prices(spark, sf(), scratch_dir)
    second = publish.run_publish_prices(spark, sf(), scratch_dir)
    before, after = spark.read.parquet(first["postmeta"]), spark.read.parquet(second["postmeta"])
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
    assert before.exceptAll(read_table(spark, sf(), "postmeta")).count() > 0


def test_runs_of_both_kinds_ask_for_a_product_once(spark, scratch_dir):
    creates = lambda run: {r["sku"] for r in spark.read.parquet(run["changes"]).where("action = 'create'").collect()}
    products = lambda run: {r["sku"] for r in spark.read.parquet(run["products"]).collect()}
    first = creates(cycle.run_sync_cycle(spark, sf(), scratch_dir))
    assert first and not creates(cycle.run_sync_cycle(spark, sf(), scratch_dir))
    assert not products(publish.run_create_drafts(spark, sf(), scratch_dir))
    publish.run_record_created(spark, sf(), scratch_dir)
    made = {r["sku"] for r in jobs.record_created(spark, sf()).collect()}
    assert products(publish.run_create_drafts(spark, sf(), scratch_dir)) == first - made != first
    assert not creates(cycle.run_sync_cycle(spark, sf(), scratch_dir))


def test_a_sku_of_two_articles_keeps_the_higher_price(spark, scratch_dir):
    t = Tables(spark, sf("sf0.001"))
    sku = t.mirror.where("shop_id is not null").join(t.posts.where("post_type = 'product'"), "shop_id").join(t.postmeta.where("meta_key = '_sku'"), "shop_id").first()["sku"]
    articles = spark.createDataFrame([(1, sku, None, None, Decimal(10), None, None), (2, sku, None, None, Decimal(20), None, None)], schemas.ARTICLES)
    at = write_tables(spark, os.path.join(scratch_dir, "data"), articles=articles,
                      mirror=t.mirror.withColumn("price", F.lit("24.4").cast(schemas.PRICE)))
    again = write_tables(spark, os.path.join(scratch_dir, "again"), articles=articles, mirror=jobs.current_mirror(spark, at).select(
        "shop_id", "sku", F.col("qty").cast(schemas.QTY), F.col("price").cast(schemas.PRICE)))
    for folder in (at, again):
        rows = jobs.current_mirror(spark, folder).where((F.col("sku") == sku) & F.col("shop_id").isNotNull())
        assert {r["price"] for r in rows.collect()} == {Decimal("24.4")}
    assert jobs.current_mirror(spark, at).exceptAll(jobs.current_mirror(spark, again)).count() == 0


def test_links_are_repaired_only_where_they_are_certain(spark, scratch_dir):
    product = lambda i: (i, "product", "draft", None)
    sku = lambda meta, i, value: (meta, i, "_sku", value)
    posts = [*map(product, range(1, 8)), (8, "page", "publish", None)]
    attributes = [sku(1, 1, "ONE"), sku(2, 2, "TWICE"), sku(3, 3, "TWICE"), sku(4, 4, "ROWS"), sku(5, 5, "TAKEN"), sku(6, 6, "OLD"), sku(7, 6, "NEW"),
                  sku(8, 7, ""), sku(9, 8, "PAGE")]
    unlinked = ["ONE", "TWICE", "ROWS", "ROWS", "TAKEN", "OLD", "NEW", "", "PAGE", "one", None]
    rows = [(None, s, Decimal(i), None) for i, s in enumerate(unlinked)] + [(5, "OTHER", None, None), (5, "OTHER", None, None)]
    at = write_tables(spark, os.path.join(scratch_dir, "data"), posts=spark.createDataFrame(posts, schemas.POSTS),
                      postmeta=spark.createDataFrame(attributes, schemas.POSTMETA), mirror=spark.createDataFrame(rows, schemas.MIRROR))
    first = mirror.run_repair_links(spark, at, scratch_dir)
    got = spark.read.parquet(first["mirror"])
    assert got.count() == len(rows)
    assert {(r["shop_id"], r["sku"], r["qty"]) for r in got.where("shop_id <> 5").collect()} == {(1, "ONE", Decimal(0)), (6, "NEW", Decimal(6))}
    reasons = {r["sku"]: r["reason"] for r in spark.read.parquet(first["unlinked"]).collect()}
    none = "no shop product has the sku"
    assert reasons == {"TWICE": "several shop products have the sku", "ROWS": "several unlinked rows have the sku", "TAKEN": "another row has the shop product",
                       "OLD": none, "": none, "PAGE": none, "one": none, None: "the row has no sku"}
    again = spark.read.parquet(mirror.run_repair_links(spark, at, scratch_dir)["mirror"])
    assert again.exceptAll(got).count() == got.exceptAll(again).count() == 0


def test_a_day_ends_in_the_expected_mirror_with_its_counts(spark, scratch_dir):
    paths = day.run_day(spark, sf(), scratch_dir, accept_all)
    got, expected = spark.read.parquet(paths["mirror"]), jobs.current_mirror(spark, sf())
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    counts = {r["step"]: r["n"] for r in spark.read.parquet(paths["counts"]).collect()}
    assert set(counts) == {"added", "removed", "restocked", "repriced", "created"} and counts["restocked"] > 0
