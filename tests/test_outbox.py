"""Request bodies and batching: every item in exactly one bounded batch, bodies are
valid JSON with null fields omitted and numbers without trailing zeros."""

import json
import os
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockrecon import jobs
from stockrecon.operators import catalogue
from stockrecon.sources.tables import Tables
from tests.conftest import data_root


def test_create_bodies(spark):
    data = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, data)
    products = catalogue.new_products(t.movements, t.causes, t.articles, t.mirror)
    bodies = jobs.create_drafts(spark, data).collect()
    items = []
    for b in bodies:
        doc = json.loads(b["body"], parse_float=D)
        assert 1 <= len(doc["create"]) == b["n"] <= 100
        items.extend(doc["create"])
    skus = Counter(i["sku"] for i in items)
    want = {r["sku"]: r for r in products.collect()}
    assert set(skus) == set(want) and max(skus.values()) == 1
    for item in items:
        p = want[item["sku"]]
        assert item["status"] == "draft" and item["manage_stock"] is True
        assert ("name" in item) == (p["name"] is not None)
        assert ("tags" in item) == (p["tags_raw"] is not None)
        if p["tags_raw"] is not None:
            assert [x["name"] for x in item["tags"]] == [x for x in p["tags_raw"].split(",") if x != ""]
        if p["net_price"] is not None:
            assert D(item["regular_price"]) == p["net_price"]
        if p["qty"] is not None:
            assert D(item["stock_quantity"]) == p["qty"]
    raw = "".join(b["body"] for b in bodies)
    assert '.000,' not in raw and '0000,' not in raw


def test_stock_and_price_bodies(spark):
    data = os.path.join(data_root(), "sf0.01")
    for r in jobs.publish_stock(spark, data).collect():
        doc = json.loads(r["body"], parse_float=D)
        assert D(doc["stock_quantity"]) == r["new_qty"] and r["path"] == f"/v3/products/{r['shop_id']}"
        assert not r["body"].rstrip("}").endswith("0") or "." not in r["body"]
    for r in jobs.outbox_price(spark, data).collect():
        doc = json.loads(r["body"])
        assert isinstance(doc["regular_price"], str) and not doc["regular_price"].endswith(".")


def test_bulk_update_items(spark):
    data = os.path.join(data_root(), "sf0.01")
    bodies = jobs.outbox_bulk_update(spark, data).collect()
    n = 0
    for b in bodies:
        doc = json.loads(b["body"], parse_float=D)
        assert 1 <= len(doc["update"]) <= 100 and b["path"] == "/v3/products/batch"
        n += len(doc["update"])
        assert all("id" not in i for i in doc["update"])
    t = Tables(spark, data)
    from stockrecon.operators.ledger import stock_balance
    priced = t.articles.where(F.col("net_price").isNotNull()).select("sku").distinct()
    want = t.mirror.select("sku").join(stock_balance(t.movements, t.causes), "sku").join(priced, "sku").count()
    assert n == want
