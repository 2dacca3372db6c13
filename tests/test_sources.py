"""Sources: declared-schema reads, JSON pages and replies, and the JDBC column conformer."""

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockrecon import schemas
from stockrecon.sources import jdbc, pages, replies
from stockrecon.sources.tables import Tables
from tests.conftest import data_root


def test_tables_use_declared_schemas(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    for name, schema in schemas.TABLES.items():
        assert getattr(t, name).schema == schema


def test_jdbc_columns_conformed(spark):
    # an upper-cased, loosely typed extract as a database might return it
    raw = spark.createDataFrame([("1", "A", "2.5", "12.2")], "SHOP_ID string, SKU string, QTY string, PRICE string")
    got = jdbc.conform_to(raw, schemas.MIRROR)
    assert got.schema == schemas.MIRROR and got.first() == (1, "A", D("2.500"), D("12.200000"))


def make_pages(spark, bodies):
    rows = [(i, 1, i, 100, "3", "1", None, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, schemas.SHOP_PAGES)


def test_pages_quarantine_and_zero_defaults(spark):
    # made-up listing pages: one good, one truncated, one an object, one empty
    p = make_pages(spark, ['[{"id":1,"sku":"A","price":"","stock_quantity":null},{"id":2,"price":"1.5",'
                           '"stock_quantity":"7"},{"sku":"noid"}]', '[{"id":3', '{"id":4}', '[]'])
    prods = sorted(tuple(r) for r in pages.shop_products(p).select("shop_id", "sku", "price", "qty").collect()
                   if r[0] is not None)
    assert prods == [(1, "A", D("0E-6"), D("0E-3")), (2, None, D("1.5"), D("7"))]
    assert sorted(r["fetch_id"] for r in pages.quarantine_pages(p).collect()) == [2, 3]
    assert pages.latest_per_crawl(p).count() == 2


def test_replies_skip_failures_and_resends(spark):
    # made-up create replies: a resend, a failed item, a server error and a truncated body
    body = '{"create":[{"id":10,"sku":"A","regular_price":"1.5","stock_quantity":3},' \
           '{"id":0,"error":{"code":"dup"}},{"id":11,"sku":"","regular_price":""}]}'
    later = '{"create":[{"id":10,"sku":"A","regular_price":"2","stock_quantity":4}]}'
    rows = [(1, 1, 1, 201, None, body), (2, 1, 1, 201, None, later), (3, 1, 2, 500, None, '{"message":"x"}'),
            (4, 1, 3, 201, None, '{"create":[{"id":12')]
    r = spark.createDataFrame(rows, schemas.CREATE_REPLIES).withColumn(
        "received_at", F.timestamp_seconds(F.col("reply_id")))
    got = [tuple(x) for x in replies.record_created(r).collect()]
    assert got == [(10, "A", D("4"), D("2"))]
    assert sorted(x["reply_id"] for x in replies.quarantine_replies(r).collect()) == [3, 4]
    assert sorted(x["reply_id"] for x in replies.failed_items(r).collect()) == [1, 1]
