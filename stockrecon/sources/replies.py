"""Replies of the shop to batch create requests.

A reply counts when its status is 200 or 201 and its body parses as JSON with a
``create`` array.  Items that failed (an ``error``, id 0, no id or no SKU) are
reported, not recorded.  A reply received twice records each id once, from the
latest reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon import schemas
from stockrecon.functions.numbers import read_number

OK_STATUSES = [200, 201]


def _parsed(replies: DataFrame) -> DataFrame:
    # parsed as the first of two elements, so that anything after the object shows
    pair = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"create":[{"id":"end"}]}]')), T.ArrayType(schemas.CREATE_BODY))
    return replies.withColumn("created", F.when(F.size(pair) == 2, pair[0].getField("create")))


def quarantine_replies(replies: DataFrame) -> DataFrame:
    """Replies that are not 2xx or whose body has no parseable ``create`` array."""
    p = _parsed(replies)
    ok = F.col("http_status").isin(OK_STATUSES)
    return (p.where(~ok | F.col("created").isNull())
            .select("reply_id", "run_id", "batch_no", "http_status",
                    F.when(~ok, F.lit("status")).otherwise(F.lit("unparseable body")).alias("reason")))


def reply_items(replies: DataFrame) -> DataFrame:
    """Every item of every accepted reply, with its reply metadata and an ``ok`` flag."""
    p = _parsed(replies).where(F.col("http_status").isin(OK_STATUSES) & F.col("created").isNotNull())
    items = p.select("reply_id", "received_at", F.explode("created").alias("i")).select(
        "reply_id", "received_at",
        read_number(F.col("i.id"), "bigint").alias("shop_id"),
        F.col("i.sku").alias("sku"),
        read_number(F.col("i.stock_quantity"), "decimal(18,3)").alias("qty"),
        read_number(F.col("i.regular_price"), "decimal(22,6)").alias("price"),
        F.col("i.error").alias("error"))
    ok = (F.col("error").isNull() & (F.col("shop_id") > 0)
          & F.col("sku").isNotNull() & (F.col("sku") != F.lit("")))
    return items.withColumn("ok", F.coalesce(ok, F.lit(False)))


def failed_items(replies: DataFrame) -> DataFrame:
    """Items the shop did not create, with the reply that carried them."""
    return reply_items(replies).where(~F.col("ok")).select("reply_id", "shop_id", "sku", "error")


def record_created(replies: DataFrame) -> DataFrame:
    """Mirror rows for created products: one per id, from the latest reply."""
    order = F.struct("received_at", "reply_id")
    return (reply_items(replies).where(F.col("ok"))
            .groupBy("shop_id")
            .agg(F.max_by(F.struct("sku", "qty", "price"), order).alias("s"))
            .select("shop_id", "s.sku", "s.qty", "s.price"))
