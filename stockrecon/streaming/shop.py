"""Streaming shop jobs: landed listing pages and create replies.

Each micro-batch's parsed rows are written to a folder named by batch id; the latest
state (per crawl and product, or per created id) is resolved with ``max_by`` over
everything written, so a page fetched again later, or a resent reply, replaces or
repeats earlier values without double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon import schemas
from stockrecon.operators import mirror as mirror_ops
from stockrecon.sources import pages, replies
from stockrecon.streaming.common import read_batches, read_landing, run_until_done, write_batch

REQUEST_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("batch_no", T.IntegerType()),
                               T.StructField("sent_at", T.TimestampType())])


def stream_shop_pages(spark: SparkSession, landing: str, out_dir: str, available_now: bool = True) -> DataFrame:
    """Parses pages as they land; returns one row per (crawl_id, shop_id) from its
    latest fetch over all pages seen."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(pages.shop_products(batch), os.path.join(out_dir, "products"), batch_id)
        write_batch(pages.quarantine_pages(batch), os.path.join(out_dir, "quarantine"), batch_id)

    writer = read_landing(spark, landing, schemas.SHOP_PAGES).writeStream.foreachBatch(sink)
    run_until_done(writer, os.path.join(out_dir, "checkpoint"), available_now)
    products = read_batches(spark, os.path.join(out_dir, "products"))
    if products is None:
        return pages.latest_per_crawl(spark.createDataFrame([], schemas.SHOP_PAGES))
    order = F.struct("fetched_at", "fetch_id")
    return (products.where(F.col("shop_id").isNotNull())
            .groupBy("crawl_id", "shop_id")
            .agg(F.max_by(F.struct("page_no", "sku", "price", "qty"), order).alias("s"))
            .select("crawl_id", "shop_id", "s.page_no", "s.sku", "s.price", "s.qty"))


def stream_record_created(spark: SparkSession, landing: str, mirror: DataFrame, out_dir: str,
                          available_now: bool = True) -> DataFrame:
    """Records created products from replies as they land.  Returns the rows added to
    the mirror: one per created id, from its latest reply; failed and unparseable
    replies go to the quarantine."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(replies.reply_items(batch).where(F.col("ok")).drop("ok", "error"),
                    os.path.join(out_dir, "items"), batch_id)
        write_batch(replies.quarantine_replies(batch), os.path.join(out_dir, "quarantine"), batch_id)

    writer = read_landing(spark, landing, schemas.CREATE_REPLIES).writeStream.foreachBatch(sink)
    run_until_done(writer, os.path.join(out_dir, "checkpoint"), available_now)
    items = read_batches(spark, os.path.join(out_dir, "items"))
    if items is None:
        return mirror_ops.conform(spark.createDataFrame([], schemas.MIRROR))
    order = F.struct("received_at", "reply_id")
    created = mirror_ops.conform(items.groupBy("shop_id")
                                 .agg(F.max_by(F.struct("sku", "qty", "price"), order).alias("s"))
                                 .select("shop_id", "s.sku", "s.qty", "s.price"))
    base = mirror_ops.conform(mirror)
    known = base.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    base.unionByName(created.join(known, "shop_id", "left_anti")).write.mode("overwrite").parquet(
        os.path.join(out_dir, "mirror"))
    return created


# the run id of rows that only tell how far a stream has come
CLOCK_RUN = -1


def unanswered_creates(requests: DataFrame, replies: DataFrame, limit: str = "600 seconds", out_of_order: str = "10 seconds") -> DataFrame:
    """Streaming join: requests without a reply within ``limit``, as soon as that is certain.

    ``requests`` is a stream of ``(run_id, batch_no, sent_at)``, ``replies`` one of ``(run_id,
    batch_no, received_at)``; both come in order of time, give or take ``out_of_order``.
    Both sides' state ends with the limit, so it holds only requests and replies of the last
    minutes.  Time passes with the rows of both streams; a quiet stream can send rows with
    ``CLOCK_RUN`` as their run and any batch, which ``stream_unanswered_creates`` leaves out.
    """
    asked = requests.select("run_id", "batch_no", "sent_at").withWatermark("sent_at", out_of_order).alias("q")
    answers = replies.select("run_id", "batch_no", "received_at").withWatermark("received_at", out_of_order).alias("a")
    in_time = F.expr(f"a.received_at >= q.sent_at AND a.received_at <= q.sent_at + INTERVAL {limit}")
    same = (F.col("q.run_id") == F.col("a.run_id")) & (F.col("q.batch_no") == F.col("a.batch_no"))
    return (asked.join(answers, same & in_time, "left_outer")
            .select("q.run_id", "q.batch_no", "q.sent_at", F.col("a.received_at").alias("received_at")))


def stream_unanswered_creates(spark: SparkSession, requests: str, replies: str, out_dir: str, available_now: bool = True) -> DataFrame:
    """Follows the folders in which create requests and replies land and returns every
    request found unanswered so far, each once, also after a stop and restart."""
    root = os.path.join(out_dir, "unanswered")

    def sink(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(F.col("received_at").isNull() & (F.col("run_id") != CLOCK_RUN))
        write_batch(late.select("run_id", "batch_no", "sent_at"), root, batch_id)

    found = unanswered_creates(read_landing(spark, requests, REQUEST_SCHEMA), read_landing(spark, replies, schemas.CREATE_REPLIES))
    run_until_done(found.writeStream.foreachBatch(sink), os.path.join(out_dir, "checkpoint"), available_now)
    rows = read_batches(spark, root, REQUEST_SCHEMA)
    return spark.createDataFrame([], REQUEST_SCHEMA) if rows is None else rows.select("run_id", "batch_no", "sent_at")
