"""Streaming jobs: split input, stop and restart, replays across micro-batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stockrecon import jobs, schemas
from stockrecon.sources.tables import read_table
from stockrecon.streaming import shop
from tests.compare import diff, spark_rows
from tests.conftest import data_root


def land_parts(spark, df, folder, parts, seed=7):
    """Splits rows at random into ``parts`` groups; returns a function that lands group i."""
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int")).cache()

    def land(i):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return land


def test_pages_and_replies_streams(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.01")
    landing = os.path.join(scratch_dir, "pages")
    read_table(spark, d, "shop_pages").repartition(3).write.parquet(landing)
    got = shop.stream_shop_pages(spark, landing, os.path.join(scratch_dir, "pages_out"))
    assert diff(spark_rows(got), spark_rows(jobs.ingest_shop_pages(spark, d))) == ([], [])
    landing = os.path.join(scratch_dir, "replies")
    read_table(spark, d, "create_replies").repartition(2).write.parquet(landing)
    got = shop.stream_record_created(spark, landing, read_table(spark, d, "mirror"),
                                     os.path.join(scratch_dir, "replies_out"))
    assert diff(spark_rows(got), spark_rows(jobs.record_created(spark, d))) == ([], [])


def test_unanswered_requests_are_listed_once_and_only_when_certain(spark, scratch_dir):
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    folders = [os.path.join(scratch_dir, n) for n in ("requests", "replies")]

    def arrive(requests, replies):
        spark.createDataFrame(requests, shop.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
        rows = [(i, run, batch, 500, time, "") for i, (run, batch, time) in enumerate(replies)]
        spark.createDataFrame(rows, schemas.CREATE_REPLIES).coalesce(1).write.mode("append").parquet(folders[1])
        found = shop.stream_unanswered_creates(spark, *folders, os.path.join(scratch_dir, "out"))
        return sorted((r["run_id"], r["batch_no"]) for r in found.collect())

    assert arrive([(1, 0, at(0)), (1, 1, at(0)), (1, 2, at(10)), (1, 3, at(20))], [(1, 0, at(5)), (1, 0, at(30))]) == []
    # exactly at the limit is in time, a moment later is not
    assert arrive([(2, 0, at(700))], [(1, 1, at(600)), (1, 2, at(611)), (9, 9, at(700))]) == [(1, 2), (1, 3)]
    late = (shop.CLOCK_RUN, 0, at(90_000))
    assert arrive([late], [late]) == [(1, 2), (1, 3), (2, 0)]
