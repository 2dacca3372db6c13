"""Runs that change which products the mirror holds, and the mirror all runs start from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import DEFAULT_VAT_PERCENT, DEFAULT_YEAR
from stockrecon.operators import drift, pricing
from stockrecon.operators import mirror as mirror_ops
from stockrecon.plans.versions import read_latest, save
from stockrecon.session import written
from stockrecon.sources import pages, replies
from stockrecon.sources.tables import Tables


def named_run(job: str, run_id: str | None) -> str:
    """A run's name in the store; jobs may use the same ids."""
    return f"{job}-{run_id or uuid.uuid4().hex[:12]}"


def current_mirror(spark: SparkSession, data_dir: str, store: str, run: str | None = None) -> DataFrame:
    """The newest mirror in the store, or the extract before any run has written one.

    A retried run gets the mirror that it started from.
    """
    stored = read_latest(spark, store, "mirror", run)
    return mirror_ops.wide(Tables(spark, data_dir).mirror if stored is None else stored)


def version_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(step, n)``: how many ids were added and removed between two mirrors."""
    ids = lambda df, side: df.where(F.col("shop_id").isNotNull()).select("shop_id", F.lit(side).alias("side"))
    sides = ids(before, -1).union(ids(after, 1)).groupBy("shop_id").agg(F.min("side").alias("first"), F.max("side").alias("last"))
    return (sides.agg(F.count_if(F.col("first") == 1).alias("added"), F.count_if(F.col("last") == -1).alias("removed"))
            .select(F.explode(F.create_map(F.lit("added"), "added", F.lit("removed"), "removed")).alias("step", "n")))


def run_reconcile_mirror(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None,
                         allow_empty_listing: bool = False) -> dict[str, str]:
    """Writes the mirror aligned with the shop's products, and the counts of added and
    removed ids.  Fails, and writes nothing, if the shop lists no product."""
    run = named_run("reconcile", run_id)
    t = Tables(spark, data_dir)
    before = current_mirror(spark, data_dir, store, run)
    after = mirror_ops.reconcile_mirror(before, t.posts, t.postmeta, allow_empty_listing)
    paths = {"mirror": save(after, store, "mirror", run)}
    return paths | {"counts": save(version_counts(before, spark.read.parquet(paths["mirror"])), store, "mirror_counts", run)}


def run_backfill_mirror(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None) -> dict[str, str]:
    """Writes the mirror with listed products that it lacked, the counts of added ids and
    the listing pages that could not be read."""
    run = named_run("backfill", run_id)
    t = Tables(spark, data_dir)
    before = current_mirror(spark, data_dir, store, run)
    paths = {"quarantine": save(pages.quarantine_pages(t.shop_pages), store, "page_quarantine", run),
             "mirror": save(mirror_ops.backfill_mirror(before, pages.latest_listed(t.shop_pages)), store, "mirror", run)}
    return paths | {"counts": save(version_counts(before, spark.read.parquet(paths["mirror"])), store, "mirror_counts", run)}


def run_repair_links(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None) -> dict[str, str]:
    """Writes the mirror with shop ids for rows that lacked one, where it is certain, and the
    rows still without one, each with the reason."""
    run = named_run("links", run_id)
    t = Tables(spark, data_dir)
    before = current_mirror(spark, data_dir, store, run)
    return {"unlinked": save(mirror_ops.unrepaired_links(before, t.posts, t.postmeta), store, "mirror_unlinked", run),
            "mirror": save(mirror_ops.repair_mirror_links(before, t.posts, t.postmeta), store, "mirror", run)}


def mirror_after_jobs(t: Tables, year: int = DEFAULT_YEAR, vat_percent=DEFAULT_VAT_PERCENT) -> DataFrame:
    """The mirror after aligning ids, publishing stock and prices, and recording created
    products, if the shop accepts every request."""
    aligned = written(mirror_ops.wide(mirror_ops.reconcile_mirror(t.mirror, t.posts, t.postmeta)), "aligned-mirror")
    stock = drift.stock_drift(t.movements, t.causes, t.articles, aligned, year, include_unset=True)
    price = drift.price_drift(pricing.highest_prices(t.articles), aligned, vat_percent, include_unset=True)
    published = mirror_ops.apply_changes(mirror_ops.apply_changes(aligned, stock, "qty", "new_qty"), price, "price", "new_price")
    return mirror_ops.add_created(published, replies.record_created(t.create_replies))
