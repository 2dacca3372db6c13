"""A day's jobs as one run: align ids, publish stock and prices, record created products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import DEFAULT_VAT_PERCENT, DEFAULT_YEAR
from stockrecon.plans.mirror import named_run, run_reconcile_mirror, run_repair_links, version_counts
from stockrecon.plans.publish import Sender, run_publish_prices, run_publish_stock, run_record_created
from stockrecon.plans.versions import save


def run_day(spark: SparkSession, data_dir: str, store: str, sender: Sender, run_id: str | None = None,
            year: int = DEFAULT_YEAR, vat_percent=DEFAULT_VAT_PERCENT, repair_links: bool = False) -> dict[str, str]:
    """Runs the jobs one after the other, each from the mirror that the last one wrote.

    Quantities and prices that were never set are filled too.  ``counts`` holds the rows
    added, removed, restocked, repriced and created.  With ``repair_links``, rows without a
    shop id are first given one where it is certain.
    """
    day = named_run("day", run_id)
    aligned = run_reconcile_mirror(spark, data_dir, store, day)
    repaired = run_repair_links(spark, data_dir, store, day) if repair_links else {}
    stock = run_publish_stock(spark, data_dir, store, sender, day, year, include_unset=True)
    prices = run_publish_prices(spark, data_dir, store, day, vat_percent, include_unset=True)
    before = spark.read.parquet(prices["mirror"])
    created = run_record_created(spark, data_dir, store, day)
    linked = lambda path, step: (spark.read.parquet(path).where(F.col("shop_id").isNotNull())
                                 .agg(F.lit(step).alias("step"), F.count(F.lit(1)).alias("n")))
    counts: DataFrame = (spark.read.parquet(aligned["counts"]).select("step", "n")
                         .union(linked(stock["changes"], "restocked")).union(linked(prices["changes"], "repriced"))
                         .union(version_counts(before, spark.read.parquet(created["mirror"])).where("step = 'added'")
                                .select(F.lit("created"), "n")))
    return {"mirror": created["mirror"], "postmeta": prices["postmeta"], "stock_unlinked": stock["unlinked"],
            "price_unlinked": prices["unlinked"], "counts": save(counts, store, "day_counts", day)} | (
                {"still_unlinked": repaired["unlinked"]} if repaired else {})
