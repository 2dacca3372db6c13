"""Loading raw extracts into clean, partitioned tables.

The clean ledger holds one row per ``movement_id`` and is partitioned by ``year``,
so the stock jobs read one year by partition pruning and need no replay removal
(``unique=True``).  Loading is idempotent: ids already in the ledger are skipped by
an anti join keyed by ``(year, movement_id)``; copies of a movement share the year,
so only the ledger partitions of the incoming years are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import schemas
from stockrecon.functions.time import utc_year
from stockrecon.operators.ledger import LEDGER_COLUMNS
from stockrecon.sources import pages

REASONS = [("sku", "missing sku"), ("cause", "missing cause"), ("qty", "missing qty"),
           ("moved_at", "missing moved_at")]


def invalid_reason(df: DataFrame):
    """The first reason a movement is invalid, or null when it is valid."""
    expr = F.when(utc_year(F.col("moved_at")) != F.col("year"), F.lit("year differs from moved_at"))
    for col, why in reversed(REASONS):
        expr = F.when(F.col(col).isNull(), F.lit(why)).otherwise(expr)
    return expr


def clean_movements(movements: DataFrame) -> DataFrame:
    """One row per movement_id, all columns unchanged, invalid movements left out."""
    return (movements.select(*LEDGER_COLUMNS).distinct()
            .where(invalid_reason(movements).isNull()))


def quarantined_movements(movements: DataFrame) -> DataFrame:
    """Invalid movements (one per movement_id) with the reason."""
    return (movements.select(*LEDGER_COLUMNS).distinct()
            .withColumn("reason", invalid_reason(movements))
            .where(F.col("reason").isNotNull()))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_ingest_movements(spark: SparkSession, raw: DataFrame, ledger_dir: str) -> dict[str, int | str]:
    """Appends new valid movements to ``<ledger_dir>/ledger`` (partitioned by year) and
    invalid ones to ``<ledger_dir>/quarantine``; ids already loaded add nothing.
    Returns the number of replayed rows in the extract and the paths."""
    ledger_path = os.path.join(ledger_dir, "ledger")
    quarantine_path = os.path.join(ledger_dir, "quarantine")
    stats = raw.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("movement_id").alias("ids")).first()
    clean = clean_movements(raw)
    bad = quarantined_movements(raw)
    if exists(spark, ledger_path):
        # copies of a movement share its year, so only the ledger partitions of the
        # extract's years can hold them (a handful of values, read as a list)
        years = [r[0] for r in raw.select("year").distinct().collect() if r[0] is not None]
        seen = (spark.read.schema(schemas.MOVEMENTS).parquet(ledger_path)
                .where(F.col("year").isin(years)).select("year", "movement_id"))
        clean = clean.join(seen, ["year", "movement_id"], "left_anti")
    if exists(spark, quarantine_path):
        seen_bad = spark.read.parquet(quarantine_path).select("movement_id")
        bad = bad.join(seen_bad, "movement_id", "left_anti")
    clean.select(*LEDGER_COLUMNS).write.mode("append").partitionBy("year").parquet(ledger_path)
    bad.write.mode("append").parquet(quarantine_path)
    return {"rows": stats["rows"], "replayed_rows": stats["rows"] - stats["ids"],
            "ledger": ledger_path, "quarantine": quarantine_path}


def run_ingest_shop_pages(spark: SparkSession, shop_pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the parsed listing, the quarantine of unparseable bodies and the
    per-crawl gap report."""
    paths = {name: os.path.join(out_dir, name) for name in ("listing", "quarantine", "gaps")}
    pages.latest_per_crawl(shop_pages).write.mode("overwrite").parquet(paths["listing"])
    pages.quarantine_pages(shop_pages).write.mode("overwrite").parquet(paths["quarantine"])
    pages.listing_gaps(shop_pages).write.mode("overwrite").parquet(paths["gaps"])
    return paths
