"""Data-quality reports over the raw extracts.

Each report explains rows that the stock and price jobs silently drop or double:
unknown causes, SKUs without articles, repeated mirror SKUs, replays, late loads and
spelling variants of one SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import DEFAULT_YEAR, schemas
from stockrecon.functions.flags import counts_for_stock, stock_sign
from stockrecon.functions.time import utc_year
from stockrecon.operators.ledger import counted_movements, scan_ledger_year, unique_movements


def negative_stock(movements: DataFrame, causes: DataFrame, articles: DataFrame,
                   year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """Article SKUs whose counted balance for the year is below zero, with the number
    of counted movements."""
    skus = articles.select("sku").where(F.col("sku").isNotNull()).distinct()
    return (counted_movements(movements, causes, year, unique, ["sku"])
            .where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.sum("signed_qty").cast(schemas.SUM_QTY).alias("qty"), F.count(F.lit(1)).alias("n_moves"))
            .where(F.col("qty") < 0)
            .join(skus, "sku", "inner"))  # inner, so it stays above the aggregation


def unknown_cause_movements(movements: DataFrame, causes: DataFrame, unique: bool = False) -> DataFrame:
    """Per (year, cause) with a null or unrecognised cause: movements and plain quantity."""
    m = movements if unique else unique_movements(movements, ["year", "cause", "qty"])
    codes = causes.select("cause").where(F.col("cause").isNotNull())
    return (m.join(codes, "cause", "left_anti")
            .groupBy("year", "cause")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").cast(schemas.SUM_QTY).alias("qty")))


def near_key(col):
    """Normal form for near-miss matching: trimmed of spaces, upper case."""
    return F.upper(F.trim(col))


def orphan_movements(movements: DataFrame, articles: DataFrame, year: int = DEFAULT_YEAR,
                     unique: bool = False) -> DataFrame:
    """SKUs that moved in the year without an article, with counts, span and the
    article SKU they probably meant (same text after trimming and upper-casing)."""
    m = scan_ledger_year(movements, year).where(F.col("sku").isNotNull())
    m = m if unique else unique_movements(m, ["sku", "qty", "moved_at"])
    skus = articles.select("sku").where(F.col("sku").isNotNull()).distinct()
    # summed per SKU first, so only one row per SKU meets the articles (an outer join
    # and a null test: a plain anti join would be moved below the aggregation)
    marked = skus.withColumn("_known", F.lit(True))
    orphans = (m.groupBy("sku")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").cast(schemas.SUM_QTY).alias("qty"),
                    F.min("moved_at").alias("first_at"), F.max("moved_at").alias("last_at"))
               .join(marked, "sku", "left").where(F.col("_known").isNull()).drop("_known"))
    near = skus.groupBy(near_key(F.col("sku")).alias("norm")).agg(F.min("sku").alias("near_sku"))
    return (orphans.withColumn("norm", near_key(F.col("sku")))
            .join(near, "norm", "left")
            .select("sku", "n", "qty", "first_at", "last_at", "near_sku"))


def mirror_duplicate_skus(mirror: DataFrame) -> DataFrame:
    """SKUs (null as its own group) carried by two or more mirror rows."""
    return (mirror.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("shop_id").alias("n_ids"),
                 F.min("shop_id").alias("min_shop_id"), F.max("shop_id").alias("max_shop_id"))
            .where(F.col("n_rows") >= 2))


def unlinked_mirror_rows(mirror: DataFrame, articles: DataFrame) -> DataFrame:
    """Mirror rows without a shop id (repeats kept), flagged when an article has the SKU."""
    skus = articles.select("sku").where(F.col("sku").isNotNull()).distinct().withColumn("has_article", F.lit(True))
    return (mirror.where(F.col("shop_id").isNull()).select("sku", "qty", "price")
            .join(skus, "sku", "left")
            .select("sku", "qty", "price", F.coalesce(F.col("has_article"), F.lit(False)).alias("has_article")))


def duplicate_movements(movements: DataFrame) -> DataFrame:
    """Movement ids delivered more than once: copies, whether all copies agree in
    every column (nulls equal), and the year of the most recently loaded copy.

    Each row is shuffled once, by its id; equal copies are then counted together, and an
    id whose copies agree has one such count.
    """
    return (movements.repartition("movement_id")
            .groupBy(*movements.columns).agg(F.count(F.lit(1)).alias("_equal"))
            .groupBy("movement_id")
            .agg(F.sum("_equal").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"),
                 F.max_by("year", "loaded_at").alias("year"))
            .where(F.col("copies") >= 2))


def late_movements(movements: DataFrame, lag_seconds: int = 86400, unique: bool = False) -> DataFrame:
    """Movements loaded more than ``lag_seconds`` after they happened, and whether
    they landed after their ledger year ended (UTC)."""
    m = movements if unique else unique_movements(movements, ["movement_id", "sku", "year", "moved_at", "loaded_at"])
    lag_us = F.unix_micros("loaded_at") - F.unix_micros("moved_at")
    return (m.where(lag_us > F.lit(lag_seconds * 1_000_000))
            .select("movement_id", "sku", "year", "moved_at", "loaded_at",
                    F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
                    (utc_year(F.col("loaded_at")) > F.col("year")).alias("crosses_year")))


def cause_usage(movements: DataFrame, causes: DataFrame, unique: bool = False) -> DataFrame:
    """Per known cause and year: flags, sign, whether it counts for stock, movements,
    plain and signed quantity."""
    m = movements if unique else unique_movements(movements, ["year", "cause", "qty"])
    per = m.groupBy("cause", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))
    c = causes.select("cause", "flags")
    sign = stock_sign(F.col("flags"))
    return (per.join(c, "cause", "inner")
            .select("cause", "year", "flags", sign.alias("sign"),
                    counts_for_stock(F.col("flags")).alias("counts"), "n",
                    F.col("qty").cast(schemas.SUM_QTY).alias("qty"),
                    (F.col("qty") * sign).cast(schemas.SUM_QTY).alias("signed_qty")))


def sku_case_collisions(movements: DataFrame, articles: DataFrame, mirror: DataFrame,
                        postmeta: DataFrame) -> DataFrame:
    """Normal forms (trimmed, upper case) spelled two or more ways across sources."""
    def spellings(df: DataFrame, col: str, source: str) -> DataFrame:
        # distinct first, so the union carries each spelling once per source
        return df.select(F.col(col).alias("spelling")).where(F.col("spelling").isNotNull()).distinct() \
            .withColumn("source", F.lit(source))
    shop = postmeta.where(F.col("meta_key") == F.lit("_sku"))
    allv = (spellings(movements, "sku", "movements")
            .unionByName(spellings(articles, "sku", "articles"))
            .unionByName(spellings(mirror, "sku", "mirror"))
            .unionByName(spellings(shop, "meta_value", "shop")))
    norm = F.upper(F.btrim(F.col("spelling"), F.lit(" ")))
    return (allv.withColumn("norm", norm).where(F.col("norm") != F.lit(""))
            .groupBy("norm")
            .agg(F.array_sort(F.collect_set("spelling")).alias("spellings"),
                 F.array_sort(F.collect_set("source")).alias("sources"))
            .where(F.size("spellings") >= 2))


def published_price_mismatch(mirror: DataFrame, posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Linked, priced mirror rows whose shop price attributes are missing, unreadable
    (a comma decimal does not read) or numerically different."""
    from stockrecon.operators.shop import product_posts
    keys = ["_regular_price", "_price"]
    pm = postmeta.where(F.col("meta_key").isin(keys))
    attrs = pm.groupBy("shop_id").agg(*[
        F.max(F.when(F.col("meta_key") == F.lit(k), F.struct("meta_id", "meta_value"))).getField("meta_value").alias(a)
        for k, a in zip(keys, ["regular_price", "price_attr"])])
    products = product_posts(posts).select("shop_id").distinct()
    m = (mirror.where(F.col("shop_id").isNotNull() & F.col("price").isNotNull())
         .join(products, "shop_id", "left_semi")
         .join(attrs, "shop_id", "left"))

    def bad(text):
        # wide scale, so that a stored value with more decimals than the mirror
        # keeps them and compares unequal instead of being rounded into a match
        value = F.trim(text).try_cast("decimal(38,18)")
        return text.isNull() | value.isNull() | (value != F.col("price"))
    return (m.where(bad(F.col("regular_price")) | bad(F.col("price_attr")))
            .select("shop_id", "sku", F.col("price").alias("mirror_price"), "regular_price",
                    F.col("price_attr").alias("price")))
