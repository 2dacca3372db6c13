"""Landed pages of the shop's product listing.

Each ``shop_pages`` row holds one fetched page: a JSON array of products.  Bodies are
parsed with a declared item schema by ``from_json`` on the executors; a body that is
not a JSON array (truncated, an object, junk) is quarantined with its ``fetch_id``.
The latest state of a product is chosen with ``max_by`` over (fetched_at, fetch_id),
an aggregation that combines map-side, so a product listed on many fetches never
gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon import schemas
from stockrecon.functions.numbers import read_number


def _parsed(shop_pages: DataFrame) -> DataFrame:
    # from_json stops after the first complete value, so the body is parsed as the first of
    # two elements: text after it, a second value or an extra bracket then shows
    pair = F.from_json(F.concat(F.lit("["), "body", F.lit(',[{"id":"end"}]]')), T.ArrayType(schemas.LISTING_BODY))
    return shop_pages.withColumn("items", F.when(F.size(pair) == 2, pair[0]))


def quarantine_pages(shop_pages: DataFrame) -> DataFrame:
    """Fetches whose body is not a valid JSON array: ``(fetch_id, crawl_id, page_no, reason)``."""
    return (_parsed(shop_pages).where(F.col("items").isNull())
            .select("fetch_id", "crawl_id", "page_no",
                    F.when(F.col("body").isNull(), F.lit("missing body"))
                    .otherwise(F.lit("not a JSON array")).alias("reason")))


def listing_items(shop_pages: DataFrame) -> DataFrame:
    """One row per item of every parseable page, all fetches included, with the raw
    text fields and fetch metadata."""
    return (_parsed(shop_pages).where(F.col("items").isNotNull())
            .select("fetch_id", "crawl_id", "page_no", "fetched_at", F.explode("items").alias("item"))
            .select("fetch_id", "crawl_id", "page_no", "fetched_at", "item.*"))


def project_shop_product(items: DataFrame) -> DataFrame:
    """Listing items reduced to ``(fetch_id, shop_id, sku, price, qty)``; a missing,
    null, empty or non-numeric price or quantity reads as 0."""
    return items.select(
        "fetch_id", "crawl_id", "page_no", "fetched_at",
        read_number(F.col("id"), "bigint").alias("shop_id"),
        "sku",
        read_number(F.col("price"), "decimal(22,6)", 0).alias("price"),
        read_number(F.col("stock_quantity"), "decimal(18,3)", 0).alias("qty"),
    )


def shop_products(shop_pages: DataFrame) -> DataFrame:
    """Every listed product row of every parseable fetch."""
    return project_shop_product(listing_items(shop_pages))


def _latest(products: DataFrame, keys: list[str]) -> DataFrame:
    order = F.struct("fetched_at", "fetch_id")
    state = F.struct("page_no", "sku", "price", "qty", "fetch_id", "fetched_at")
    return (products.where(F.col("shop_id").isNotNull())
            .groupBy(*keys).agg(F.max_by(state, order).alias("s"))
            .select(*keys, "s.*"))


def latest_per_crawl(shop_pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, shop_id) from its latest fetch (ties: highest fetch_id)."""
    return _latest(shop_products(shop_pages), ["crawl_id", "shop_id"]).select(
        "crawl_id", "shop_id", "page_no", "sku", "price", "qty")


def latest_listed(shop_pages: DataFrame) -> DataFrame:
    """One row per listed shop id across all crawls, from its latest fetch."""
    return _latest(shop_products(shop_pages), ["shop_id"]).select("shop_id", "sku", "qty", "price")


def listing_gaps(shop_pages: DataFrame) -> DataFrame:
    """Per crawl: the product total announced in the header against the distinct ids
    actually parsed, plus fetches that did not parse."""
    announced = shop_pages.groupBy("crawl_id").agg(
        F.max(F.col("total_header").try_cast("bigint")).alias("announced"),
        F.max(F.col("pages_header").try_cast("bigint")).alias("announced_pages"),
        F.countDistinct("page_no").alias("pages_fetched"))
    parsed = latest_per_crawl(shop_pages).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("listed"))
    bad = quarantine_pages(shop_pages).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("unparsed_fetches"))
    return (announced.join(parsed, "crawl_id", "left").join(bad, "crawl_id", "left")
            .select("crawl_id", "announced", "announced_pages", "pages_fetched",
                    F.coalesce("listed", F.lit(0)).alias("listed"),
                    F.coalesce("unparsed_fetches", F.lit(0)).alias("unparsed_fetches"),
                    (F.col("announced") - F.coalesce("listed", F.lit(0))).alias("missing")))


def listing_drift(listing: DataFrame, mirror: DataFrame) -> DataFrame:
    """Listed products whose quantity or price disagrees with a mirror row of the same
    id (a null mirror value counts as different).  Each id is taken from the highest
    crawl that lists it."""
    latest = (listing.groupBy("shop_id")
              .agg(F.max_by(F.struct("qty", "price"), "crawl_id").alias("s"))
              .select("shop_id", F.col("s.qty").alias("listed_qty"), F.col("s.price").alias("listed_price")))
    m = mirror.where(F.col("shop_id").isNotNull())
    differs = (~F.col("listed_qty").eqNullSafe(F.col("qty")) | F.col("qty").isNull()
               | ~F.col("listed_price").eqNullSafe(F.col("price")) | F.col("price").isNull())
    return (m.join(latest, "shop_id", "inner").where(differs)
            .select("shop_id", "sku", "listed_qty", F.col("qty").alias("mirror_qty"),
                    "listed_price", F.col("price").alias("mirror_price")))
