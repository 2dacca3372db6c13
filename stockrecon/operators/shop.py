"""The shop side: products and their attributes from the post/attribute tables.

``posts`` holds every shop entity and ``postmeta`` its key-value attributes.  A shop
product is a post of type exactly ``product`` (any status) carrying a ``_sku``
attribute.  All joins are keyed by ``shop_id``; attribute pivots are aggregations
with ``max_by`` so that only one value per key survives, chosen by ``meta_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKU_KEY = "_sku"
PRODUCT = "product"


def product_posts(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type") == F.lit(PRODUCT))


def filter_sku_attribute(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Pairs of a product post and one of its ``_sku`` attributes (no status filter)."""
    p = product_posts(posts).select("shop_id", "post_status")
    m = postmeta.where(F.col("meta_key") == F.lit(SKU_KEY)).select("meta_id", "shop_id", "meta_key", "meta_value")
    return p.join(m, "shop_id", "inner").select("shop_id", "post_status", "meta_key", "meta_value", "meta_id")


def sort_shop_attributes(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """SKU attributes ordered by product id, attribute name, newest first."""
    return (filter_sku_attribute(posts, postmeta)
            .select("shop_id", "meta_key", "meta_value", "meta_id")
            .orderBy(F.col("shop_id").asc_nulls_first(), F.col("meta_key").asc_nulls_first(),
                     F.col("meta_id").desc_nulls_last()))


def shop_skus(posts: DataFrame, postmeta: DataFrame, ordered: bool = True) -> DataFrame:
    """The shop's product ids with their SKUs, one row per ``_sku`` attribute:
    ``(shop_id, sku, meta_id)``, ordered by id then newest attribute first."""
    rows = filter_sku_attribute(posts, postmeta).select(
        "shop_id", F.col("meta_value").alias("sku"), "meta_id")
    if ordered:
        rows = rows.orderBy(F.col("shop_id").asc_nulls_first(), F.col("meta_id").desc_nulls_last())
    return rows


def shop_product_ids(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Distinct ids of shop products (product posts with a ``_sku`` attribute)."""
    ids = postmeta.where(F.col("meta_key") == F.lit(SKU_KEY)).select("shop_id").distinct()
    return product_posts(posts).select("shop_id").distinct().join(ids, "shop_id", "left_semi")


def shop_current_skus(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """One row per shop product id with the SKU of its newest ``_sku`` attribute."""
    return (shop_skus(posts, postmeta, ordered=False)
            .groupBy("shop_id")
            .agg(F.max_by("sku", "meta_id").alias("sku")))


def shop_product_attributes(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """One wide row per product post: newest value of each price/stock attribute."""
    wanted = {"_sku": "sku", "_regular_price": "regular_price", "_price": "price",
              "_stock": "stock", "_stock_status": "stock_status"}
    m = postmeta.where(F.col("meta_key").isin(list(wanted)))
    # max over (meta_id, meta_value) structs picks the newest value; other keys are null
    aggs = [F.max(F.when(F.col("meta_key") == F.lit(k), F.struct("meta_id", "meta_value")))
            .getField("meta_value").alias(v) for k, v in wanted.items()]
    aggs.append(F.count(F.when(F.col("meta_key") == F.lit(SKU_KEY), 1)).alias("n_skus"))
    wide = m.groupBy("shop_id").agg(*aggs)
    return (product_posts(posts).select("shop_id", "post_status")
            .join(wide, "shop_id", "left")
            .select("shop_id", "post_status", *wanted.values(),
                    F.coalesce(F.col("n_skus"), F.lit(0)).cast("bigint").alias("n_skus")))


def shop_duplicate_skus(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Products with several ``_sku`` attributes (kind 'id') and non-empty SKU texts
    used by several products (kind 'sku')."""
    s = shop_skus(posts, postmeta, ordered=False)
    by_id = (s.groupBy("shop_id")
             .agg(F.count(F.lit(1)).alias("n"), F.max_by("sku", "meta_id").alias("sku"))
             .where(F.col("n") >= 2)
             .select(F.lit("id").alias("kind"), F.col("shop_id").cast("string").alias("value"), "n", "sku"))
    by_sku = (s.where(F.col("sku").isNotNull() & (F.col("sku") != F.lit("")))
              .groupBy("sku").agg(F.countDistinct("shop_id").alias("n"))
              .where(F.col("n") >= 2)
              .select(F.lit("sku").alias("kind"), F.col("sku").alias("value"), "n", "sku"))
    return by_id.unionByName(by_sku)


def join_posts_meta(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Every shop entity with each of its attributes (entities without attributes
    keep one row with null attribute columns)."""
    return posts.select("shop_id", "post_type", "post_status").join(
        postmeta.select("shop_id", "meta_id", "meta_key", "meta_value"), "shop_id", "left")


def oversold_products(posts: DataFrame, postmeta: DataFrame, balances: DataFrame) -> DataFrame:
    """Published products on sale whose SKU's balance is 0 or below:
    ``(shop_id, sku, shop_stock, balance)``."""
    on_sale = (shop_product_attributes(posts, postmeta)
               .where((F.col("post_status") == "publish") & (F.col("stock_status") == "instock")))
    empty = balances.where(F.col("qty") <= 0).select("sku", F.col("qty").alias("balance"))
    return on_sale.join(empty, "sku").select("shop_id", "sku", F.col("stock").alias("shop_stock"), "balance")
