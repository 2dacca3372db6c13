"""The mirror of what was last published to the shop, and its keyed updates.

Parquet tables cannot be updated in place, so every operation here returns the next
mirror as a new DataFrame; ``plans.versions`` writes it as a new version.  Updates
are left joins on ``shop_id`` against a change set reduced to one row per id, so the
mirror keeps its row count and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import schemas
from stockrecon.functions.text import decimal_text
from stockrecon.operators.shop import shop_current_skus, shop_product_ids

MIRROR_COLUMNS = ["shop_id", "sku", "qty", "price"]


class EmptyShopListing(RuntimeError):
    """Raised instead of deleting every linked mirror row when the shop lists nothing."""


def conform(df: DataFrame, qty_type=schemas.QTY, price_type=schemas.PRICE) -> DataFrame:
    """Mirror column order and types."""
    return df.select(F.col("shop_id").cast("bigint"), F.col("sku").cast("string"),
                     F.col("qty").cast(qty_type), F.col("price").cast(price_type))


def anti_new_in_shop(shop_rows: DataFrame, mirror: DataFrame) -> DataFrame:
    """Shop rows (``shop_skus``) whose id no mirror row carries."""
    known = mirror.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    return shop_rows.join(known, "shop_id", "left_anti")


def anti_gone_from_shop(mirror: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Mirror rows (repeats kept) whose non-null id is no longer a shop product."""
    return (mirror.where(F.col("shop_id").isNotNull())
            .join(product_ids.select("shop_id"), "shop_id", "left_anti")
            .select("shop_id", "sku"))


def require_listing(product_ids: DataFrame, allow_empty: bool = False) -> None:
    if not allow_empty and product_ids.isEmpty():
        raise EmptyShopListing("the shop lists no product; refusing to drop every linked mirror row")


def mirror_delete_stale(mirror: DataFrame, product_ids: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Mirror without rows whose product left the shop; unlinked rows stay."""
    require_listing(product_ids, allow_empty)
    linked = mirror.where(F.col("shop_id").isNotNull()).join(product_ids.select("shop_id"), "shop_id", "left_semi")
    return mirror.where(F.col("shop_id").isNull()).unionByName(linked.select(*mirror.columns))


def registrations(mirror: DataFrame, current_skus: DataFrame) -> DataFrame:
    """Rows for shop products the mirror does not carry: id and newest SKU only."""
    return conform(anti_new_in_shop(current_skus, mirror)
                   .select("shop_id", "sku", F.lit(None).alias("qty"), F.lit(None).alias("price")))


def mirror_register_keys(mirror: DataFrame, posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Mirror plus newly seen shop products, registered by id and SKU only."""
    return conform(mirror).unionByName(registrations(mirror, shop_current_skus(posts, postmeta)))


def reconcile_mirror(mirror: DataFrame, posts: DataFrame, postmeta: DataFrame,
                     allow_empty: bool = False) -> DataFrame:
    """Aligns mirror ids with the shop's: drops rows whose product is gone, keeps
    unlinked rows, registers products the mirror does not know.  Idempotent."""
    ids = shop_product_ids(posts, postmeta)
    kept = mirror_delete_stale(conform(mirror), ids, allow_empty)
    return kept.unionByName(registrations(mirror, shop_current_skus(posts, postmeta)))


def _one_per_id(changes: DataFrame, value: str) -> DataFrame:
    """Linked changes reduced to one value per shop id (the highest)."""
    return (changes.where(F.col("shop_id").isNotNull() & F.col(value).isNotNull())
            .groupBy("shop_id").agg(F.max(value).alias("new_value")))


def mirror_set_qty(mirror: DataFrame, stock_changes: DataFrame) -> DataFrame:
    """Each linked row whose id has a stock change takes its ``new_qty``."""
    c = _one_per_id(stock_changes, "new_qty")
    return (mirror.join(c, "shop_id", "left")
            .select("shop_id", "sku",
                    F.coalesce(F.col("new_value"), F.col("qty")).cast(schemas.SUM_QTY).alias("qty"), "price"))


def mirror_set_price(mirror: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Each linked row whose id has a price change takes its ``new_price``."""
    c = _one_per_id(price_changes, "new_price")
    return (mirror.join(c, "shop_id", "left")
            .select("shop_id", "sku", "qty",
                    F.coalesce(F.col("new_value"), F.col("price")).cast(schemas.SUM_PRICE).alias("price")))


def apply_changes(mirror: DataFrame, changes: DataFrame, column: str, value: str) -> DataFrame:
    """Linked rows take the ``value`` of the change found for their own id and SKU as ``column``.

    Unlike an update by id alone, rows that share an id but not a SKU each get what
    their SKU calls for, so a second look finds nothing left to change.
    """
    new = (changes.where(F.col("shop_id").isNotNull() & F.col(value).isNotNull())
           .groupBy("shop_id", "sku").agg(F.max(value).alias("_new")))
    return wide(mirror.join(new, ["shop_id", "sku"], "left").withColumn(column, F.coalesce("_new", column)))


def wide(mirror: DataFrame) -> DataFrame:
    """Mirror with room for every balance and gross price."""
    return conform(mirror, schemas.SUM_QTY, schemas.SUM_PRICE)


def add_created(mirror: DataFrame, created: DataFrame) -> DataFrame:
    """Mirror plus created products whose id no row has."""
    known = mirror.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    return wide(mirror).unionByName(wide(created.join(known, "shop_id", "left_anti")))


PRICE_KEYS = ["_regular_price", "_price"]


def postmeta_set_price(postmeta: DataFrame, price_changes: DataFrame, value: str = "new_price") -> DataFrame:
    """Writes prices into existing ``_regular_price`` and ``_price`` attributes of
    changed ids; no attribute is inserted.  Several changes for an id: the highest."""
    c = _one_per_id(price_changes, value)
    is_price = F.coalesce(F.col("meta_key").isin(PRICE_KEYS), F.lit(False))
    # only price attributes meet the change set; every other attribute passes through
    # without taking part in the join
    prices = (postmeta.where(is_price).join(c, "shop_id", "left")
              .select("meta_id", "shop_id", "meta_key",
                      F.coalesce(decimal_text(F.col("new_value")), F.col("meta_value")).alias("meta_value")))
    others = postmeta.where(~is_price).select("meta_id", "shop_id", "meta_key", "meta_value")
    return others.unionByName(prices)


def mirror_bulk_load(mirror: DataFrame, listed: DataFrame) -> DataFrame:
    """Appends listed products as they are, without a duplicate check."""
    return conform(mirror).unionByName(conform(listed))


def backfill_mirror(mirror: DataFrame, latest_listed: DataFrame) -> DataFrame:
    """Appends listed products (one row per id) whose id the mirror lacks; nothing is
    updated or deleted, so a second run adds nothing."""
    known = mirror.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    new = latest_listed.where(F.col("shop_id").isNotNull()).join(known, "shop_id", "left_anti")
    return conform(mirror).unionByName(conform(new))


def mirror_version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row-level multiset difference: 'old' rows only before, 'new' rows only after."""
    b = conform(before, schemas.SUM_QTY, schemas.SUM_PRICE)
    a = conform(after, schemas.SUM_QTY, schemas.SUM_PRICE)
    return (b.exceptAll(a).select(F.lit("old").alias("change"), *MIRROR_COLUMNS)
            .unionByName(a.exceptAll(b).select(F.lit("new").alias("change"), *MIRROR_COLUMNS)))


def _links(mirror: DataFrame, posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """``(sku, link, reason)``: for each SKU of a row without a shop id, the id it can
    take, or why it can take none."""
    # every shop product counts once, with its newest SKU only
    products = (shop_current_skus(posts, postmeta).where(F.col("sku") != "")
                .groupBy("sku").agg(F.count(F.lit(1)).alias("products"), F.min("shop_id").alias("shop_id")))
    taken = mirror.select("shop_id").where(F.col("shop_id").isNotNull()).distinct().withColumn("taken", F.lit(True))
    asking = mirror.where(F.col("shop_id").isNull() & F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("rows"))
    found = asking.join(products, "sku", "left").join(taken, "shop_id", "left")
    reason = (F.when(F.col("products").isNull(), "no shop product has the sku")
              .when(F.col("products") > 1, "several shop products have the sku")
              .when(F.col("rows") > 1, "several unlinked rows have the sku")
              .when(F.col("taken"), "another row has the shop product"))
    return found.select("sku", F.when(reason.isNull(), F.col("shop_id")).alias("link"), reason.alias("reason"))


def repair_mirror_links(mirror: DataFrame, posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """The mirror, where rows without a shop id take that of the shop product with their SKU.

    A row is linked only if product and row are each other's only match and no row has
    the product yet; nothing is guessed.  Rows keep their number and all other values, and
    a second run changes nothing.
    """
    links = _links(mirror, posts, postmeta).where(F.col("link").isNotNull())
    open_rows = mirror.where(F.col("shop_id").isNull()).join(links, "sku", "left")
    return (mirror.where(F.col("shop_id").isNotNull()).select(*MIRROR_COLUMNS)
            .unionByName(open_rows.select(F.col("link").alias("shop_id"), "sku", "qty", "price")))


def unrepaired_links(mirror: DataFrame, posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Rows that stay without a shop id, each with the reason."""
    reasons = _links(mirror, posts, postmeta)
    return (mirror.where(F.col("shop_id").isNull()).join(reasons, "sku", "left").where(F.col("link").isNull())
            .select("sku", "qty", "price", F.coalesce("reason", F.lit("the row has no sku")).alias("reason")))
