"""Change sets: stock and price drift between the ERP and the published mirror.

Both joins are keyed by ``sku``.  Stock drift aggregates the ledger to one row per
SKU *before* joining, so neither barcodes nor repeated mirror rows can multiply a
sum, and the join input is bounded by the number of SKUs, not movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import DEFAULT_VAT_PERCENT, DEFAULT_YEAR, schemas
from stockrecon.operators.ledger import stock_balance
from stockrecon.operators.pricing import gross


def known_skus(articles: DataFrame) -> DataFrame:
    return articles.select("sku").where(F.col("sku").isNotNull()).distinct()


def article_balances(movements: DataFrame, causes: DataFrame, articles: DataFrame,
                     year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """Stock balances of SKUs that name an article exactly.

    An inner join with the distinct article SKUs, not a semi join: the optimizer
    would push a semi join below the aggregation onto raw ledger rows, which means a
    full ledger shuffle by SKU whenever the article list is too large to broadcast.
    """
    return stock_balance(movements, causes, year, unique).join(known_skus(articles), "sku", "inner")


def stock_changes(balances: DataFrame, mirror: DataFrame, include_unset: bool = False) -> DataFrame:
    """Mirror rows whose quantity differs from the SKU's balance.

    ``include_unset`` also lists rows whose quantity was never set (null).  Repeated
    mirror rows give repeated changes; null ``shop_id`` means unlinked.
    """
    new = F.col("b.qty")
    old = F.col("m.qty")
    if include_unset:
        changed = new.isNotNull() & ~new.eqNullSafe(old)
    else:
        changed = old.isNotNull() & (new != old)
    return (mirror.alias("m")
            .join(balances.alias("b"), F.col("m.sku") == F.col("b.sku"), "inner")
            .where(changed)
            .select(F.col("m.shop_id").alias("shop_id"), F.col("m.sku").alias("sku"),
                    old.try_cast(schemas.QTY).alias("old_qty"), new.cast(schemas.SUM_QTY).alias("new_qty")))


def stock_drift(movements: DataFrame, causes: DataFrame, articles: DataFrame, mirror: DataFrame,
                year: int = DEFAULT_YEAR, include_unset: bool = False, unique: bool = False) -> DataFrame:
    """Mirror rows whose published quantity differs from the year's ledger balance:
    ``(shop_id, sku, old_qty, new_qty)``."""
    # restricting the mirror (not the balances) to article SKUs keeps the ledger
    # aggregation free of joins; a mirror row meets a balance only when both SKUs match
    published = mirror.join(known_skus(articles), "sku", "left_semi")
    return stock_changes(stock_balance(movements, causes, year, unique), published, include_unset)


def price_drift(articles: DataFrame, mirror: DataFrame, vat_percent=DEFAULT_VAT_PERCENT,
                include_unset: bool = False) -> DataFrame:
    """Mirror rows whose price differs from the article's gross price:
    ``(shop_id, sku, old_price, new_price)``; one row per (mirror row, article) pair."""
    a = articles.select("sku", gross(F.col("net_price"), vat_percent).alias("new_price")).where(
        F.col("new_price").isNotNull() & F.col("sku").isNotNull())
    new = F.col("a.new_price")
    old = F.col("m.price")
    changed = (~new.eqNullSafe(old)) if include_unset else (old.isNotNull() & (new != old))
    return (mirror.alias("m")
            .join(a.alias("a"), F.col("m.sku") == F.col("a.sku"), "inner")
            .where(changed)
            .select(F.col("m.shop_id").alias("shop_id"), F.col("m.sku").alias("sku"),
                    old.try_cast(schemas.PRICE).alias("old_price"), new.cast(schemas.SUM_PRICE).alias("new_price")))


def route_unlinked(stock: DataFrame, price: DataFrame) -> DataFrame:
    """Stock and price changes in one table, each marked ``linked`` when it has a shop
    id.  Unlinked rows can only be reported and reappear every run."""
    def shape(df: DataFrame, kind: str, old: str, new: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "shop_id", "sku",
                         F.col(old).cast(schemas.SUM_PRICE).alias("old_value"),
                         F.col(new).cast(schemas.SUM_PRICE).alias("new_value"),
                         F.col("shop_id").isNotNull().alias("linked"))
    return shape(stock, "stock", "old_qty", "new_qty").unionByName(shape(price, "price", "old_price", "new_price"))


def drift_summary(stock: DataFrame, price: DataFrame) -> DataFrame:
    """Rows, linked rows, total and largest absolute change per kind; both kinds are
    always present.  Each input is reduced to one row by a global aggregate."""
    def summarise(df: DataFrame, kind: str, old: str, new: str) -> DataFrame:
        change = F.abs(F.col(new).cast(schemas.SUM_PRICE) - F.col(old).cast(schemas.SUM_PRICE))
        return df.agg(
            F.count(F.lit(1)).alias("n"),
            F.count("shop_id").alias("linked"),
            F.coalesce(F.sum(change), F.lit(0)).cast(schemas.SUM_PRICE).alias("abs_change"),
            F.max(change).cast(schemas.SUM_PRICE).alias("max_abs_change"),
        ).select(F.lit(kind).alias("kind"), "n", "linked", "abs_change", "max_abs_change")
    return summarise(stock, "stock", "old_qty", "new_qty").unionByName(
        summarise(price, "price", "old_price", "new_price"))


def join_stock_mirror(balances: DataFrame, mirror: DataFrame) -> DataFrame:
    """Each SKU balance beside every mirror row of that SKU (published state next to
    the ledger's); balances without a mirror row keep null mirror columns."""
    m = mirror.select("sku", "shop_id", F.col("qty").alias("published_qty"))
    return balances.join(m, "sku", "left").select("sku", "shop_id", F.col("qty").alias("ledger_qty"), "published_qty")


def join_articles_mirror(articles: DataFrame, mirror: DataFrame) -> DataFrame:
    """Every mirror row with the article of the same SKU (several articles give
    several rows; none gives null article columns)."""
    a = articles.select("sku", "article_id", "net_price")
    return mirror.join(a, "sku", "left").select("shop_id", "sku", "qty", "price", "article_id", "net_price")
