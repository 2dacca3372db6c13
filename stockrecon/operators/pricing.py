"""VAT-inclusive prices, exact in decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon import DEFAULT_VAT_PERCENT, schemas
from stockrecon.functions.text import decimal_text


def vat_factor(vat_percent: float | int | str | Decimal = DEFAULT_VAT_PERCENT) -> Decimal:
    """1 + r/100 as an exact decimal (22 -> 1.22)."""
    factor = (Decimal(100) + Decimal(str(vat_percent))) / Decimal(100)
    return factor.normalize() if factor == factor.to_integral() else factor


def gross(net_price: Column, vat_percent=DEFAULT_VAT_PERCENT) -> Column:
    """net + net / 100 * r computed exactly (net * 1.22 at the default rate)."""
    return (net_price * F.lit(vat_factor(vat_percent))).cast(schemas.SUM_PRICE)


def gross_prices(articles: DataFrame, vat_percent=DEFAULT_VAT_PERCENT) -> DataFrame:
    """Each article with its unrounded VAT-inclusive ``gross_price``."""
    return articles.select("article_id", "sku", "net_price",
                           gross(F.col("net_price"), vat_percent).alias("gross_price"))


def price_text(mirror: DataFrame) -> DataFrame:
    """Mirror prices as the text the shop stores (no trailing zeros, no exponent)."""
    return mirror.select("shop_id", "sku", "price", decimal_text(F.col("price")).alias("price_text"))


def highest_prices(articles: DataFrame) -> DataFrame:
    """``(sku, net_price)``: one price for each SKU, the highest of its articles."""
    return (articles.where(F.col("sku").isNotNull() & F.col("net_price").isNotNull())
            .groupBy("sku").agg(F.max("net_price").alias("net_price")))
