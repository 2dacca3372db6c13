"""Articles for the shop: catalogue rows, new products and their draft records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import DEFAULT_YEAR, schemas
from stockrecon.functions.flags import stock_sign
from stockrecon.functions.text import clean_description, clean_tags, split_tags
from stockrecon.functions.time import utc_month_start
from stockrecon.operators.ledger import initial_stock, scan_ledger_year, stock_balance, with_flags


def article_barcodes(articles: DataFrame, barcodes: DataFrame) -> DataFrame:
    """One row per article with its smallest non-null barcode and the barcode count,
    so that joining barcodes never multiplies a sum."""
    per_article = (barcodes.where(F.col("ean").isNotNull())
                   .groupBy("article_id")
                   .agg(F.min("ean").alias("ean"), F.count(F.lit(1)).alias("n_barcodes")))
    return (articles.select("article_id", "sku")
            .join(per_article, "article_id", "left")
            .select("article_id", "sku", "ean",
                    F.coalesce(F.col("n_barcodes"), F.lit(0)).cast("bigint").alias("n_barcodes")))


def clean_article_tags(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", clean_tags(F.col("tags_raw")).alias("tags"))


def clean_article_descriptions(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", clean_description(F.col("description")).alias("description"))


def split_article_tags(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", split_tags(F.col("tags_raw")).alias("tags"))


def stock_catalogue(movements: DataFrame, causes: DataFrame, articles: DataFrame, barcodes: DataFrame,
                    year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """Every article whose SKU has a counted movement in the year, with one barcode,
    its balance and cleaned tag and description text."""
    balances = stock_balance(movements, causes, year, unique)
    eans = (barcodes.where(F.col("ean").isNotNull()).groupBy("article_id").agg(F.min("ean").alias("ean")))
    return (articles.join(balances, "sku", "inner")
            .join(eans, "article_id", "left")
            .select("sku", "name", "unit", "net_price", "article_id",
                    clean_tags(F.col("tags_raw")).alias("tags"),
                    clean_description(F.col("description")).alias("description"),
                    "ean", F.col("qty").cast(schemas.SUM_QTY).alias("qty")))


def new_products(movements: DataFrame, causes: DataFrame, articles: DataFrame, mirror: DataFrame,
                 year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """SKUs that moved in the year without a mirror row, with article data (lowest
    article_id when a SKU has several) and an opening stock that also counts
    blank-flag causes.  SKUs without an article keep null attributes.

    The ledger is summed per SKU first (map-side combined, so a heavy SKU is folded
    before the shuffle); only the per-SKU sums meet the mirror and the articles.
    """
    return with_article_data(without_mirror_row(initial_stock(movements, causes, year, unique), mirror), articles)


def without_mirror_row(per_sku: DataFrame, mirror: DataFrame) -> DataFrame:
    """Rows whose SKU the mirror does not have."""
    # an outer join and a null test, so the anti join is applied to per-SKU sums; as a
    # plain anti join the optimizer moves it below the aggregation onto ledger rows
    published = (mirror.select("sku").where(F.col("sku").isNotNull()).distinct()
                 .withColumn("_published", F.lit(True)))
    return per_sku.join(published, "sku", "left").where(F.col("_published").isNull()).drop("_published")


def with_article_data(stock: DataFrame, articles: DataFrame) -> DataFrame:
    """``(sku, qty)`` rows with what the shop needs to know of their articles."""
    first_article = (articles.where(F.col("sku").isNotNull())
                     .groupBy("sku")
                     .agg(F.min_by(F.struct("name", "description", "tags_raw", "net_price"), "article_id").alias("a"))
                     .select("sku", "a.*"))
    return (stock.join(first_article, "sku", "left")
            .select("sku", "name", "description", "tags_raw", "net_price",
                    F.col("qty").cast(schemas.SUM_QTY).alias("qty")))


def create_register(movements: DataFrame, causes: DataFrame, mirror: DataFrame, created: DataFrame,
                    year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """Create requests of twelve monthly runs that share one register:
    ``(sku, first_run, last_run, n_requests, qty, shop_id)``.

    Runs start on the first of each month from February on and know what was loaded before.
    ``created`` has the mirror rows of products that the shop created.  It creates those at
    their first request; all others are asked for in every run.  So the runs need not be
    played one by one: a SKU's first run and its stock by month tell all its requests.
    """
    first, last = F.lit(date(year, 2, 1)), F.lit(date(year + 1, 1, 1))
    known_at = F.greatest(F.add_months(utc_month_start(F.col("loaded_at")), 1), first)
    rows = (with_flags(scan_ledger_year(movements, year).where(F.col("sku").isNotNull()), causes)
            .select("movement_id", "sku", known_at.alias("run"), (F.col("qty") * stock_sign(F.col("flags"))).alias("signed_qty"))
            .where(F.col("run") <= last))
    monthly = (rows if unique else rows.distinct()).groupBy("sku", "run").agg(F.sum("signed_qty").alias("qty"))
    asked = monthly.groupBy("sku").agg(F.min("run").alias("first_run"), F.min_by("qty", "run").alias("first_qty"), F.sum("qty").alias("qty"))
    ids = created.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.min("shop_id").alias("shop_id"))
    done = F.col("shop_id").isNotNull()
    last_run = F.when(done, F.col("first_run")).otherwise(last)
    return (without_mirror_row(asked, mirror).join(ids, "sku", "left")
            .select("sku", "first_run", last_run.alias("last_run"),
                    (F.months_between(last_run, F.col("first_run")) + 1).cast("int").alias("n_requests"),
                    F.when(done, F.col("first_qty")).otherwise(F.col("qty")).cast(schemas.SUM_QTY).alias("qty"), "shop_id"))


def project_draft_product(products: DataFrame) -> DataFrame:
    """New products shaped as shop draft records, priced at net price, text uncleaned."""
    return products.select(
        "name", F.lit("draft").alias("status"), "description", "sku",
        F.col("net_price").cast(schemas.NET_PRICE).alias("regular_price"),
        F.col("qty").cast(schemas.SUM_QTY).alias("stock_quantity"),
        F.lit(True).alias("manage_stock"),
        split_tags(F.col("tags_raw")).alias("tags"))


def join_article_barcodes(articles: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Each article with each of its barcodes (one row per pair; none gives one row
    with a null barcode).  Sums must not run over this join; see ``article_barcodes``."""
    return articles.select("article_id", "sku").join(barcodes.select("article_id", "ean"), "article_id", "left")
