"""Ready-to-run jobs over a data set folder.

Each function takes a ``SparkSession`` and the folder holding the raw tables and
returns the job's result as a DataFrame.  Some write intermediate tables below the
checkpoint folder first.  Parameters
take their documented defaults: ledger year 2026, 22% VAT, batch sizes 100 for
creates and 1,000 for prices.  The ``run_*`` functions in ``stockrecon.plans``
perform the same work with its side effects (versions, outboxes, quarantines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import DEFAULT_YEAR
from stockrecon.operators import analytics, catalogue, drift, ledger, outbox, pricing, quality, shop, spelling, stock_levels
from stockrecon.operators import mirror as mirror_ops
from stockrecon.plans import cycle, ingest, publish
from stockrecon.plans import mirror as mirror_runs
from stockrecon.sources import pages, replies
from stockrecon.sources.tables import Tables

# ---------------------------------------------------------------- pipelines


def sync_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run's change log: remove, register, stock, price and create rows."""
    return cycle.plan_cycle(Tables(spark, data_dir)).change_log()


def reconcile_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next mirror after aligning its shop ids with the shop's products."""
    t = Tables(spark, data_dir)
    return mirror_ops.reconcile_mirror(t.mirror, t.posts, t.postmeta)


def stock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows whose published quantity differs from the year's ledger balance."""
    t = Tables(spark, data_dir)
    return drift.stock_drift(t.movements, t.causes, t.articles, t.mirror)


def stock_drift_unset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock drift including mirror rows whose quantity was never set."""
    t = Tables(spark, data_dir)
    return drift.stock_drift(t.movements, t.causes, t.articles, t.mirror, include_unset=True)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows whose price differs from the article's gross price."""
    t = Tables(spark, data_dir)
    return drift.price_drift(t.articles, t.mirror)


def price_drift_unset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price drift including mirror rows whose price was never set."""
    t = Tables(spark, data_dir)
    return drift.price_drift(t.articles, t.mirror, include_unset=True)


def new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that moved in the year without a mirror row, with article data and stock."""
    t = Tables(spark, data_dir)
    return catalogue.new_products(t.movements, t.causes, t.articles, t.mirror)


def shop_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop product ids with their SKU attributes, ordered by id, newest first."""
    t = Tables(spark, data_dir)
    return shop.shop_skus(t.posts, t.postmeta)


def stock_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that moved in the year with one barcode, stock and cleaned text."""
    t = Tables(spark, data_dir)
    return catalogue.stock_catalogue(t.movements, t.causes, t.articles, t.barcodes)


def backfill_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror plus listed shop products it does not carry yet."""
    t = Tables(spark, data_dir)
    return mirror_ops.backfill_mirror(t.mirror, pages.latest_listed(t.shop_pages))


def publish_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock requests for linked drifted products."""
    t = Tables(spark, data_dir)
    return outbox.outbox_stock(drift.stock_drift(t.movements, t.causes, t.articles, t.mirror))


def publish_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next postmeta with drifted prices written into existing attributes."""
    t = Tables(spark, data_dir)
    return publish.publish_prices(t.articles, t.mirror, t.postmeta)


def create_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batched create bodies for new products, as drafts priced at net price."""
    t = Tables(spark, data_dir)
    return publish.create_drafts(t.movements, t.causes, t.articles, t.mirror)


def record_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows for products the shop reported as created."""
    return replies.record_created(Tables(spark, data_dir).create_replies)


def create_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products from request to mirror: those created and those to offer again."""
    return publish.created_or_offered(new_products(spark, data_dir), record_created(spark, data_dir))


def current_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror after a day's jobs, each starting from what the last one left."""
    return mirror_runs.mirror_after_jobs(Tables(spark, data_dir))


def ingest_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger: one row per movement_id, invalid movements left out."""
    return ingest.clean_movements(Tables(spark, data_dir).movements)


def ingest_shop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (crawl, product) from its latest parseable fetch."""
    return pages.latest_per_crawl(Tables(spark, data_dir).shop_pages)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and linked rows per step of one sync run."""
    frames = cycle.plan_cycle(Tables(spark, data_dir))
    return cycle.run_counts(frames.change_log(), frames.shop_rows)


def mirror_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level difference between the mirror before and after one sync run."""
    t = Tables(spark, data_dir)
    return mirror_ops.mirror_version_changes(t.mirror, cycle.plan_cycle(t).next_mirror())

# ---------------------------------------------------------------- ledger


def scan_ledger_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows of one year, copies kept."""
    return ledger.scan_ledger_year(Tables(spark, data_dir).movements)


def signed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movement with its cause's sign and signed quantity."""
    t = Tables(spark, data_dir)
    return ledger.signed_movements(t.movements, t.causes)


def filter_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements whose cause affects stock."""
    t = Tables(spark, data_dir)
    return ledger.filter_stock_movements(t.movements, t.causes)


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed balance per SKU for the year."""
    t = Tables(spark, data_dir)
    return ledger.stock_balance(t.movements, t.causes)


def initial_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening stock per SKU without the stock-affecting filter."""
    t = Tables(spark, data_dir)
    return ledger.initial_stock(t.movements, t.causes)


def filter_sku_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of the SKUs named by the shop's product attributes.

    The list here is every ``_sku`` value of the shop, so the job answers "which
    movements concern published products"; any other list works the same way.
    """
    t = Tables(spark, data_dir)
    skus = shop.shop_skus(t.posts, t.postmeta, ordered=False).select("sku")
    return ledger.filter_sku_table(t.movements, skus)


def stock_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed balance per SKU and warehouse for the year."""
    t = Tables(spark, data_dir)
    return ledger.stock_by_warehouse(t.movements, t.causes)


def distinct_sku_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (sku, warehouse) pairs that moved in the year."""
    return ledger.distinct_sku_warehouse(Tables(spark, data_dir).movements)


def page_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of 100 (sku, warehouse) pairs in stable order."""
    return ledger.page_skus(Tables(spark, data_dir).movements)


def sort_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock balances in SKU byte order."""
    t = Tables(spark, data_dir)
    return ledger.sort_by_sku(ledger.stock_balance(t.movements, t.causes))


def anti_unpublished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year's movements whose SKU has no mirror row."""
    t = Tables(spark, data_dir)
    return ledger.anti_unpublished(t.movements, t.mirror)

# ---------------------------------------------------------------- prices and text


def gross_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article with its exact VAT-inclusive price."""
    return pricing.gross_prices(Tables(spark, data_dir).articles)


def price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror prices as the shop's text."""
    return pricing.price_text(Tables(spark, data_dir).mirror)


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article tags normalised to comma-separated ASCII words."""
    return catalogue.clean_article_tags(Tables(spark, data_dir).articles)


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article descriptions reduced to ASCII letters, digits and single spaces."""
    return catalogue.clean_article_descriptions(Tables(spark, data_dir).articles)


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article tags as lists of ``{name}`` objects."""
    return catalogue.split_article_tags(Tables(spark, data_dir).articles)


def project_draft_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products shaped as shop draft records."""
    t = Tables(spark, data_dir)
    return catalogue.project_draft_product(catalogue.new_products(t.movements, t.causes, t.articles, t.mirror))


def article_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One barcode per article with the barcode count."""
    t = Tables(spark, data_dir)
    return catalogue.article_barcodes(t.articles, t.barcodes)

# ---------------------------------------------------------------- change sets and outbox


def route_unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and price changes marked publishable (linked) or report-only."""
    t = Tables(spark, data_dir)
    return drift.route_unlinked(drift.stock_drift(t.movements, t.causes, t.articles, t.mirror),
                                drift.price_drift(t.articles, t.mirror))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked price changes cut into batches of at most 1,000, no overall ceiling."""
    t = Tables(spark, data_dir)
    linked = drift.price_drift(t.articles, t.mirror).where(F.col("shop_id").isNotNull())
    return outbox.assign_batches(linked.select("shop_id", "sku", "new_price"), ["shop_id", "sku", "new_price"],
                                 outbox.PRICE_BATCH)


def project_shop_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing item reduced to id, SKU, price and quantity."""
    return pages.shop_products(Tables(spark, data_dir).shop_pages).select(
        "fetch_id", "shop_id", "sku", "price", "qty")


def anti_new_in_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop SKU rows whose product id the mirror does not know."""
    t = Tables(spark, data_dir)
    return mirror_ops.anti_new_in_shop(shop.shop_skus(t.posts, t.postmeta, ordered=False), t.mirror)


def anti_gone_from_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows whose shop id is no longer a shop product."""
    t = Tables(spark, data_dir)
    return mirror_ops.anti_gone_from_shop(t.mirror, shop.shop_product_ids(t.posts, t.postmeta))


def mirror_register_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror plus newly seen shop products, by id and SKU only."""
    t = Tables(spark, data_dir)
    return mirror_ops.mirror_register_keys(t.mirror, t.posts, t.postmeta)


def mirror_delete_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror without rows whose product left the shop."""
    t = Tables(spark, data_dir)
    return mirror_ops.mirror_delete_stale(t.mirror, shop.shop_product_ids(t.posts, t.postmeta))


def mirror_set_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror with stock drift applied to linked rows."""
    t = Tables(spark, data_dir)
    return mirror_ops.mirror_set_qty(t.mirror, drift.stock_drift(t.movements, t.causes, t.articles, t.mirror))


def mirror_set_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror with price drift applied to linked rows."""
    t = Tables(spark, data_dir)
    return mirror_ops.mirror_set_price(t.mirror, drift.price_drift(t.articles, t.mirror))


def postmeta_set_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postmeta with the mirror's prices written into existing price attributes."""
    t = Tables(spark, data_dir)
    return mirror_ops.postmeta_set_price(t.postmeta, t.mirror, value="price")


def mirror_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror plus every listed item of every fetch, without a duplicate check."""
    t = Tables(spark, data_dir)
    return mirror_ops.mirror_bulk_load(t.mirror, pages.shop_products(t.shop_pages))


def sort_shop_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop SKU attributes by id, attribute name, newest first."""
    t = Tables(spark, data_dir)
    return shop.sort_shop_attributes(t.posts, t.postmeta)


def filter_sku_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU attributes of product posts, any status."""
    t = Tables(spark, data_dir)
    return shop.filter_sku_attribute(t.posts, t.postmeta)


def outbox_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch create requests of up to 100 drafts."""
    t = Tables(spark, data_dir)
    return outbox.outbox_create(catalogue.project_draft_product(
        catalogue.new_products(t.movements, t.causes, t.articles, t.mirror)))


def outbox_bulk_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch update requests with SKU, gross price and ledger quantity."""
    t = Tables(spark, data_dir)
    bal = ledger.stock_balance(t.movements, t.causes)
    priced = (t.articles.where(F.col("net_price").isNotNull() & F.col("sku").isNotNull())
              .groupBy("sku").agg(F.min_by("net_price", "article_id").alias("net_price")))
    items = (t.mirror.select("sku").join(bal, "sku", "inner").join(priced, "sku", "inner")
             .select("sku", pricing.gross(F.col("net_price")).alias("regular_price"),
                     F.col("qty").alias("stock_quantity")))
    return outbox.outbox_bulk_update(items)


def outbox_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock update requests for linked drifted products."""
    return publish_stock(spark, data_dir).select("method", "path", "body")


def outbox_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price update requests for linked drifted products."""
    t = Tables(spark, data_dir)
    return outbox.outbox_price(drift.price_drift(t.articles, t.mirror)).select("method", "path", "body")

# ---------------------------------------------------------------- reports


def negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.negative_stock(t.movements, t.causes, t.articles)


def unknown_cause_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.unknown_cause_movements(t.movements, t.causes)


def orphan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_movements(t.movements, t.articles)


def mirror_duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mirror_duplicate_skus(Tables(spark, data_dir).mirror)


def shop_duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shop.shop_duplicate_skus(t.posts, t.postmeta)


def unlinked_mirror_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.unlinked_mirror_rows(t.mirror, t.articles)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return drift.drift_summary(drift.stock_drift(t.movements, t.causes, t.articles, t.mirror),
                               drift.price_drift(t.articles, t.mirror))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.stock_history(t.movements, t.causes)


def monthly_stock_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.monthly_stock_flow(t.movements, t.causes)


def duplicate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_movements(Tables(spark, data_dir).movements)


def late_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_movements(Tables(spark, data_dir).movements)


def cause_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.cause_usage(t.movements, t.causes)


def sku_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.sku_case_collisions(t.movements, t.articles, t.mirror, t.postmeta)


def shop_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shop.shop_product_attributes(t.posts, t.postmeta)


def published_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.published_price_mismatch(t.mirror, t.posts, t.postmeta)


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pages.listing_drift(pages.latest_per_crawl(t.shop_pages), t.mirror)


def barcode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from stockrecon.session import checkpoint_root
    checkpoint_root(spark)
    return analytics.barcode_clusters(Tables(spark, data_dir).barcodes)


def approx_skus_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_skus_per_warehouse(Tables(spark, data_dir).movements)


def approx_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_qty_quantiles(Tables(spark, data_dir).movements)


def opening_balance_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.opening_balance_carry(t.movements, t.causes, DEFAULT_YEAR)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.demand_forecast(t.movements, t.causes)


def hot_sku_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.hot_sku_balance(t.movements, t.causes)

# ---------------------------------------------------------------- stock over time and place


def stock_age_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipts that the stock on hand still comes from, first in, first out."""
    t = Tables(spark, data_dir)
    return stock_levels.stock_age_layers(t.movements, t.causes)


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each SKU was out of stock, and how far below zero it went."""
    t = Tables(spark, data_dir)
    return stock_levels.stockout_periods(t.movements, t.causes)


def closed_year_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock as it was known at the end of each year, and as it is known now."""
    t = Tables(spark, data_dir)
    return stock_levels.closed_year_corrections(t.movements, t.causes)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the stock in each warehouse at net article prices."""
    t = Tables(spark, data_dir)
    return stock_levels.stock_valuation(t.movements, t.causes, t.articles)


def warehouse_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that bring warehouses with negative stock back to zero."""
    return stock_levels.warehouse_transfers(stock_by_warehouse(spark, data_dir))


def publish_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock requests that each run would send if one started every two minutes."""
    t = Tables(spark, data_dir)
    return stock_levels.publish_load(t.movements, t.causes, t.articles, t.mirror)


def mistyped_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger SKUs without an article that are one typing error away from an article's."""
    t = Tables(spark, data_dir)
    return spelling.mistyped_skus(t.movements, t.articles)


def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on sale in the shop although the ledger has none left."""
    t = Tables(spark, data_dir)
    return shop.oversold_products(t.posts, t.postmeta, ledger.stock_balance(t.movements, t.causes))


def repair_mirror_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror with shop ids for rows that lacked one, where the match is certain."""
    t = Tables(spark, data_dir)
    return mirror_ops.repair_mirror_links(t.mirror, t.posts, t.postmeta)


def create_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create requests of a year of monthly runs that share one register."""
    t = Tables(spark, data_dir)
    return catalogue.create_register(t.movements, t.causes, t.mirror, replies.record_created(t.create_replies))

# ---------------------------------------------------------------- quarantines and gaps


def quarantined_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements the clean ledger leaves out, one per movement_id, with the reason."""
    return ingest.quarantined_movements(Tables(spark, data_dir).movements)


def quarantined_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing fetches whose body is not a JSON array."""
    return pages.quarantine_pages(Tables(spark, data_dir).shop_pages)


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: products announced in the headers against products parsed."""
    return pages.listing_gaps(Tables(spark, data_dir).shop_pages)


def failed_create_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of accepted create replies that the shop did not create."""
    return replies.failed_items(Tables(spark, data_dir).create_replies)


def quarantined_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create replies that failed or whose body does not parse."""
    return replies.quarantine_replies(Tables(spark, data_dir).create_replies)

# ---------------------------------------------------------------- joins of the pipelines


def join_ledger_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year's movements with their article's data."""
    t = Tables(spark, data_dir)
    return ledger.join_ledger_articles(t.movements, t.articles)


def join_ledger_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year's movements with their cause's flags."""
    t = Tables(spark, data_dir)
    return ledger.join_ledger_causes(t.movements, t.causes)


def join_article_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with each of their barcodes."""
    t = Tables(spark, data_dir)
    return catalogue.join_article_barcodes(t.articles, t.barcodes)


def join_stock_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year's SKU balances beside the published quantities."""
    t = Tables(spark, data_dir)
    return drift.join_stock_mirror(ledger.stock_balance(t.movements, t.causes), t.mirror)


def join_articles_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows with the article of the same SKU."""
    t = Tables(spark, data_dir)
    return drift.join_articles_mirror(t.articles, t.mirror)


def join_posts_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop entities with their attributes."""
    t = Tables(spark, data_dir)
    return shop.join_posts_meta(t.posts, t.postmeta)
