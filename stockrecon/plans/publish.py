"""Publishing change sets to the shop and advancing the mirror.

Requests are saved before anything is sent.  Sending is done by a caller-supplied
function run through ``mapInPandas`` on the executors; it receives pandas batches of
``(method, path, body, shop_id)`` and returns acknowledgement rows
``(shop_id, ok)``.  Acknowledgements are saved at once, so a second action never
sends again, and only acknowledged changes reach the mirror: a failed write stays
in the drift and reappears on the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import DEFAULT_VAT_PERCENT, DEFAULT_YEAR, schemas
from stockrecon.operators import catalogue, drift, outbox, pricing
from stockrecon.operators import mirror as mirror_ops
from stockrecon.plans import register
from stockrecon.plans.mirror import current_mirror, named_run
from stockrecon.plans.versions import read_latest, save
from stockrecon.sources import replies
from stockrecon.sources.tables import Tables

ACK_SCHEMA = "shop_id bigint, ok boolean"
Sender = Callable[[pd.DataFrame], pd.DataFrame]


def send(requests: DataFrame, sender: Sender) -> DataFrame:
    """Runs ``sender`` over request batches on the executors; returns acknowledgements."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield sender(batch)[["shop_id", "ok"]]
    return requests.select("method", "path", "body", "shop_id").mapInPandas(run, ACK_SCHEMA)


def _acked(changes: DataFrame, acks: DataFrame) -> DataFrame:
    ok = acks.where(F.col("ok")).select("shop_id").distinct()
    return changes.join(ok, "shop_id", "left_semi")


def run_publish_stock(spark: SparkSession, data_dir: str, store: str, sender: Sender,
                      run_id: str | None = None, year: int = DEFAULT_YEAR, include_unset: bool = False) -> dict[str, str]:
    """Stock drift -> saved requests -> sent -> acknowledged rows applied to the mirror.

    ``include_unset`` also fills quantities that were never set.
    """
    run = named_run("stock", run_id)
    mirror = current_mirror(spark, data_dir, store, run)
    t = Tables(spark, data_dir)
    changes = drift.stock_drift(t.movements, t.causes, t.articles, mirror, year, include_unset)
    paths = {"changes": save(changes, store, "stock_changes", run)}
    saved = spark.read.parquet(paths["changes"])
    paths["unlinked"] = save(saved.where(F.col("shop_id").isNull()), store, "stock_unlinked", run)
    paths["requests"] = save(outbox.outbox_stock(saved), store, "stock_requests", run)
    acks = send(spark.read.parquet(paths["requests"]), sender)
    paths["acks"] = save(acks, store, "stock_acks", run)
    applied = _acked(saved, spark.read.parquet(paths["acks"]))
    nxt = mirror_ops.apply_changes(mirror, applied, "qty", "new_qty")
    paths["mirror"] = save(nxt, store, "mirror", run)
    return paths


def publish_prices(articles: DataFrame, mirror: DataFrame, postmeta: DataFrame,
                   vat_percent=DEFAULT_VAT_PERCENT) -> DataFrame:
    """The next postmeta: linked price drift written into existing price attributes."""
    changes = drift.price_drift(articles, mirror, vat_percent)
    return mirror_ops.postmeta_set_price(postmeta, changes)


def current_postmeta(spark: SparkSession, data_dir: str, store: str, run: str | None = None) -> DataFrame:
    """The shop's attributes with all prices written so far: the newest version in the
    store, and attributes that the extract has gained since."""
    extract = Tables(spark, data_dir).postmeta
    stored = read_latest(spark, store, "postmeta", run)
    return extract if stored is None else stored.unionByName(extract.join(stored, "meta_id", "left_anti"))


def run_publish_prices(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None,
                       vat_percent=DEFAULT_VAT_PERCENT, include_unset: bool = False,
                       articles: DataFrame | None = None) -> dict[str, str]:
    """Writes the new postmeta and mirror versions and reports unlinked drift.

    Both start from what the last run left, so its prices stay where nothing has changed.
    A SKU of several articles has the highest of their prices, so that the runs agree on
    one.  ``include_unset`` also fills prices that were never set; ``articles`` replaces
    those of the extract.  There is no cap on the number of changed rows.
    """
    run = named_run("prices", run_id)
    mirror = current_mirror(spark, data_dir, store, run)
    prices = pricing.highest_prices(Tables(spark, data_dir).articles if articles is None else articles)
    paths = {"changes": save(drift.price_drift(prices, mirror, vat_percent, include_unset), store, "price_changes", run)}
    saved = spark.read.parquet(paths["changes"])
    paths["unlinked"] = save(saved.where(F.col("shop_id").isNull()), store, "price_unlinked", run)
    attributes = current_postmeta(spark, data_dir, store, run)
    paths["postmeta"] = save(mirror_ops.postmeta_set_price(attributes, saved), store, "postmeta", run)
    paths["mirror"] = save(mirror_ops.apply_changes(mirror, saved, "price", "new_price"), store, "mirror", run)
    return paths


def create_drafts(movements: DataFrame, causes: DataFrame, articles: DataFrame, mirror: DataFrame,
                  year: int = DEFAULT_YEAR, size: int = outbox.CREATE_BATCH) -> DataFrame:
    """Create request bodies ``(batch, n, body)`` for new products."""
    products = catalogue.new_products(movements, causes, articles, mirror, year)
    return outbox.create_batches(catalogue.project_draft_product(products), size)


def created_or_offered(new_products: DataFrame, created: DataFrame) -> DataFrame:
    """What became of requested products: each one that the shop created, and those to
    offer again because no created product has their SKU."""
    types = lambda outcome, shop_id, price: [F.lit(outcome).alias("outcome"), shop_id.cast("bigint").alias("shop_id"), "sku",
                                             F.col("qty").cast(schemas.SUM_QTY).alias("qty"), F.col(price).cast(schemas.PRICE).alias("price")]
    open_products = new_products.join(created.select(F.col("sku").alias("_sku")).distinct(), F.col("sku") == F.col("_sku"), "left")
    return (created.select(*types("created", F.col("shop_id"), "price"))
            .unionByName(open_products.where(F.col("_sku").isNull()).select(*types("offer", F.lit(None), "net_price"))))


def run_create_drafts(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None,
                      year: int = DEFAULT_YEAR) -> dict[str, str]:
    """Saves create bodies for new products before anything is posted.

    Left out are SKUs that the shop has created and SKUs whose request is still open.  A
    retry returns the saved bodies.
    """
    run = named_run("create", run_id)
    t = Tables(spark, data_dir)
    products = catalogue.new_products(t.movements, t.causes, t.articles, current_mirror(spark, data_dir, store, run), year)
    paths = {"products": save(register.not_asked(products, store, run), store, "create_products", run)}
    offered = spark.read.parquet(paths["products"])
    paths["register"] = register.enter_requests(offered, store, run)
    paths["bodies"] = save(outbox.create_batches(catalogue.project_draft_product(offered)), store, "create_bodies", run)
    return paths


def run_record_created(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None) -> dict[str, str]:
    """Adds created products to the newest mirror, once the replies to all requests are in.

    Quarantines unreadable replies and reports failed items.  Only SKUs in accepted
    replies count as created; no request stays open, so the others are offered again.
    """
    run = named_run("record", run_id)
    r = Tables(spark, data_dir).create_replies
    paths = {"quarantine": save(replies.quarantine_replies(r), store, "reply_quarantine", run),
             "failed": save(replies.failed_items(r), store, "reply_failed_items", run)}
    created = replies.record_created(r)
    paths["mirror"] = save(mirror_ops.add_created(current_mirror(spark, data_dir, store, run), created), store, "mirror", run)
    paths["register"] = register.settle(created, store, run)
    return paths
