"""One sync run: align mirror ids with the shop, then find stock, price and
new-product changes on the aligned mirror, as one change log; then publish.

The change log is saved before any request is built, so that lazy re-evaluation
against a changed source can never send something other than what was logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon import DEFAULT_VAT_PERCENT, DEFAULT_YEAR, schemas
from stockrecon.operators import catalogue, drift, outbox, pricing
from stockrecon.operators import mirror as mirror_ops
from stockrecon.operators.ledger import both_balances
from stockrecon.operators.shop import shop_current_skus, shop_product_ids, shop_skus
from stockrecon.plans import register
from stockrecon.plans.mirror import current_mirror, named_run
from stockrecon.plans.versions import save
from stockrecon.session import written
from stockrecon.sources.tables import Tables

ACTIONS = ["remove", "register", "stock", "price", "create"]
STEPS = ["found", "added", "removed", "restocked", "repriced", "created"]
STEP_OF_ACTION = {"register": "added", "remove": "removed", "stock": "restocked",
                  "price": "repriced", "create": "created"}


def _log(df: DataFrame, action: str, qty=None, price=None) -> DataFrame:
    return df.select(F.lit(action).alias("action"), F.col("shop_id").cast("bigint").alias("shop_id"),
                     F.col("sku").cast("string").alias("sku"),
                     (F.col(qty) if qty else F.lit(None)).cast(schemas.SUM_QTY).alias("qty"),
                     (F.col(price) if price else F.lit(None)).cast(schemas.SUM_PRICE).alias("price"))


@dataclass
class CycleFrames:
    """The pieces of one run, all lazy DataFrames."""
    removed: DataFrame
    registered: DataFrame
    aligned: DataFrame
    stock: DataFrame
    price: DataFrame
    created: DataFrame
    shop_rows: DataFrame

    def change_log(self) -> DataFrame:
        return (_log(self.removed, "remove", "qty", "price")
                .unionByName(_log(self.registered, "register"))
                .unionByName(_log(self.stock, "stock", qty="new_qty"))
                .unionByName(_log(self.price, "price", price="new_price"))
                .unionByName(self.created.select(
                    F.lit("create").alias("action"), F.lit(None).cast("bigint").alias("shop_id"), "sku",
                    F.col("qty").cast(schemas.SUM_QTY).alias("qty"),
                    F.col("net_price").cast(schemas.SUM_PRICE).alias("price"))))

    def next_mirror(self) -> DataFrame:
        """Aligned mirror with linked stock and price changes applied."""
        m = mirror_ops.mirror_set_qty(self.aligned, self.stock)
        return mirror_ops.mirror_set_price(m, self.price)


def plan_cycle(t: Tables, year: int = DEFAULT_YEAR, vat_percent=DEFAULT_VAT_PERCENT,
               allow_empty_listing: bool = False, aligned: DataFrame | None = None,
               mirror: DataFrame | None = None, prices: DataFrame | None = None) -> CycleFrames:
    """Builds the run's DataFrames from ``mirror``, or from the extract's.

    The aligned mirror and the ledger's balances are written once, and the change sets read
    them.  ``aligned`` may be a copy of the aligned mirror that is already saved.  Without
    ``prices``, price changes are those of every article of a SKU.
    """
    mirror = mirror_ops.conform(t.mirror) if mirror is None else mirror
    ids = shop_product_ids(t.posts, t.postmeta)
    mirror_ops.require_listing(ids, allow_empty_listing)
    removed = (mirror.where(F.col("shop_id").isNotNull()).join(ids, "shop_id", "left_anti"))
    registered = mirror_ops.registrations(mirror, shop_current_skus(t.posts, t.postmeta))
    if aligned is None:
        kept = mirror.where(F.col("shop_id").isNull()).unionByName(
            mirror.where(F.col("shop_id").isNotNull()).join(ids, "shop_id", "left_semi").select(*mirror.columns))
        aligned = written(kept.unionByName(registered), "aligned-mirror")
    balances = written(both_balances(t.movements, t.causes, year), "balances")
    published = aligned.join(drift.known_skus(t.articles), "sku", "left_semi")
    stock = drift.stock_changes(balances.select("sku", F.col("counted").alias("qty")), published, include_unset=True)
    price = drift.price_drift(t.articles if prices is None else prices, aligned, vat_percent, include_unset=True)
    new = catalogue.without_mirror_row(balances.select("sku", F.col("opening").alias("qty")), aligned)
    created = catalogue.with_article_data(new, t.articles)
    return CycleFrames(removed, registered, aligned, stock, price, created,
                       shop_skus(t.posts, t.postmeta, ordered=False))


def run_counts(changes: DataFrame, shop_rows: DataFrame) -> DataFrame:
    """Rows and linked rows per step of a change log; all six steps are always present."""
    spark = shop_rows.sparkSession
    found = shop_rows.agg(F.lit("found").alias("step"), F.count(F.lit(1)).alias("n"),
                                 F.count("shop_id").alias("linked"))
    mapping = F.create_map(*[x for a, s in STEP_OF_ACTION.items() for x in (F.lit(a), F.lit(s))])
    per_action = (changes.groupBy("action")
                  .agg(F.count(F.lit(1)).alias("n"), F.count("shop_id").alias("linked"))
                  .select(mapping[F.col("action")].alias("step"), "n", "linked"))
    steps = spark.createDataFrame([(s,) for s in STEPS], "step string")
    return (steps.join(found.unionByName(per_action), "step", "left")
            .select("step", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked")))


def run_sync_cycle(spark: SparkSession, data_dir: str, store: str, run_id: str | None = None,
                   year: int = DEFAULT_YEAR, vat_percent=DEFAULT_VAT_PERCENT,
                   allow_empty_listing: bool = False) -> dict[str, str]:
    """Runs one cycle from the newest mirror and writes: the aligned mirror, the change
    log, per-action counts, the next mirror version, and the outbox of stock, price and
    create requests.  Products that an earlier run asked for are not asked for again.
    Returns the written paths."""
    run = named_run("sync", run_id)
    t = Tables(spark, data_dir)
    frames = plan_cycle(t, year, vat_percent, allow_empty_listing, mirror=current_mirror(spark, data_dir, store, run),
                        prices=pricing.highest_prices(t.articles))
    frames.created = register.not_asked(frames.created, store, run)
    paths = {"aligned": save(frames.aligned, store, "aligned_mirror", run)}
    aligned = spark.read.parquet(paths["aligned"])
    paths["changes"] = save(frames.change_log(), store, "changes", run)
    log = spark.read.parquet(paths["changes"])
    paths["counts"] = save(run_counts(log, frames.shop_rows), store, "counts", run)
    stock = log.where(F.col("action") == "stock").select("shop_id", "sku", F.col("qty").alias("new_qty"))
    price = log.where(F.col("action") == "price").select("shop_id", "sku", F.col("price").alias("new_price"))
    creates = log.where(F.col("action") == "create")
    paths["register"] = register.enter_requests(creates, store, run)
    drafts = catalogue.project_draft_product(
        creates.select("sku", F.col("qty"), F.col("price").alias("net_price"))
        .join(t.articles.groupBy("sku").agg(F.min_by(F.struct("name", "description", "tags_raw"), "article_id")
                                             .alias("a")).select("sku", "a.*"), "sku", "left"))
    requests = (outbox.outbox_stock(stock).select("method", "path", "body")
                .unionByName(outbox.outbox_price(price).select("method", "path", "body"))
                .unionByName(outbox.outbox_create(drafts)))
    paths["outbox"] = save(requests, store, "outbox", run, "json")
    restocked = mirror_ops.apply_changes(aligned, stock, "qty", "new_qty")
    paths["mirror"] = save(mirror_ops.apply_changes(restocked, price, "price", "new_price"), store, "mirror", run)
    return paths
