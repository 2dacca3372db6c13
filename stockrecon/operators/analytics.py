"""Ledger analytics: running balances, monthly flows, carried balances, forecasts,
approximate distinct counts and quantiles, heavy SKUs and barcode clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import DEFAULT_YEAR, schemas
from stockrecon.functions.flags import counts_for_stock, stock_sign
from stockrecon.functions.time import utc_month_start
from stockrecon.operators.components import connected_components
from stockrecon.operators.ledger import counted_movements, scan_ledger_year, unique_movements
from stockrecon.operators.running import deal_by_range, running
from stockrecon.session import written


def stock_history(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """Running balance of every SKU after each counted movement, ordered by business
    time (``moved_at``, then ``movement_id``).

    A SKU with very many movements spreads over several tasks, even if they share one
    timestamp.
    """
    order = ["moved_at", "movement_id"]
    c = (counted_movements(movements, causes, year, unique, ["sku", "moved_at"])
         .where(F.col("sku").isNotNull())
         .select("movement_id", "sku", "moved_at", "signed_qty"))
    return (running(deal_by_range(c, "sku", order), "sku", order, balance=("sum", F.col("signed_qty")))
            .select("movement_id", "sku", "moved_at",
                    F.col("signed_qty").cast("decimal(29,3)").alias("signed_qty"),
                    F.col("balance").cast(schemas.SUM_QTY).alias("balance")))


def monthly_stock_flow(movements: DataFrame, causes: DataFrame, unique: bool = False) -> DataFrame:
    """Inbound, outbound and net counted quantity per SKU and UTC calendar month."""
    c = (counted_movements(movements, causes, None, unique, ["sku", "moved_at"])
         .where(F.col("sku").isNotNull())
         .withColumn("month", utc_month_start(F.col("moved_at"))))
    s = F.col("signed_qty")
    flow = (c.groupBy("sku", "month")
            .agg(F.coalesce(F.sum(F.when(s > 0, s)), F.lit(0)).alias("inbound"),
                 F.coalesce(F.sum(F.when(s < 0, -s)), F.lit(0)).alias("outbound"),
                 F.count(F.lit(1)).alias("n")))
    return flow.select("sku", "month",
                       F.col("inbound").cast(schemas.SUM_QTY).alias("inbound"),
                       F.col("outbound").cast(schemas.SUM_QTY).alias("outbound"),
                       (F.col("inbound") - F.col("outbound")).cast(schemas.SUM_QTY).alias("net"), "n")


def opening_balance_carry(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR,
                          unique: bool = False) -> DataFrame:
    """Per SKU, the balance carried into ``year`` from all earlier yearly ledgers
    (counted causes only): ``(sku, year, opening_qty, first_year, last_year, n)``.

    The stock jobs sum one year only, so this is what they leave out.
    """
    c = (counted_movements(movements.where(F.col("year") < F.lit(year)), causes, None, unique, ["sku", "year"])
         .where(F.col("sku").isNotNull()))
    return (c.groupBy("sku")
            .agg(F.sum("signed_qty").cast(schemas.SUM_QTY).alias("opening_qty"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("n"))
            .select("sku", F.lit(year).alias("year"), "opening_qty", "first_year", "last_year", "n"))


def demand_forecast(movements: DataFrame, causes: DataFrame, unique: bool = False, fade: float = 0.5) -> DataFrame:
    """Next month's outbound quantity of every SKU that ever moved out.

    The forecast month follows the latest month in the ledger.  All months count: each
    month's outbound quantity weighs ``fade`` times the next one's, and months without
    movement count 0.  Also returned: last month's outbound, the mean since the SKU's
    first month, and in how many months it moved.
    """
    flow = monthly_stock_flow(movements, causes, unique)
    # a maximum is the same with or without replayed copies, so the latest month is
    # read from the counted movements without the replay-removal shuffle
    last = (counted_movements(movements, causes, None, True, ["sku", "moved_at"])
            .where(F.col("sku").isNotNull())
            .agg(F.max(utc_month_start(F.col("moved_at")))).first()[0])
    target = F.add_months(F.lit(last).cast("date"), 1)
    age = F.months_between(target, F.col("month")).cast("int")  # 1 = last month
    agg = flow.groupBy("sku").agg(
        F.sum(F.col("outbound").cast("double") * F.pow(F.lit(fade), age - 1)).alias("_faded"),
        F.sum(F.when(age == 1, F.col("outbound")).otherwise(F.lit(0))).alias("last_month_qty"),
        F.sum("outbound").alias("_all"), F.max(age).alias("_first"), F.count(F.lit(1)).alias("months"))
    return (agg.where(F.col("_all") > 0)
            .select("sku", target.alias("forecast_month"),
                    (F.col("_faded") * F.lit(1 - fade)).cast(schemas.SUM_QTY).alias("forecast_qty"),
                    F.col("last_month_qty").cast(schemas.SUM_QTY).alias("last_month_qty"),
                    (F.col("_all") / F.col("_first")).cast(schemas.SUM_QTY).alias("mean_qty"),
                    F.col("months").cast("int").alias("months")))


def approx_skus_per_warehouse(movements: DataFrame) -> DataFrame:
    """Distinct SKUs moved per (year, warehouse), counted exactly.

    Distinct triples are counted, so no task gathers the SKUs of a large warehouse.
    """
    return (movements.select("year", "warehouse", "sku").distinct()
            .groupBy("year", "warehouse").agg(F.count("sku").cast("double").alias("skus")))


def approx_qty_quantiles(movements: DataFrame, accuracy: int = 10000, unique: bool = False) -> DataFrame:
    """Per cause: exact movement count and approximate median and 99th percentile of
    quantity (rank error at most n / ``accuracy``; values are real quantities)."""
    m = movements if unique else unique_movements(movements, ["cause", "qty"])
    q = F.percentile_approx("qty", [0.5, 0.99], accuracy)
    return (m.where(F.col("qty").isNotNull())
            .groupBy("cause")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cause", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p99")))


def hot_sku_balance(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR, k: int = 10,
                    unique: bool = False) -> DataFrame:
    """The ``k`` SKUs with most movements in the year, their share of movements and
    their counted balance.

    Movements and signed quantity are summed together, so the ledger is read and
    shuffled once; the sums per SKU are saved, as both the total and the list need them.
    """
    signs = (causes.where(counts_for_stock(F.col("flags")))
             .select("cause", stock_sign(F.col("flags")).alias("sign")).distinct()
             .groupBy("cause").agg(F.sum("sign").alias("sign")))
    m = scan_ledger_year(movements, year).where(F.col("sku").isNotNull())
    m = m if unique else unique_movements(m, ["sku", "cause", "qty"])
    sums = written(m.join(F.broadcast(signs), "cause", "left").groupBy("sku")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum((F.col("qty") * F.col("sign")).cast("decimal(29,3)")).cast(schemas.SUM_QTY).alias("balance")),
                   "sku-volume")
    total = sums.agg(F.sum("n").alias("total"))
    return (sums.orderBy(F.col("n").desc(), F.col("sku").asc()).limit(k)
            .crossJoin(F.broadcast(total))
            .select("sku", "n", (F.col("n") / F.col("total")).cast("double").alias("share"), "balance"))


def barcode_clusters(barcodes: DataFrame, articles: DataFrame | None = None) -> DataFrame:
    """Connected components of articles linked by shared (trimmed) barcodes.

    Each article is linked to the smallest article with the same barcode.  Output:
    ``(article_id, cluster, size)`` with ``cluster`` the smallest article id.
    """
    edges = (barcodes.where(F.col("ean").isNotNull() & F.col("article_id").isNotNull())
             .select("article_id", F.trim(F.col("ean")).alias("ean")).distinct())
    if articles is not None:
        edges = edges.join(articles.select("article_id").distinct(), "article_id", "left_semi")
    first = edges.groupBy("ean").agg(F.min("article_id").alias("first"))
    links = edges.join(first, "ean").select(F.col("article_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).select(F.col("node").alias("article_id"), "component")
    labels = (edges.select("article_id").distinct().join(found, "article_id", "left")
              .select("article_id", F.coalesce("component", "article_id").alias("cluster")))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("article_id", "cluster", "size")
