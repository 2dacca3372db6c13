"""What the ledger says about stock over time and place: age, shortages, corrections,
value, and what the shop would be told.

Null quantities count as 0 here.  Running totals are dealt by ranges (``running``), and
everything else is an aggregation that starts before the shuffle, so one SKU may hold a
third of the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockrecon import DEFAULT_YEAR, schemas
from stockrecon.functions.time import utc_year
from stockrecon.operators.drift import known_skus
from stockrecon.operators.ledger import counted_movements, stock_by_warehouse
from stockrecon.operators.running import deal_by_range, running
from stockrecon.session import written


def _or_zero(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast(schemas.SUM_QTY)


def stock_age_layers(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """The receipts that the stock on hand still comes from, first in, first out:
    ``(movement_id, sku, moved_at, received, remaining)``.

    What left a SKU used up its earliest receipts.  So a receipt still has whatever the
    receipts up to it exceed all that ever left.  SKUs with no stock have no rows.
    """
    order = ["moved_at", "movement_id"]
    signed = F.col("signed_qty")
    moves = deal_by_range(counted_movements(movements, causes, year, unique, ["sku", "moved_at"])
                          .where(F.col("sku").isNotNull() & (signed != 0)), "sku", order)
    rows = running(moves, "sku", order, so_far=("sum", F.greatest(signed, F.lit(0))), left=("all", F.greatest(-signed, F.lit(0))))
    remaining = F.least(signed.cast(schemas.SUM_QTY), (F.col("so_far") - F.col("left")).cast(schemas.SUM_QTY))
    return (rows.select("movement_id", "sku", "moved_at", signed.cast("decimal(29,3)").alias("received"), remaining.alias("remaining"))
            .where((F.col("received") > 0) & (F.col("remaining") > 0)))


def stockout_periods(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """When each SKU had no stock: ``(sku, from_at, to_at, lowest)``.

    Movements of one moment take effect together.  A period lasts from the moment at which
    the balance is 0 or below to the next one above 0 (``to_at`` is null if there is none);
    ``lowest`` is the lowest balance in between.  Whether a period begins or ends shows in
    the balance before and after a moment, so it does not matter which rows share a task.
    """
    moments = (counted_movements(movements, causes, year, unique, ["sku", "moved_at"])
               .where(F.col("sku").isNotNull())
               .groupBy("sku", "moved_at").agg(_or_zero(F.sum("signed_qty")).alias("change")))
    dealt = deal_by_range(moments, "sku", ["moved_at"])
    levels = running(dealt, "sku", ["moved_at"], balance=("sum", F.col("change")), place=("sum", F.lit(1)))
    balance, first = F.col("balance"), F.col("place") == 1
    in_stock_before = ~first & (balance - F.col("change") > 0)
    levels = (levels.select("sku", "moved_at", "_range", "balance",
                            ((balance <= 0) & (first | in_stock_before)).alias("begins"),
                            ((balance > 0) & ~first & ~in_stock_before).alias("ends"))
              .where((balance <= 0) | F.col("ends")))
    began = running(written(levels, "stockouts"), "sku", ["moved_at"], from_at=("max", F.when(F.col("begins"), F.col("moved_at"))))
    return (began.groupBy("sku", "from_at")
            .agg(F.max(F.when(F.col("ends"), F.col("moved_at"))).alias("to_at"),
                 F.min(F.when(balance <= 0, balance)).cast(schemas.SUM_QTY).alias("lowest")))


def closed_year_corrections(movements: DataFrame, causes: DataFrame, unique: bool = False) -> DataFrame:
    """How movements loaded after their year had ended changed its closing stock:
    ``(year, sku, n_late, closing_then, closing_now, correction)``.

    One aggregation gives the stock as it was known at the end of the year and as it is
    known now.  SKUs without a late movement in a year are left out.
    """
    late = utc_year(F.col("loaded_at")) > F.col("year")
    c = (counted_movements(movements, causes, None, unique, ["sku", "year", "loaded_at"])
         .where(F.col("sku").isNotNull()).withColumn("late", F.coalesce(late, F.lit(False))))
    sums = c.groupBy("year", "sku").agg(F.count_if("late").alias("n_late"),
                                        _or_zero(F.sum(F.when(~F.col("late"), F.col("signed_qty")))).alias("closing_then"),
                                        _or_zero(F.sum("signed_qty")).alias("closing_now"))
    return (sums.where(F.col("n_late") > 0)
            .withColumn("correction", (F.col("closing_now") - F.col("closing_then")).cast(schemas.SUM_QTY)))


def stock_valuation(movements: DataFrame, causes: DataFrame, articles: DataFrame, year: int = DEFAULT_YEAR,
                    unique: bool = False) -> DataFrame:
    """Value of each warehouse's stock at net prices:
    ``(warehouse, n_skus, n_unpriced, on_hand_value, short_value)``.

    Stock below 0 is valued apart, as ``short_value``.  SKUs without a price add no value
    and are counted.  The price is that of the SKU's lowest article id that has one.
    Sums are exact whole numbers of the smallest unit until the end.
    """
    prices = (articles.where(F.col("sku").isNotNull() & F.col("net_price").isNotNull())
              .groupBy("sku").agg(F.min_by("net_price", "article_id").alias("price")))
    stock = stock_by_warehouse(movements, causes, year, unique).where(F.col("sku").isNotNull() & (F.col("qty") != 0))
    whole = lambda c, unit: (F.col(c) * F.lit(unit)).cast("decimal(38,0)")
    value = whole("qty", 1_000) * whole("price", 10_000)
    total = lambda side: (F.coalesce(F.sum(F.when(side, value)), F.lit(0)).cast("double") / F.lit(1e7))
    return (stock.join(prices, "sku", "left").groupBy("warehouse")
            .agg(F.count(F.lit(1)).alias("n_skus"), F.count_if(F.col("price").isNull()).alias("n_unpriced"),
                 total(F.col("qty") > 0).alias("on_hand_value"), total(F.col("qty") < 0).alias("short_value")))


def warehouse_transfers(balances: DataFrame) -> DataFrame:
    """Transfers that bring warehouses below 0 back to it: ``(sku, from_warehouse, to_warehouse, qty)``.

    ``balances`` has ``(sku, warehouse, qty)``, one row each.  Both sides are served in
    order of warehouse.  Laid end to end, the stock to give and the stock in need are two
    rulers over the same length; between two neighbouring marks of either ruler one
    warehouse gives to one other.  So the work grows with warehouses, not with pairs.
    """
    known = balances.where(F.col("sku").isNotNull() & F.col("warehouse").isNotNull() & (F.col("qty") != 0))
    gives = F.col("qty") > 0
    side = Window.partitionBy("sku", "gives").orderBy("warehouse").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = (known.withColumn("gives", gives)
             .withColumn("mark", F.sum(F.abs("qty")).over(side)))
    along = Window.partitionBy("sku").orderBy("mark", "gives")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    nearest = lambda who: F.first(F.when(who, F.col("warehouse")), ignorenulls=True).over(onwards)
    return (marks.select("sku", nearest(F.col("gives")).alias("from_warehouse"), nearest(~F.col("gives")).alias("to_warehouse"),
                         (F.col("mark") - F.coalesce(F.lag("mark").over(along), F.lit(0))).cast(schemas.SUM_QTY).alias("qty"))
            .where(F.col("from_warehouse").isNotNull() & F.col("to_warehouse").isNotNull() & (F.col("qty") > 0)))


def publish_load(movements: DataFrame, causes: DataFrame, articles: DataFrame, mirror: DataFrame,
                 year: int = DEFAULT_YEAR, interval: int = 120, unique: bool = False) -> DataFrame:
    """Stock requests that each run would send if one started every ``interval`` seconds:
    ``(run_at, n_requests)``.

    A run knows what was loaded before it starts, and tells the shop about each linked
    mirror row whose SKU's balance is new or has changed since the run before.
    """
    second = F.unix_seconds("loaded_at")
    run_at = F.timestamp_seconds(second - F.pmod(second, F.lit(interval)) + F.lit(interval))
    changes = (counted_movements(movements, causes, year, unique, ["sku", "loaded_at"])
               .where(F.col("sku").isNotNull() & F.col("signed_qty").isNotNull())
               .groupBy("sku", run_at.alias("run_at")).agg(F.sum("signed_qty").alias("change")))
    linked = (mirror.where(F.col("shop_id").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("rows"))
              .join(known_skus(articles), "sku"))
    # the first balance is sent even if it is 0
    first = changes.groupBy("sku").agg(F.min("run_at").alias("run_at"))
    sent = changes.where(F.col("change") != 0).select("sku", "run_at").union(first).distinct()
    return sent.join(linked, "sku").groupBy("run_at").agg(F.sum("rows").alias("n_requests"))
