"""Stock over time and place against plain Python, on rows that the tests make up."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockrecon import schemas
from stockrecon.operators import ledger, stock_levels
from stockrecon.sources.tables import Tables
from tests.conftest import data_root

UTC = dt.timezone.utc
CAUSES = [("IN", "xxx+", None), ("OUT", "xxx-", None), ("NOTE", "xxx ", None)]
START = dt.datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keeps small partitions apart, so that totals are carried from range to range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def made_up_moves(seed: int, n: int):
    """One SKU with most rows, many of them at the same moments, and null quantities."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sku = "HOT" if rng.random() < 0.8 else rng.choice(["A", "B", None])
        at = START + dt.timedelta(hours=rng.randrange(n // 3))
        qty = None if rng.random() < 0.05 else D(rng.randrange(-2, 9))
        rows.append((i, 2026, sku, "W", rng.choice(["IN", "OUT", "OUT", "NOTE", "??"]), qty, at, at))
    return rows + rows[:20]


def balances(rows):
    sign = {"IN": 1, "OUT": -1}
    moves = defaultdict(dict)
    for i, _, sku, _, cause, qty, at, _ in rows:
        if sku and cause in sign:
            moves[sku][at, i] = (qty or 0) * sign[cause]
    return moves


@pytest.mark.parametrize("seed", range(3))
def test_what_is_left_of_receipts(spark, seed):
    rows = made_up_moves(seed, 600)
    want = set()
    for sku, moves in balances(rows).items():
        stock = []
        for key, qty in sorted(moves.items()):
            if qty > 0:
                stock.append([key[1], qty])
        gone = -sum(q for q in moves.values() if q < 0)
        for i, qty in stock:  # the first in are the first out
            used = min(gone, qty)
            gone -= used
            if qty > used:
                want.add((i, sku, qty - used))
    movements, causes = spark.createDataFrame(rows, schemas.MOVEMENTS), spark.createDataFrame(CAUSES, schemas.CAUSES)
    got = stock_levels.stock_age_layers(movements, causes).collect()
    assert {(r["movement_id"], r["sku"], r["remaining"]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed", range(3))
def test_periods_without_stock(spark, seed):
    rows = made_up_moves(seed, 600)
    want = set()
    for sku, moves in balances(rows).items():
        balance, since, lowest, changes = 0, None, None, defaultdict(int)
        for (at, _), qty in moves.items():
            changes[at] += qty
        for at, change in sorted(changes.items()):
            balance += change
            if balance <= 0:
                since, lowest = since or at, balance if lowest is None else min(lowest, balance)
            elif since:
                want.add((sku, since, at, lowest))
                since = lowest = None
        if since:
            want.add((sku, since, None, lowest))
    movements, causes = spark.createDataFrame(rows, schemas.MOVEMENTS), spark.createDataFrame(CAUSES, schemas.CAUSES)
    got = stock_levels.stockout_periods(movements, causes).select(
        "sku", F.unix_micros("from_at"), F.unix_micros("to_at"), "lowest").collect()
    micros = lambda t: t and int(t.timestamp()) * 1_000_000
    assert {tuple(r) for r in got} == {(s, micros(a), micros(b), low) for s, a, b, low in want} and len(got) == len(want)


def test_layers_add_up_to_the_balance(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    left = stock_levels.stock_age_layers(t.movements, t.causes).groupBy("sku").agg(F.sum("remaining").alias("qty"))
    stock = ledger.stock_balance(t.movements, t.causes).where("qty > 0")
    assert {tuple(r) for r in left.collect()} == {tuple(r) for r in stock.collect()}


def test_corrections_at_the_border_of_a_year(spark):
    end = dt.datetime(2026, 1, 1, tzinfo=UTC)
    tick = dt.timedelta(microseconds=1)
    row = lambda i, qty, loaded: (i, 2025, "A", "W", "IN", qty, end - tick, loaded)
    rows = [row(1, D(5), end - tick), row(2, D(3), end), row(2, D(3), end), row(3, None, end + tick),
            (4, 2025, "ON TIME", "W", "IN", D(1), end - tick, end - tick)]
    got = stock_levels.closed_year_corrections(spark.createDataFrame(rows, schemas.MOVEMENTS), spark.createDataFrame(CAUSES, schemas.CAUSES))
    assert [tuple(r) for r in got.collect()] == [(2025, "A", 2, D(5), D(8), D(3))]


def test_value_of_stock_by_warehouse(spark):
    row = lambda i, sku, where, cause, qty: (i, 2026, sku, where, cause, D(qty), START, START)
    rows = [row(1, "A", "W", "IN", 3), row(2, "B", "W", "OUT", 2), row(3, "C", "W", "IN", 9), row(4, "A", None, "IN", 1), row(5, "Z", "X", "IN", 0)]
    articles = [(2, "A", None, None, D("9"), None, None), (1, "A", None, None, D("1.5"), None, None),
                (3, "B", None, None, D("0.0001"), None, None), (4, "C", None, None, None, None, None)]
    got = stock_levels.stock_valuation(spark.createDataFrame(rows, schemas.MOVEMENTS), spark.createDataFrame(CAUSES, schemas.CAUSES),
                                       spark.createDataFrame(articles, schemas.ARTICLES))
    assert {tuple(r) for r in got.collect()} == {("W", 3, 1, 4.5, -0.0002), (None, 1, 0, 1.5, 0.0)}


def test_transfers_follow_the_order_of_warehouses(spark):
    rows = [("A", "w1", D(5)), ("A", "w2", D(-3)), ("A", "w3", D(-4)), ("A", "w4", D(1)), ("B", "w1", D(2)), ("B", "w2", D(-2)), ("C", "w1", D(-1)), ("A", None, D(99))]
    got = stock_levels.warehouse_transfers(spark.createDataFrame(rows, "sku string, warehouse string, qty decimal(38,3)"))
    assert {tuple(r) for r in got.collect()} == {("A", "w1", "w2", D(3)), ("A", "w1", "w3", D(2)), ("A", "w4", "w3", D(1)), ("B", "w1", "w2", D(2))}


def test_movements_of_listed_skus_are_found_without_sorting_the_ledger(spark):
    rows = made_up_moves(0, 300)
    moves = spark.createDataFrame(rows, schemas.TABLES["movements"])
    listed = spark.createDataFrame([("HOT",), ("HOT",), ("a",), ("B ",), ("B",), (None,)], "sku string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a list too long to send to every task
    try:
        found = ledger.filter_sku_table(moves, listed)
        got = [r[0] for r in found.collect()]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found.columns == moves.columns
    assert sorted(got) == sorted(r[0] for r in rows if r[2] in ("HOT", "B"))
    assert "Sort" not in plan


@pytest.mark.parametrize("table", ["movements", "causes"])
def test_empty_tables_give_no_rows(spark, table):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    movements, causes = (getattr(t, n).limit(0) if n == table else getattr(t, n) for n in ("movements", "causes"))
    for found in (stock_levels.stock_age_layers(movements, causes), stock_levels.stockout_periods(movements, causes),
                  stock_levels.closed_year_corrections(movements, causes), stock_levels.publish_load(movements, causes, t.articles, t.mirror)):
        assert found.count() == 0
