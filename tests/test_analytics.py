"""Analytics without a single SQL statement: checked against brute force in Python,
against exact counts, or with the heavy-SKU slicing forced on."""

import os
from collections import defaultdict
from decimal import Decimal as D

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockrecon import schemas, sql
from stockrecon.operators import analytics
from stockrecon.sources.tables import Tables
from tests.compare import diff
from tests.conftest import data_root


def union_find_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_ean = defaultdict(list)
    for a, e in pairs:
        find(a)
        by_ean[e].append(a)
    for arts in by_ean.values():
        for other in arts[1:]:
            ra, rb = find(arts[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_barcode_clusters_match_union_find(spark, data):
    t = Tables(spark, os.path.join(data_root(), data))
    pairs = [(r[0], r[1].strip()) for r in t.barcodes.where(F.col("ean").isNotNull()).collect()]
    want = union_find_clusters(pairs)
    got = {r[0]: (r[1], r[2]) for r in analytics.barcode_clusters(t.barcodes).collect()}
    assert got == want


def test_barcode_clusters_long_chain(spark):
    # made-up barcodes forming one chain 1-2-3-...-12 through shared codes
    rows = [(i, f" c{i} ") for i in range(1, 13)] + [(i + 1, f"c{i}") for i in range(1, 12)] + [(40, None)]
    got = {r[0]: (r[1], r[2]) for r in analytics.barcode_clusters(spark.createDataFrame(rows, schemas.BARCODES))
           .collect()}
    assert got == {i: (1, 12) for i in range(1, 13)}


@pytest.fixture
def many_ranges(spark):
    """Keeps small partitions apart, so that balances are carried from range to range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_balance_of_one_sku_with_one_timestamp(spark, many_ranges):
    moved = F.timestamp_seconds(F.lit(1_770_000_000))
    movements = spark.range(1, 4001).select(
        F.col("id").alias("movement_id"), F.lit(2026).alias("year"), F.lit("A").alias("sku"), F.lit("W").alias("warehouse"),
        F.lit("IN").alias("cause"), F.lit(1).cast("decimal(18,3)").alias("qty"), moved.alias("moved_at"), moved.alias("loaded_at"))
    causes = spark.createDataFrame([("IN", "xxx+", "")], schemas.CAUSES)
    history = analytics.stock_history(movements, causes)
    assert history.where("balance = movement_id").count() == 4000


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_skus(spark, data):
    d = os.path.join(data_root(), data)
    got = {(r[0], r[1]): r[2] for r in analytics.approx_skus_per_warehouse(Tables(spark, d).movements).collect()}
    con = duckdb.connect()
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        f"SELECT year, warehouse, count(DISTINCT sku) FROM '{d}/movements.parquet' GROUP BY ALL").fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 1000:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = analytics.approx_qty_quantiles(Tables(spark, d).movements).collect()
    df = duckdb.connect().execute(
        f"SELECT DISTINCT movement_id, cause, CAST(qty AS DOUBLE) q FROM '{d}/movements.parquet' WHERE qty IS NOT NULL"
    ).df()
    for r in got:
        vals = sorted(df[df.cause.isna()].q if r["cause"] is None else df[df.cause == r["cause"]].q)
        n = len(vals)
        assert r["n"] == n
        for p, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_demand_forecast_matches_pandas(spark):
    d = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, d)
    flow = analytics.monthly_stock_flow(t.movements, t.causes).toPandas()
    flow["month"] = pd.to_datetime(flow["month"])
    last = flow["month"].max()
    want = {}
    for sku, g in flow.groupby("sku"):
        ages = [(last.year - m.year) * 12 + last.month - m.month for m in g["month"]]
        if sum(g["outbound"]) > 0:  # however long ago
            want[sku] = sum(o * D("0.5") ** (age + 1) for age, o in zip(ages, g["outbound"]))
    got = {r["sku"]: r["forecast_qty"] for r in analytics.demand_forecast(t.movements, t.causes).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= D("0.001") for k in want)
