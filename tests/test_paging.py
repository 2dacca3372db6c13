import os
import re

from stockrecon.operators import ledger
from stockrecon.operators.paging import PageIndex
from stockrecon.sources.tables import read_table
from tests.conftest import data_root


def test_pages_list_every_pair_once_in_order(spark, scratch_dir):
    movements = read_table(spark, os.path.join(data_root(), "odd"), "movements")
    pairs = {(r[0], r[1]) for r in ledger.distinct_sku_warehouse(movements).collect()}
    want = sorted(pairs, key=lambda p: [(v is not None, (v or "").encode()) for v in p])
    index = ledger.sku_page_index(movements, os.path.join(scratch_dir, "index"))
    got = []
    for page in range(len(want) // 500 + 1):
        got += [tuple(r) for r in index.page(spark, page, 500).collect()]
    assert got == want
    assert index.page(spark, 10**9, 100).count() == 0


def test_a_deep_page_reads_only_the_ranges_that_hold_it(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(20_000).selectExpr("lpad(id, 9, '0') AS sku", "cast(null AS string) AS warehouse")
    index = PageIndex(scratch_dir + "/index", ("sku", "warehouse"), rows.schema).write(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    page = index.page(spark, 1234, 10)
    assert [int(r["sku"]) for r in page.collect()] == [*range(12_340, 12_350)]
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*range#\d+ = \d+\)?\]", plan), plan


def test_a_deep_page_without_an_index_and_an_empty_table(spark):
    movements = read_table(spark, os.path.join(data_root(), "sf0.001"), "movements")
    ordered = [tuple(r) for r in ledger.page_skus(movements, size=1000).collect()]
    assert ledger.page_skus(movements, page=ledger.FIRST_ROWS, size=100).count() == 0
    assert ledger.page_skus(movements.limit(0), page=3, size=10_000).count() == 0
    assert [tuple(r) for r in ledger.page_skus(movements, page=0, size=ledger.FIRST_ROWS + 1).collect()][:1000] == ordered
