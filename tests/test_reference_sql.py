"""Every job that has reference SQL returns the same rows as that SQL, on the
regular data set and on the small data set with nulls, repeats and odd keys."""

import os

import pytest

from stockrecon import jobs, sql
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root

REFERENCE = sql.load_all()
ORDERED = {"shop_skus", "sort_by_sku", "sort_shop_attributes", "page_skus"}
# for ordered results only the sort key decides the order; rows tied on it may come in any order
ORDER_KEYS = {"shop_skus": (0, 2), "sort_by_sku": (0,), "sort_shop_attributes": (0, 1, 3), "page_skus": (0, 1)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, name, data):
    data_dir = os.path.join(data_root(), data)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(data_dir, REFERENCE[name])
    only_got, only_want = diff(got, want)
    assert not only_got and not only_want, f"{name}: spark-only {only_got} reference-only {only_want}"
    if name in ORDERED:
        keys = ORDER_KEYS[name]
        assert [tuple(r[i] for i in keys) for r in got] == [tuple(r[i] for i in keys) for r in want]
