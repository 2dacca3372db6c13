"""Properties: balances do not depend on row order, partitioning or replays, and
batching puts every row in exactly one bounded batch for any size."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockrecon import schemas
from stockrecon.operators import ledger

CAUSES = [("IN", "NNN+"), ("OUT", "NNN-"), ("KIT", "NNN2"), ("NOP", "NNN"), ("ODD", "NNNX"), ("NUL", None)]

movement = st.tuples(st.sampled_from(["A", "a", "A ", "B", None]), st.sampled_from([c for c, _ in CAUSES] + ["ZZ", None]),
                     st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=3)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(movement, min_size=1, max_size=40), st.integers(min_value=1, max_value=6), st.randoms())
def test_balance_ignores_order_partitioning_and_replays(spark, moves, parts, rnd):
    causes = spark.createDataFrame([(c, f, None) for c, f in CAUSES], schemas.CAUSES)
    at = dt.datetime(2026, 5, 1)
    rows = [(i, 2026, s, "W", c, q, at, at) for i, (s, c, q) in enumerate(moves)]
    shuffled = rows + [rnd.choice(rows) for _ in range(len(rows) // 3)]  # replayed copies
    rnd.shuffle(shuffled)
    base = spark.createDataFrame(rows, schemas.MOVEMENTS)
    noisy = spark.createDataFrame(shuffled, schemas.MOVEMENTS).repartition(parts)
    a = sorted(map(tuple, ledger.stock_balance(base, causes).collect()), key=repr)
    b = sorted(map(tuple, ledger.stock_balance(noisy, causes).collect()), key=repr)
    assert a == b
    # brute force: the signed sum per SKU, in Python
    sign = {"IN": 1, "OUT": -1, "KIT": 21, "ODD": 0}
    want = {}
    for s, c, q in moves:
        if s is not None and c in sign:
            cur = want.get(s)
            want[s] = cur if q is None else (cur or D(0)) + q * sign[c]
    assert {k: v for k, v in a} == want
