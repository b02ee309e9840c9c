"""Generated inputs (NULLs, ties, duplicates) against brute-force Python versions."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from marginlens.operators.temporal import latest_per_key

DAYS = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2020, 1, 1) + dt.timedelta(days=d)))
COSTS = st.one_of(st.none(), st.integers(0, 4).map(Decimal))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), DAYS, COSTS), min_size=1, max_size=25))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k long, s timestamp_ntz, v decimal(19,4)")
    got = {r.k: (r.s, r.v) for r in latest_per_key(df, "k", "s", "v").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == k]
        best = max(members, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[2] is not None, r[2] or 0))
        expected[k] = (best[1], best[2])
    assert got == expected


PERIOD = st.tuples(st.integers(1, 2), DAYS, DAYS, COSTS)


@SETTINGS
@given(st.lists(PERIOD, max_size=8), st.lists(st.tuples(st.integers(1, 3), DAYS), min_size=1, max_size=10),
       st.booleans())
def test_cost_on_date_with_fallback_matches_brute_force(spark, periods, lines, salted):
    from marginlens.operators.temporal import JoinPlan, history_with_fallback
    from tests.sql_equivalence import bag
    far = dt.datetime(9999, 12, 31)
    history = spark.createDataFrame(periods, "product_id long, s timestamp_ntz, e timestamp_ntz, c decimal(19,4)")
    facts = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(lines)] + [(0, lines[0][0], lines[0][1])],
                                  "line long, product_id long, ts timestamp_ntz")
    out = history_with_fallback(facts, history, key="product_id", ts="ts", start="s", end="e", value="c",
                                out="cost", salt_from=["line"], plan=JoinPlan(salt_buckets=3),
                                history_is_small=not salted)
    expected = []
    for i, p, t in [(i, p, t) for i, (p, t) in enumerate(lines)] + [(0, lines[0][0], lines[0][1])]:
        own = [h for h in periods if h[0] == p]
        latest = max(own, key=lambda h: (h[1] is None, h[1] or dt.datetime.min, h[3] is not None, h[3] or 0))[3] \
            if own else None
        matches = [h for h in own if t is not None and h[1] is not None and h[1] <= t <= (h[2] or far)]
        expected += [(i, p, t, h[3] if h[3] is not None else latest) for h in matches] or [(i, p, t, latest)]
    assert bag(out.select("line", "product_id", "ts", "cost").collect()) == bag(expected)
