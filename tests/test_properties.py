"""Operators agree with brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from marginlens import jobs
from marginlens.operators.temporal import latest_per_key
from marginlens.plans.analytics import product_profitability
from tests.conftest import data
from tests.sql_equivalence import bag


def _brute_overlaps(periods):
    far = dt.datetime(9999, 12, 31)
    valid = [p for p in periods if p[1] is not None and (p[2] or far) >= p[1]]
    out = []
    for i, a in enumerate(valid):
        for b in valid[i + 1:]:
            if a[0] == b[0] and a[1] <= (b[2] or far) and b[1] <= (a[2] or far):
                key = lambda p: (p[1], p[2] is None, p[2] or far, p[3] is not None, p[3] or 0)
                first, second = sorted([a, b], key=key)
                out.append((a[0], first[1], first[2], first[3], second[1], second[2], second[3]))
    return bag(out)


def test_latest_per_key_prefers_null_start_then_higher_cost(spark):
    t = dt.datetime
    rows = [(1, t(2020, 1, 1), Decimal(5)), (1, t(2021, 1, 1), Decimal(6)), (1, t(2021, 1, 1), Decimal(7)),
            (2, None, Decimal(1)), (2, t(2030, 1, 1), Decimal(9)),
            (3, t(2020, 1, 1), None), (3, t(2020, 1, 1), Decimal(2)),
            (None, t(2020, 1, 1), Decimal(3))]
    df = spark.createDataFrame(rows, "k long, s timestamp_ntz, v decimal(19,4)")
    got = {r.k: (r.s, r.v) for r in latest_per_key(df, "k", "s", "v").collect()}
    assert got == {1: (t(2021, 1, 1), Decimal(7)), 2: (None, Decimal(1)), 3: (t(2020, 1, 1), Decimal(2))}


def test_results_do_not_depend_on_partitioning(spark):
    root = data("odd")
    fact = jobs.build_fact_sales(spark, root)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = bag(product_profitability(fact).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = bag(product_profitability(fact.repartition(13)).collect())
    assert one == many


def test_margin_bridge_effects_add_up_to_the_profit_change(spark):
    rows = jobs.margin_bridge_by_year(spark, data("odd")).collect()
    assert rows
    for r in rows:
        change = float(r.profit) - float(r.profit_prev)
        assert abs(r.volume_effect + r.price_effect + r.cost_effect - change) <= 1e-6 * max(1.0, abs(change))


def test_reports_recompute_on_a_slice(spark):
    from marginlens.plans import analytics as A
    star = jobs.star_schema(spark, data("odd"))
    fact, dp, ds = star.fact_sales, star.dim_product, star.dim_store
    sliced = A.slice_star(fact, dp, ds, (F.col("territory_group") == "Europe")
                          & (F.col("product_category_name") != "Frames"))
    europe = ds.where(F.col("territory_group") == "Europe").select(F.col("store_id").alias("_s"))
    frames = dp.where(F.col("product_category_name") == "Frames").select(F.col("product_id").alias("_p"))
    subset = (fact.join(europe, F.col("store_id") == F.col("_s"), "left_semi")
                  .join(dp.where(F.col("product_category_name").isNotNull()).select(F.col("product_id").alias("_q")),
                        F.col("product_id") == F.col("_q"), "left_semi")
                  .join(frames, F.col("product_id") == F.col("_p"), "left_anti"))
    assert bag(A.executive_kpis(sliced).collect()) == bag(A.executive_kpis(subset).collect())
    assert bag(A.category_revenue_rollup(sliced, dp).collect()) == bag(A.category_revenue_rollup(subset, dp).collect())
    assert bag(A.pareto_summary(A.pareto_curve(sliced)).collect()) == \
        bag(A.pareto_summary(A.pareto_curve(subset)).collect())


def test_shares_sum_to_one_and_subtotals_add_up(spark):
    root = data("odd")
    shares = [r.share for r in jobs.regional_revenue_share(spark, root).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9
    rows = jobs.category_revenue_rollup(spark, root).collect()
    total = [r.revenue for r in rows if r.level == 3][0]
    assert sum(r.revenue for r in rows if r.level == 1) == total
    for cat in {r.category for r in rows if r.level == 1}:
        sub = [r.revenue for r in rows if r.level == 0 and r.category == cat]
        assert sum(sub) == [r.revenue for r in rows if r.level == 1 and r.category == cat][0]
    regions = jobs.regional_decomposition(spark, root).collect()
    grand = [r.revenue for r in regions if r.level == 7][0]
    assert sum(r.revenue for r in regions if r.level == 3) == grand


def test_salting_spreads_a_hot_product_over_tasks(spark):
    import datetime as dt
    from marginlens.operators.temporal import JoinPlan, history_with_fallback
    hot = 707
    # Made up for the test: half of all lines carry one product.
    lines = spark.range(4000).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id") % 50).alias("product_id"),
        F.lit(dt.datetime(2022, 5, 1)).alias("order_date"))
    history = spark.createDataFrame(
        [(hot, dt.datetime(2020, 1, 1), None, 10.0)] + [(p, dt.datetime(2020, 1, 1), None, 1.0) for p in range(50)],
        "product_id long, start_date timestamp_ntz, end_date timestamp_ntz, cost double")
    out = history_with_fallback(lines, history, key="product_id", ts="order_date", start="start_date",
                                end="end_date", value="cost", out="unit_cost", salt_from=["line_id"],
                                plan=JoinPlan(broadcast_max_rows=1, salt_buckets=8), history_is_small=False)
    # Observe the planned shuffle itself: run-time coalescing would merge these tiny partitions.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = out.where(F.col("product_id") == hot).select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks >= 4
        assert out.count() == 4000 and out.where(F.col("unit_cost").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
