"""Approximate reports stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from marginlens import jobs
from marginlens.plans import analytics as A
from tests.conftest import data


def test_distinct_customers_within_five_percent(spark):
    root = data("odd")
    approx = {(r.order_year, r.order_month): r.customers
              for r in jobs.approx_distinct_customers_by_month(spark, root).collect()}
    headers = jobs.RawTables(spark, root).order_headers.where(F.col("OrderDate").isNotNull())
    exact = {(r.y, r.m): r.n for r in headers.groupBy(F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m"))
             .agg(F.countDistinct("CustomerID").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_margin_quantiles_rank_within_one_percent(spark):
    root = data("odd")
    star = jobs.star_schema(spark, root)
    rows = jobs.approx_line_margin_quantiles(spark, root).collect()
    names = star.dim_product.select(F.col("product_id").alias("_p"), F.col("product_category_name").alias("category"))
    lines = (star.fact_sales.where(F.col("gross_margin_pct").isNotNull()).select("product_id", "gross_margin_pct")
             .join(names, F.col("product_id") == F.col("_p"), "left"))
    values = {}
    for r in lines.collect():
        values.setdefault(r.category, []).append(r.gross_margin_pct)
    assert {r.category for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.lines == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_revenue_ranking_error_bounds(spark):
    root = data("odd")
    fact = jobs.build_fact_sales(spark, root)
    exact = {r.product_id: float(r.revenue) for r in A.product_profitability(fact).collect() if r.revenue is not None}
    total = float(fact.where("product_id IS NOT NULL").agg(F.sum("net_revenue")).first()[0])
    got = {r.product_id: r.revenue for r in jobs.approx_product_revenue_ranking(spark, root).collect()}
    assert len(got) == 10
    assert all(abs(got[p] - exact[p]) <= 0.001 * abs(total) for p in got)
    tenth = sorted(exact.values(), reverse=True)[9]
    assert all(p in got for p, v in exact.items() if v > tenth + 0.002 * abs(total))
