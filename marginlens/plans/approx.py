"""Approximate reports with stated error bounds, for when exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small


def approx_distinct_customers_by_month(header: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per calendar month (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate; repeated
    header rows do not change a distinct count.
    """
    return (header.where(F.col("OrderDate").isNotNull())
                  .groupBy(F.year("OrderDate").alias("order_year"), F.month("OrderDate").alias("order_month"))
                  .agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers")))


def approx_line_margin_quantiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = 10_000,
                                 max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Approximate median and 90th percentile of line margin per product category.

    Percentile sketches are merged across tasks; the rank error is at most
    ``1 / accuracy`` of the group's size. ``lines`` is exact.
    """
    names = dim_product.select(F.col("product_id").alias("_pid"), F.col("product_category_name").alias("category"))
    # Line-level join: broadcast the product names when their count is within the bound.
    names = broadcast_if_small(names, max_broadcast_rows)[0]
    lines = (fact.where(F.col("gross_margin_pct").isNotNull())
                 .select("product_id", "gross_margin_pct")
                 .join(names, F.col("product_id") == F.col("_pid"), "left"))
    q = F.percentile_approx("gross_margin_pct", [0.5, 0.9], accuracy)
    return (lines.groupBy("category")
                 .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
                 .select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_product_revenue_ranking(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, as doubles.

    Each task adds up its own lines per product before anything is shuffled, so the
    sums need no sketch: their only error is that of adding doubles.
    """
    revenue = (fact.where(F.col("product_id").isNotNull() & F.col("net_revenue").isNotNull())
                   .groupBy("product_id").agg(F.sum(F.col("net_revenue").cast("double")).alias("revenue")))
    return revenue.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)
