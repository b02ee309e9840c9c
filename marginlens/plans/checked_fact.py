"""A sales fact of which every row passes its checks, beside the rows that do not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.saved import saved
from marginlens.plans.models import FACT_COLUMNS, with_measures
from marginlens.sources.tables import TableSet

OUTCOMES = ("superseded", "repeat", "missing_value", "out_of_range", "published")
REQUIRED = ("product_id", "order_date", "unit_price", "line_total", "net_revenue", "total_cost", "profit", "gross_margin_pct")


def checked_lines(costed: DataFrame) -> DataFrame:
    """Every row of the fact with its ``outcome``, the first of ``OUTCOMES`` that applies.

    ``superseded`` rows have a later version of their order line. Of the rows left
    per line, which overlapping cost periods or a reload can repeat, one is kept:
    that of the latest cost period, then of the higher cost.
    """
    line = Window.partitionBy("sales_order_detail_id")
    choice = line.orderBy(F.desc_nulls_last("modified_date"), F.desc_nulls_last("_period_start"), F.desc_nulls_last("standard_cost"))
    lines = with_measures(costed).withColumn("_latest", F.max("modified_date").over(line)).withColumn(
        "_place", F.row_number().over(choice))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED])
    outside = (F.col("gross_margin_pct") > 1) | (F.col("unit_price_discount") < 0) | (F.col("unit_price_discount") > 1)
    outcome = (F.when(F.col("modified_date") < F.col("_latest"), "superseded").when(F.col("_place") > 1, "repeat")
                .when(missing, "missing_value").when(outside, "out_of_range").otherwise("published"))
    return lines.select(*FACT_COLUMNS, outcome.alias("outcome"))


def publish_checked_fact(costed: DataFrame, tables: TableSet) -> DataFrame:
    """Store the rows that pass as ``checked_fact`` and the others as ``quarantine``.

    Both replace their earlier versions together, once both are written. Returns
    rows, revenue and profit per outcome, counted from the stored tables.
    """
    lines = saved(checked_lines(costed))
    passed = F.col("outcome") == "published"
    tables.replace({"checked_fact": lines.where(passed).drop("outcome"), "quarantine": lines.where(~passed)})
    stored = tables.read("checked_fact").withColumn("outcome", F.lit("published")).unionByName(tables.read("quarantine"))
    sums = stored.groupBy("outcome").agg(F.count("*").alias("rows"), F.sum("net_revenue").alias("net_revenue"),
                                         F.sum("profit").alias("profit"))
    every = tables.spark.createDataFrame([(x,) for x in OUTCOMES], "outcome string")
    return every.join(sums, "outcome", "left").select("outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), *[
        F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,8)").alias(c) for c in ("net_revenue", "profit")])
