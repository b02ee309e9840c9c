"""Bringing a stored fact up to date when costs arrive after the sales they price."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.saved import saved
from marginlens.sources.tables import TableSet

FACT = "fact_sales"
BROADCAST_PRODUCTS = 1_000_000


def _restated(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines, cost and profit per order year and product where the two states differ."""
    states = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    figures = []
    for name, value, total in (("lines", F.lit(1), F.count), ("cost", F.col("total_cost"), F.sum), ("profit", F.col("profit"), F.sum)):
        figures += [total(F.when(~F.col("_after"), value)).alias(f"{name}_before"), total(F.when(F.col("_after"), value)).alias(f"{name}_after")]
    totals = states.groupBy(F.year("order_date").alias("order_year"), "product_id").agg(*figures)
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in ("lines", "cost", "profit")]
    typed = {"cost": "decimal(38,4)", "profit": "decimal(38,8)"}
    return totals.where(~(same[0] & same[1] & same[2])).select("order_year", "product_id", "lines_before", "lines_after", *[
        F.col(f"{name}_{state}").cast(kind).alias(f"{name}_{state}") for name, kind in typed.items() for state in ("before", "after")])


def restate_product_costs(lines: DataFrame, known: DataFrame, arrived: DataFrame,
                          price: Callable[[DataFrame, DataFrame], DataFrame], tables: TableSet) -> DataFrame:
    """Store the fact at the ``known`` costs, then apply the costs that ``arrived``.

    ``price`` turns staged order lines and a cost history into fact rows. A new
    period can change the cost of any sale of its product, since the latest cost also
    prices sales that no period covers. So all lines of the products concerned are
    priced again, and the stored rows of all other products are taken over as they
    are. Applying the same costs again gives the same fact.
    """
    tables.replace({FACT: price(lines, known)})
    before = tables.read(FACT)
    products, _ = broadcast_if_small(saved(arrived.select("product_id").where("product_id is not null").distinct()), BROADCAST_PRODUCTS)
    repriced = saved(price(lines.join(products, "product_id", "left_semi"), known.unionByName(arrived)))
    tables.replace({FACT: before.join(products, "product_id", "left_anti").select(before.columns).unionByName(repriced)})
    return saved(_restated(before.join(products, "product_id", "left_semi"), repriced))
