"""What discounts do to units, and when margins moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small

PENALTY = 0.1
_EQUAL = 1e-9
BROADCAST_PRODUCTS = 1_000_000


def _sales(fact: DataFrame) -> DataFrame:
    known = fact.where("product_id is not null and order_date is not null and profit is not null")
    return known.withColumn("month", F.to_date(F.date_trunc("month", "order_date")))


def discount_response(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How strongly a product's monthly units follow its discount, per channel, and the response that keeps profit.

    ``response`` is the slope of the logarithm of units on the discount. Products with few
    or equal discounts say little, so each slope is drawn towards that of its category by
    as much evidence as a typical product of the category has. A ``response`` below
    ``break_even`` means that discounts cost more than they bring.
    """
    channel = F.when(F.col("store_id") == -1, "online").otherwise("store").alias("channel")
    months = _sales(fact).groupBy("product_id", channel, "month").agg(
        F.sum("order_quantity").alias("units"), F.sum(F.col("unit_price") * F.col("order_quantity")).alias("gross"),
        F.sum("net_revenue").alias("net"), F.sum("total_cost").alias("cost")).where("units > 0 and gross > 0")
    discount, units = 1 - F.col("net").cast("double") / F.col("gross").cast("double"), F.log(F.col("units").cast("double"))
    rows = months.groupBy("product_id", "channel").agg(
        F.count("*").alias("months"), F.regr_sxx(units, discount).alias("sxx"), F.regr_sxy(units, discount).alias("sxy"),
        F.sum("gross").alias("gross"), F.sum("cost").alias("cost"))
    names, _ = broadcast_if_small(dim_product.select("product_id", "product_category_name"), BROADCAST_PRODUCTS)
    rows = rows.join(names, "product_id", "left")
    groups = rows.groupBy("channel", F.col("product_category_name").alias("category")).agg(
        F.sum("sxx").alias("all_sxx"), F.sum("sxy").alias("all_sxy"), F.avg("sxx").alias("k"))
    rows = rows.join(groups, (rows["channel"] == groups["channel"]) & F.col("product_category_name").eqNullSafe(F.col("category"))).drop(
        groups["channel"])
    known = F.col("all_sxx") >= 1e-12
    shared = F.col("all_sxy") / F.col("all_sxx")
    gross, cost = F.col("gross").cast("double"), F.col("cost").cast("double")
    return rows.select("product_id", "channel", "months", F.when(known, shared).alias("category_response"),
                       F.when(known, (F.col("sxy") + F.col("k") * shared) / (F.col("sxx") + F.col("k"))).alias("response"),
                       F.when(F.col("gross") > F.col("cost"), gross / (gross - cost)).alias("break_even"))


def cut_into_levels(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the periods that describe ``values`` best by one mean each.

    A period costs ``penalty`` plus the squared distances from its mean. Of equally good
    cuts the one with fewer periods wins, then the one that cuts earlier.
    """
    n = len(values)
    centred = values - values.mean() if n else values
    sums, squares = np.concatenate([[0.0], np.cumsum(centred)]), np.concatenate([[0.0], np.cumsum(centred ** 2)])
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = penalty + np.maximum(apart, 0) + cost[ends]
        best = ends[total <= total.min() + _EQUAL]
        following[start] = best[np.argmin(periods[best])]
        cost[start], periods[start] = total[following[start] - start - 1], periods[following[start]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def margin_change_points(fact: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady margin of every product, with the change from one to the next.

    Months without positive revenue are left out. A product has one row per period, and
    a task holds no more than one number per month and product at a time.
    """
    revenue, profit = F.sum("net_revenue"), F.sum("profit")
    months = _sales(fact).groupBy("product_id", "month").agg(revenue.alias("net"), profit.alias("profit")).where("net > 0")
    months = months.select("product_id", "month", (F.col("profit").cast("double") / F.col("net").cast("double")).alias("margin"))
    series = months.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("month", "margin"))).alias("months"))
    series = series.select("product_id", F.col("months.month").alias("month"), F.col("months.margin").alias("margin"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for product, month, margin in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                starts = cut_into_levels(np.array(margin), penalty)
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(month)], strict=True), 1):
                    found.append((product, number, month[a], month[b - 1], b - a, sum(margin[a:b]) / (b - a)))
            columns = list(zip(*found, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["product_id", "period", "first_month", "last_month", "months", "margin"])

    periods = series.mapInArrow(cut, "product_id long, period int, first_month date, last_month date, months long, margin double")
    before = F.lag("margin").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.withColumn("change", F.col("margin") - before)
