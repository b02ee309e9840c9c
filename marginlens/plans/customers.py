"""Distinct customers over any range of dates, from one small summary per order day.

A summary estimates how many different customers it has seen, and summaries of several
days merge into one without counting anybody twice. So the orders are read once, when
their day is summarised, and new days are simply added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small
from marginlens.sources.tables import TableFolder

DAILY = "daily_customers"
# 2^14 registers: a standard error of 0.8 percent, in 16 KB.
REGISTERS_LOG2 = 14
BROADCAST_SUMMARIES = 2_000


def summarise_days(orders: DataFrame) -> DataFrame:
    """(order_day, customers): a mergeable summary of the customers of each day with an order."""
    dated = orders.where("OrderDate is not null").groupBy(F.to_date("OrderDate").alias("order_day"))
    return dated.agg(F.hll_sketch_agg("CustomerID", REGISTERS_LOG2).alias("customers"))


def add_orders(tables: TableFolder, orders: DataFrame) -> None:
    """Add the days of new ``orders`` to the stored summaries.

    Orders of a day already stored give it a second summary, which readers merge with the
    first; orders that are added again change nothing.
    """
    summarise_days(orders).write.mode("append").parquet(tables.path(DAILY))


def month_ranges(daily: DataFrame) -> DataFrame:
    """(from_date, to_date) of every range of whole months that begins and ends with a month in ``daily``."""
    months = daily.agg(F.array_sort(F.collect_set(F.trunc("order_day", "month"))).alias("months"))
    first = months.select("months", F.explode("months").alias("from_date"))
    last = F.explode(F.filter("months", lambda m: m >= F.col("from_date")))
    return first.select("from_date", last.alias("last")).select("from_date", F.last_day("last").alias("to_date"))


def customers_in(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct customers of every period (from_date, to_date), both days included.

    Whole months inside a period are answered from monthly summaries, the days left at
    its ends from daily ones. A period without orders has 0 customers.
    """
    asked = periods.select("from_date", "to_date").distinct()
    first = F.trunc(F.date_add(F.last_day(F.date_sub("from_date", 1)), 1), "month")
    end = F.date_sub(F.trunc(F.date_add("to_date", 1), "month"), 1)
    asked = asked.withColumn("first", first).withColumn("end", end).withColumn("whole", F.col("first") <= F.col("end"))
    months = F.expr("if(whole, sequence(first, end, interval 1 month), array())")
    days = F.expr("""concat(
        if(from_date < if(whole, first, date_add(to_date, 1)), sequence(from_date, date_sub(if(whole, first, date_add(to_date, 1)), 1)), array()),
        if(whole and end < to_date, sequence(date_add(end, 1), to_date), array()))""")
    parts = [asked.select("from_date", "to_date", F.lit(kind).alias("kind"), F.explode(part).alias("start"))
             for kind, part in (("month", months), ("day", days))]
    monthly = daily.groupBy(F.trunc("order_day", "month").alias("start")).agg(F.hll_union_agg("customers").alias("customers"))
    summaries, _ = broadcast_if_small(monthly.withColumn("kind", F.lit("month")).unionByName(
        daily.select(F.col("order_day").alias("start"), "customers", F.lit("day").alias("kind"))), BROADCAST_SUMMARIES)
    merged = parts[0].unionByName(parts[1]).join(summaries, ["kind", "start"]).groupBy("from_date", "to_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))
    return asked.select("from_date", "to_date").join(merged, ["from_date", "to_date"], "left").fillna(0.0, ["customers"])
