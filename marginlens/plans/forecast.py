"""Monthly demand per product for the next quarter, with a test on the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.saved import saved

STEPS = 3
YEAR = 12


def forecast_product_demand(fact: DataFrame) -> DataFrame:
    """Units per product in the last three known months and the three to come.

    A month is predicted from the twelve months known before its quarter: their
    mean, blended with the units of the same month a year earlier. The blend is the
    one that would have predicted the quarter before best, over all products. The
    last known quarter is predicted without its own lines, so its rows show how far
    the forecast can be trusted; the months to come have NULL ``units``.
    """
    known = fact.where("product_id is not null and order_date is not null")
    month = F.year("order_date") * YEAR + F.month("order_date") - 1
    monthly = saved(known.groupBy("product_id", month.alias("month")).agg(F.sum("order_quantity").alias("units")))
    last = monthly.agg(F.max("month")).scalar()

    # Position i holds the units sold i months before the last known month.
    back = F.col("last") - F.col("month")
    span = YEAR + 2 * STEPS
    history = monthly.withColumn("last", last).groupBy("product_id", "last").agg(F.array(*[
        F.coalesce(F.sum(F.when(back == i, F.col("units"))), F.lit(0)) for i in range(span)]).alias("sold"))

    def predicted(quarter: int, step: int):
        """Month ``step`` of a quarter; quarter 0 lies ahead, 1 is the last known one."""
        first, at = quarter * STEPS, quarter * STEPS - step
        mean = sum((F.col("sold")[i] for i in range(first, first + YEAR)), F.lit(0)) / float(YEAR)
        return F.struct(F.lit(quarter).alias("quarter"), (F.col("last") - at).alias("month"),
                        (F.col("sold")[at] if at >= 0 else F.lit(None).cast("bigint")).alias("units"),
                        mean.alias("mean"), F.col("sold")[at + YEAR].cast("double").alias("year_ago"))

    rows = history.select("product_id", F.inline(F.array(*[
        predicted(quarter, step) for quarter in range(3) for step in range(1, STEPS + 1)])))
    apart = F.col("mean") - F.col("year_ago")
    fitted = F.sum((F.col("units") - F.col("year_ago")) * apart) / F.nullif(F.sum(apart * apart), F.lit(0.0))
    # One row per quarter.
    blends = rows.where("quarter > 0").groupBy((F.col("quarter") - 1).alias("quarter")).agg(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(fitted, F.lit(1.0)))).alias("blend"))
    return rows.join(F.broadcast(blends), "quarter").select(
        "product_id", F.floor(F.col("month") / YEAR).cast("int").alias("order_year"),
        (F.col("month") % YEAR + 1).cast("int").alias("order_month"), "units",
        F.greatest(F.lit(0.0), F.col("year_ago") + F.col("blend") * apart).alias("predicted_units"))
