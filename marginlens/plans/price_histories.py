"""Cost and list price histories without overlaps, up to date with the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.sources.tables import TableFolder

# Name of each history, the column it keeps, and the short name of what it says.
HISTORIES = {"cost_history": ("StandardCost", "cost"), "list_price_history": ("ListPrice", "list_price")}
_KEY = ["kind", "product_id"]


def is_usable(value: str) -> Column:
    """Whether a history row has a start and a ``value`` and does not end before it starts."""
    return F.col("StartDate").isNotNull() & F.col(value).isNotNull() & F.coalesce(F.col("EndDate") >= F.col("StartDate"), F.lit(True))


def without_overlaps(periods: DataFrame) -> DataFrame:
    """One row per longest stretch of one value, given (kind, product_id, start_date, end_date, value).

    Periods include both ends; a NULL end is open. Where several cover an instant, the
    latest to start counts, then the higher value. Instants that none covers stay out.
    """
    after = F.col("end_date") + F.expr("interval '0.000001' second")
    cuts = periods.select(*_KEY, F.explode(F.array("start_date", after)).alias("at")).where("at is not null").distinct()
    cuts = cuts.withColumn("next", F.lead("at").over(Window.partitionBy(*_KEY).orderBy("at")))
    covering = cuts.join(periods, _KEY).where("start_date <= at and (end_date is null or end_date >= at)")
    parts = covering.groupBy(*_KEY, "at", "next").agg(F.max(F.struct("start_date", "value"))["value"].alias("value"))
    order = Window.partitionBy(*_KEY).orderBy("at")
    goes_on = (F.lag("value").over(order) == F.col("value")) & (F.lag("next").over(order) == F.col("at"))
    parts = parts.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("stretch", F.sum("new").over(order))
    last = F.max(F.struct("at", "next"))["next"] - F.expr("interval '0.000001' second")
    return parts.groupBy(*_KEY, "stretch").agg(F.min("at").alias("start_date"), last.alias("end_date"), F.first("value").alias("value")).drop(
        "stretch")


def refresh_price_histories(histories: dict[str, DataFrame], products: DataFrame, tables: TableFolder) -> DataFrame:
    """Store every history with the catalogue's current values and without overlaps; returns all their rows.

    ``histories``: the tables named in ``HISTORIES``. The value of a product in the
    catalogue holds from the moment the catalogue was read. History rows that cannot be
    placed in time or have no value go to ``unusable_<name>``.
    """
    stored = None
    for name, (value, kind) in HISTORIES.items():
        usable = is_usable(value)
        tables.replace(f"unusable_{name}", histories[name].where(~usable))
        past = histories[name].where(usable).select(F.lit(kind).alias("kind"), F.col("ProductID").alias("product_id"),
                                                    F.col("StartDate").alias("start_date"), F.col("EndDate").alias("end_date"),
                                                    F.col(value).alias("value"))
        now = products.select(F.lit(kind).alias("kind"), F.col("ProductID").alias("product_id"), F.col("_extracted_at").alias("start_date"),
                              F.lit(None).cast("timestamp_ntz").alias("end_date"), F.col(value).alias("value"))
        tables.replace(name, without_overlaps(past.unionByName(now.where("value is not null and start_date is not null"))))
        rows = tables.read(name)
        stored = rows if stored is None else stored.unionByName(rows)
    return stored
