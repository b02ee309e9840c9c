"""Order lines joined with their order's header, whichever of the two arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.schemas import raw_schema

_HEADER = ["OrderDate", "CustomerID", "TerritoryID"]
_SCHEMA = ("sales_order_detail_id long, sales_order_id long, modified_date timestamp_ntz, order_date timestamp_ntz, "
           "customer_id long, territory_id long, matched boolean")


def _lines(table: DataFrame) -> DataFrame:
    return table.select(F.col("SalesOrderDetailID").alias("sales_order_detail_id"), F.col("SalesOrderID").alias("sales_order_id"),
                        F.col("ModifiedDate").alias("modified_date"))


def match_lines_to_late_headers(spark: SparkSession, incoming: str, output: str, progress: str) -> DataFrame:
    """Store every line as soon as its header is there; returns these and the lines still waiting.

    ``incoming`` is the folder where files of order lines and of headers arrive, each read
    as a stream. Lines and headers wait for each other in the state kept in ``progress``,
    for as long as it takes, so neither the order of arrival nor a restart changes the
    result. Repeated header rows count once, repeated lines each. Runs until both streams
    are consumed; a later call resumes.

    The state grows with the orders seen, since a line may arrive at any time.
    """
    lines, headers = (spark.readStream.schema(raw_schema(name)).parquet(f"{incoming.rstrip('/')}/{name}*.parquet")
                      for name in ("order_details", "order_headers"))
    known = headers.select(F.col("SalesOrderID").alias("sales_order_id"), *[F.col(c).alias(f"_{c}") for c in _HEADER]).dropDuplicates(
        ["sales_order_id"])
    matched = _lines(lines).join(known, "sales_order_id").select(
        "sales_order_detail_id", "sales_order_id", "modified_date", F.col("_OrderDate").alias("order_date"),
        F.col("_CustomerID").alias("customer_id"), F.col("_TerritoryID").alias("territory_id"), F.lit(True).alias("matched"))
    query = matched.writeStream.format("parquet").option("path", output).option("checkpointLocation", progress)
    query.trigger(availableNow=True).start().awaitTermination()

    arrived, orders = (spark.read.schema(raw_schema(name)).parquet(f"{incoming.rstrip('/')}/{name}*.parquet")
                       for name in ("order_details", "order_headers"))
    waiting = _lines(arrived).join(orders.select(F.col("SalesOrderID").alias("sales_order_id")), "sales_order_id", "left_anti")
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in
               (("order_date", "timestamp_ntz"), ("customer_id", "long"), ("territory_id", "long"))]
    stored = spark.read.schema(_SCHEMA).parquet(output)
    return stored.unionByName(waiting.select("sales_order_detail_id", "sales_order_id", "modified_date", *missing, F.lit(False).alias("matched")))
