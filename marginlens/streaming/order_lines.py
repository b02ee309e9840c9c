"""Order lines as a stream: the fact, monthly figures and line checks kept current.

Order-line files are read as a file stream, in arrival order, and priced
against the current headers, cost history, offers and customers (read whole,
as static tables). Progress is kept in a streaming checkpoint folder. Fact rows and
failing lines go to Spark's streaming file sink, which lists the files of complete
micro-batches; monthly figures are replaced whole. So stopping and restarting at any
point neither loses nor doubles a line.

No watermark drops late lines: a line arriving long after its order date is
priced and counted like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.functions.measures import ratio
from marginlens.plans.models import (
    FACT_COLUMNS, BuildOptions, StarSchema, costed_order_lines, order_table_sizes, orders_with_store, with_measures,
)
from marginlens.plans.staging import stage_sales_order_detail
from marginlens.schemas import raw_schema
from marginlens.sources.tables import TableSet

LINE_CHECKS = ["null_product", "unknown_product", "orphan_order", "null_price", "bad_quantity",
               "discount_range"]


@dataclass(frozen=True)
class LineStreamSource:
    """Where order lines arrive: files or folders of files whose names match a pattern.

    A micro-batch takes everything that has arrived, unless
    ``max_bytes_per_trigger`` bounds it.
    """

    folder: str
    pattern: str = "order_details*.parquet"
    max_bytes_per_trigger: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(raw_schema("order_details"))
        if self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        return reader.parquet(f"{self.folder.rstrip('/')}/{self.pattern}")


class LinePricer:
    """Prices raw order lines with the fact's rules against static side tables.

    The side tables are sized once. The order table (headers with their
    customer's store) is prepared once too: broadcast when within its bound,
    otherwise hash-partitioned by order id and kept, so every batch of lines
    shuffles only itself to meet it.
    """

    def __init__(self, star: StarSchema, options: BuildOptions | None = None):
        self.star = star
        self.options = options or star.options
        self.header = star.staged("stg_sales_order_header")
        self.history = star.staged("stg_product_cost_history")
        self.offer = star.staged("stg_sales_special_offer")
        self.customer = star.staged("stg_sales_customer")
        self.small = order_table_sizes(self.header, self.history, self.offer, self.customer, self.options)
        orders = orders_with_store(self.header, self.customer, self.small["customer"])
        if not self.small["header"]:
            partitions = int(star.spark.conf.get("spark.sql.shuffle.partitions"))
            orders = orders.repartition(partitions, "_order_id").persist()
        self.orders = orders

    def close(self) -> None:
        """Release the kept order table."""
        if not self.small["header"]:
            self.orders.unpersist()

    def versioned_fact(self, raw_lines: DataFrame) -> DataFrame:
        """The fact's rows with the ``modified_date`` of their line."""
        costed = costed_order_lines(stage_sales_order_detail(raw_lines), self.header, self.history,
                                    self.offer, self.customer, self.options, self.small, self.orders)
        return with_measures(costed).select(*FACT_COLUMNS, "modified_date")

    def fact(self, raw_lines: DataFrame) -> DataFrame:
        return self.versioned_fact(raw_lines).select(*FACT_COLUMNS)


def _append(rows: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Add the streamed ``rows`` available now to the Parquet files in ``output``; returns all that is stored."""
    writer = rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(output)


def stream_fact_sales(star: StarSchema, source: LineStreamSource, output: str, checkpoint: str) -> DataFrame:
    """Append every arriving line, priced, to the fact stored in ``output``; returns the stored fact.

    Runs until the lines available now are consumed; calling it again
    resumes from the checkpoint.
    """
    pricer = LinePricer(star)
    try:
        return _append(pricer.fact(source.read(star.spark)), output, checkpoint)
    finally:
        pricer.close()


def stream_monthly_revenue(star: StarSchema, source: LineStreamSource, tables: TableSet,
                           checkpoint: str) -> DataFrame:
    """Keep lines, revenue, profit and margin per order month current as lines arrive.

    A stateful streaming aggregation (one state row per month, no watermark,
    so late lines still update their month); each micro-batch replaces the
    complete monthly table.
    """
    pricer = LinePricer(star)
    fact = pricer.fact(source.read(star.spark))
    monthly = (fact.where(F.col("order_date").isNotNull())
                   .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("revenue"),
                        F.sum("profit").alias("profit")))

    def batch(result: DataFrame, epoch: int) -> None:
        tables.replace({"monthly_revenue": result})

    writer = monthly.writeStream.outputMode("complete").foreachBatch(batch).option("checkpointLocation", checkpoint)
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        pricer.close()
    stored = tables.read("monthly_revenue")
    return stored.select("order_year", "order_month", "lines", "revenue", "profit",
                         ratio("profit", "revenue").alias("margin_pct"))


def line_check_failures(raw_lines: DataFrame, header: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (raw line, failed check): the line's columns plus ``check_name``."""
    orders = header.select(F.col("SalesOrderID").alias("_oid")).distinct()
    known = products.select(F.col("ProductID").alias("_pid")).distinct()
    joined = (raw_lines.join(orders, F.col("SalesOrderID") == F.col("_oid"), "left")
                       .join(known, F.col("ProductID") == F.col("_pid"), "left"))
    checks = {
        "null_product": F.col("ProductID").isNull(),
        "unknown_product": F.col("ProductID").isNotNull() & F.col("_pid").isNull(),
        "orphan_order": F.col("_oid").isNull(),
        "null_price": F.col("UnitPrice").isNull(),
        "bad_quantity": F.col("OrderQty") <= 0,
        "discount_range": (F.col("UnitPriceDiscount") < 0) | (F.col("UnitPriceDiscount") > 1),
    }
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return (joined.withColumn("check_name", F.explode(failed))
                  .drop("_oid", "_pid"))


def stream_line_checks(star: StarSchema, source: LineStreamSource, output: str, checkpoint: str) -> DataFrame:
    """Quarantine failing lines in ``output`` as they arrive; return failures per check over all lines."""
    failures = line_check_failures(source.read(star.spark), star.raw.order_headers, star.raw.products)
    quarantine = _append(failures, output, checkpoint)
    counts = quarantine.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    names = star.spark.createDataFrame([(n,) for n in LINE_CHECKS], "check_name string")
    return (names.join(counts, "check_name", "left")
                 .select("check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))


# Equivalent SQL of the final results of the streams.
STREAM_MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS lines, CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue,
       CAST(sum(profit) AS DECIMAL(38,8)) AS profit,
       CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net_revenue) AS DOUBLE), 0) AS margin_pct
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_LINE_CHECKS_SQL = """
WITH l AS (
    SELECT d.*, h.SalesOrderID IS NULL AS orphan, d.ProductID IS NOT NULL AND p.ProductID IS NULL AS unknown
    FROM order_details d
    LEFT JOIN (SELECT DISTINCT SalesOrderID FROM order_headers) h ON d.SalesOrderID = h.SalesOrderID
    LEFT JOIN (SELECT DISTINCT ProductID FROM products) p ON d.ProductID = p.ProductID)
SELECT 'null_product' AS check_name, count(*) FILTER (WHERE ProductID IS NULL) AS failures FROM l
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE unknown) FROM l
UNION ALL SELECT 'orphan_order', count(*) FILTER (WHERE orphan) FROM l
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE UnitPrice IS NULL) FROM l
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE OrderQty <= 0) FROM l
UNION ALL SELECT 'discount_range', count(*) FILTER (WHERE UnitPriceDiscount < 0 OR UnitPriceDiscount > 1) FROM l
"""
