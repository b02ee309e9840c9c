"""Building and storing the star schema.

A build stages every raw table, publishes the staging and intermediate
models as SQL views (not stored), and stores the three marts. These replace the
earlier ones together, so readers switch from one complete build to the next, and
a build stopped at any point can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.plans.models import StarSchema
from marginlens.schemas import STAGING_SOURCE, RAW_TABLES
from marginlens.sources.tables import TableFolder, TableSet

MARTS = ("fact_sales", "dim_product", "dim_store")


def publish_views(star: StarSchema) -> list[str]:
    """Register every staged and intermediate model as a temporary view.

    Views are lazy: querying one runs its plan; nothing is stored.
    """
    names = []
    for model, raw in STAGING_SOURCE.items():
        if raw in RAW_TABLES:
            star.staged(model).createOrReplaceTempView(model)
            names.append(model)
    star.int_product.createOrReplaceTempView("int_product")
    star.int_sales_order_with_cost.createOrReplaceTempView("int_sales_order_with_cost")
    return names + ["int_product", "int_sales_order_with_cost"]


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """``(view_name, rows)`` for each view, answered through SQL by name."""
    parts = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}") for v in views]
    return reduce(DataFrame.unionByName, parts)


def build_marts(star: StarSchema, marts: TableSet) -> DataFrame:
    """Publish views, then store the three marts; ``(mart, rows)`` of the stored marts."""
    publish_views(star)
    return marts.replace({mart: getattr(star, mart) for mart in MARTS}).withColumnRenamed("table_name", "mart")


def write_marts_by_year(star: StarSchema, marts: TableFolder) -> DataFrame:
    """Store the dimensions whole and the fact in one folder per order year.

    Lines without an order date go to the NULL-year partition. Each call replaces
    all that the folders held, partitions of years without sales included. Returns
    ``(mart, order_year, rows)`` counted from the stored data.
    """
    # Gathered by year in parts of even size, so that no task sorts more than one part and files are few.
    fact = star.fact_sales.withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year")
    marts.replace("fact_sales", fact, ["order_year"])
    marts.replace("dim_product", star.dim_product)
    marts.replace("dim_store", star.dim_store)
    years = marts.read("fact_sales").groupBy(F.col("order_year").cast("int").alias("order_year")).agg(F.count("*").alias("rows"))
    parts = [years.select(F.lit("fact_sales").alias("mart"), "order_year", "rows")]
    for mart in ("dim_product", "dim_store"):
        rows = marts.read(mart).agg(F.count("*").alias("rows"))
        parts.append(rows.select(F.lit(mart).alias("mart"), F.lit(None).cast("int").alias("order_year"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def _count_sql(pairs: list[tuple[str, str]], label: str) -> str:
    body = " UNION ALL ".join(f"SELECT '{name}' AS {label}, count(*) AS rows FROM {source}"
                              for name, source in pairs)
    return body


# Equivalent SQL: what the stored outputs must hold, as counts over the sources.
BUILD_SALES_MARTS_SQL = _count_sql([(m, m) for m in MARTS], "mart")

WRITE_MARTS_BY_YEAR_SQL = """
SELECT 'fact_sales' AS mart, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows
FROM fact_sales GROUP BY 2
UNION ALL SELECT 'dim_product', NULL, count(*) FROM dim_product
UNION ALL SELECT 'dim_store', NULL, count(*) FROM dim_store
"""

LAND_RAW_TABLES_SQL = _count_sql([(t, t) for t in RAW_TABLES], "table_name")

PUBLISH_STAGING_VIEWS_SQL = _count_sql(
    [(m, raw) for m, raw in STAGING_SOURCE.items() if raw in RAW_TABLES]
    + [("int_product", "int_product"), ("int_sales_order_with_cost", "int_sales_order_with_cost")],
    "view_name")


class StoredStar:
    """The stored marts, for reports that should not rebuild the fact.

    Offers the same ``fact_sales``, ``dim_product`` and ``dim_store`` as a
    freshly built star, so every report function runs on it unchanged. Marts
    written by ``write_marts_by_year`` keep their ``order_year`` folders: a
    filter on ``order_year`` reads only the matching years.
    """

    def __init__(self, marts: TableSet | TableFolder):
        self.marts = marts

    @property
    def fact_sales(self) -> DataFrame:
        return self.marts.read("fact_sales")

    @property
    def dim_product(self) -> DataFrame:
        return self.marts.read("dim_product")

    @property
    def dim_store(self) -> DataFrame:
        return self.marts.read("dim_store")


def dashboard_tables(star) -> dict[str, DataFrame]:
    """Every table behind the dashboard pages, computed from one star (built or stored)."""
    from marginlens.plans import analytics as A
    fact, dp, ds = star.fact_sales, star.dim_product, star.dim_store
    profitability = A.product_profitability(fact)
    curve = A.pareto_curve(fact)
    return {
        "executive_kpis": A.executive_kpis(fact),
        "monthly_revenue_yoy": A.monthly_revenue_yoy(fact),
        "category_revenue_rollup": A.category_revenue_rollup(fact, dp),
        "product_revenue_ranking": A.product_revenue_ranking(fact, dp),
        "margin_trend": A.margin_trend(fact),
        "margin_extremes": A.margin_extremes(fact),
        "product_profitability": profitability,
        "category_margin_trend": A.category_margin_trend(fact, dp),
        "quadrant_thresholds": A.quadrant_thresholds(profitability),
        "volume_margin_quadrants": A.volume_margin_quadrants(profitability),
        "discount_by_category": A.discount_by_category(fact, dp),
        "discount_margin_impact": A.discount_margin_impact(fact, dp),
        "discount_bands": A.discount_bands(fact),
        "pareto_curve": curve,
        "pareto_summary": A.pareto_summary(curve),
        "regional_decomposition": A.regional_decomposition(fact, ds),
        "store_performance": A.store_performance(fact, ds),
        "channel_performance": A.channel_performance(fact),
        "regional_revenue_share": A.regional_revenue_share(fact, ds),
    }


def refresh_dashboard(star, reports: TableSet, parallelism: int = 4) -> DataFrame:
    """Store every dashboard table, all at once for readers; ``(report, rows)`` of what was stored.

    Pass a ``StoredStar`` so that the reports read the stored marts instead of
    pricing the order lines again for each report. The reports are written by
    ``parallelism`` concurrent jobs.
    """
    return reports.replace(dashboard_tables(star), parallelism).withColumnRenamed("table_name", "report")


def _dashboard_sql() -> str:
    from marginlens.plans import analytics as A
    reports = {
        "executive_kpis": A.EXECUTIVE_KPIS_SQL, "monthly_revenue_yoy": A.MONTHLY_REVENUE_YOY_SQL,
        "category_revenue_rollup": A.CATEGORY_REVENUE_ROLLUP_SQL,
        "product_revenue_ranking": A.PRODUCT_REVENUE_RANKING_SQL, "margin_trend": A.MARGIN_TREND_SQL,
        "margin_extremes": A.MARGIN_EXTREMES_SQL, "product_profitability": A.PRODUCT_PROFITABILITY_SQL,
        "category_margin_trend": A.CATEGORY_MARGIN_TREND_SQL,
        "quadrant_thresholds": A.QUADRANT_THRESHOLDS_SQL,
        "volume_margin_quadrants": A.VOLUME_MARGIN_QUADRANTS_SQL,
        "discount_by_category": A.DISCOUNT_BY_CATEGORY_SQL,
        "discount_margin_impact": A.DISCOUNT_MARGIN_IMPACT_SQL, "discount_bands": A.DISCOUNT_BANDS_SQL,
        "pareto_curve": A.PARETO_CURVE_SQL, "pareto_summary": A.PARETO_SUMMARY_SQL,
        "regional_decomposition": A.REGIONAL_DECOMPOSITION_SQL,
        "store_performance": A.STORE_PERFORMANCE_SQL, "channel_performance": A.CHANNEL_PERFORMANCE_SQL,
        "regional_revenue_share": A.REGIONAL_REVENUE_SHARE_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql})"
                                for name, sql in reports.items())


# Equivalent SQL of the dashboard refresh: the row count of every stored report.
REFRESH_DASHBOARD_SQL = _dashboard_sql()
