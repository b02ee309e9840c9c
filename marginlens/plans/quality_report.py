"""The declared data checks of the star schema and a report of their results.

Checks are declared per model: not-null and unique columns, relationships to
a parent model's column, and the range check of the fact. ``quality_report``
evaluates them all into one DataFrame of verdicts, with one row per check; a
failing check is reported, never raised, so a failure does not stop a build.

All not-null checks of a model share one aggregation (one scan); each unique
check is a grouped count, each relationship an anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.quality import check_relationship, check_unique
from marginlens.plans.staging import staged_sql


@dataclass(frozen=True)
class ModelChecks:
    """Checks declared on one model."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    relationships: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)


# Declared checks per model: not-null columns, unique columns and
# relationships (column -> parent model, parent column).
DECLARED_CHECKS: dict[str, ModelChecks] = {
    "stg_country_region": ModelChecks(
        ("person_country_region_code", "person_country_region_name"),
        ("person_country_region_code",)),
    "stg_person": ModelChecks(
        ("person_business_entity_id", "person_first_name", "person_last_name"),
        ("person_business_entity_id",)),
    "stg_product": ModelChecks(
        ("product_id", "product_name", "product_number"),
        ("product_id", "product_name", "product_number")),
    "stg_product_category": ModelChecks(
        ("product_category_id", "product_category_name"),
        ("product_category_id", "product_category_name")),
    "stg_product_cost_history": ModelChecks(
        ("product_id", "product_standard_cost", "start_date")),
    "stg_product_inventory": ModelChecks(
        ("product_id", "product_location_id", "product_quantity")),
    "stg_product_list_price_history": ModelChecks(
        ("product_id", "list_price", "list_price_start_date")),
    "stg_product_subcategory": ModelChecks(
        ("product_subcategory_id", "product_subcategory_name"),
        ("product_subcategory_id", "product_subcategory_name")),
    "stg_sales_customer": ModelChecks(("customer_id",), ("customer_id",)),
    "stg_sales_order_header": ModelChecks(
        ("sales_order_id", "order_date", "customer_id"), ("sales_order_id",)),
    "stg_sales_order_detail": ModelChecks(
        ("sales_order_detail_id", "sales_order_id", "product_id", "unit_price", "order_quantity"),
        ("sales_order_detail_id",)),
    "stg_sales_person": ModelChecks(("business_entity_id",), ("business_entity_id",)),
    "stg_sales_special_offer": ModelChecks(
        ("special_offer_id", "special_offer_discount_pct"), ("special_offer_id",)),
    "stg_sales_special_offer_product": ModelChecks(("product_id", "product_special_offer_id")),
    "stg_sales_store": ModelChecks(
        ("sales_store_business_entity_id", "sales_store_name"), ("sales_store_business_entity_id",)),
    "stg_sales_territory": ModelChecks(
        ("sales_territory_id", "sales_territory_name"), ("sales_territory_id",)),
    "int_product": ModelChecks(
        ("product_name", "product_id", "product_number", "product_standard_cost", "product_list_price"),
        ("product_id", "product_number"),
        (("product_id", "stg_product", "product_id"),
         ("product_number", "stg_product", "product_number"))),
    "int_sales_order_with_cost": ModelChecks(
        ("product_id", "sales_order_detail_id", "order_quantity", "unit_price", "special_offer_id",
         "sales_order_id"),
        ("sales_order_detail_id",),
        (("product_id", "stg_product", "product_id"),
         ("sales_order_detail_id", "stg_sales_order_detail", "sales_order_detail_id"),
         ("special_offer_id", "stg_sales_special_offer", "special_offer_id"),
         ("sales_order_id", "stg_sales_order_detail", "sales_order_id"))),
    "fact_sales": ModelChecks(
        ("product_id", "sales_order_detail_id", "order_quantity", "unit_price", "line_total",
         "unit_price_discount", "order_date", "net_revenue", "total_cost", "profit", "gross_margin_pct"),
        ("sales_order_detail_id",)),
    "dim_product": ModelChecks(
        ("product_name", "product_id", "product_number"),
        ("product_name", "product_id", "product_number"),
        (("product_id", "stg_product", "product_id"),)),
    "dim_store": ModelChecks(
        ("store_id", "store_name", "territory_id", "territory_name", "territory_group",
         "country_region_code"),
        ("store_id",)),
}

PCT_RANGE_COLUMNS = "gross_margin_pct,unit_price_discount"


def check_pct_range(fact: DataFrame) -> DataFrame:
    """Fact values out of range: margin above 1, or line discount outside [0, 1].

    NULLs and negative margins pass; a row can fail under both columns.
    """
    margin, discount = F.col("gross_margin_pct"), F.col("unit_price_discount").cast("double")
    failures = F.array_compact(F.array(
        F.when(margin > 1, F.struct(margin.alias("value"), F.lit("gross_margin_pct").alias("column_name"))),
        F.when((discount < 0) | (discount > 1), F.struct(discount.alias("value"), F.lit("unit_price_discount").alias("column_name")))))
    return fact.select(F.inline(failures))


def _verdicts(df: DataFrame) -> DataFrame:
    return df.select("model", "test", "column_name", F.col("failures").cast("bigint"),
                     F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check on the given models: failures and pass/fail.

    Checks of models missing from ``models`` are skipped, as are
    relationships whose parent model is missing.
    """
    parts: list[DataFrame] = []
    for name, checks in DECLARED_CHECKS.items():
        df = models.get(name)
        if df is None:
            continue
        if checks.not_null:
            counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in checks.not_null])
            parts.append(counts.unpivot([], list(checks.not_null), "column_name", "failures")
                               .select(F.lit(name).alias("model"), F.lit("not_null").alias("test"),
                                       "column_name", "failures"))
        for column in checks.unique:
            parts.append(check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(name).alias("model"), F.lit("unique").alias("test"),
                                 F.lit(column).alias("column_name"), "failures"))
        for column, parent, parent_field in checks.relationships:
            if parent not in models:
                continue
            parts.append(check_relationship(df, column, models[parent], parent_field)
                         .agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(name).alias("model"), F.lit("relationships").alias("test"),
                                 F.lit(column).alias("column_name"), "failures"))
    if "fact_sales" in models:
        parts.append(check_pct_range(models["fact_sales"]).agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit("fact_sales").alias("model"), F.lit("pct_range").alias("test"),
                             F.lit(PCT_RANGE_COLUMNS).alias("column_name"), "failures"))
    return _verdicts(reduce(DataFrame.unionByName, parts))


def _quality_report_sql(model_names: list[str]) -> str:
    """Equivalent SQL of ``quality_report`` over the named models (DuckDB dialect)."""
    staged = [m for m in model_names if m.startswith("stg_")]
    ctes = ",\n".join(f"{m} AS ({staged_sql(m)})" for m in staged)
    selects = []
    for name in model_names:
        checks = DECLARED_CHECKS[name]
        for c in checks.not_null:
            selects.append(f"SELECT '{name}' AS model, 'not_null' AS test, '{c}' AS column_name, "
                           f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {name}")
        for c in checks.unique:
            selects.append(f"SELECT '{name}', 'unique', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {name} "
                           f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))")
        for c, parent, pf in checks.relationships:
            selects.append(f"SELECT '{name}', 'relationships', '{c}', (SELECT count(*) FROM {name} x "
                           f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pf} = x.{c}))")
    selects.append("SELECT 'fact_sales', 'pct_range', 'gross_margin_pct,unit_price_discount', "
                   "(SELECT count(*) FROM fact_sales WHERE gross_margin_pct > 1) + "
                   "(SELECT count(*) FROM fact_sales WHERE unit_price_discount < 0 OR unit_price_discount > 1)")
    union = "\nUNION ALL\n".join(selects)
    return (f"WITH {ctes}\n, checks AS ({union})\n"
            "SELECT model, test, column_name, CAST(failures AS BIGINT) AS failures, "
            "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks")


# The checks whose models are built from the twelve landed raw tables.
LANDED_MODELS = [m for m in DECLARED_CHECKS
                 if m not in ("stg_country_region", "stg_person", "stg_product_inventory",
                              "stg_sales_special_offer_product")]

RUN_QUALITY_CHECKS_SQL = _quality_report_sql(LANDED_MODELS)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT SalesOrderDetailID AS sales_order_detail_id, '{dst}' AS column_name "
    f"FROM order_details WHERE \"{src}\" IS NULL"
    for src, dst in [("SalesOrderDetailID", "sales_order_detail_id"), ("SalesOrderID", "sales_order_id"),
                     ("ProductID", "product_id"), ("UnitPrice", "unit_price"), ("OrderQty", "order_quantity")])

CHECK_UNIQUE_SQL = """
SELECT SalesOrderDetailID AS sales_order_detail_id, count(*) AS occurrences
FROM order_details WHERE SalesOrderDetailID IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_SQL = """
SELECT sales_order_detail_id, product_id FROM int_sales_order_with_cost x
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = x.product_id)
"""

def check_not_null_lines(detail: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """``(sales_order_detail_id, column_name)`` per staged line and mandatory column that is NULL.

    One scan: each line yields the names of its NULL columns, exploded.
    """
    columns = columns or DECLARED_CHECKS["stg_sales_order_detail"].not_null
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return detail.select("sales_order_detail_id", F.explode(names).alias("column_name"))
