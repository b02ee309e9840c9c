"""Staging layer: one projection per raw table, renaming to snake_case.

A staged model has the same rows as its raw table (repeats included) and only
the listed columns; nothing is filtered, cast, trimmed or deduplicated. Each
function takes the raw DataFrame with source column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginlens.operators.projection import standardize_columns
from marginlens.schemas import STAGING_COLUMNS, STAGING_SOURCE


def stage(model: str, raw: DataFrame) -> DataFrame:
    """Apply the column map of staged ``model`` to its raw table."""
    return standardize_columns(raw, STAGING_COLUMNS[model])


def stage_country_region(raw: DataFrame) -> DataFrame:
    """Countries: code and name."""
    return stage("stg_country_region", raw)


def stage_person(raw: DataFrame) -> DataFrame:
    """People: names, type, promotion setting, demographics."""
    return stage("stg_person", raw)


def stage_product(raw: DataFrame) -> DataFrame:
    """Products: attributes, current price and cost, selling dates."""
    return stage("stg_product", raw)


def stage_product_category(raw: DataFrame) -> DataFrame:
    """Product categories."""
    return stage("stg_product_category", raw)


def stage_product_subcategory(raw: DataFrame) -> DataFrame:
    """Product subcategories with their parent category id."""
    return stage("stg_product_subcategory", raw)


def stage_product_cost_history(raw: DataFrame) -> DataFrame:
    """Standard cost per validity period."""
    return stage("stg_product_cost_history", raw)


def stage_product_list_price_history(raw: DataFrame) -> DataFrame:
    """List price per validity period."""
    return stage("stg_product_list_price_history", raw)


def stage_product_inventory(raw: DataFrame) -> DataFrame:
    """Stock by location, shelf and bin."""
    return stage("stg_product_inventory", raw)


def stage_sales_customer(raw: DataFrame) -> DataFrame:
    """Customers with their store, person and territory links."""
    return stage("stg_sales_customer", raw)


def stage_sales_order_header(raw: DataFrame) -> DataFrame:
    """Order headers: dates, customer, territory, charges."""
    return stage("stg_sales_order_header", raw)


def stage_sales_order_detail(raw: DataFrame) -> DataFrame:
    """Order lines: product, quantity, price, discount, offer."""
    return stage("stg_sales_order_detail", raw)


def stage_sales_person(raw: DataFrame) -> DataFrame:
    """Sales people: territory, quota, bonus, commission."""
    return stage("stg_sales_person", raw)


def stage_sales_special_offer(raw: DataFrame) -> DataFrame:
    """Special offers: discount, type, category, date and quantity limits."""
    return stage("stg_sales_special_offer", raw)


def stage_sales_special_offer_product(raw: DataFrame) -> DataFrame:
    """Offer-to-product bridge."""
    return stage("stg_sales_special_offer_product", raw)


def stage_sales_store(raw: DataFrame) -> DataFrame:
    """Reseller stores: name, sales person, demographics."""
    return stage("stg_sales_store", raw)


def stage_sales_territory(raw: DataFrame) -> DataFrame:
    """Sales territories: name, group, country, yearly totals."""
    return stage("stg_sales_territory", raw)


def staged_sql(model: str) -> str:
    """Equivalent SQL of a staged model over its raw table (any SQL engine)."""
    cols = ", ".join(f'"{src}" AS {dst}' for src, dst in STAGING_COLUMNS[model])
    return f"SELECT {cols} FROM {STAGING_SOURCE[model]}"
