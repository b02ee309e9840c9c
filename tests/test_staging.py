"""Staged models keep every raw row and only rename and select columns."""

import pytest

from marginlens import jobs
from marginlens.plans.staging import staged_sql
from marginlens.schemas import STAGING_COLUMNS
from tests.conftest import data
from tests.sql_equivalence import assert_matches_sql, plan_text

LANDED = ["stg_product", "stg_product_category", "stg_product_subcategory", "stg_product_cost_history",
          "stg_product_list_price_history", "stg_sales_customer", "stg_sales_order_header",
          "stg_sales_order_detail", "stg_sales_person", "stg_sales_special_offer", "stg_sales_store",
          "stg_sales_territory"]


@pytest.mark.parametrize("model", LANDED)
def test_staged_model_matches_sql(spark, model):
    job = getattr(jobs, model.replace("stg_", "stage_"))
    df = job(spark, data("odd"))
    assert df.columns == [dst for _, dst in STAGING_COLUMNS[model]]
    assert_matches_sql(df, staged_sql(model), data("odd"))


def test_staging_reads_only_listed_columns(spark):
    plan = plan_text(jobs.stage_sales_customer(spark, data("sf0.001")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("rowguid" not in line and "_extracted_at" not in line for line in read_schema)
