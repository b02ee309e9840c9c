"""Stored outputs: landing, marts, year partitions, views and tables replaced together."""

import collections
import types

import pytest
from pyspark.sql import functions as F

from marginlens import jobs
from marginlens.plans import build as B
from marginlens.sources.tables import TableFolder, TableSet
from tests.conftest import data
from tests.sql_equivalence import assert_matches_sql, bag, plan_text


@pytest.mark.parametrize("job,sql", [
    (jobs.land_raw_tables, B.LAND_RAW_TABLES_SQL),
    (jobs.publish_staging_views, B.PUBLISH_STAGING_VIEWS_SQL),
    (jobs.build_sales_marts, B.BUILD_SALES_MARTS_SQL),
    (jobs.write_marts_by_year, B.WRITE_MARTS_BY_YEAR_SQL),
    (jobs.refresh_dashboard, B.REFRESH_DASHBOARD_SQL),
], ids=["land", "views", "marts", "by_year", "dashboard"])
def test_counts_match_sources(spark, job, sql):
    root = data("odd")
    assert_matches_sql(job(spark, root), sql, root)
    assert_matches_sql(job(spark, root), sql, root)  # a second run replaces, never adds


def test_stored_fact_round_trips(spark):
    root = data("odd")
    jobs.build_sales_marts(spark, root)
    store = jobs.output_set(spark, "marts", root)
    assert bag(store.read("fact_sales").collect()) == bag(jobs.build_fact_sales(spark, root).collect())


def test_year_partitions_hold_the_fact(spark):
    root = data("odd")
    jobs.write_marts_by_year(spark, root)
    stored = jobs.output_tables(spark, "marts_by_year", root).read("fact_sales")
    assert bag(stored.drop("order_year").collect()) == bag(jobs.build_fact_sales(spark, root).collect())


def test_each_year_is_gathered_before_it_is_written(spark, tmp_path):
    dated = spark.range(0, 1000, 1, 4).withColumn("order_date", F.make_date(2021 + F.col("id").cast("int") % 3, F.lit(1), F.lit(1)))
    star = types.SimpleNamespace(fact_sales=dated, dim_product=spark.range(3), dim_store=spark.range(2))
    B.write_marts_by_year(star, TableFolder(spark, str(tmp_path)))
    files = {year.name: len(list(year.glob("*.parquet"))) for year in (tmp_path / "fact_sales").glob("order_year=*")}
    assert files == {"order_year=2021": 1, "order_year=2022": 1, "order_year=2023": 1}


def test_tables_are_replaced_together(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"))
    with pytest.raises(FileNotFoundError):
        tables.read("t")
    tables.spare_folder().replace("t", spark.range(100))  # stopped before its end
    assert not tables.exists()
    tables.replace({"t": spark.range(3), "u": spark.range(1)})
    tables.spare_folder().replace("t", spark.range(100))
    assert (tables.read("t").count(), tables.read("u").count()) == (3, 1)
    for rows in (5, 7, 9):
        before = tables.read("t")  # a table may be written from its own rows
        counts = tables.replace({"t": before.unionByName(spark.range(rows - before.count())), "u": spark.range(rows)}, parallelism=2)
        assert {(r.table_name, r.rows) for r in counts.collect()} == {("t", rows), ("u", rows)}
        assert (tables.read("t").count(), tables.read("u").count()) == (rows, rows)
    assert sorted(p.name for p in (tmp_path / "set").iterdir()) == ["a", "b"]


def test_rebuild_after_a_stopped_build_equals_a_clean_build(spark):
    root = data("sf0.001")
    jobs.output_set(spark, "marts", root).spare_folder().replace("fact_sales", spark.range(7).toDF("x"))  # partial output of a stopped run
    counts = {r.mart: r.rows for r in jobs.rebuild_after_interruption(spark, root).collect()}
    assert counts["fact_sales"] == jobs.build_fact_sales(spark, root).count()
    assert counts == {r.mart: r.rows for r in jobs.build_sales_marts(spark, root).collect()}


def test_landing_fails_on_a_type_drift(spark, tmp_path):
    src = tmp_path / "src"
    spark.range(3).selectExpr("CAST(id AS STRING) AS ProductID").write.parquet(str(src / "products.parquet"))
    from marginlens.sources.landing import land_raw_tables
    with pytest.raises(Exception):
        land_raw_tables(spark, str(src), TableFolder(spark, str(tmp_path / "landing")), ["products"]).collect()


def test_views_are_queryable_by_name(spark):
    jobs.publish_staging_views(spark, data("sf0.001"))
    n = spark.sql("SELECT count(*) AS n FROM int_sales_order_with_cost").first().n
    assert n == jobs.build_int_sales_order_with_cost(spark, data("sf0.001")).count()
    assert collections.Counter(r.isTemporary for r in spark.catalog.listTables()
                               if r.name.startswith("stg_"))[True] >= 12


def test_reports_run_on_stored_marts(spark):
    from pyspark.sql import functions as F
    from marginlens.plans import analytics as A
    from marginlens.plans.build import StoredStar
    root = data("odd")
    jobs.write_marts_by_year(spark, root)
    stored = StoredStar(jobs.output_tables(spark, "marts_by_year", root))
    star = jobs.star_schema(spark, root)
    assert bag(A.category_revenue_rollup(stored.fact_sales, stored.dim_product).collect()) == \
        bag(A.category_revenue_rollup(star.fact_sales, star.dim_product).collect())
    one_year = stored.fact_sales.where(F.col("order_year") == 2023)
    scan = [line for line in plan_text(one_year).splitlines() if "PartitionFilters" in line]
    assert scan and "order_year" in scan[0]
    assert one_year.count() == star.fact_sales.where(F.year("order_date") == 2023).count()


def test_landed_copies_hold_exactly_the_source_rows(spark):
    from marginlens.sources.landing import read_landed
    from marginlens.sources.raw import RawTables
    root = data("odd")
    jobs.land_raw_tables(spark, root)
    landing = jobs.output_tables(spark, "landing", root)
    raw = RawTables(spark, root)
    for table in ("order_details", "order_headers", "products", "cost_history"):
        assert bag(read_landed(landing, table).collect()) == bag(raw.table(table).collect())


def test_dashboard_refresh_stores_every_report_from_the_marts(spark):
    from marginlens.plans import analytics as A
    root = data("odd")
    counts = {r.report: r.rows for r in jobs.refresh_dashboard(spark, root).collect()}
    assert len(counts) == 19
    stored = jobs.output_set(spark, "dashboard", root)
    star = jobs.star_schema(spark, root)
    assert bag(stored.read("discount_bands").collect()) == bag(A.discount_bands(star.fact_sales).collect())
    assert counts["product_profitability"] == A.product_profitability(star.fact_sales).count()


def test_overwriting_leaves_nothing_of_earlier_runs(spark):
    root = data("sf0.001")
    landing, marts = (jobs.output_tables(spark, job, root) for job in ("landing", "marts_by_year"))
    jobs.land_raw_tables(spark, root)
    jobs.write_marts_by_year(spark, root)
    # Rows that another process could have left: one more file, and a year without sales.
    spark.read.parquet(landing.path("Sales/order_details")).write.mode("append").parquet(landing.path("Sales/order_details"))
    spark.read.parquet(marts.path("fact_sales")).drop("order_year").write.parquet(f"{marts.path('fact_sales')}/order_year=1999")
    jobs.land_raw_tables(spark, root)
    jobs.write_marts_by_year(spark, root)
    lines = spark.read.parquet(f"{root}/order_details.parquet")
    assert bag(spark.read.parquet(landing.path("Sales/order_details")).collect()) == bag(lines.collect())
    stored = spark.read.parquet(marts.path("fact_sales")).drop("order_year")
    assert bag(stored.collect()) == bag(jobs.build_fact_sales(spark, root).collect())


def test_an_unfinished_table_is_not_read(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    tables.replace("t", spark.range(3))
    assert tables.read("t").count() == 3
    (tmp_path / "t" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        tables.read("t")


def test_a_missing_column_fails_the_read(spark, tmp_path):
    from marginlens.sources.raw import source_scan
    lines = spark.read.parquet(f"{data('sf0.001')}/order_details.parquet")
    lines.drop("UnitPrice").write.parquet(str(tmp_path / "order_details.parquet"))
    with pytest.raises(ValueError, match="UnitPrice"):
        source_scan(spark, str(tmp_path), "order_details")
