"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job builds its plan from the raw tables under ``root`` (read with their
declared schemas) and returns a lazy DataFrame; nothing runs until the caller
acts on it, except jobs whose purpose is to store data (builds, landings,
streams), which write before returning what they stored.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens import session as SE
from marginlens.operators import quality as QO
from marginlens.operators import temporal as T
from marginlens.operators.saved import saved
from marginlens.plans import analytics as A
from marginlens.plans import approx as AP
from marginlens.plans import baskets as BK
from marginlens.plans import build as B
from marginlens.plans import checked_fact as CF
from marginlens.plans import customers as CU
from marginlens.plans import diagnostics as D
from marginlens.plans import forecast as FC
from marginlens.plans import models as M
from marginlens.plans import price_histories as PH
from marginlens.plans import pricing as PR
from marginlens.plans import quality_report as Q
from marginlens.plans import restatement as RS
from marginlens.plans import store_ranges as SR
from marginlens.plans.models import StarSchema
from marginlens.plans.staging import stage
from marginlens.sources import landing as L
from marginlens.sources.raw import RawTables
from marginlens.sources.tables import TableFolder, TableSet
from marginlens.streaming import late_headers as LH
from marginlens.streaming import merge as MG
from marginlens.streaming import order_lines as S


def star_schema(spark: SparkSession, root: str) -> StarSchema:
    """The star schema over the raw tables in ``root``."""
    return StarSchema(RawTables(spark, root))


# ------------------------------------------------------------------ models

def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact priced at the cost valid on the order date."""
    return star_schema(spark, root).fact_sales


def build_int_sales_order_with_cost(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with order, cost, offer and store attributes, before measures."""
    return star_schema(spark, root).int_sales_order_with_cost


def build_int_product(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its subcategory and category."""
    return star_schema(spark, root).int_product


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return star_schema(spark, root).dim_product


def build_dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension with the Online member."""
    return star_schema(spark, root).dim_store


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every year with dated sales."""
    return star_schema(spark, root).dim_date


def point_in_time_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with the cost periods valid on its order date, no fallback."""
    return star_schema(spark, root).point_in_time_cost()


def latest_cost_per_product(spark: SparkSession, root: str) -> DataFrame:
    """The fallback cost: per product, the cost of its latest-starting period."""
    history = star_schema(spark, root).staged("stg_product_cost_history")
    return T.latest_per_key(history, "product_id", "start_date", "product_standard_cost",
                            "start_date", "last_known_standard_cost")


# ------------------------------------------------------------------ reports

def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all sales: lines, orders, products, units, revenue, cost, profit, margins."""
    return A.executive_kpis(star_schema(spark, root).fact_sales)


def monthly_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month beside the same month a year earlier."""
    return A.monthly_revenue_yoy(star_schema(spark, root).fact_sales)


def margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit and gross margin per calendar month."""
    return A.margin_trend(star_schema(spark, root).fact_sales)


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost, profit and margins per product."""
    return A.product_profitability(star_schema(spark, root).fact_sales)


def product_margin_entry(spark: SparkSession, root: str) -> DataFrame:
    """From raw tables straight to margin per product, in one call, without stored marts."""
    return A.product_profitability(star_schema(spark, root).fact_sales)


def product_revenue_ranking(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked, with names."""
    star = star_schema(spark, root)
    return A.product_revenue_ranking(star.fact_sales, star.dim_product, n)


def margin_extremes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest and the ``n`` with the lowest gross margin."""
    return A.margin_extremes(star_schema(spark, root).fact_sales, n)


def category_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by category and subcategory with subtotals and a grand total."""
    star = star_schema(spark, root)
    return A.category_revenue_rollup(star.fact_sales, star.dim_product)


def category_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin per product category and calendar month."""
    star = star_schema(spark, root)
    return A.category_margin_trend(star.fact_sales, star.dim_product)


def discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean line discount per category, over all lines and over discounted lines."""
    star = star_schema(spark, root)
    return A.discount_by_category(star.fact_sales, star.dim_product)


def discount_margin_impact(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin per category of discounted against full-price lines."""
    star = star_schema(spark, root)
    return A.discount_margin_impact(star.fact_sales, star.dim_product)


def discount_bands(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders, revenue and margin per band of line discount."""
    return A.discount_bands(star_schema(spark, root).fact_sales)


def discount_cost_by_offer(spark: SparkSession, root: str) -> DataFrame:
    """Per special offer: lines, discounted and mismatched lines, discount given, margin."""
    return A.discount_cost_by_offer(star_schema(spark, root).int_sales_order_with_cost)


def quadrant_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per product and mean product margin: the quadrant threshold lines."""
    return A.quadrant_thresholds(A.product_profitability(star_schema(spark, root).fact_sales))


def volume_margin_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Every sold product as star, cash_cow, niche or dog by volume and margin."""
    return A.volume_margin_quadrants(A.product_profitability(star_schema(spark, root).fact_sales))


def quadrant_members(spark: SparkSession, root: str, quadrant: str = "star") -> DataFrame:
    """The products of one quadrant; thresholds stay those of all products."""
    quadrants = A.volume_margin_quadrants(A.product_profitability(star_schema(spark, root).fact_sales))
    return A.quadrant_members(quadrants, quadrant)


def yearly_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Quadrant of each product within each order year, with that year's means."""
    return A.yearly_quadrants(star_schema(spark, root).fact_sales)


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    """Products by falling revenue with running revenue and cumulative share."""
    return A.pareto_curve(star_schema(spark, root).fact_sales)


def pareto_summary(spark: SparkSession, root: str, share: float = 0.8) -> DataFrame:
    """How many products, and what fraction, make up ``share`` of revenue."""
    return A.pareto_summary(A.pareto_curve(star_schema(spark, root).fact_sales), share)


def pareto_by_category(spark: SparkSession, root: str, share: float = 0.8) -> DataFrame:
    """Per category, how many products make up ``share`` of its revenue."""
    star = star_schema(spark, root)
    return A.pareto_by_category(star.fact_sales, star.dim_product, share)


def regional_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and margin per territory group, territory and store with subtotals."""
    star = star_schema(spark, root)
    return A.regional_decomposition(star.fact_sales, star.dim_store)


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and margin per store; Online counts as one store."""
    star = star_schema(spark, root)
    return A.store_performance(star.fact_sales, star.dim_store)


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and margin of the online channel against all stores."""
    return A.channel_performance(star_schema(spark, root).fact_sales)


def regional_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each territory group's revenue and share of all revenue."""
    star = star_schema(spark, root)
    return A.regional_revenue_share(star.fact_sales, star.dim_store)


def top_stores_per_territory(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue stores of each territory."""
    star = star_schema(spark, root)
    return A.top_stores_per_territory(star.fact_sales, star.dim_store, n)


def sales_person_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and margin through each sales person's stores, beside the quota."""
    star = star_schema(spark, root)
    return A.sales_person_performance(star.fact_sales, star.dim_store, star.staged("stg_sales_person"))


def slice_sales(spark: SparkSession, root: str, category: str = "Frames", year: int = 2023) -> DataFrame:
    """Fact lines of one product category and order year, with product and store names."""
    star = star_schema(spark, root)
    return A.slice_sales(star.fact_sales, star.dim_product, star.dim_store, category, year)


# ------------------------------------------------------------------ diagnostics

def overlapping_cost_periods(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of cost periods of one product that share an instant and double-count lines."""
    return D.overlapping_cost_periods(star_schema(spark, root).staged("stg_product_cost_history"))


def fallback_cost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines priced at the latest known cost because no period covered their order date."""
    return D.fallback_cost_lines(star_schema(spark, root).costed_lines)


def uncosted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines without a unit cost, with the reason and the revenue left uncosted."""
    return D.uncosted_lines(star_schema(spark, root).costed_lines)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines whose order has no header."""
    raw = RawTables(spark, root)
    return D.orphan_order_lines(raw.order_details, raw.order_headers)


def line_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose stored total disagrees with price x quantity x (1 - discount)."""
    return D.line_total_mismatches(RawTables(spark, root).order_details)


def territory_mismatch_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store orders whose header territory differs from the store's reporting territory."""
    star = star_schema(spark, root)
    return D.territory_mismatch_orders(star.raw.order_headers, star.raw.sales_customers, star.dim_store)


def latest_line_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current version per order line id: loader repeats and superseded versions dropped."""
    return D.latest_line_versions(RawTables(spark, root).order_details)


def price_realisation(spark: SparkSession, root: str) -> DataFrame:
    """Per product, invoiced value against the list price valid on each order date."""
    star = star_schema(spark, root)
    return D.price_realisation(star.raw.order_details, star.raw.order_headers,
               star.staged("stg_product_list_price_history"), star.options.history)


# ------------------------------------------------------------------ checks

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines with a NULL mandatory column, one row per (line, column)."""
    return Q.check_not_null_lines(star_schema(spark, root).staged("stg_sales_order_detail"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order line ids found in more than one staged line."""
    return QO.check_unique(star_schema(spark, root).staged("stg_sales_order_detail"), "sales_order_detail_id")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Priced order lines whose product id is not in the catalogue."""
    star = star_schema(spark, root)
    return QO.check_relationship(star.int_sales_order_with_cost, "product_id", star.raw.products, "ProductID") \
        .select("sales_order_detail_id", "product_id")


def check_pct_range(spark: SparkSession, root: str) -> DataFrame:
    """Fact margins above 1 and line discounts outside [0, 1]."""
    return Q.check_pct_range(star_schema(spark, root).fact_sales)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """All declared checks on the staged, intermediate and mart models.

    The priced order lines, shared by the intermediate model and the fact, are
    saved once by column, so each check reads only what it looks at.
    """
    star = star_schema(spark, root)
    costed = saved(star.costed_lines)
    int_sales = M.int_sales_order_with_cost(costed)
    models = {m: star.staged(m) for m in Q.LANDED_MODELS if m.startswith("stg_")}
    models.update({"int_product": star.int_product, "int_sales_order_with_cost": int_sales,
                   "fact_sales": M.fact_sales(int_sales), "dim_product": star.dim_product,
                   "dim_store": star.dim_store})
    return Q.quality_report(models)


# ------------------------------------------------------------------ staging

def _staged(spark: SparkSession, root: str, model: str) -> DataFrame:
    return star_schema(spark, root).staged(model)


def stage_product(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_product model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_product")


def stage_product_category(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_product_category model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_product_category")


def stage_product_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_product_subcategory model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_product_subcategory")


def stage_product_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_product_cost_history model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_product_cost_history")


def stage_product_list_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_product_list_price_history model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_product_list_price_history")


def stage_sales_customer(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_customer model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_customer")


def stage_sales_order_header(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_order_header model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_order_header")


def stage_sales_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_order_detail model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_order_detail")


def stage_sales_person(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_person model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_person")


def stage_sales_special_offer(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_special_offer model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_special_offer")


def stage_sales_store(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_store model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_store")


def stage_sales_territory(spark: SparkSession, root: str) -> DataFrame:
    """The staged stg_sales_territory model: raw columns renamed and selected, rows unchanged."""
    return _staged(spark, root, "stg_sales_territory")


# ------------------------------------------------------------------ stored outputs

def land_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy every raw table into the landing folder under its source namespace."""
    return L.land_raw_tables(spark, root, output_tables(spark, "landing", root))


def publish_staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Register staged and intermediate models as SQL views; count each through SQL."""
    return B.view_row_counts(spark, B.publish_views(star_schema(spark, root)))


def build_sales_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and store the marts from the raw tables; ``(mart, rows)`` of the stored marts."""
    return B.build_marts(star_schema(spark, root), output_set(spark, "marts", root))


def rebuild_after_interruption(spark: SparkSession, root: str) -> DataFrame:
    """Run the mart build again after a stopped one; the result equals a clean build.

    A stopped build leaves the earlier marts in place and its own rows where no
    reader looks; the rerun starts from scratch and overwrites them.
    """
    return build_sales_marts(spark, root)


def write_marts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Store the marts, the fact partitioned by order year."""
    return B.write_marts_by_year(star_schema(spark, root), output_tables(spark, "marts_by_year", root))


def output_tables(spark: SparkSession, job: str, root: str) -> TableFolder:
    """The folder of tables that ``job`` keeps for one source folder."""
    return TableFolder(spark, f"{SE.output_dir(spark)}/{job}/{output_key(root)}")


def output_set(spark: SparkSession, job: str, root: str) -> TableSet:
    """The tables that ``job`` replaces together for one source folder."""
    return TableSet(spark, f"{SE.output_dir(spark)}/{job}/{output_key(root)}")


def output_key(root: str) -> str:
    """A stable folder name for the outputs derived from one source folder.

    Outputs of different source folders never mix, and a rerun on the same
    folder finds its earlier outputs (and streaming progress) again.
    """
    name = os.path.basename(os.path.normpath(root)) or "root"
    # A URI names the same folder from every working directory.
    whole = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return f"{name}-{hashlib.sha1(whole.encode()).hexdigest()[:10]}"


# ------------------------------------------------------------------ streaming

# A stream's progress lies beside the output it describes, so the two always agree.
PROGRESS = "_progress"


def stream_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Price order lines as they arrive in ``root`` and append them to a stored fact."""
    tables = output_tables(spark, "stream_fact_sales", root)
    return S.stream_fact_sales(star_schema(spark, root), S.LineStreamSource(root), tables.path("fact_sales"), tables.path(PROGRESS))


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, revenue, profit and margin kept current while lines arrive."""
    progress = output_tables(spark, "stream_monthly_revenue", root).path(PROGRESS)
    return S.stream_monthly_revenue(star_schema(spark, root), S.LineStreamSource(root),
                                    output_set(spark, "stream_monthly_revenue", root), progress)


def stream_line_checks(spark: SparkSession, root: str) -> DataFrame:
    """Line-level checks on arriving lines, failing rows quarantined; failures per check."""
    tables = output_tables(spark, "stream_line_checks", root)
    return S.stream_line_checks(star_schema(spark, root), S.LineStreamSource(root), tables.path("quarantine"), tables.path(PROGRESS))


# ------------------------------------------------------------------ merges

def merge_order_line_updates(spark: SparkSession, root: str) -> DataFrame:
    """Apply the raw order lines as a change feed to a stored fact; returns the stored fact.

    The feed is replayed in batches by modification year, newest first, so
    older versions arrive after newer ones and must not win. Lines without a
    modification date are a batch of their own.
    """
    star = star_schema(spark, root)
    tables = output_set(spark, "merged_fact", root)
    pricer = S.LinePricer(star)
    raw = star.raw.order_details
    modified = F.col("ModifiedDate")
    first, last, undated = raw.agg(F.year(F.min(modified)), F.year(F.max(modified)), F.count_if(modified.isNull())).first()
    try:
        for year in range(last, first - 1, -1) if first is not None else []:
            # A range of dates lets the scan skip files of other years.
            begin, end = (F.make_timestamp_ntz(*[F.lit(x) for x in (y, 1, 1, 0, 0, 0)]) for y in (year, year + 1))
            MG.merge_line_updates(pricer, tables, raw.where((modified >= begin) & (modified < end)))
        if undated:
            MG.merge_line_updates(pricer, tables, raw.where(modified.isNull()))
    finally:
        pricer.close()
    return MG.stored_fact(tables)


# ------------------------------------------------------------------ approximate reports

def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per calendar month (within about 1%)."""
    return AP.approx_distinct_customers_by_month(RawTables(spark, root).order_headers)


def approx_line_margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of line margin per product category."""
    star = star_schema(spark, root)
    return AP.approx_line_margin_quantiles(star.fact_sales, star.dim_product)


def approx_product_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Estimated top ten products by revenue from merged per-task summaries."""
    return AP.approx_product_revenue_ranking(star_schema(spark, root).fact_sales)


# ------------------------------------------------------------------ further reports

def margin_bridge_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in gross profit per product, split into volume, price and cost."""
    return A.margin_bridge_by_year(star_schema(spark, root).fact_sales)


def customer_store_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose store does not exist, with their order counts."""
    raw = RawTables(spark, root)
    return D.customer_store_orphans(raw.sales_customers, raw.stores, raw.order_headers)


def list_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Products whose current list price differs from their open list-price period."""
    raw = RawTables(spark, root)
    return D.list_price_drift(raw.products, raw.list_price_history)


def store_concentration(spark: SparkSession, root: str, share: float = 0.8) -> DataFrame:
    """Per territory, how many stores make up 80 percent of its revenue."""
    star = star_schema(spark, root)
    return A.store_concentration(star.fact_sales, star.dim_store, share)


def offer_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Lines that used an offer outside its dates or quantity limits."""
    star = star_schema(spark, root)
    return D.offer_eligibility(star.int_sales_order_with_cost, star.staged("stg_sales_special_offer"))


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the marts, then store every dashboard table computed from them.

    The order lines are priced once, by the mart build; the nineteen reports
    read the stored marts and replace the earlier ones together.
    """
    marts = output_set(spark, "dashboard_marts", root)
    B.build_marts(star_schema(spark, root), marts)
    return B.refresh_dashboard(B.StoredStar(marts), output_set(spark, "dashboard", root))


def products_bought_together(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per product, the ``n`` products bought with it most often beyond chance."""
    return BK.products_bought_together(star_schema(spark, root).staged("stg_sales_order_detail"), n)


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units per product for the next three months, and the same forecast for the last three known ones."""
    return FC.forecast_product_demand(star_schema(spark, root).fact_sales)


# ------------------------------------------------------------------ checked and restated facts

def publish_checked_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact rows that pass every check, quarantine the rest; rows and revenue per outcome."""
    return CF.publish_checked_fact(star_schema(spark, root).costed_lines, output_set(spark, "checked_fact", root))


def restate_product_costs(spark: SparkSession, root: str, cutoff: str = "2023-06-30 00:00:00") -> DataFrame:
    """Store the fact at the costs known by ``cutoff``, apply the later ones, and report what changed."""
    star = star_schema(spark, root)
    known = F.coalesce(F.col("ModifiedDate") <= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    history = [stage("stg_product_cost_history", star.raw.cost_history.where(part)) for part in (known, ~known)]

    def price(lines: DataFrame, costs: DataFrame) -> DataFrame:
        return M.fact_sales(M.costed_order_lines(lines, star.staged("stg_sales_order_header"), costs,
                                                 star.staged("stg_sales_special_offer"), star.staged("stg_sales_customer")))

    return RS.restate_product_costs(star.staged("stg_sales_order_detail"), *history, price,
                                    output_set(spark, "restated_fact", root))


def refresh_price_histories(spark: SparkSession, root: str) -> DataFrame:
    """Store both price histories free of overlaps and up to date with the catalogue."""
    raw = RawTables(spark, root)
    return PH.refresh_price_histories({name: raw.table(name) for name in PH.HISTORIES}, raw.products,
                                      output_tables(spark, "price_histories", root))


# ------------------------------------------------------------------ customers, prices and ranges

def customers_in_any_period(spark: SparkSession, root: str, periods: DataFrame | None = None) -> DataFrame:
    """Distinct customers of each period (from_date, to_date), by default of every range of whole months.

    The orders are summarised day by day first; all answers come from these summaries.
    """
    tables = output_tables(spark, "customers", root)
    tables.replace(CU.DAILY, CU.summarise_days(RawTables(spark, root).order_headers))
    daily = tables.read(CU.DAILY)
    return CU.customers_in(daily, CU.month_ranges(daily) if periods is None else periods)


def discount_response(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each product's units respond to discounts, against the response that keeps profit."""
    star = star_schema(spark, root)
    return PR.discount_response(star.fact_sales, star.dim_product)


def margin_change_points(spark: SparkSession, root: str, penalty: float = PR.PENALTY) -> DataFrame:
    """When each product's margin moved to a lasting new level, and by how much."""
    return PR.margin_change_points(star_schema(spark, root).fact_sales, penalty)


def store_range_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the ten most profitable products that similar stores sell and it does not."""
    return SR.store_range_gaps(star_schema(spark, root).fact_sales)


def match_lines_to_late_headers(spark: SparkSession, root: str) -> DataFrame:
    """Streamed order lines with their order's date, customer and territory, also where the header comes later."""
    tables = output_tables(spark, "late_headers", root)
    return LH.match_lines_to_late_headers(spark, root, tables.path("lines"), tables.path("_progress"))
