"""A small sales database made up for these tests, whose answers were worked out by hand.

Eight order lines exercise every cost path: before all history, in a gap
between periods, on inclusive bounds, in an open-ended period and after the
last period closed. The dirty variants change one thing each.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest

from marginlens import jobs
from marginlens.plans import baskets
from marginlens.schemas import RAW_TABLES, raw_schema


def d(text):
    return dt.datetime.fromisoformat(text)


BASE = {
    "product_categories": [dict(ProductCategoryID=1, Name="Bikes"), dict(ProductCategoryID=2, Name="Accessories")],
    "product_subcategories": [
        dict(ProductSubcategoryID=10, ProductCategoryID=1, Name="Road"),
        dict(ProductSubcategoryID=11, ProductCategoryID=1, Name="Mountain"),
        dict(ProductSubcategoryID=20, ProductCategoryID=2, Name="Helmets")],
    "products": [
        dict(ProductID=1, Name="Road A", ProductNumber="P1", ProductSubcategoryID=10),
        dict(ProductID=2, Name="Mountain B", ProductNumber="P2", ProductSubcategoryID=11),
        dict(ProductID=3, Name="Helmet C", ProductNumber="P3", ProductSubcategoryID=20),
        dict(ProductID=4, Name="Helmet D", ProductNumber="P4", ProductSubcategoryID=20),
        dict(ProductID=5, Name="Bolt E", ProductNumber="P5", ProductSubcategoryID=None)],
    "territories": [
        dict(TerritoryID=1, Name="Northwest", Group="North America", CountryRegionCode="US"),
        dict(TerritoryID=2, Name="France", Group="Europe", CountryRegionCode="FR")],
    "sales_people": [dict(BusinessEntityID=100, TerritoryID=1), dict(BusinessEntityID=101, TerritoryID=2)],
    "stores": [dict(BusinessEntityID=200, Name="Alpha", SalesPersonID=100),
               dict(BusinessEntityID=201, Name="Beta", SalesPersonID=101),
               dict(BusinessEntityID=202, Name="Alpha", SalesPersonID=101)],
    "sales_customers": [dict(CustomerID=1, StoreID=200), dict(CustomerID=2, StoreID=201),
                        dict(CustomerID=3, StoreID=None), dict(CustomerID=4, StoreID=202)],
    "special_offers": [dict(SpecialOfferID=1, DiscountPct=Decimal("0")),
                       dict(SpecialOfferID=2, DiscountPct=Decimal("0.10")),
                       dict(SpecialOfferID=3, DiscountPct=Decimal("0.40"))],
    "order_headers": [
        dict(SalesOrderID=1, OrderDate=d("2011-12-15"), CustomerID=1, TerritoryID=1),
        dict(SalesOrderID=2, OrderDate=d("2012-07-15"), CustomerID=2, TerritoryID=2),
        dict(SalesOrderID=3, OrderDate=d("2012-12-31"), CustomerID=3, TerritoryID=1),
        dict(SalesOrderID=4, OrderDate=d("2013-01-01"), CustomerID=4, TerritoryID=1),
        dict(SalesOrderID=5, OrderDate=d("2013-07-10"), CustomerID=3, TerritoryID=2)],
    "cost_history": [
        dict(ProductID=1, StartDate=d("2012-01-01"), EndDate=d("2012-12-31"), StandardCost=Decimal(600)),
        dict(ProductID=1, StartDate=d("2013-01-01"), EndDate=None, StandardCost=Decimal(700)),
        dict(ProductID=2, StartDate=d("2012-01-01"), EndDate=d("2012-06-30"), StandardCost=Decimal(400)),
        dict(ProductID=2, StartDate=d("2012-09-01"), EndDate=d("2012-12-31"), StandardCost=Decimal(450)),
        dict(ProductID=3, StartDate=d("2012-01-01"), EndDate=None, StandardCost=Decimal(10)),
        dict(ProductID=4, StartDate=d("2012-01-01"), EndDate=None, StandardCost=Decimal(18))],
    "list_price_history": [],
    "order_details": [
        dict(SalesOrderDetailID=i, SalesOrderID=o, ProductID=p, SpecialOfferID=s, OrderQty=q,
             UnitPrice=Decimal(price), UnitPriceDiscount=Decimal(disc))
        for i, o, p, s, q, price, disc in [
            (1, 1, 1, 1, 1, "1000", "0"), (2, 2, 2, 3, 2, "500", "0.40"), (3, 3, 1, 1, 1, "1000", "0"),
            (4, 3, 3, 1, 10, "30", "0"), (5, 4, 1, 2, 1, "1000", "0.10"), (6, 4, 4, 2, 12, "20", "0"),
            (7, 5, 2, 1, 1, "500", "0"), (8, 5, 3, 2, 2, "30", "0.10")]],
}

LOADED = d("2024-08-05")


def write_tables(spark, root, tables):
    for name in RAW_TABLES:
        schema = raw_schema(name)
        rows = []
        for row in tables.get(name, []):
            full = {"ModifiedDate": LOADED, "_extracted_at": LOADED, **row}
            rows.append(tuple(full.get(f.name) for f in schema.fields))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), BASE)


def variant(spark, tmp_path, **changes):
    tables = {k: [dict(r) for r in v] for k, v in BASE.items()}
    for name, fn in changes.items():
        tables[name] = fn(tables[name])
    return write_tables(spark, str(tmp_path / "raw"), tables)


def test_fact_costs_stores_and_measures(spark, golden):
    rows = {r.sales_order_detail_id: r for r in jobs.build_fact_sales(spark, golden).collect()}
    assert len(rows) == 8
    cost = {i: int(r.standard_cost) for i, r in rows.items()}
    assert cost == {1: 700, 2: 450, 3: 600, 4: 10, 5: 700, 6: 18, 7: 450, 8: 10}
    store = {i: r.store_id for i, r in rows.items()}
    assert store == {1: 200, 2: 201, 3: -1, 4: -1, 5: 202, 6: 202, 7: -1, 8: -1}
    revenue = {i: r.net_revenue for i, r in rows.items()}
    assert revenue == {1: 1000, 2: 600, 3: 1000, 4: 300, 5: 900, 6: 240, 7: 500, 8: 54}
    margin = {i: round(r.gross_margin_pct, 6) for i, r in rows.items()}
    assert margin == {1: 0.3, 2: -0.5, 3: 0.4, 4: 0.666667, 5: 0.222222, 6: 0.1, 7: 0.1, 8: 0.62963}


def test_point_in_time_cost_alone(spark, golden):
    rows = {r.sales_order_detail_id: r.standard_cost for r in jobs.point_in_time_cost(spark, golden).collect()}
    assert rows[1] is None and rows[2] is None and rows[7] is None  # the fallback is not applied
    assert rows[5] == 700 and rows[3] == 600


def test_headline_figures(spark, golden):
    k = jobs.executive_kpis(spark, golden).first()
    assert (k.lines, k.orders, k.products, k.units) == (8, 5, 4, 30)
    assert (k.revenue, k.cost, k.profit) == (4594, 3686, 908)
    assert round(k.margin_pct, 6) == 0.197649 and round(k.avg_line_margin_pct, 6) == 0.239815


def test_profitability_and_quadrants(spark, golden):
    prof = {r.product_id: (r.units, r.revenue, round(r.margin_pct, 6))
            for r in jobs.product_profitability(spark, golden).collect()}
    assert prof == {1: (3, 2900, 0.310345), 2: (3, 1100, -0.227273), 3: (12, 354, 0.661017), 4: (12, 240, 0.1)}
    th = jobs.quadrant_thresholds(spark, golden).first()
    assert th.mean_units == 7.5 and round(th.mean_margin_pct, 6) == 0.211022
    quad = {r.product_id: r.quadrant for r in jobs.volume_margin_quadrants(spark, golden).collect()}
    assert quad == {1: "niche", 2: "dog", 3: "star", 4: "cash_cow"}
    assert [r.product_id for r in jobs.quadrant_members(spark, golden, "dog").collect()] == [2]


def test_pareto(spark, golden):
    curve = sorted(jobs.pareto_curve(spark, golden).collect(), key=lambda r: r.position)
    assert [r.cumulative_revenue for r in curve] == [2900, 4000, 4354, 4594]
    s = jobs.pareto_summary(spark, golden).first()
    assert (s.products, s.products_to_share, s.fraction) == (4, 2, 0.5)


def test_regions_channels_and_discounts(spark, golden):
    share = {r.territory_group: r.revenue for r in jobs.regional_revenue_share(spark, golden).collect()}
    assert share == {"Online": 1854, "Europe": 1740, "North America": 1000}
    chan = {r.channel: (r.revenue, r.profit) for r in jobs.channel_performance(spark, golden).collect()}
    assert chan == {"online": (1854, 684), "store": (2740, 224)}
    assert len(jobs.store_performance(spark, golden).collect()) == 4  # the two Alphas stay apart
    bands = {r.band: (r.lines, r.orders) for r in jobs.discount_bands(spark, golden).collect()}
    assert bands == {"0": (5, 4), "0-10": (2, 2), "30-40": (1, 1)}
    disc = {r.category: (round(r.avg_discount, 6), round(r.avg_discount_when_discounted, 6))
            for r in jobs.discount_by_category(spark, golden).collect()}
    assert disc == {"Bikes": (0.1, 0.25), "Accessories": (0.033333, 0.1)}
    impact = {r.category: (round(r.margin_pct_discounted, 6), round(r.margin_pct_full_price, 6))
              for r in jobs.discount_margin_impact(spark, golden).collect()}
    assert impact == {"Bikes": (-0.066667, 0.3), "Accessories": (0.62963, 0.414815)}


def by(df, *columns, digits=6):
    """Rows of ``df`` as sorted tuples of the named columns, fractions rounded."""
    rows = [tuple(round(v, digits) if isinstance(v, float) else v for v in (r[c] for c in columns)) for r in df.collect()]
    return sorted(rows, key=lambda row: [(v is None, v) for v in row])


def test_months_against_the_year_before(spark, golden):
    assert by(jobs.monthly_revenue_yoy(spark, golden), "order_year", "order_month", "revenue", "prior_year_revenue") == [
        (2011, 12, 1000, None), (2012, 7, 600, None), (2012, 12, 1300, 1000), (2013, 1, 1140, None), (2013, 7, 554, 600)]
    assert by(jobs.margin_trend(spark, golden), "order_year", "order_month", "revenue", "cost", "profit", "margin_pct") == [
        (2011, 12, 1000, 700, 300, 0.3), (2012, 7, 600, 900, -300, -0.5), (2012, 12, 1300, 700, 600, 0.461538),
        (2013, 1, 1140, 916, 224, 0.196491), (2013, 7, 554, 470, 84, 0.151625)]
    assert by(jobs.category_margin_trend(spark, golden), "category", "order_year", "order_month", "revenue", "profit") == [
        ("Accessories", 2012, 12, 300, 200), ("Accessories", 2013, 1, 240, 24), ("Accessories", 2013, 7, 54, 34),
        ("Bikes", 2011, 12, 1000, 300), ("Bikes", 2012, 7, 600, -300), ("Bikes", 2012, 12, 1000, 400),
        ("Bikes", 2013, 1, 900, 200), ("Bikes", 2013, 7, 500, 50)]


def test_products_ranked(spark, golden):
    assert by(jobs.product_revenue_ranking(spark, golden), "rank", "product_id", "product_name", "revenue") == [
        (1, 1, "Road A", 2900), (2, 2, "Mountain B", 1100), (3, 3, "Helmet C", 354), (4, 4, "Helmet D", 240)]
    assert by(jobs.margin_extremes(spark, golden), "side", "rank", "product_id") == [
        ("highest", 1, 3), ("highest", 2, 1), ("highest", 3, 4), ("highest", 4, 2),
        ("lowest", 1, 2), ("lowest", 2, 4), ("lowest", 3, 1), ("lowest", 4, 3)]
    assert by(jobs.pareto_by_category(spark, golden), "category", "products", "products_to_80", "fraction", "total_revenue") == [
        ("Accessories", 2, 2, 1.0, 594), ("Bikes", 2, 2, 1.0, 4000)]


def test_quadrants_use_the_means_of_their_year(spark, golden):
    found = by(jobs.yearly_quadrants(spark, golden), "order_year", "product_id", "units", "quadrant")
    assert found[1:] == [(2012, 1, 1, "niche"), (2012, 2, 2, "dog"), (2012, 3, 10, "star"),
                         (2013, 1, 1, "dog"), (2013, 2, 1, "dog"), (2013, 3, 2, "niche"), (2013, 4, 12, "cash_cow")]
    assert found[0] == (2011, 1, 1, "star")  # alone in its year, it equals both means


def test_sales_people_stores_and_offers(spark, golden):
    assert by(jobs.sales_person_performance(spark, golden), "person_id", "stores", "revenue", "cost", "profit", "margin_pct") == [
        (100, 1, 1000, 700, 300, 0.3), (101, 2, 1740, 1816, -76, -0.043678)]
    assert by(jobs.top_stores_per_territory(spark, golden), "territory_id", "rank", "store_id", "revenue") == [
        (-1, 1, -1, 1854), (1, 1, 200, 1000), (2, 1, 202, 1140), (2, 2, 201, 600)]
    assert by(jobs.discount_cost_by_offer(spark, golden), "special_offer_id", "lines", "discounted_lines", "mismatched_lines",
              "discount_given", "revenue", "profit") == [
        (1, 4, 0, 0, 0, 2800, 950), (2, 3, 2, 1, 106, 1194, 258), (3, 1, 1, 0, 400, 600, -300)]
    assert by(jobs.territory_mismatch_orders(spark, golden), "sales_order_id", "store_id", "header_territory_id",
              "store_territory_id") == [(4, 202, 1, 2)]


def test_slice_and_calendar(spark, golden):
    assert by(jobs.slice_sales(spark, golden, "Bikes", 2012), "sales_order_detail_id", "product_name", "store_name", "territory_name") == [
        (2, "Mountain B", "Beta", "France"), (3, "Road A", "Online", "Online")]
    days = by(jobs.build_dim_date(spark, golden), "date_day", "year", "quarter", "month")
    assert len(days) == 365 + 366 + 365
    assert days[0] == (dt.date(2011, 1, 1), 2011, 1, 1) and days[-1] == (dt.date(2013, 12, 31), 2013, 4, 12)


def test_list_prices_realised(spark, tmp_path):
    """Product 1 has no list price in 2011, product 3 two of them on 2012-12-31."""
    def prices(_):
        return [dict(ProductID=1, StartDate=d("2012-01-01"), EndDate=None, ListPrice=Decimal(1250)),
                dict(ProductID=3, StartDate=d("2012-01-01"), EndDate=d("2012-12-31"), ListPrice=Decimal(40)),
                dict(ProductID=3, StartDate=d("2012-12-31"), EndDate=None, ListPrice=Decimal(50))]
    root = variant(spark, tmp_path, list_price_history=prices)
    assert by(jobs.price_realisation(spark, root), "product_id", "lines", "list_value", "invoiced_value", "realisation") == [
        (1, 2, 2500, 1900, 0.76), (3, 1, 100, 54, 0.54)]


def test_line_versions_and_totals(spark, tmp_path):
    def change(rows):
        for row, total in zip(rows, ("999.99", "1000", "1000"), strict=False):
            row["LineTotal"] = Decimal(total)
        return rows + [dict(rows[0], OrderQty=2, LineTotal=None, ModifiedDate=d("2024-09-01")), dict(rows[3])]
    root = variant(spark, tmp_path, order_details=change)
    latest = by(jobs.latest_line_versions(spark, root), "SalesOrderDetailID", "OrderQty")
    assert latest == [(1, 2), (2, 2), (3, 1), (4, 10), (5, 1), (6, 12), (7, 1), (8, 2)]
    assert by(jobs.line_total_mismatches(spark, root), "sales_order_detail_id", "line_total", "expected", "difference") == [
        (2, 1000, 600, 400)]


def test_products_bought_together(spark, golden):
    """Orders {1}, {2}, {1, 3}, {1, 4} and {2, 3}: 1 and 3 meet less often than by chance."""
    assert by(jobs.products_bought_together(spark, golden), "product_id", "rank", "companion_id", "shared_orders", "excess_orders", "lift") == [
        (1, 1, 4, 1, 0.4, 1.666667), (2, 1, 3, 1, 0.2, 1.25), (3, 1, 2, 1, 0.2, 1.25), (4, 1, 1, 1, 0.4, 1.666667)]


def test_pairs_of_products_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", 2)
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2)], "sales_order_id long, product_id long")
    plan = baskets.products_bought_together(lines)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(first#\d+L, second#\d+L, 4\)", plan)  # 7 pairs


def test_demand_forecast(spark, golden):
    """Nothing sold from February to April 2013, as a year earlier: last year's months predict the quarter up to July.

    That quarter had products 2 and 3 in July, which a blend of 126/309 of the yearly mean fits best.
    """
    rows = {(r.product_id, r.order_year, r.order_month): (r.units, round(r.predicted_units, 6))
            for r in jobs.forecast_product_demand(spark, golden).collect()}
    assert len(rows) == 4 * 6
    assert rows[2, 2013, 7] == (1, 2) and rows[3, 2013, 7] == (2, 0) and rows[4, 2013, 5] == (0, 0)
    assert rows[1, 2013, 8] == (None, round(126 / 309 / 6, 6)) and rows[3, 2013, 10] == (None, round(126 / 309, 6))


def test_only_rows_that_pass_are_published(spark, tmp_path):
    def change(rows):
        for row in rows:
            row["LineTotal"] = Decimal(1)
        rows[2]["LineTotal"] = None
        rows[3]["UnitPriceDiscount"] = Decimal("1.5")
        return rows + [dict(rows[0], ModifiedDate=d("2024-01-01")), dict(rows[1])]
    root = variant(spark, tmp_path, order_details=change)
    for _ in range(2):  # the second run replaces what the first one stored
        assert by(jobs.publish_checked_fact(spark, root), "outcome", "rows", "net_revenue", "profit") == [
            ("missing_value", 1, 1000, 400), ("out_of_range", 1, -150, -250), ("published", 6, 3294, 308),
            ("repeat", 1, 600, -300), ("superseded", 1, 1000, 300)]
    store = jobs.output_set(spark, "checked_fact", root)
    assert by(store.read("checked_fact"), "sales_order_detail_id") == [(1,), (2,), (5,), (6,), (7,), (8,)]


def test_later_costs_restate_earlier_sales(spark, tmp_path):
    """The cost of 2013 also prices the sale of 2011, which no period covers."""
    def dated(rows):
        return [dict(r, ModifiedDate=d("2024-01-01" if r["StandardCost"] == 700 else "2013-01-01")) for r in rows]
    root = variant(spark, tmp_path, cost_history=dated)
    assert by(jobs.restate_product_costs(spark, root), "order_year", "product_id", "lines_before", "lines_after", "cost_before",
              "cost_after", "profit_before", "profit_after") == [
        (2011, 1, 1, 1, 600, 700, 400, 300), (2013, 1, 1, 1, 600, 700, 300, 200)]
    stored, rebuilt = jobs.output_set(spark, "restated_fact", root).read("fact_sales"), jobs.build_fact_sales(spark, root)
    assert stored.exceptAll(rebuilt).count() == rebuilt.exceptAll(stored).count() == 0


def test_shared_boundary_doubles_a_line(spark, tmp_path):
    def shift(rows):
        rows[1]["StartDate"] = d("2012-12-31")
        return rows
    root = variant(spark, tmp_path, cost_history=shift)
    assert jobs.build_fact_sales(spark, root).count() == 9
    assert [r.sales_order_detail_id for r in jobs.check_unique(spark, root).collect()] == []
    report = {(r.model, r.test, r.column_name): r.failures for r in jobs.run_quality_checks(spark, root).collect()}
    assert report[("fact_sales", "unique", "sales_order_detail_id")] == 1
    pairs = jobs.overlapping_cost_periods(spark, root).collect()
    assert [(p.product_id, p.cost_a, p.cost_b) for p in pairs] == [(1, 600, 700)]


def test_order_at_noon_falls_back(spark, tmp_path):
    def noon(rows):
        rows[2]["OrderDate"] = d("2012-12-31T12:00:00")
        return rows
    root = variant(spark, tmp_path, order_headers=noon)
    rows = {r.sales_order_detail_id: r.standard_cost for r in jobs.build_fact_sales(spark, root).collect()}
    assert rows[3] == 700
    fallback = {r.sales_order_detail_id for r in jobs.fallback_cost_lines(spark, root).collect()}
    assert fallback == {1, 2, 3, 7}


def test_null_start_period_wins_the_fallback(spark, tmp_path):
    def add(rows):
        return rows + [dict(ProductID=2, StartDate=None, EndDate=None, StandardCost=Decimal(999))]
    root = variant(spark, tmp_path, cost_history=add)
    rows = {r.sales_order_detail_id: r.standard_cost for r in jobs.build_fact_sales(spark, root).collect()}
    assert rows[2] == 999 and rows[7] == 999


def test_missing_history_and_free_line(spark, tmp_path):
    def drop4(rows):
        return [r for r in rows if r["ProductID"] != 4]

    def free(rows):
        rows[0]["UnitPriceDiscount"] = Decimal(1)
        return rows
    root = variant(spark, tmp_path, cost_history=drop4, order_details=free)
    rows = {r.sales_order_detail_id: r for r in jobs.build_fact_sales(spark, root).collect()}
    assert rows[6].standard_cost is None and rows[6].profit is None and rows[6].gross_margin_pct is None
    assert rows[1].net_revenue == 0 and rows[1].gross_margin_pct is None
    reasons = {r.sales_order_detail_id: r.reason for r in jobs.uncosted_lines(spark, root).collect()}
    assert reasons == {6: "no_history"}
    assert jobs.check_pct_range(spark, root).count() == 0


def test_dangling_subcategory_is_not_carried(spark, tmp_path):
    def dangle(rows):
        rows[4]["ProductSubcategoryID"] = 99
        return rows
    root = variant(spark, tmp_path, products=dangle)
    row = [r for r in jobs.build_dim_product(spark, root).collect() if r.product_id == 5][0]
    assert row.product_subcategory_id is None and row.product_category_name is None


def test_discount_above_one_fails_the_range_check_twice(spark, tmp_path):
    def deep(rows):
        rows[0]["UnitPriceDiscount"] = Decimal("1.5")
        return rows
    root = variant(spark, tmp_path, order_details=deep)
    line = [r for r in jobs.build_fact_sales(spark, root).collect() if r.sales_order_detail_id == 1][0]
    assert line.net_revenue == -500 and round(line.gross_margin_pct, 6) == 2.4
    assert sorted(r.column_name for r in jobs.check_pct_range(spark, root).collect()) == \
        ["gross_margin_pct", "unit_price_discount"]


def test_unknown_product_keeps_the_line(spark, tmp_path):
    def unknown(rows):
        rows[7]["ProductID"] = 99
        return rows
    root = variant(spark, tmp_path, order_details=unknown)
    line = [r for r in jobs.build_fact_sales(spark, root).collect() if r.sales_order_detail_id == 8][0]
    assert line.standard_cost is None
    assert [(r.sales_order_detail_id, r.product_id) for r in jobs.check_relationship(spark, root).collect()] == [(8, 99)]


def test_missing_header_becomes_online_without_date(spark, tmp_path):
    root = variant(spark, tmp_path, order_headers=lambda rows: [r for r in rows if r["SalesOrderID"] != 1])
    line = [r for r in jobs.build_fact_sales(spark, root).collect() if r.sales_order_detail_id == 1][0]
    assert line.order_date is None and line.standard_cost == 700 and line.store_id == -1
    report = {(r.model, r.test, r.column_name): r.failures for r in jobs.run_quality_checks(spark, root).collect()}
    assert report[("fact_sales", "not_null", "order_date")] == 1
    assert [r.sales_order_detail_id for r in jobs.orphan_order_lines(spark, root).collect()] == [1]


def test_store_without_sales_person_keeps_its_row(spark, tmp_path):
    def clear(rows):
        rows[1]["SalesPersonID"] = None
        return rows
    root = variant(spark, tmp_path, stores=clear)
    store = [r for r in jobs.build_dim_store(spark, root).collect() if r.store_id == 201][0]
    assert store.territory_id is None and store.territory_group is None
    report = {(r.model, r.test, r.column_name): r.failures for r in jobs.run_quality_checks(spark, root).collect()}
    failing = [k for k, v in report.items() if k[0] == "dim_store" and v > 0]
    assert sorted(c for _, _, c in failing) == ["country_region_code", "territory_group", "territory_id",
                                                "territory_name"]


def test_shares_within_groups_of_negative_revenue(spark):
    """Ten products, or stores, at -1 each: the first one already has more than 0.8 of the total before it."""
    from decimal import Decimal
    from marginlens.plans import analytics
    sales = spark.createDataFrame([(i, i, Decimal(-1), Decimal(0), Decimal(-1)) for i in range(10)],
                                  "product_id long, store_id long, net_revenue decimal(37,8), total_cost decimal(30,4), profit decimal(38,8)")
    products = spark.range(10).selectExpr("id AS product_id", "'a' AS product_category_name")
    stores = spark.range(10).selectExpr("id AS store_id", "1L AS territory_id")
    [row] = analytics.pareto_by_category(sales, products).collect()
    assert (row.products, row.products_to_80) == (10, 1)
    [row] = analytics.store_concentration(sales, stores).collect()
    assert (row.stores, row.stores_to_share) == (10, 1)
