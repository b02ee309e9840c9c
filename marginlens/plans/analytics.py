"""Dashboard reports over the fact: profitability, quadrants, discounts, Pareto, regions.

Every report reads the line-grain fact. Reports keyed by a dimension
attribute first aggregate the fact to product (or store) grain, where
partial aggregation collapses a hot product map-side, and only then join the
much smaller aggregate to the dimension. That aggregate is already
hash-partitioned on the join key, so the join moves only the dimension; Spark
broadcasts the dimension instead when its size is within the broadcast
threshold, at planning or at run time. Sums of money stay exact decimals;
ratios are doubles and are NULL when the denominator is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.measures import margin_aggs, ratio
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ranking import running_total, top_n, top_n_per_group
from marginlens.operators.saved import saved

def _margin(revenue: str = "revenue", profit_col: str = "profit") -> Column:
    return ratio(profit_col, revenue).alias("margin_pct")


def _year_month(ts: str = "order_date") -> list[Column]:
    return [F.year(ts).alias("order_year"), F.month(ts).alias("order_month")]


# ---------------------------------------------------------------- headline KPIs

def executive_kpis(fact: DataFrame) -> DataFrame:
    """One row: lines, orders, products, units, revenue, cost, profit and margins."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sales_order_id").alias("orders"),
        F.countDistinct("product_id").alias("products"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        *margin_aggs(),
        F.avg("gross_margin_pct").alias("avg_line_margin_pct"),
    )
    return agg.select("lines", "orders", "products", "units", "revenue", "cost", "profit",
                      _margin(), "avg_line_margin_pct")


def monthly_revenue_yoy(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month beside the same month one year earlier.

    The prior year is looked up by a range window over the month table, which has
    one row per month with sales, so the fact is read once.
    """
    months = (fact.where(F.col("order_date").isNotNull())
                  .groupBy(*_year_month())
                  .agg(F.sum("net_revenue").alias("revenue")))
    year_before = Window.partitionBy("order_month").orderBy("order_year").rangeBetween(-1, -1)
    return months.select("order_year", "order_month", "revenue",
                         F.max("revenue").over(year_before).alias("prior_year_revenue"))


def margin_trend(fact: DataFrame) -> DataFrame:
    """Revenue, cost, profit and gross margin per calendar month."""
    return (fact.where(F.col("order_date").isNotNull())
                .groupBy(*_year_month())
                .agg(*margin_aggs())
                .select("order_year", "order_month", "revenue", "cost", "profit", _margin()))


# ---------------------------------------------------------------- product grain

def product_profitability(fact: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit, weighted margin and mean line margin per product."""
    agg = (fact.where(F.col("product_id").isNotNull())
               .groupBy("product_id")
               .agg(F.sum("order_quantity").cast("bigint").alias("units"), *margin_aggs(),
                    F.avg("gross_margin_pct").alias("avg_line_margin_pct")))
    return agg.select("product_id", "units", "revenue", "cost", "profit", _margin(),
                      "avg_line_margin_pct")


def _product_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per non-NULL product, a NULL sum counted as 0."""
    return (fact.where(F.col("product_id").isNotNull())
                .groupBy("product_id")
                .agg(F.coalesce(F.sum("net_revenue"), F.lit(0).cast("decimal(38,8)")).alias("revenue")))


def product_revenue_ranking(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked, with their names.

    The ranking is a distributed take-ordered; the product dimension is only
    semi-joined against the ``n`` broadcast winners, so it never shuffles.
    """
    revenue = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("net_revenue").alias("revenue")))
    # A product whose revenue is all NULL keeps NULL but ranks as 0.
    best = top_n(revenue, [F.desc(F.coalesce(F.col("revenue"), F.lit(0))), F.asc("product_id")], n)
    winners = F.broadcast(best.select(F.col("product_id").alias("_win")))
    names = (dim_product.select(F.col("product_id").alias("_pid"), "product_name")
                        .join(winners, F.col("_pid") == F.col("_win"), "left_semi"))
    joined = best.join(names, F.col("product_id") == F.col("_pid"), "left")
    return joined.select(F.col("rank").cast("int"), "product_id", "product_name", "revenue")


def margin_extremes(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest and the ``n`` with the lowest margin."""
    prof = (product_profitability(fact).where(F.col("margin_pct").isNotNull())
            .select("product_id", "revenue", "cost", "profit", "margin_pct"))
    high = top_n(prof, [F.desc("margin_pct"), F.asc("product_id")], n).withColumn("side", F.lit("highest"))
    low = top_n(prof, [F.asc("margin_pct"), F.asc("product_id")], n).withColumn("side", F.lit("lowest"))
    return high.unionByName(low).select(
        "side", F.col("rank").cast("int"), "product_id", "revenue", "cost", "profit", "margin_pct")


# ---------------------------------------------------------------- category grain

def _with_category(agg: DataFrame, dim_product: DataFrame, *names: str) -> DataFrame:
    """Attach dimension attributes to a product-grain aggregate (NULL when absent)."""
    dims = dim_product.select(F.col("product_id").alias("_pid"), *names)
    return agg.join(dims, F.col("product_id") == F.col("_pid"), "left").drop("_pid")


def category_revenue_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue by category and subcategory, with category subtotals and a grand total.

    ``level`` is the grouping id: 0 for (category, subcategory), 1 for a
    category subtotal, 3 for the grand total; NULL names form groups of their own.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("net_revenue").alias("revenue"))
    named = _with_category(per_product, dim_product, "product_category_name", "product_subcategory_name")
    return (named.rollup(F.col("product_category_name").alias("category"),
                         F.col("product_subcategory_name").alias("subcategory"))
                 .agg(F.grouping_id().cast("int").alias("level"), F.sum("revenue").alias("revenue"))
                 .select("category", "subcategory", "level", "revenue"))


def category_margin_trend(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Gross margin per product category and calendar month."""
    per_product = (fact.where(F.col("order_date").isNotNull())
                       .groupBy("product_id", *_year_month())
                       .agg(*margin_aggs()))
    named = _with_category(per_product, dim_product, "product_category_name")
    return (named.groupBy(F.col("product_category_name").alias("category"), "order_year", "order_month")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
                      F.sum("profit").alias("profit"))
                 .select("category", "order_year", "order_month", "revenue", "cost", "profit", _margin()))


def discount_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean line discount per category, over all lines and over discounted lines."""
    d = F.col("unit_price_discount")
    per_product = fact.groupBy("product_id").agg(
        F.sum(d).alias("_d_sum"), F.count(d).alias("_d_n"),
        F.sum(F.when(d > 0, d)).alias("_dd_sum"), F.count(F.when(d > 0, d)).alias("_dd_n"))
    named = _with_category(per_product, dim_product, "product_category_name")
    agg = named.groupBy(F.col("product_category_name").alias("category")).agg(
        F.sum("_d_sum").alias("_d_sum"), F.sum("_d_n").alias("_d_n"),
        F.sum("_dd_sum").alias("_dd_sum"), F.sum("_dd_n").alias("_dd_n"))
    return agg.select("category", ratio("_d_sum", "_d_n").alias("avg_discount"),
                      ratio("_dd_sum", "_dd_n").alias("avg_discount_when_discounted"))


def discount_margin_impact(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Gross margin per category of discounted lines against full-price lines."""
    d = F.col("unit_price_discount")

    def part(cond: Column, name: str) -> list[Column]:
        return [F.sum(F.when(cond, F.col("profit"))).alias(f"_{name}_p"),
                F.sum(F.when(cond, F.col("net_revenue"))).alias(f"_{name}_r")]

    per_product = fact.groupBy("product_id").agg(*part(d > 0, "disc"), *part(d == 0, "full"))
    named = _with_category(per_product, dim_product, "product_category_name")
    agg = named.groupBy(F.col("product_category_name").alias("category")).agg(
        *[F.sum(c).alias(c) for c in ["_disc_p", "_disc_r", "_full_p", "_full_r"]])
    return agg.select("category", ratio("_disc_p", "_disc_r").alias("margin_pct_discounted"),
                      ratio("_full_p", "_full_r").alias("margin_pct_full_price"))


# Upper bounds of the discount bands, in order; a discount above the last
# bound is '40+', a negative or NULL discount has no band.
DISCOUNT_BANDS = [("0", 0.0), ("0-10", 0.10), ("10-20", 0.20), ("20-30", 0.30), ("30-40", 0.40)]


def discount_band(d: Column) -> Column:
    """Band label of a line discount."""
    expr = F.when(d == 0, F.lit("0"))
    for label, upper in DISCOUNT_BANDS[1:]:
        expr = expr.when((d > 0) & (d <= F.lit(upper).cast("decimal(5,4)")), F.lit(label))
    return expr.when(d > F.lit(DISCOUNT_BANDS[-1][1]).cast("decimal(5,4)"), F.lit("40+"))


def discount_bands(fact: DataFrame) -> DataFrame:
    """Lines, orders, revenue and margin per band of line discount."""
    return (fact.groupBy(discount_band(F.col("unit_price_discount")).alias("band"))
                .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("sales_order_id").alias("orders"),
                     *margin_aggs())
                .select("band", "lines", "orders", "revenue", "cost", "profit", _margin()))


def discount_cost_by_offer(int_sales: DataFrame) -> DataFrame:
    """Per special offer: lines, discounted and mismatched lines, revenue given away, margin.

    A mismatched line's own discount differs from its offer's discount (or the
    offer is unknown).
    """
    d = F.col("unit_price_discount")
    revenue = F.col("unit_price") * F.col("order_quantity") * (F.lit(1) - d)
    profit_col = revenue - F.col("standard_cost") * F.col("order_quantity")
    mismatch = F.col("discount_pct").isNull() | F.coalesce(d != F.col("discount_pct"), F.lit(False))
    return (int_sales.groupBy("special_offer_id")
                     .agg(F.count(F.lit(1)).alias("lines"),
                          F.count(F.when(d > 0, 1)).alias("discounted_lines"),
                          F.count(F.when(mismatch, 1)).alias("mismatched_lines"),
                          F.sum(F.col("unit_price") * F.col("order_quantity") * d).alias("discount_given"),
                          F.sum(revenue).alias("revenue"), F.sum(profit_col).alias("profit"))
                     .select("special_offer_id", "lines", "discounted_lines", "mismatched_lines",
                             "discount_given", "revenue", "profit", _margin()))


# ---------------------------------------------------------------- quadrants

def quadrant_thresholds(profitability: DataFrame) -> DataFrame:
    """Mean units per product and mean product margin (unweighted), one row."""
    return profitability.agg(F.avg(F.col("units").cast("double")).alias("mean_units"),
                             F.avg("margin_pct").alias("mean_margin_pct"))


def _quadrant(units: Column, margin: Column, mean_units: Column, mean_margin: Column) -> Column:
    high_volume = units >= mean_units
    high_margin = margin >= mean_margin
    return (F.when(margin.isNull(), F.lit(None).cast("string"))
             .when(high_volume & high_margin, "star")
             .when(high_volume, "cash_cow")
             .when(high_margin, "niche")
             .otherwise("dog"))


def volume_margin_quadrants(profitability: DataFrame) -> DataFrame:
    """Each sold product as star, cash_cow, niche or dog by volume and margin.

    High means at or above the mean over all sold products. The product figures
    are saved first, so the means and the labels come from one pass over the fact.
    The two means are one scalar subquery, used as constants by every task.
    """
    profitability = saved(profitability.select("product_id", "units", "margin_pct"))
    th = quadrant_thresholds(profitability).select(F.struct("mean_units", "mean_margin_pct")).scalar()
    return profitability.select(
        "product_id", "units", "margin_pct",
        _quadrant(F.col("units"), F.col("margin_pct"), th["mean_units"], th["mean_margin_pct"]).alias("quadrant"))


def quadrant_members(quadrants: DataFrame, quadrant: str = "star") -> DataFrame:
    """Products of one quadrant; the thresholds stay those of all products."""
    return quadrants.where(F.col("quadrant") == F.lit(quadrant))


def yearly_quadrants(fact: DataFrame) -> DataFrame:
    """Quadrant of each product within each order year, with that year's own means."""
    per = (fact.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
               .groupBy(F.year("order_date").alias("order_year"), "product_id")
               .agg(F.sum("order_quantity").cast("bigint").alias("units"),
                    F.sum("net_revenue").alias("revenue"), F.sum("profit").alias("profit"))
               .select("order_year", "product_id", "units", ratio("profit", "revenue").alias("margin_pct")))
    per = saved(per)
    # One row per calendar year with sales: bounded by the span of order dates.
    means = (per.groupBy(F.col("order_year").alias("_y"))
                .agg(F.avg(F.col("units").cast("double")).alias("_mu"),
                     F.avg("margin_pct").alias("_mm")))
    return (per.join(means, F.col("order_year") == F.col("_y"), "left")
               .select("order_year", "product_id", "units", "margin_pct",
                       _quadrant(F.col("units"), F.col("margin_pct"), F.col("_mu"), F.col("_mm")).alias("quadrant")))


# ---------------------------------------------------------------- Pareto

def pareto_curve(fact: DataFrame) -> DataFrame:
    """Products by falling revenue with running revenue and cumulative share.

    The running sum is a distributed prefix sum over range partitions, not a
    single-partition window; the total is a scalar subquery over the saved
    product revenues.
    """
    curve = running_total(_product_revenue(fact), [F.desc("revenue"), F.asc("product_id")], "revenue",
                          position="position", running="cumulative_revenue")
    # The total is read from the saved product revenues, not recomputed from the fact.
    total = curve.agg(F.sum("revenue")).scalar()
    return curve.select("position", "product_id", "revenue",
                        F.col("cumulative_revenue").cast("decimal(38,8)").alias("cumulative_revenue"),
                        ratio(F.col("cumulative_revenue"), total).alias("cumulative_share"))


def pareto_summary(curve: DataFrame, share: float = 0.8) -> DataFrame:
    """How many products, and what fraction, reach ``share`` of revenue.

    A product counts while the revenue before it is below ``share`` of the
    total, so the product that crosses the share is included.
    """
    total = curve.agg(F.sum("revenue")).scalar()
    before = (F.col("cumulative_revenue") - F.col("revenue")).cast("double")
    counted = F.when(before < total.cast("double") * F.lit(share), 1)
    agg = curve.agg(F.count(F.lit(1)).alias("products"), F.count(counted).alias("products_to_share"),
                    F.sum("revenue").alias("total_revenue"))
    return agg.select("products", "products_to_share",
                      ratio("products_to_share", "products").alias("fraction"), "total_revenue")


def pareto_by_category(fact: DataFrame, dim_product: DataFrame, share: float = 0.8) -> DataFrame:
    """Per category, how many products make up ``share`` of that category's revenue.

    One global prefix sum in (category, revenue desc, product) order; the
    running revenue before a product within its category is the global one
    less the category's starting offset.
    """
    revenue = _with_category(_product_revenue(fact), dim_product, "product_category_name") \
        .withColumnRenamed("product_category_name", "category")
    curve = running_total(revenue, [F.asc_nulls_first("category"), F.desc("revenue"), F.asc("product_id")],
                          "revenue", running="_run")
    curve = curve.withColumn("_before", (F.col("_run") - F.col("revenue")).cast("decimal(38,8)"))
    # One row per category; categories are a small dimension.
    cats = (curve.groupBy(F.col("category").alias("_cat"))
                     .agg(F.min_by("_before", "position").alias("_offset"), F.sum("revenue").alias("_total")))
    joined = curve.join(cats, F.col("category").eqNullSafe(F.col("_cat")), "left")
    within = (F.col("_before") - F.col("_offset")).cast("double")
    counted = F.when(within < F.col("_total").cast("double") * F.lit(share), 1)
    agg = joined.groupBy("category").agg(F.count(F.lit(1)).alias("products"),
                                         F.count(counted).alias("products_to_80"),
                                         F.sum("revenue").alias("total_revenue"))
    return agg.select("category", "products", "products_to_80",
                      ratio("products_to_80", "products").alias("fraction"), "total_revenue")


# ---------------------------------------------------------------- stores and regions

def _store_grain(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_id").agg(*margin_aggs())


def _with_store(agg: DataFrame, dim_store: DataFrame, *names: str) -> DataFrame:
    """Attach store attributes to a store-grain aggregate (NULL when absent)."""
    dims = dim_store.select(F.col("store_id").alias("_sid"), *names)
    return agg.join(dims, F.col("store_id") == F.col("_sid"), "left").drop("_sid")


def regional_decomposition(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue and margin per territory group, territory and store, with subtotals.

    ``level``: 0 per store, 1 per territory, 3 per group, 7 for the total.
    """
    named = _with_store(_store_grain(fact), dim_store, "territory_group", "territory_id")
    return (named.rollup("territory_group", "territory_id", "store_id")
                 .agg(F.grouping_id().cast("int").alias("level"), F.sum("revenue").alias("revenue"),
                      F.sum("cost").alias("cost"), F.sum("profit").alias("profit"))
                 .select("territory_group", "territory_id", "store_id", "level", "revenue", "cost",
                         "profit", _margin()))


def store_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue and margin per store; Online (-1) counts as one store."""
    named = _with_store(_store_grain(fact), dim_store, "store_name")
    return named.select("store_id", "store_name", "revenue", "cost", "profit", _margin())


def channel_performance(fact: DataFrame) -> DataFrame:
    """Revenue and margin of the online channel against all stores together."""
    channel = F.when(F.col("store_id") == -1, "online").otherwise("store")
    return (fact.groupBy(channel.alias("channel")).agg(*margin_aggs())
                .select("channel", "revenue", "cost", "profit", _margin()))


def regional_revenue_share(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Each territory group's revenue and its share of all revenue."""
    named = _with_store(_store_grain(fact), dim_store, "territory_group")
    groups = named.groupBy("territory_group").agg(F.sum("revenue").alias("revenue"))
    total = groups.agg(F.sum("revenue")).scalar()
    return groups.select("territory_group", "revenue", ratio(F.col("revenue"), total).alias("share"))


def top_stores_per_territory(fact: DataFrame, dim_store: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue stores of each territory (Online is territory -1)."""
    named = _with_store(_store_grain(fact), dim_store, "territory_id")
    ranked = top_n_per_group(named, ["territory_id"],
                             [F.desc(F.coalesce(F.col("revenue"), F.lit(0))), F.asc("store_id")], n)
    return ranked.select("territory_id", F.col("rank").cast("int"), "store_id", "revenue", _margin())


def sales_person_performance(fact: DataFrame, dim_store: DataFrame, sales_person: DataFrame) -> DataFrame:
    """Revenue and margin through each sales person's stores, beside the quota."""
    named = _with_store(_store_grain(fact), dim_store, "person_id")
    per = (named.where(F.col("person_id").isNotNull() & (F.col("person_id") != -1))
                .groupBy("person_id")
                .agg(F.countDistinct("store_id").alias("stores"), F.sum("revenue").alias("revenue"),
                     F.sum("cost").alias("cost"), F.sum("profit").alias("profit")))
    quota = (sales_person.select(F.col("business_entity_id").alias("_pid"), "sales_quota"))
    return (per.join(quota, F.col("person_id") == F.col("_pid"), "left")
               .select("person_id", "stores", "revenue", "cost", "profit", _margin(), "sales_quota"))


def store_concentration(fact: DataFrame, dim_store: DataFrame, share: float = 0.8) -> DataFrame:
    """Per territory, how many stores make up ``share`` of the territory's revenue.

    Store revenue (NULL as 0) in (territory, revenue desc, store) order, one
    global distributed running sum; a store counts while the revenue before
    it within its territory is below ``share`` of the territory's total.
    Online is territory -1.
    """
    stores = (_with_store(_store_grain(fact), dim_store, "territory_id")
              .select("territory_id", "store_id",
                      F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,8)")).alias("revenue")))
    curve = running_total(stores, [F.asc_nulls_first("territory_id"), F.desc("revenue"), F.asc("store_id")],
                          "revenue", running="_run")
    curve = curve.withColumn("_before", (F.col("_run") - F.col("revenue")).cast("decimal(38,8)"))
    terr = (curve.groupBy(F.col("territory_id").alias("_t"))
                 .agg(F.min_by("_before", "position").alias("_offset"), F.sum("revenue").alias("_total")))
    joined = curve.join(terr, F.col("territory_id").eqNullSafe(F.col("_t")), "left")
    within = (F.col("_before") - F.col("_offset")).cast("double")
    counted = F.when(within < F.col("_total").cast("double") * F.lit(share), 1)
    agg = joined.groupBy("territory_id").agg(F.count(F.lit(1)).alias("stores"),
                                             F.count(counted).alias("stores_to_share"),
                                             F.sum("revenue").alias("total_revenue"))
    return agg.select("territory_id", "stores", "stores_to_share",
                      ratio("stores_to_share", "stores").alias("fraction"), "total_revenue")


# ---------------------------------------------------------------- year-over-year bridge

def margin_bridge_by_year(fact: DataFrame) -> DataFrame:
    """Change in gross profit of each product from one order year to the next, explained.

    With units u, revenue per unit p and cost per unit c, profit = u(p - c) and
    the change from year Y-1 to Y splits exactly into
    volume = (u_Y - u_{Y-1}) (p_{Y-1} - c_{Y-1}), price = u_Y (p_Y - p_{Y-1})
    and cost = -u_Y (c_Y - c_{Y-1}). Only costed lines count; a product needs
    positive units in both years.
    """
    per = (fact.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull()
                      & F.col("standard_cost").isNotNull() & F.col("net_revenue").isNotNull())
               .groupBy("product_id", F.year("order_date").alias("order_year"))
               .agg(F.sum("order_quantity").cast("bigint").alias("units"),
                    F.sum("net_revenue").alias("revenue"), F.sum("total_cost").alias("cost"),
                    F.sum("profit").alias("profit"))
               .where(F.col("units") > 0))
    year_before = Window.partitionBy("product_id").orderBy("order_year").rangeBetween(-1, -1)
    earlier = F.max(F.struct("units", "revenue", "cost", "profit")).over(year_before)
    both = per.withColumn("_e", earlier).where(F.col("_e").isNotNull()).select(
        "*", F.col("_e.units").alias("_u0"), F.col("_e.revenue").alias("_r0"), F.col("_e.cost").alias("_c0"),
        F.col("_e.profit").alias("profit_prev"))
    u0, u1 = F.col("_u0").cast("double"), F.col("units").cast("double")
    p0, p1 = F.col("_r0").cast("double") / u0, F.col("revenue").cast("double") / u1
    c0, c1 = F.col("_c0").cast("double") / u0, F.col("cost").cast("double") / u1
    return both.select(
        "product_id", "order_year", "profit_prev", "profit",
        ((u1 - u0) * (p0 - c0)).alias("volume_effect"),
        (u1 * (p1 - p0)).alias("price_effect"),
        (-u1 * (c1 - c0)).alias("cost_effect"))


# ---------------------------------------------------------------- slicing

def _in_place(dim: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """A dimension that order lines meet without moving, as long as it has at most ``max_rows`` rows."""
    return broadcast_if_small(dim, max_rows)[0]


def slice_star(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
               predicate: Column | None = None) -> DataFrame:
    """The fact with product and store attributes, restricted by any predicate on them.

    Measures recomputed on the result describe the selection only. Catalyst
    pushes each part of the predicate to the side it concerns.
    """
    products = dim_product.select(F.col("product_id").alias("_pid"), "product_name",
                                  "product_subcategory_name", "product_category_name")
    stores = dim_store.select(F.col("store_id").alias("_sid"), "store_name", "territory_name",
                              "territory_group")
    products, stores = _in_place(products), _in_place(stores)
    joined = (fact.join(products, F.col("product_id") == F.col("_pid"), "left")
                  .join(stores, F.col("store_id") == F.col("_sid"), "left")
                  .drop("_pid", "_sid"))
    return joined if predicate is None else joined.where(predicate)


def slice_sales(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                category: str = "Frames", year: int = 2023) -> DataFrame:
    """Fact lines of one product category and order year, with product and store names.

    The year is a range predicate on ``order_date`` and the category filter
    runs on the product dimension before the join, so only matching products
    meet the fact.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    products = (dim_product.where(F.col("product_category_name") == F.lit(category))
                               .select(F.col("product_id").alias("_pid"), "product_name",
                                       "product_subcategory_name", "product_category_name"))
    stores = (dim_store.select(F.col("store_id").alias("_sid"), "store_name", "territory_name",
                                   "territory_group"))
    products, stores = _in_place(products), _in_place(stores)
    lines = fact.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    return (lines.join(products, F.col("product_id") == F.col("_pid"), "inner")
                 .join(stores, F.col("store_id") == F.col("_sid"), "left")
                 .drop("_pid", "_sid"))


# ---------------------------------------------------------------- equivalent SQL

def _sql(body: str) -> str:
    """A query over the tables of the star schema; a body that begins with a comma begins with named parts."""
    return f"WITH {body.lstrip()[1:]}" if body.lstrip().startswith(",") else body


_MONEY = ("CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue, "
          "CAST(sum(total_cost) AS DECIMAL(38,4)) AS cost, "
          "CAST(sum(profit) AS DECIMAL(38,8)) AS profit, "
          "CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net_revenue) AS DOUBLE), 0) AS margin_pct")

EXECUTIVE_KPIS_SQL = _sql(f"""
SELECT count(*) AS lines, count(DISTINCT sales_order_id) AS orders,
       count(DISTINCT product_id) AS products, CAST(sum(order_quantity) AS BIGINT) AS units,
       {_MONEY}, avg(gross_margin_pct) AS avg_line_margin_pct
FROM fact_sales
""")

MONTHLY_REVENUE_YOY_SQL = _sql("""
, m AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year,
               CAST(month(order_date) AS INTEGER) AS order_month,
               CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.order_year, a.order_month, a.revenue, b.revenue AS prior_year_revenue
FROM m a LEFT JOIN m b ON b.order_year = a.order_year - 1 AND b.order_month = a.order_month
""")

MARGIN_TREND_SQL = _sql(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       {_MONEY}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_PROFITABILITY_SQL = _sql(f"""
SELECT product_id, CAST(sum(order_quantity) AS BIGINT) AS units, {_MONEY},
       avg(gross_margin_pct) AS avg_line_margin_pct
FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
""")

_PRODUCT_REVENUE = """
, pr AS (SELECT product_id, CAST(COALESCE(sum(net_revenue), 0) AS DECIMAL(38,8)) AS revenue
         FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id)
"""

PRODUCT_REVENUE_RANKING_SQL = _sql("""
, pr AS (SELECT product_id, CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue
         FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY COALESCE(pr.revenue, 0) DESC, pr.product_id) AS INTEGER) AS rank,
       pr.product_id, d.product_name, pr.revenue
FROM pr LEFT JOIN dim_product d ON pr.product_id = d.product_id
ORDER BY COALESCE(pr.revenue, 0) DESC, pr.product_id LIMIT 10
""")

MARGIN_EXTREMES_SQL = _sql(f"""
, p AS (SELECT product_id, {_MONEY} FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id),
q AS (SELECT * FROM p WHERE margin_pct IS NOT NULL)
SELECT * FROM (
  SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY margin_pct DESC, product_id) AS INTEGER) AS rank,
         product_id, revenue, cost, profit, margin_pct FROM q) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'lowest' AS side, CAST(row_number() OVER (ORDER BY margin_pct ASC, product_id) AS INTEGER) AS rank,
         product_id, revenue, cost, profit, margin_pct FROM q) WHERE rank <= 10
""")

_FACT_WITH_CATEGORY = """
, fc AS (SELECT f.* EXCLUDE (category), d.product_category_name AS category, d.product_subcategory_name AS subcategory
         FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id)
"""

CATEGORY_REVENUE_ROLLUP_SQL = _sql(_FACT_WITH_CATEGORY + """
SELECT category, subcategory, CAST(grouping(category, subcategory) AS INTEGER) AS level,
       CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue
FROM fc GROUP BY ROLLUP (category, subcategory)
""")

CATEGORY_MARGIN_TREND_SQL = _sql(_FACT_WITH_CATEGORY + f"""
SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, {_MONEY}
FROM fc WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
""")

DISCOUNT_BY_CATEGORY_SQL = _sql(_FACT_WITH_CATEGORY + """
SELECT category,
       CAST(sum(unit_price_discount) AS DOUBLE) / NULLIF(count(unit_price_discount), 0) AS avg_discount,
       CAST(sum(unit_price_discount) FILTER (WHERE unit_price_discount > 0) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE unit_price_discount > 0), 0) AS avg_discount_when_discounted
FROM fc GROUP BY category
""")

DISCOUNT_MARGIN_IMPACT_SQL = _sql(_FACT_WITH_CATEGORY + """
SELECT category,
       CAST(sum(profit) FILTER (WHERE unit_price_discount > 0) AS DOUBLE)
         / NULLIF(CAST(sum(net_revenue) FILTER (WHERE unit_price_discount > 0) AS DOUBLE), 0)
         AS margin_pct_discounted,
       CAST(sum(profit) FILTER (WHERE unit_price_discount = 0) AS DOUBLE)
         / NULLIF(CAST(sum(net_revenue) FILTER (WHERE unit_price_discount = 0) AS DOUBLE), 0)
         AS margin_pct_full_price
FROM fc GROUP BY category
""")

DISCOUNT_BANDS_SQL = _sql(f"""
, b AS (SELECT *, CASE WHEN unit_price_discount = 0 THEN '0'
                       WHEN unit_price_discount > 0 AND unit_price_discount <= 0.10 THEN '0-10'
                       WHEN unit_price_discount > 0.10 AND unit_price_discount <= 0.20 THEN '10-20'
                       WHEN unit_price_discount > 0.20 AND unit_price_discount <= 0.30 THEN '20-30'
                       WHEN unit_price_discount > 0.30 AND unit_price_discount <= 0.40 THEN '30-40'
                       WHEN unit_price_discount > 0.40 THEN '40+' END AS band
        FROM fact_sales)
SELECT band, count(*) AS lines, count(DISTINCT sales_order_id) AS orders, {_MONEY}
FROM b GROUP BY band
""")

DISCOUNT_COST_BY_OFFER_SQL = _sql("""
SELECT special_offer_id, count(*) AS lines,
       count(*) FILTER (WHERE unit_price_discount > 0) AS discounted_lines,
       count(*) FILTER (WHERE discount_pct IS NULL OR unit_price_discount <> discount_pct) AS mismatched_lines,
       CAST(sum(unit_price * order_quantity * unit_price_discount) AS DECIMAL(38,8)) AS discount_given,
       CAST(sum(unit_price * order_quantity * (1 - unit_price_discount)) AS DECIMAL(38,8)) AS revenue,
       CAST(sum(unit_price * order_quantity * (1 - unit_price_discount) - standard_cost * order_quantity)
            AS DECIMAL(38,8)) AS profit,
       CAST(sum(unit_price * order_quantity * (1 - unit_price_discount) - standard_cost * order_quantity) AS DOUBLE)
         / NULLIF(CAST(sum(unit_price * order_quantity * (1 - unit_price_discount)) AS DOUBLE), 0) AS margin_pct
FROM int_sales_order_with_cost GROUP BY special_offer_id
""")

_PROFITABILITY_CTE = f"""
, pp AS (SELECT product_id, CAST(sum(order_quantity) AS BIGINT) AS units, {_MONEY}
         FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id),
th AS (SELECT avg(CAST(units AS DOUBLE)) AS mean_units, avg(margin_pct) AS mean_margin_pct FROM pp)
"""

QUADRANT_THRESHOLDS_SQL = _sql(_PROFITABILITY_CTE + "SELECT mean_units, mean_margin_pct FROM th")

VOLUME_MARGIN_QUADRANTS_SQL = _sql(_PROFITABILITY_CTE + """
, vq AS (SELECT pp.product_id, pp.units, pp.margin_pct,
           CASE WHEN pp.margin_pct IS NULL THEN NULL
                WHEN pp.units >= th.mean_units AND pp.margin_pct >= th.mean_margin_pct THEN 'star'
                WHEN pp.units >= th.mean_units THEN 'cash_cow'
                WHEN pp.margin_pct >= th.mean_margin_pct THEN 'niche'
                ELSE 'dog' END AS quadrant
    FROM pp, th)
SELECT * FROM vq
""")

QUADRANT_MEMBERS_SQL = VOLUME_MARGIN_QUADRANTS_SQL.replace("SELECT * FROM vq", "SELECT * FROM vq WHERE quadrant = 'star'")

YEARLY_QUADRANTS_SQL = _sql("""
, yp AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_id,
                CAST(sum(order_quantity) AS BIGINT) AS units,
                CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net_revenue) AS DOUBLE), 0) AS margin_pct
         FROM fact_sales WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
ym AS (SELECT order_year, avg(CAST(units AS DOUBLE)) AS mu, avg(margin_pct) AS mm FROM yp GROUP BY 1)
SELECT yp.order_year, yp.product_id, yp.units, yp.margin_pct,
       CASE WHEN yp.margin_pct IS NULL THEN NULL
            WHEN yp.units >= ym.mu AND yp.margin_pct >= ym.mm THEN 'star'
            WHEN yp.units >= ym.mu THEN 'cash_cow'
            WHEN yp.margin_pct >= ym.mm THEN 'niche'
            ELSE 'dog' END AS quadrant
FROM yp JOIN ym USING (order_year)
""")

PARETO_CURVE_SQL = _sql(_PRODUCT_REVENUE + """
, pc AS (SELECT row_number() OVER w AS position, product_id, revenue,
                CAST(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,8))
                  AS cumulative_revenue
         FROM pr WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT position, product_id, revenue, cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / NULLIF(CAST((SELECT sum(revenue) FROM pr) AS DOUBLE), 0)
         AS cumulative_share
FROM pc
""")

PARETO_SUMMARY_SQL = PARETO_CURVE_SQL.replace(
    "SELECT position, product_id, revenue, cumulative_revenue,", ", cs AS (SELECT position, product_id, revenue, cumulative_revenue,"
).replace("AS cumulative_share\nFROM pc\n", "AS cumulative_share\nFROM pc)\n") + """
SELECT count(*) AS products,
       count(*) FILTER (WHERE CAST(cumulative_revenue - revenue AS DOUBLE)
                              < 0.8 * CAST((SELECT sum(revenue) FROM cs) AS DOUBLE)) AS products_to_share,
       CAST(count(*) FILTER (WHERE CAST(cumulative_revenue - revenue AS DOUBLE)
                              < 0.8 * CAST((SELECT sum(revenue) FROM cs) AS DOUBLE)) AS DOUBLE)
         / NULLIF(count(*), 0) AS fraction,
       CAST(sum(revenue) AS DECIMAL(38,8)) AS total_revenue
FROM cs
"""

PARETO_BY_CATEGORY_SQL = _sql(_PRODUCT_REVENUE + """
, pcat AS (SELECT pr.product_id, pr.revenue, d.product_category_name AS category
           FROM pr LEFT JOIN dim_product d ON pr.product_id = d.product_id),
run AS (SELECT category, revenue,
               sum(revenue) OVER (PARTITION BY category ORDER BY revenue DESC, product_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - revenue AS before,
               sum(revenue) OVER (PARTITION BY category) AS total
        FROM pcat)
SELECT category, count(*) AS products,
       count(*) FILTER (WHERE CAST(before AS DOUBLE) < 0.8 * CAST(total AS DOUBLE)) AS products_to_80,
       CAST(count(*) FILTER (WHERE CAST(before AS DOUBLE) < 0.8 * CAST(total AS DOUBLE)) AS DOUBLE)
         / count(*) AS fraction,
       CAST(sum(revenue) AS DECIMAL(38,8)) AS total_revenue
FROM run GROUP BY category
""")

_FACT_WITH_STORE = """
, fs AS (SELECT f.*, s.territory_group, s.territory_id AS store_territory_id, s.store_name, s.person_id
         FROM fact_sales f LEFT JOIN dim_store s ON f.store_id = s.store_id)
"""

REGIONAL_DECOMPOSITION_SQL = _sql(_FACT_WITH_STORE + f"""
SELECT territory_group, store_territory_id AS territory_id, store_id,
       CAST(grouping(territory_group, store_territory_id, store_id) AS INTEGER) AS level, {_MONEY}
FROM fs GROUP BY ROLLUP (territory_group, store_territory_id, store_id)
""")

STORE_PERFORMANCE_SQL = _sql(_FACT_WITH_STORE + f"""
SELECT store_id, any_value(store_name) AS store_name, {_MONEY} FROM fs GROUP BY store_id
""")

CHANNEL_PERFORMANCE_SQL = _sql(f"""
SELECT CASE WHEN store_id = -1 THEN 'online' ELSE 'store' END AS channel, {_MONEY}
FROM fact_sales GROUP BY 1
""")

REGIONAL_REVENUE_SHARE_SQL = _sql(_FACT_WITH_STORE + """
, g AS (SELECT territory_group, CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue FROM fs GROUP BY 1)
SELECT territory_group, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST((SELECT sum(revenue) FROM g) AS DOUBLE), 0) AS share
FROM g
""")

TOP_STORES_PER_TERRITORY_SQL = _sql(_FACT_WITH_STORE + """
, st AS (SELECT store_id, any_value(store_territory_id) AS territory_id,
                CAST(sum(net_revenue) AS DECIMAL(38,8)) AS revenue,
                CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(net_revenue) AS DOUBLE), 0) AS margin_pct
         FROM fs GROUP BY store_id),
r AS (SELECT territory_id, CAST(row_number() OVER (PARTITION BY territory_id
             ORDER BY COALESCE(revenue, 0) DESC, store_id) AS INTEGER) AS rank, store_id, revenue, margin_pct
      FROM st)
SELECT * FROM r WHERE rank <= 5
""")

SALES_PERSON_PERFORMANCE_SQL = _sql(_FACT_WITH_STORE + f"""
, p AS (SELECT person_id, count(DISTINCT store_id) AS stores, {_MONEY}
        FROM fs WHERE person_id IS NOT NULL AND person_id <> -1 GROUP BY person_id)
SELECT p.*, sp.SalesQuota AS sales_quota
FROM p LEFT JOIN sales_people sp ON p.person_id = sp.BusinessEntityID
""")

SLICE_SALES_SQL = _sql("""
SELECT f.*, d.product_name, d.product_subcategory_name, d.product_category_name,
       s.store_name, s.territory_name, s.territory_group
FROM fact_sales f
LEFT JOIN dim_product d ON f.product_id = d.product_id
LEFT JOIN dim_store s ON f.store_id = s.store_id
WHERE d.product_category_name = 'Frames' AND year(f.order_date) = 2023
""")

MARGIN_BRIDGE_BY_YEAR_SQL = _sql("""
, per AS (SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year,
                 CAST(sum(order_quantity) AS BIGINT) AS units, sum(net_revenue) AS revenue,
                 sum(total_cost) AS cost, CAST(sum(profit) AS DECIMAL(38,8)) AS profit
          FROM fact_sales
          WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND standard_cost IS NOT NULL
            AND net_revenue IS NOT NULL
          GROUP BY 1, 2 HAVING sum(order_quantity) > 0)
SELECT b.product_id, b.order_year, a.profit AS profit_prev, b.profit,
       (CAST(b.units AS DOUBLE) - CAST(a.units AS DOUBLE))
         * (CAST(a.revenue AS DOUBLE) / a.units - CAST(a.cost AS DOUBLE) / a.units) AS volume_effect,
       CAST(b.units AS DOUBLE) * (CAST(b.revenue AS DOUBLE) / b.units - CAST(a.revenue AS DOUBLE) / a.units)
         AS price_effect,
       -CAST(b.units AS DOUBLE) * (CAST(b.cost AS DOUBLE) / b.units - CAST(a.cost AS DOUBLE) / a.units)
         AS cost_effect
FROM per b JOIN per a ON a.product_id = b.product_id AND a.order_year = b.order_year - 1
""")

STORE_CONCENTRATION_SQL = _sql(_FACT_WITH_STORE + """
, st AS (SELECT store_id, any_value(store_territory_id) AS territory_id,
                CAST(COALESCE(sum(net_revenue), 0) AS DECIMAL(38,8)) AS revenue
         FROM fs GROUP BY store_id),
run AS (SELECT territory_id, revenue,
               sum(revenue) OVER (PARTITION BY territory_id ORDER BY revenue DESC, store_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - revenue AS before,
               sum(revenue) OVER (PARTITION BY territory_id) AS total
        FROM st)
SELECT territory_id, count(*) AS stores,
       count(*) FILTER (WHERE CAST(before AS DOUBLE) < 0.8 * CAST(total AS DOUBLE)) AS stores_to_share,
       CAST(count(*) FILTER (WHERE CAST(before AS DOUBLE) < 0.8 * CAST(total AS DOUBLE)) AS DOUBLE)
         / count(*) AS fraction,
       CAST(sum(revenue) AS DECIMAL(38,8)) AS total_revenue
FROM run GROUP BY territory_id
""")
