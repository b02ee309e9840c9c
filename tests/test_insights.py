"""Price, customer and range jobs against plain Python versions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens import jobs
from marginlens.plans.customers import DAILY, add_orders, customers_in
from marginlens.plans.price_histories import refresh_price_histories
from marginlens.plans.pricing import cut_into_levels, discount_response
from marginlens.plans.store_ranges import similar_stores
from marginlens.sources.tables import TableFolder
from tests.conftest import data


def sales(spark, root):
    return [r for r in jobs.build_fact_sales(spark, root).collect() if None not in (r.product_id, r.order_date, r.profit)]


# ------------------------------------------------------------------ margins

def best_cut(values, penalty):
    """The cheapest cut by trying every one; equal costs: fewer periods, then the earlier cut."""
    options = []
    for k in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), k):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *cuts, len(values)))]
            cost = sum(penalty + sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
            options.append((round(cost, 8), k, cuts))
    return [0, *min(options)[2]]


def test_levels_equal_the_best_of_all_cuts():
    rng = random.Random(4)
    for n in range(1, 10):
        for _ in range(12):
            values = [rng.choice([0.0, 0.0, 0.5, 1.0, -0.3]) for _ in range(n)]
            assert cut_into_levels(np.array(values)) == best_cut(values, 0.1), values


def test_margin_periods_hold_every_month_once(spark):
    root, months = data("odd"), defaultdict(lambda: [0, 0])
    for r in sales(spark, root):
        total = months[r.product_id, r.order_date.date().replace(day=1)]
        total[0] += r.profit
        total[1] += r.net_revenue
    series = defaultdict(list)
    for (product, month), (profit, net) in sorted(months.items()):
        if net > 0:
            series[product].append((month, float(profit) / float(net)))
    found = defaultdict(list)
    for r in jobs.margin_change_points(spark, root).collect():
        found[r.product_id].append(r)
    assert set(found) == set(series)
    for product, rows in found.items():
        rows.sort(key=lambda r: r.period)
        own = series[product]
        starts = [*cut_into_levels(np.array([m for _, m in own])), len(own)]
        for r, (a, b) in zip(rows, itertools.pairwise(starts), strict=True):
            assert (r.first_month, r.last_month, r.months) == (own[a][0], own[b - 1][0], b - a)
            assert math.isclose(r.margin, sum(m for _, m in own[a:b]) / (b - a), abs_tol=1e-9)
        assert rows[0].change is None
        assert all(math.isclose(y.change, y.margin - x.margin, abs_tol=1e-9) for x, y in itertools.pairwise(rows))


# ------------------------------------------------------------------ discounts

def test_discount_response_equals_plain_version(spark):
    root = data("odd")
    star = jobs.star_schema(spark, root)
    category = {r.product_id: r.product_category_name for r in star.dim_product.collect()}
    months = defaultdict(lambda: [0, 0, 0, 0])
    for r in sales(spark, root):
        total = months[r.product_id, "online" if r.store_id == -1 else "store", r.order_date.year, r.order_date.month]
        for i, value in enumerate((r.order_quantity, r.unit_price * r.order_quantity, r.net_revenue, r.total_cost)):
            total[i] += value
    rows = defaultdict(list)
    for (product, channel, *_), (units, gross, net, cost) in months.items():
        if units > 0 and gross > 0:
            rows[product, channel].append((1 - float(net) / float(gross), math.log(units), gross, cost))
    sums, groups = {}, defaultdict(list)
    for (product, channel), own in rows.items():
        x, y = (np.array([m[i] for m in own]) for i in (0, 1))
        sums[product, channel] = ((x - x.mean()) ** 2).sum(), ((x - x.mean()) * (y - y.mean())).sum()
        groups[channel, category.get(product)].append(sums[product, channel])
    found = discount_response(star.fact_sales, star.dim_product).collect()
    assert len(found) == len(rows)
    for r in found:
        own, (sxx, sxy) = rows[r.product_id, r.channel], sums[r.product_id, r.channel]
        group = groups[r.channel, category.get(r.product_id)]
        all_xx, all_xy = (sum(s[i] for s in group) for i in (0, 1))
        assert r.months == len(own)
        if all_xx < 1e-12:
            assert r.response is None and r.category_response is None
        else:
            k, shared = all_xx / len(group), all_xy / all_xx
            assert math.isclose(r.category_response, shared, rel_tol=1e-6)
            assert math.isclose(r.response, (sxy + k * shared) / (sxx + k), rel_tol=1e-6, abs_tol=1e-9)
        gross, cost = (float(sum(m[i] for m in own)) for i in (2, 3))
        assert r.break_even is None if gross <= cost else math.isclose(r.break_even, gross / (gross - cost), rel_tol=1e-9)


# ------------------------------------------------------------------ stores

def plain_peers(ranges, n):
    def alike(a, b):
        return len(ranges[a] & ranges[b]) / len(ranges[a] | ranges[b])
    return {s: sorted((t for t in ranges if t != s and ranges[s] & ranges[t]), key=lambda t: (-alike(s, t), t))[:n] for s in ranges}


@pytest.mark.parametrize("block", [7, 1000])
def test_similar_stores_equal_plain_version(spark, block):
    rng = random.Random(8)
    ranges = {s: set(rng.sample(range(30), rng.choice([1, 2, 5, 12]))) for s in range(60)} | {99: {1000}}
    rows = spark.createDataFrame([(s, sorted(p)) for s, p in ranges.items()], "store_id long, products array<long>")
    found = defaultdict(set)
    for r in similar_stores(rows, 5, block).collect():
        found[r.store_id].add(r.peer_id)
    assert {s: set(p) for s, p in plain_peers(ranges, 5).items() if p} == dict(found)


def test_ranges_are_not_shuffled_for_every_pair_of_blocks(spark):
    rows = spark.createDataFrame([(s, [s % 7, s % 11 + 7]) for s in range(60)], "store_id long, products array<long>")
    plan = similar_stores(rows, 5, 7)._jdf.queryExecution().executedPlan().toString()
    compared = plan.partition("InArrow")[2]
    assert "Scan parquet" in compared and "Exchange" not in compared


def test_range_gaps_equal_plain_version(spark):
    root, profit = data("sf0.01"), defaultdict(dict)
    for r in jobs.build_fact_sales(spark, root).collect():
        if r.product_id is not None and r.store_id != -1:
            known = profit[r.store_id].get(r.product_id)
            profit[r.store_id][r.product_id] = known if r.profit is None else (known or 0) + r.profit
    want = []
    for store, peers in plain_peers({s: set(p) for s, p in profit.items()}, 20).items():
        offers = defaultdict(list)
        for peer in peers:
            for product in profit[peer].keys() - profit[store].keys():
                offers[product].append(profit[peer][product])
        gains = [(-sum(v or 0 for v in values), product, len(values)) for product, values in offers.items()]
        best = sorted(g for g in gains if g[0] < 0)[:10]
        want += [(store, rank, product, n, -gain) for rank, (gain, product, n) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in jobs.store_range_gaps(spark, root).collect()) == sorted(want)


# ------------------------------------------------------------------ price histories

def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_refreshed_histories_say_what_held_at_each_instant(spark, tmp_path):
    rng, moment = random.Random(6), dt.timedelta(microseconds=1)
    rows = [(p, None if rng.random() < 0.1 else day(a), None if rng.random() < 0.2 else day(a + rng.randint(-2, 12)),
             None if rng.random() < 0.1 else Decimal(rng.randint(1, 3)))
            for p in range(25) for a in (rng.randint(0, 30) for _ in range(rng.randint(0, 6)))]
    products = [(p, Decimal(2), Decimal(5), day(25)) for p in range(20)]
    histories = {name: spark.createDataFrame(rows, f"ProductID long, StartDate timestamp_ntz, EndDate timestamp_ntz, {value} decimal(19,4)")
                 for name, value in (("cost_history", "StandardCost"), ("list_price_history", "ListPrice"))}
    catalogue = spark.createDataFrame(products, "ProductID long, StandardCost decimal(19,4), ListPrice decimal(19,4), _extracted_at timestamp_ntz")
    tables = TableFolder(spark, str(tmp_path / "first"))
    found = refresh_price_histories(histories, catalogue, tables).collect()

    def held(product, at, current):
        covering = [(s, v) for p, s, e, v in [*rows, *[(p, t, None, current) for p, *_, t in products]]
                    if p == product and s and v is not None and s <= at and (e is None or e >= at)]
        return max(covering)[1] if covering else None

    instants = [day(n) + shift for n in range(-3, 45) for shift in (-moment, dt.timedelta(), moment)]
    for kind, current in (("cost", Decimal(2)), ("list_price", Decimal(5))):
        for product in range(25):
            own = sorted((r.start_date, r.end_date, r.value) for r in found if (r.kind, r.product_id) == (kind, product))
            for at in instants:
                values = [v for s, e, v in own if s <= at and (e is None or e >= at)]
                want = held(product, at, current)
                assert values == ([] if want is None else [want])
            assert all(b[0] - a[1] > moment or a[2] != b[2] for a, b in itertools.pairwise(own))

    again = {name: tables.read(name).select(F.col("product_id").alias("ProductID"), F.col("start_date").alias("StartDate"),
                                            F.col("end_date").alias("EndDate"), F.col("value").alias(value))
             for name, value in (("cost_history", "StandardCost"), ("list_price_history", "ListPrice"))}
    assert sorted(refresh_price_histories(again, catalogue, TableFolder(spark, str(tmp_path / "second"))).collect(), key=str) == sorted(found, key=str)
    unusable = sum(s is None or v is None or (e is not None and e < s) for _, s, e, v in rows)
    assert tables.read("unusable_cost_history").count() == unusable


# ------------------------------------------------------------------ customers

def test_customers_in_any_period_are_close_to_exact(spark, tmp_path):
    orders = jobs.RawTables(spark, data("sf0.1")).order_headers
    bought = {(r[0], r[1]) for r in orders.select(F.to_date("OrderDate"), "CustomerID").distinct().collect() if r[0] and r[1]}
    tables = TableFolder(spark, str(tmp_path))
    early = F.col("OrderDate") < "2023-01-15"
    # In two steps, of which the second brings some orders again.
    add_orders(tables, orders.where(early))
    add_orders(tables, orders.where(~early | (F.col("OrderDate") > "2022-12-01")))
    asked = [("2022-03-05", "2022-03-05"), ("2022-03-05", "2022-04-02"), ("2022-02-01", "2022-02-28"), ("2021-07-15", "2024-06-01"),
             ("2022-12-31", "2023-01-01"), ("2021-01-01", "2025-01-01"), ("1999-01-01", "1999-12-31")]
    asked = [tuple(map(dt.date.fromisoformat, p)) for p in asked]
    daily = spark.read.parquet(tables.path(DAILY))
    rows = customers_in(daily, spark.createDataFrame(asked, "from_date date, to_date date")).collect()
    assert sorted((r.from_date, r.to_date) for r in rows) == sorted(asked)
    for r in rows:
        exact = len({c for d, c in bought if r.from_date <= d <= r.to_date})
        assert abs(r.customers - exact) <= 0.05 * exact


def test_every_range_of_months_has_a_count(spark):
    rows = jobs.customers_in_any_period(spark, data("odd")).collect()
    assert len(rows) == 36 * 37 // 2 and all(r.customers > 0 for r in rows)
