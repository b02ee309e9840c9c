"""Products that are bought together more often than chance would have it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ranking import top_n_per_group
from marginlens.operators.saved import saved

_COUNT = "decimal(19,0)"
# Pairs that one task counts and ranks.
PAIRS_AT_ONCE = 1_000_000
BROADCAST_PRODUCTS = 2_000_000


def products_bought_together(detail: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the ``n`` companions whose shared orders exceed chance the most.

    ``detail`` holds staged order lines. Repeated lines and quantities do not
    matter. Orders with the same set of products are counted once with their
    number, so the many small orders that look alike cost one set of pairs. An
    order's set is never larger than the catalogue. Pairs are spread over as many
    tasks as their number asks for, so a task's memory does not grow with the orders.
    """
    lines = detail.where("sales_order_id is not null and product_id is not null")
    orders = lines.groupBy("sales_order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = saved(orders.groupBy("products").agg(F.count("*").alias("orders")))

    sold = baskets.select(F.explode("products").alias("product_id"), "orders").groupBy("product_id").agg(
        F.sum("orders").cast(_COUNT).alias("sold"))
    sold_first, sold_second = (broadcast_if_small(sold.toDF(side, f"sold_{side}"), BROADCAST_PRODUCTS)[0] for side in ("first", "second"))
    total = baskets.agg(F.sum("orders").cast(_COUNT)).scalar()
    size = F.size("products").cast("long")
    n_pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (baskets.select("orders", "products", F.posexplode("products").alias("at", "first"))
                    .select("orders", "first", F.explode(later).alias("second"))
                    .repartition(max(1, math.ceil(n_pairs / PAIRS_AT_ONCE)), "first", "second")
                    .groupBy("first", "second").agg(F.sum("orders").alias("shared_orders")))
    counted = pairs.join(sold_first, "first").join(sold_second, "second")
    # Whole numbers, N times the excess, so that equal excesses tie exactly.
    seen = F.col("shared_orders").cast(_COUNT) * F.col("total")
    chance = F.col("sold_first") * F.col("sold_second")
    measured = counted.withColumn("total", total).withColumn("surplus", seen - chance).where("surplus > 0").select(
        "first", "second", "shared_orders", "surplus",
        (F.col("surplus").cast("double") / F.col("total").cast("double")).alias("excess_orders"),
        (seen.cast("double") / chance.cast("double")).alias("lift"))
    both = measured.withColumn("side", F.explode(F.array(
        F.struct(F.col("first").alias("product_id"), F.col("second").alias("companion_id")),
        F.struct(F.col("second").alias("product_id"), F.col("first").alias("companion_id"))))).select("*", "side.*")
    best = top_n_per_group(both, ["product_id"], [F.desc("surplus"), F.asc("companion_id")], n)
    return best.select("product_id", "rank", "companion_id", "shared_orders", "excess_orders", "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH item AS (SELECT DISTINCT SalesOrderID AS o, ProductID AS p FROM order_details
              WHERE ProductID IS NOT NULL AND SalesOrderID IS NOT NULL),
sold AS (SELECT p, count(*)::HUGEINT AS n FROM item GROUP BY p),
pair AS (SELECT a.p AS p, b.p AS c, count(*)::HUGEINT AS shared
         FROM item a JOIN item b ON a.o = b.o AND a.p <> b.p GROUP BY ALL),
scored AS (SELECT pair.*, x.n AS np, y.n AS nc, (SELECT count(DISTINCT o) FROM item)::HUGEINT AS total
           FROM pair JOIN sold x ON x.p = pair.p JOIN sold y ON y.p = pair.c)
SELECT p AS product_id,
       CAST(row_number() OVER (PARTITION BY p ORDER BY shared * total - np * nc DESC, c) AS INTEGER) AS rank,
       c AS companion_id, CAST(shared AS BIGINT) AS shared_orders,
       CAST(shared * total - np * nc AS DOUBLE) / CAST(total AS DOUBLE) AS excess_orders,
       CAST(shared * total AS DOUBLE) / CAST(np * nc AS DOUBLE) AS lift
FROM scored WHERE shared * total > np * nc QUALIFY rank <= 10
"""
