"""Products that stores with a similar range sell with profit and a store does not have."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.words import bound_batches
from marginlens.operators.ranking import top_n_per_group
from marginlens.operators.saved import saved

PEERS = 20
BLOCK_STORES = 1024
# Rows of peers' products that one task sums up.
OFFERS_AT_ONCE = 1_000_000
_PRODUCTS_AT_ONCE = 4096
# Products that more stores of a block have are counted by a matrix product, others pair by pair.
_FEW_STORES = 8


def _holdings(stores: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: ids and range sizes of its stores, then place of the store and product per holding, by product."""
    products = stores.values.field("products")
    sizes = products.value_lengths().to_numpy()
    product = products.flatten().to_numpy()
    order = np.argsort(product, kind="stable")
    return stores.values.field("store_id").to_numpy(), sizes, np.repeat(np.arange(len(sizes)), sizes)[order], product[order]


def _matrix(store: np.ndarray, product: np.ndarray, chosen: np.ndarray, n_stores: int) -> np.ndarray:
    """1 where a store has one of the ``chosen`` products."""
    has = np.zeros((n_stores, len(chosen)), dtype=np.float32)
    at = np.minimum(np.searchsorted(chosen, product), len(chosen) - 1)
    hit = chosen[at] == product
    has[store[hit], at[hit]] = 1
    return has


def _shared_products(store: np.ndarray, product: np.ndarray, n_stores: int,
                     other: np.ndarray, other_product: np.ndarray, n_others: int) -> np.ndarray:
    """Number of products that each store has in common with each of the others; holdings come by product."""
    first = np.searchsorted(product, other_product)
    holders = np.searchsorted(product, other_product, "right") - first
    few = (holders > 0) & (holders <= _FEW_STORES)
    n = holders[few]
    place = np.arange(n.sum()) + np.repeat(first[few] - np.cumsum(n) + n, n)
    pairs = store[place] * n_others + np.repeat(other[few], n)
    shared = np.bincount(pairs, minlength=n_stores * n_others).reshape(n_stores, n_others).astype(float)
    common = np.unique(other_product[holders > _FEW_STORES])
    for begin in range(0, len(common), _PRODUCTS_AT_ONCE):
        chosen = common[begin:begin + _PRODUCTS_AT_ONCE]
        shared += _matrix(store, product, chosen, n_stores) @ _matrix(other, other_product, chosen, n_others).T
    return shared


def similar_stores(ranges: DataFrame, n: int = PEERS, block_stores: int = BLOCK_STORES) -> DataFrame:
    """The ``n`` stores most similar to each store: (store_id, peer_id).

    ``ranges``: (store_id, products), one row per store. Similarity is the number of
    products in both ranges over the number in either; ties go to the lower id, and
    stores without a common product are never similar. Stores are compared exactly, in
    blocks that are stored once: tasks read the pairs of blocks from there, so ranges are
    shuffled once however many blocks there are, and no task grows with the number of stores.
    """
    bound_batches(ranges.sparkSession)
    blocks = max(1, math.ceil(ranges.count() / block_stores))
    dealt = ranges.withColumn("block", F.pmod(F.xxhash64("store_id"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    stored = saved(dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("store_id", "products"))).alias("stores")))
    pairs = stored.toDF("first", "stores").hint("shuffle_replicate_nl").join(
        stored.toDF("second", "others"), F.col("first") <= F.col("second"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stores, second, others in zip(*batch.columns, strict=True):
                (ids, sizes, *held), (other_ids, other_sizes, *other_held) = _holdings(stores), _holdings(others)
                shared = _shared_products(*held, len(ids), *other_held, len(other_ids))
                alike = shared / (sizes[:, None] + other_sizes - shared)
                sides = [(ids, other_ids, alike), (other_ids, ids, alike.T)]
                for mine, theirs, values in sides[:1] if first == second else sides:
                    values = np.where(mine[:, None] == theirs, 0, values)
                    best = np.argsort(-values, axis=1, kind="stable")[:, :n]
                    top = np.take_along_axis(values, best, axis=1)
                    row, place = np.nonzero(top > 0)
                    yield pa.RecordBatch.from_arrays([pa.array(mine[row]), pa.array(theirs[best[row, place]]), pa.array(top[row, place])],
                                                     ["store_id", "peer_id", "similarity"])

    best = pairs.mapInArrow(compare, "store_id long, peer_id long, similarity double")
    return top_n_per_group(best, ["store_id"], [F.desc("similarity"), F.col("peer_id")], n).select("store_id", "peer_id")


def store_range_gaps(fact: DataFrame, n: int = 10, peers: int = PEERS) -> DataFrame:
    """The ``n`` products each store lacks on which its ``peers`` most similar stores earn most.

    The ranges of a store's peers travel to it whole, beside its own, and are only
    there taken apart and summed up.
    """
    sales = fact.where("product_id is not null and store_id != -1").groupBy("store_id", "product_id").agg(F.sum("profit").alias("profit"))
    ranges = saved(sales.groupBy("store_id").agg(F.collect_list(F.struct("product_id", "profit")).alias("sold")))
    similar = similar_stores(ranges.select("store_id", F.col("sold.product_id").alias("products")), peers)
    asked = similar.unionByName(ranges.select("store_id", F.col("store_id").alias("peer_id")))
    offers = (ranges.agg(F.sum(F.size("sold"))).first()[0] or 0) * (peers + 1)
    brought = asked.join(ranges.withColumnRenamed("store_id", "peer_id"), "peer_id").repartition(max(1, math.ceil(offers / OFFERS_AT_ONCE)), "store_id")
    offered = brought.select("store_id", (F.col("store_id") == F.col("peer_id")).alias("own"), F.inline("sold")).groupBy("store_id", "product_id").agg(
        F.count("*").alias("peers"), F.sum("profit").cast("decimal(38,8)").alias("peer_profit"), F.bool_or("own").alias("own"))
    ranked = top_n_per_group(offered.where("not own and peer_profit > 0"), ["store_id"], [F.desc("peer_profit"), F.col("product_id")], n)
    return ranked.select("store_id", "rank", "product_id", "peers", "peer_profit")
