"""Links and connected groups of items whose distance obeys the triangle inequality.

Candidates come as buckets: two items may be linked when some bucket holds both.
Comparing every pair of a bucket is what makes large groups of near copies
expensive, so the search goes in two steps.

1. Per bucket one member, the hub, is compared with the others. A member linked
   to the hub needs no further comparison in this bucket: whatever is linked to
   it lies within twice the link distance of the hub, and so joins the hub's
   neighbourhood too. The rest picks a new hub; what is left after ``HUB_ROUNDS``
   is compared in blocks.
2. The neighbourhoods found (links of up to twice the distance, joined) contain
   every link between their members. Inside each one all pairs are compared,
   again in blocks, which gives the exact number of links of every item.

Blocks hold at most ``BLOCK_ITEMS`` items and ``BLOCK_BYTES`` of data, and each
pair of blocks is one task's work, whatever the size of the group. Pairs are
never written out: a block returns one row per item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.storage import Scratch

HUB_ROUNDS = 2
BLOCK_ITEMS = 1024
BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class Similarity:
    """How items compare.

    ``pairs`` takes two lists of equal length and compares them item by item,
    ``matrix`` compares each item of one list with each of the other. Items are
    linked from ``linked`` on. ``near`` is the least similarity of two items that
    are both linked to a third.
    """

    pairs: Callable[[list[bytes], list[bytes]], np.ndarray]
    matrix: Callable[[list[bytes], list[bytes]], np.ndarray]
    linked: float
    near: float


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Smallest reachable vertex for every vertex of ``edges`` (columns a and b, any direction).

    Alternates two steps until nothing changes: every vertex hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    edges never grows, and long chains halve with each turn. Returns (id, root).
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))

    def state(pairs: DataFrame) -> tuple:
        row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current = scratch.store(current, f"{name}-0")
    before, turn = state(current), 0
    while before[0]:
        both = current.union(current.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a > b").distinct()
        roots = smallest(large)
        small = large.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        turn += 1
        after = scratch.store(small.union(roots).distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        current, seen = after, state(after)
        if seen == before:
            break
        before = seen
    roots = current.select(F.col("b").alias("id")).distinct().withColumn("root", F.col("id"))
    return current.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)


def _hub_similarities(pairs: DataFrame, items: DataFrame, similarity: Similarity) -> DataFrame:
    """Similarity of each pair (hub, id); an item's data is sent once per hub it meets."""
    data = items.select("id", "data")
    joined = (pairs.join(data.withColumnRenamed("data", "data_b"), "id")
              .join(data.select(F.col("id").alias("hub"), F.col("data").alias("data_a")), "hub"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = similarity.pairs(batch.column("data_a").to_pylist(), batch.column("data_b").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("hub"), batch.column("id"), pa.array(values, pa.float64())],
                                             ["hub", "id", "similarity"])

    return joined.select("hub", "id", "data_a", "data_b").mapInArrow(compare, "hub long, id long, similarity double")


def _compare_blocks(members: DataFrame, items: DataFrame, similarity: Similarity, least: float) -> DataFrame:
    """All pairs within each group of ``members`` (group, id), block against block.

    Returns rows (id, links, root): ``links`` counts the copies that the item's
    partners in the other block stand for, ``root`` is the smallest item
    connected to it within the two blocks.
    """
    sized = members.join(items.select("id", "n_bytes"), "id")
    blocks = sized.groupBy("group").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("bytes")).where("n > 1").select(
        "group", F.ceil(F.greatest(F.col("n") / BLOCK_ITEMS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    own = members.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = own.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "group", "id", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    dealt = dealt.join(items.select("id", "copies", "data"), "id")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        copies = table["copies"].to_numpy()
        own = table["own"].to_numpy()
        data = np.array(table["data"].to_pylist() + [None], dtype=object)[:-1]
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        linked = similarity.matrix(list(data[left]), list(data[right])) >= least
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] += linked @ copies[right]
        if first == second:
            links -= np.where(linked.diagonal(), copies, 0)
        else:
            links[right] += linked.T @ copies[left]
        root, before, none = ids.copy(), None, np.iinfo(np.int64).max
        while before is None or (root != before).any():
            before = root.copy()
            for here, there, mask in ((left, right, linked), (right, left, linked.T)):
                root[here] = np.minimum(root[here], np.where(mask, root[there], none).min(axis=1, initial=none))
        return pa.table({"id": ids, "links": links, "root": root})

    return dealt.groupBy("group", "first", "second").applyInArrow(compare, "id long, links long, root long")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (bucket, id) whose bucket holds more than one item."""
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return buckets.join(shared, "bucket")


def link_items(items: DataFrame, buckets: DataFrame, similarity: Similarity, scratch: Scratch) -> DataFrame:
    """Number of links and connected group of every item that has a link.

    ``items``: (id, copies, n_bytes, data), one row per different item, read
    several times; ``copies`` is how many rows the item stands for. ``buckets``:
    (bucket, id). Returns (id, links, root): ``links`` counts the copies of other
    items linked to it, ``root`` is the smallest item of its group. Items without
    a link are left out.
    """
    rest, near = buckets, None
    for turn in range(HUB_ROUNDS):
        hubs = rest.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
        rest = scratch.store(rest.join(hubs, "bucket").where("id > hub"), f"members-{turn}")
        found = scratch.store(_hub_similarities(rest.select("hub", "id").distinct(), items, similarity), f"hubs-{turn}")
        close = found.where(F.col("similarity") >= similarity.near).select(F.col("hub").alias("a"), F.col("id").alias("b"))
        near = close if near is None else near.union(close)
        rest = rest.join(found.where(F.col("similarity") >= similarity.linked), ["hub", "id"], "left_anti").select("bucket", "id")
    left = _compare_blocks(rest.withColumnRenamed("bucket", "group"), items, similarity, similarity.near)
    near = near.union(left.where("root < id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    neighbourhoods = scratch.store(connected_components(near, scratch, "near"), "neighbourhoods")
    compared = scratch.store(_compare_blocks(neighbourhoods.select(F.col("root").alias("group"), "id"), items, similarity,
                                             similarity.linked), "compared")
    links = compared.groupBy("id").agg(F.sum("links").alias("links")).where("links > 0")
    groups = connected_components(compared.where("root < id").select(F.col("id").alias("a"), F.col("root").alias("b")),
                                  scratch, "linked")
    return links.join(groups, "id")
