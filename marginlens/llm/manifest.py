"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Each group of rows forms a tree. Its leaves are the digests of the rows, and every
``FAN_OUT`` consecutive nodes become one node of the level above until one is left.
The groups' own digests are the leaves of one more tree, whose top is the root.

A row's proof is the list of sibling digests on its way up. It is found by pointer
jumping: every node first knows the siblings of one step, and each self-join appends
what its ancestor knows, which doubles the distance covered. A tree of a billion rows
needs five joins, and no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.storage import Scratch
from marginlens.operators.joins import broadcast_if_small

FAN_OUT = 3
BROADCAST_BYTES = 8 << 20
_STEP = "array<struct<before: binary, after: binary>>"
# Bits of a generated row number that count within one partition.
_PARTITION_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256 (binary) of the values, each as ``-`` if NULL, else its length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def as_hex(digest: Column) -> Column:
    """A digest, or several in a row, in lower-case hexadecimal."""
    return F.lower(F.hex(digest))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root (binary) that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.unhex(
        F.sha2(as_hex(F.concat(step["before"], node, step["after"])), 256)))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hexadecimal) of all sibling digests of a proof, upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: as_hex(F.concat(step["before"], step["after"]))), ""), 256)


def _number(rows: DataFrame, order: Sequence[str], scratch: Scratch, name: str, group: str | None = None) -> DataFrame:
    """``rows`` with ``position``, their place (from 0) in ``order``, and ``size``, the number of rows, by group.

    The rows are sorted in ranges, so a large group is spread over many tasks; what
    remains to add up is one row per range and group. ``order`` starts with the group.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = scratch.store(ranged.withColumn("_at", F.monotonically_increasing_id()), name)
    ranged = ranged.withColumn("_range", F.shiftright("_at", _PARTITION_BITS)).withColumn("_group", F.col(group) if group else F.lit(0))
    ranges = ranged.groupBy("_group", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy("_group")
    before = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_group", "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(every).alias("size"))
    ranges, _ = broadcast_if_small(ranges, BROADCAST_BYTES // 64)
    return ranged.join(ranges, ["_group", "_range"]).withColumn("position", F.col("_at") + F.col("_shift")).drop(
        "_at", "_range", "_group", "_shift")


def _steps(runs: DataFrame) -> DataFrame:
    """One row per node with the siblings of its step up; none for the top of a tree."""
    digests = F.transform("members", lambda m: m["digest"])
    joined = F.aggregate(digests, F.lit(b""), lambda done, one: F.concat(done, one))
    nodes = runs.select("tree", "size", joined.alias("_all"), F.posexplode("members").alias("_i", "_node"))
    before = F.substring("_all", F.lit(1), F.col("_i") * 32)
    after = F.substring("_all", F.col("_i") * 32 + 33, F.octet_length("_all"))
    step = F.when(F.col("size") > 1, F.array(F.struct(before.alias("before"), after.alias("after")))).otherwise(F.array())
    return nodes.select("tree", "_node.position", "_node.digest", "_node.payload", step.cast(_STEP).alias("proof"))


def _lift(nodes: DataFrame, above: DataFrame, distance: int) -> DataFrame:
    """``nodes`` with the proofs of their ancestors ``distance`` levels up appended; ``above`` holds these."""
    up = F.floor(F.col("position") / F.lit(FAN_OUT ** distance).cast("decimal(38,0)")).cast("long")
    known, _ = broadcast_if_small(above.select("tree", F.col("level").alias("_level"), F.col("position").alias("_up"),
                                               F.col("proof").alias("_rest")), BROADCAST_BYTES // (64 * distance + 64))
    lifted = nodes.withColumn("_up", up).withColumn("_level", F.col("level") + distance).join(
        known, ["tree", "_level", "_up"], "left")
    return lifted.withColumn("proof", F.concat("proof", F.coalesce("_rest", F.array().cast(_STEP)))).drop("_rest", "_up", "_level")


def tree_proofs(leaves: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """Proofs of all leaves of many trees, and the trees' tops.

    ``leaves``: (tree, size, position, digest, payload), with positions from 0 to
    size - 1 in each tree. Returns the leaves with ``proof`` and (tree, top).
    """
    left, height, runs, level = leaves.agg(F.max("size")).first()[0] or 0, 0, [], leaves
    while True:
        members = F.array_sort(F.collect_list(F.struct("position", "digest", "payload")))
        runs.append(scratch.store(level.groupBy("tree", F.expr(f"position div {FAN_OUT}").alias("run")).agg(
            F.max("size").alias("size"), members.alias("members")), f"{name}-level-{height}"))
        if left <= 1:
            break
        texts = F.transform("members", lambda m: as_hex(m["digest"]))
        level = runs[-1].where("size > 1").select(
            "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.col("run").alias("position"),
            F.unhex(F.sha2(F.array_join(texts, ""), 256)).alias("digest"), F.lit(None).cast("string").alias("payload"))
        left, height = -(-left // FAN_OUT), height + 1
    tops = reduce(DataFrame.union, [r.where("size = 1").select("tree", F.col("members")[0]["digest"].alias("top")) for r in runs])

    proofs = _steps(runs[0]).withColumn("level", F.lit(0))
    if height > 1:
        inner = [_steps(r).select("tree", F.lit(i).alias("level"), "position", "proof") for i, r in enumerate(runs[1:height], 1)]
        nodes = scratch.store(reduce(DataFrame.union, inner), f"{name}-nodes-1")
        distance = 1
        while distance < height:
            proofs = _lift(proofs, nodes.where(F.col("level") == distance), distance)
            far = F.col("level") % (2 * distance)
            if 2 * distance < height:
                nodes = scratch.store(_lift(nodes.where(far == 0), nodes.where(far == distance), distance), f"{name}-nodes-{2 * distance}")
            distance *= 2
    return proofs.drop("level"), tops


def merkle_manifest(docs: DataFrame, scratch: Scratch, columns: Sequence[str], id_column: str = "doc_id",
                    group_column: str = "source", claimed: Column | None = None) -> DataFrame:
    """Digest and proof of every row of ``docs``.

    Returns one row per row: ``id``, ``group``, ``leaf`` (digest of ``columns``),
    ``subroot`` (top of the group's tree), ``root``, ``proof`` (list of the sibling
    digests before and after the node, upwards) and ``claimed`` (the digest given, or
    the leaf), which ``fold_proof`` can hold against the root. Digests are binary.

    Leaves follow the id within their group, groups their name, both with NULL first;
    rows that repeat an id follow their digest. NULL is a group of its own. A group of
    one row has that row's digest, and so has a dataset of one group. An empty table
    gives no rows. Columns not named are ignored.
    """
    leaf = row_digest(*[F.col(f"`{c}`") for c in columns])
    leaves = scratch.store(docs.select(
        F.col(f"`{group_column}`").alias("group"), F.col(f"`{id_column}`").alias("id"), leaf.alias("digest"),
        (leaf if claimed is None else claimed).alias("claimed"), F.monotonically_increasing_id().alias("row")), "leaves")
    groups = _number(leaves.select("group").distinct(), ["group"], scratch, "groups").select(
        "group", F.col("position").alias("tree"), F.col("size").alias("n_groups"))
    groups = scratch.store(groups, "numbered-groups")
    known, _ = broadcast_if_small(groups.select(F.col("group").alias("_known"), "tree"), BROADCAST_BYTES // 128)
    placed = leaves.join(known, F.col("group").eqNullSafe(F.col("_known"))).select("tree", "id", "digest", "claimed", "row")
    placed = _number(placed, ["tree", "id", "digest", "row"], scratch, "ordered", "tree")
    proofs, tops = tree_proofs(placed.withColumn("payload", F.struct("id", "claimed")), scratch, "rows")

    tops = scratch.store(tops.join(groups, "tree"), "subroots")
    above, root = tree_proofs(tops.select(F.lit(0).alias("tree"), F.col("n_groups").alias("size"), F.col("tree").alias("position"),
                                          F.col("top").alias("digest"), F.struct("group").alias("payload")), scratch, "groups")
    above = above.select(F.col("position").alias("tree"), "payload.group", F.col("digest").alias("subroot"),
                         F.col("proof").alias("_above")).join(F.broadcast(root.select(F.col("top").alias("root"))))
    above, _ = broadcast_if_small(above, BROADCAST_BYTES // 2048)
    return proofs.join(above, "tree").select("payload.id", "group", F.col("digest").alias("leaf"), "subroot", "root",
                                             F.concat("proof", "_above").alias("proof"), "payload.claimed")
