"""Near-duplicate embeddings by lattice hashing and exact cosine.

Each vector is projected onto random directions, eight at a time, and every
group of eight coordinates is decoded to points of the E8 lattice: the nearest
one and its closest neighbours. A table's buckets are the combinations of these
points over its groups. Similar vectors share a bucket in at least one of the
tables with high probability; candidates are verified by cosine in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W
from marginlens.llm.linking import Similarity, link_items, shared_buckets
from marginlens.llm.storage import Scratch

MIN_COSINE = 0.93
TABLES = 5
GROUPS = 2
# Lattice points tried per group of coordinates, and the lattice's spacing. With
# 64 dimensions a pair at cosine 0.93 shares a bucket of one table in 77% of
# cases, of five in 99.9%; unrelated vectors do in fewer than one case in 3,000.
PROBES = 4
SPACING = 0.2 * 8.0


def shortest_steps() -> np.ndarray:
    """The origin and the 240 shortest vectors of the E8 lattice."""
    steps = [np.zeros(8)]
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = a, b
            steps.append(step)
    steps += [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(steps)


STEPS = shortest_steps()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_points(points: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """The nearest lattice point of each row and its ``probes`` - 1 closest neighbours."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    home = np.where(nearer[:, None], whole, half)
    distance = (STEPS ** 2).sum(axis=1) - 2 * (points - home) @ STEPS.T
    return home[:, None] + STEPS[np.argsort(distance, axis=1, kind="stable")[:, :probes]]


def lattice_buckets(vectors: np.ndarray, salt: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Buckets of unit vectors in all tables; vectors with a different ``salt`` share none."""
    rows, width = vectors.shape
    out = []
    for table in range(tables):
        directions = np.random.default_rng([width, table]).standard_normal((width, 8 * GROUPS))
        # Coordinates scale with the root of the width, so the spacing suits any width.
        placed = vectors @ directions / SPACING + np.random.default_rng(table).random(8 * GROUPS)
        keys = W.mix(salt + np.uint64(table + 1))[:, None]
        for group in range(GROUPS):
            points = (2 * lattice_points(placed[:, 8 * group:8 * group + 8])).astype(np.int64).view(np.uint64)
            code = np.zeros(points.shape[:2], dtype=np.uint64)
            for i in range(8):
                code = W.mix(code + points[:, :, i])
            keys = W.mix(keys[:, :, None] * np.uint64(31) + code[:, None, :]).reshape(rows, -1)
        out.append(keys)
    return np.concatenate(out, axis=1).view(np.int64)


def _matrix_of(data: list[bytes]) -> np.ndarray:
    """Unit vectors from (group key, vector) records, in double precision."""
    return np.stack([np.frombuffer(x, np.float64) for x in data]) if data else np.zeros((0, 1))


def _cosine_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    return np.array([float(np.dot(np.frombuffer(x, np.float64), np.frombuffer(y, np.float64)))
                     if len(x) == len(y) else -1.0 for x, y in zip(a, b, strict=True)])


def _cosine_matrix(a: list[bytes], b: list[bytes]) -> np.ndarray:
    return _matrix_of(a) @ _matrix_of(b).T


def embedding_links(vectors: DataFrame, scratch: Scratch, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", min_cosine: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per row of ``vectors``: its id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (id = component_id).

    Vectors that are NULL, empty or zero, or that hold a NULL or a non-finite
    number, and vectors without a label link with nothing. Vectors of different
    lengths are never compared. Equal vectors of one label count as copies, so
    their number does not add comparisons. Other columns are ignored.
    """
    W.bound_batches(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("vector") > 0, F.lit(False))
              & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
              & F.exists("vector", lambda x: x != 0))
    named = rows.select("vec_id", F.when(usable, F.xxhash64("label", F.size("vector"), "vector")).alias("item"),
                        "label", "vector")
    classes = scratch.store(named.where("item is not null").groupBy("item").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"),
        F.first(F.struct("label", "vector")).alias("row")).select("item", "class_id", "copies", "row.*"), "vectors")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
            raw = [np.asarray(x, dtype=np.float64) for x in batch.column("vector").to_pylist()]
            widths = np.array([len(x) for x in raw])
            # Scaling by the largest component first keeps very large and very small vectors exact.
            unit = [x / np.abs(x).max() for x in raw]
            unit = [x / np.sqrt(x @ x) for x in unit]
            for width in np.unique(widths):
                for part in np.array_split(np.flatnonzero(widths == width), int((widths == width).sum()) // 1024 + 1):
                    if len(part):
                        stacked = np.stack([unit[i] for i in part])
                        keys = lattice_buckets(stacked, salts[part] + np.uint64(width), tables)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[part]), pa.array([x.tobytes() for x in stacked], pa.binary()),
                             pa.array(list(keys), pa.list_(pa.int64()))], ["id", "data", "buckets"])

    hashed = scratch.store(classes.select(F.col("item").alias("id"), F.xxhash64("label").alias("salt"), "vector").mapInArrow(
        buckets, "id long, data binary, buckets array<long>"), "buckets")
    items = hashed.join(classes.select(F.col("item").alias("id"), "copies"), "id").select(
        "id", "copies", F.octet_length("data").alias("n_bytes"), "data")
    members = scratch.store(shared_buckets(hashed.select(F.explode(F.array_distinct("buckets")).alias("bucket"), "id")),
                            "members")
    near = 2 * min_cosine ** 2 - 1
    links = scratch.store(link_items(items, members, Similarity(_cosine_pairs, _cosine_matrix, min_cosine, near), scratch),
                          "links").withColumnRenamed("id", "item")
    classes = classes.select("item", "class_id", "copies")
    groups = links.join(classes, "item").groupBy("root").agg(F.min("class_id").alias("component_id"))
    found = classes.join(links.join(groups, "root").select("item", "links", "component_id"), "item", "left").select(
        "item", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"))
    out = named.select("vec_id", "item").join(found, "item", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
