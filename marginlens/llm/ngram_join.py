"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

MinHash banding proposes the candidates: each text gets ``bands`` hashes, each of
``rows`` minima over its n-grams, and two texts meet when one band agrees. The
numbers are chosen for the recall wanted at the threshold. Candidates are then
verified on their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W
from marginlens.llm.linking import Similarity, link_items, shared_buckets
from marginlens.llm.storage import Scratch
from marginlens.operators.joins import broadcast_if_small

THRESHOLD = 0.8
RECALL = 0.995
MAX_HASHES = 256
# 16 MB of ids: beyond it the texts are shuffled to their ids instead.
BROADCAST_IDS = 2_000_000


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most selective (bands, rows) that finds a pair at ``threshold`` with probability ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold ** rows)))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def _minima(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over the n-grams of one text."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(lowest, np.multiply.outer(factors, short[i:i + 2048]).min(axis=1), out=lowest)
    return lowest


def _set_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out[i] = shared / (len(x) + len(y) - shared)
    return out


def _set_matrix(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Jaccard similarity of every set in ``a`` with every set in ``b``."""
    sets = [np.frombuffer(x, np.uint64) for x in (*a, *b)]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    common = count[gram] > 1
    owner, column = owner[common], column[gram[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(a), len(b)), dtype=np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[part], column[part] - begin] = 1
        shared += present[:len(a)] @ present[len(a):].T
    return shared / (sizes[:len(a), None] + sizes[None, len(a):] - shared).astype(np.float64)


def ngram_join(docs: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text",
               threshold: float = THRESHOLD, recall: float = RECALL, size: int = W.SHINGLE_WORDS) -> DataFrame:
    """Link texts whose sets of ``size``-word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: its id, ``class_id`` (smallest id of the
    texts with the same words in the same order), ``n_links`` (other rows linked
    directly, copies included), ``group_id`` (smallest id reachable by links) and
    ``kept`` (whether the row is the one to keep of its group).

    A text shorter than ``size`` words is one n-gram of all its words. Texts
    without any word (NULL, empty, only punctuation) link with nothing and are
    kept. Rows that repeat an id count as copies. Other columns are ignored.
    """
    W.bound_batches(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    factors = np.random.default_rng(7).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def grams_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        hashes, starts = W.word_hashes(batch.column("text"))
        for i in range(batch.num_rows):
            found = hashes[starts[i]:starts[i + 1]]
            if len(found):
                item = W.shingles(found, len(found)).view(np.int64)[0]
                yield i, int(item), W.shingles(found, size)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_keys = np.arange(1, bands + 1, dtype=np.uint64)
        for batch in batches:
            items, buckets = [None] * batch.num_rows, [None] * batch.num_rows
            for i, item, grams in grams_of(batch):
                lowest = _minima(grams, factors).reshape(bands, rows).astype(np.uint64)
                key = band_keys
                for row in range(rows):
                    key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + lowest[:, row])
                items[i], buckets[i] = item, key.view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(items, pa.int64()),
                                              pa.array(buckets, pa.list_(pa.int64()))], ["doc_id", "item", "buckets"])

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, np.unique(grams).tobytes()) for _, item, grams in grams_of(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.binary())], ["id", "data"])

    printed = scratch.store(texts.mapInArrow(prints, "doc_id long, item long, buckets array<long>"), "prints")
    classes = scratch.store(printed.where("item is not null").groupBy("item").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")), "classes")
    members = scratch.store(shared_buckets(classes.select(F.explode("buckets").alias("bucket"), F.col("item").alias("id"))),
                            "members")
    classes = classes.drop("buckets")
    wanted = scratch.store(members.select(F.col("id").alias("item")).distinct().join(classes, "item"), "wanted")
    sources, _ = broadcast_if_small(wanted.select(F.col("class_id").alias("doc_id")), BROADCAST_IDS)
    sets = texts.join(sources, "doc_id", "left_semi").mapInArrow(gram_sets, "id long, data binary").dropDuplicates(["id"])
    items = scratch.store(sets.join(wanted.select(F.col("item").alias("id"), "copies"), "id").select(
        "id", "copies", F.octet_length("data").alias("n_bytes"), "data"), "sets")

    similarity = Similarity(_set_pairs, _set_matrix, threshold, max(2 * threshold - 1, 1e-9))
    links = scratch.store(link_items(items, members, similarity, scratch), "links").withColumnRenamed("id", "item")
    groups = links.join(classes, "item").groupBy("root").agg(F.min("class_id").alias("group_id"))
    linked = links.join(groups, "root").select("item", "links", "group_id")
    found = classes.join(linked, "item", "left").select(
        "item", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group_id", "class_id").alias("group_id"))
    out = printed.select("doc_id", "item").join(found, "item", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "doc_id").alias("group_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
