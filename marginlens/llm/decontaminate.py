"""Passages of benchmark items inside documents.

A passage matches an item by the weight of the item's word n-grams that it holds.
One that reaches the least similarity lacks at most the rest of the weight, so it
holds at least one of any n-grams that together weigh more than that rest. Each
item is indexed by its rarest n-grams up to that weight, and every n-gram of a
document is looked up: no passage that would match is missed, however it was
edited. The places found are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.saved import saved

MIN_SIMILARITY = 0.8
GRAMS_PER_PASS = 1_000_000
BROADCAST_IDS = 2_000_000
_CHUNK_WORDS = 1 << 18
_FILTER_BITS = 22


class GramIndex:
    """(item, offset) of indexed n-grams by their hash."""

    def __init__(self, entries: list[tuple[int, int, int]]) -> None:
        grams = np.array([gram for gram, _, _ in entries], dtype=np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.places = np.array([place for _, *place in entries], dtype=np.int64).reshape(-1, 2)[order]
        # Most n-grams of a document are in no item; one look at a small table rules them out.
        self.present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.present[grams >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``grams`` and (item, offset) of every indexed n-gram found."""
        at = np.flatnonzero(self.present[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], "right") - first
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        return np.repeat(at, count), self.places[place]


class ItemSearch:
    """Finds passages of a bounded set of benchmark texts in documents.

    A text is given as (key, number of words, its n-grams in order, how many benchmark
    texts hold each of them). One shorter than an n-gram is a single run of its words.
    """

    def __init__(self, items: list[tuple[int, int, np.ndarray, np.ndarray]], min_similarity: float) -> None:
        self.least = min_similarity
        self.keys, self.lengths, self.grams, self.shared = ([item[i] for item in items] for i in range(4))
        self.weights: dict[int, tuple[dict[int, float], float]] = {}
        entries: dict[int, list[tuple[int, int, int]]] = {}
        for i, (_, length, grams, shared) in enumerate(items):
            known, first = np.unique(grams, return_index=True)
            order = np.argsort(shared[first], kind="stable")
            # An n-gram that many texts share, such as the stem of a question, says little about any of them.
            weight = np.cumsum(1 / shared[first][order])
            enough = int(np.searchsorted(weight, (1 - min_similarity) * weight[-1] * (1 + 1e-9), "right")) + 1
            places = np.flatnonzero(np.isin(grams, known[order[:enough]]))
            entries.setdefault(min(length, W.SHINGLE_WORDS), []).extend((int(grams[at]), i, int(at)) for at in places)
        self.indexes = {size: GramIndex(own) for size, own in entries.items()}

    def similarity(self, item: int, words: np.ndarray, start: int) -> float:
        """Weight of the text's n-grams found in the words at ``start``, with room on each side for as many added words as can match."""
        if item not in self.weights:
            weights = {int(g): 1 / n for g, n in zip(self.grams[item], self.shared[item], strict=True)}
            self.weights[item] = weights, sum(weights.values())
        weights, total = self.weights[item]
        # A word added between two others breaks one n-gram less than an n-gram has words.
        room = max(2, math.ceil((1 - self.least) * len(weights) / (W.SHINGLE_WORDS - 1)))
        there = np.unique(W.shingles(words[max(start - room, 0):start + self.lengths[item] + room]))
        return sum(weights.get(int(g), 0) for g in there) / total

    def matches(self, hashes: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """Best (similarity, first word) for each (document, text) over a batch of documents' words."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        seen: set[tuple[int, int, int]] = set()
        for size, index in self.indexes.items():
            for begin in range(0, len(hashes), _CHUNK_WORDS):
                found_at, places = index.find(W.shingles(hashes[begin:begin + _CHUNK_WORDS + size - 1], size))
                found_at += begin
                docs = np.searchsorted(starts, found_at, "right") - 1
                inside = found_at + size <= starts[docs + 1]
                found_at, docs, places = found_at[inside], docs[inside], places[inside]
                if size < W.SHINGLE_WORDS:
                    # Such a run is the whole text, so its first place is all there is to know.
                    _, first = np.unique(np.stack([docs, places[:, 0]]), axis=1, return_index=True)
                    for at, doc, item in zip(found_at[first].tolist(), docs[first].tolist(), places[first, 0].tolist(), strict=True):
                        best.setdefault((doc, item), (1.0, at - int(starts[doc])))
                    continue
                for at, doc, (item, offset) in zip(found_at.tolist(), docs.tolist(), places.tolist(), strict=True):
                    if (doc, item, at - offset) in seen:
                        continue
                    seen.add((doc, item, at - offset))
                    own = hashes[starts[doc]:starts[doc + 1]]
                    first = max(at - offset - int(starts[doc]), 0)
                    found = self.similarity(item, own, first)
                    known, known_first = best.get((doc, item), (0.0, 0))
                    if found >= self.least - 1e-9 and (found, known_first) > (known, first):
                        best[doc, item] = (found, first)
        return best


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, number of words and n-grams of every benchmark text with a word; texts of the same words share a key."""
    for batch in batches:
        hashes, starts = W.word_hashes(batch.column("text"))
        at = np.flatnonzero(np.diff(starts))
        words = [hashes[starts[i]:starts[i + 1]] for i in at]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(at)), pa.array([int(W.shingles(w, len(w)).view(np.int64)[0]) for w in words], pa.int64()),
             pa.array([len(w) for w in words], pa.int64()), pa.array([W.shingles(w).view(np.int64) for w in words], pa.list_(pa.int64()))],
            ["item_id", "key", "n_words", "grams"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, or a passage nearly equal to it.

    Returns one row per (document, item) found: ``doc_id``, ``item_id``,
    ``similarity`` (share of the item's weighted five-word n-grams found in the
    passage, at least ``min_similarity``), ``first_word`` (position in the document,
    from 0) and ``n_words`` of the item. Clean documents have no row.

    Texts are searched whole. An item of fewer than five words is found where a
    document holds just these words in a row. NULL texts and texts without a word match
    nothing; repeated items or documents each give their own row. N-grams are weighed
    over the whole benchmark; one larger than a pass can hold in memory is searched in
    several passes over the documents, with the same result.
    """
    spark = docs.sparkSession
    W.bound_batches(spark)
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    items = saved(items.mapInArrow(_described, "item_id long, key long, n_words long, grams array<long>"))
    distinct = items.groupBy("key").agg(F.first("n_words").alias("n_words"), F.first("grams").alias("grams"))
    shared = distinct.select(F.explode(F.array_distinct("grams")).alias("gram")).groupBy("gram").agg(F.count("*").alias("shared"))
    placed = distinct.select("key", "n_words", F.posexplode("grams").alias("at", "gram")).join(shared, "gram")
    weighed = saved(placed.groupBy("key", "n_words").agg(F.array_sort(F.collect_list(F.struct("at", "gram", "shared"))).alias("grams")))
    size = weighed.agg(F.coalesce(F.sum(F.size("grams")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / GRAMS_PER_PASS))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def one_pass(part: int) -> DataFrame:
        rows = weighed.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == part).select(
            "key", "n_words", F.col("grams.gram").alias("gram"), F.col("grams.shared").alias("shared")).orderBy("key").toArrow()
        chosen = [(key, n_words, np.array(grams, np.int64).view(np.uint64), np.array(shared, np.int64))
                  for key, n_words, grams, shared in zip(*(rows[name].to_pylist() for name in rows.column_names), strict=True)]
        shipped = spark.sparkContext.broadcast(chosen)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(shipped.value, min_similarity)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                found = finder.matches(*W.word_hashes(batch.column("text")))
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": ids[doc], "key": finder.keys[item], "similarity": value, "first_word": first,
                      "n_words": finder.lengths[item]} for (doc, item), (value, first) in sorted(found.items())],
                    schema=pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("similarity", pa.float64()),
                                      ("first_word", pa.int64()), ("n_words", pa.int64())]))

        return texts.mapInArrow(search, "doc_id long, key long, similarity double, first_word long, n_words long")

    found = reduce(DataFrame.union, [one_pass(part) for part in range(passes)])
    names, _ = broadcast_if_small(items.select("key", "item_id"), BROADCAST_IDS)
    return found.join(names, "key").select("doc_id", "item_id", "similarity", "first_word", "n_words")


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of which ``passages`` has no row; documents without an id stay."""
    leaked, _ = broadcast_if_small(passages.select(F.col("doc_id").alias(id_column)).distinct(), BROADCAST_IDS)
    return docs.join(leaked, id_column, "left_anti").select(docs.columns)
