"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes, so their tokens fall into groups between the places
where both cut. The places are found by divide and conquer: look for a common cut near
the middle of a stretch by bisecting the ends of both token lists in turn, then treat
both halves alike, until a stretch has no common cut inside and is one group.

Within a group, tokens whose bytes overlap are linked. How often two ids are linked in
the whole corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm import words as W
from marginlens.llm.storage import Scratch

# At most this many pairs can each hold this fraction of all links; their counts are broadcast.
FREQUENT_PAIRS = 200_000
# The split of text into pieces before merging, as byte-level vocabularies of this kind use it.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_CHUNK_BYTES = 1 << 19
_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in the tokenizers library's JSON format, without special tokens."""

    def __init__(self, content: bytes) -> None:
        letters = _byte_letters()
        model = json.loads(content)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.pieces = {i: token for token, i in ranks.items()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A sentencepiece model; it begins every text with a blank itself."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = self.model.get_piece_size()
        self.pieces = {i: bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(self.model.id_to_piece(list(range(size))))}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """End of each looked-up value in their joined bytes, and these bytes."""
    found = table.take(pa.array(ids))
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[found.offset:found.offset + len(found) + 1]
    return ends[1:], data[:ends[-1]].to_pybytes() if data is not None else b""


def _cut_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The common end next to the middle of each stretch, as its places in ``a`` and ``b``; -1 if there is none.

    A stretch lies between the places ``low`` and ``high`` of ``a``, which are common
    ends themselves. From the middle on, the next end is looked up in each list in turn
    until both agree; where that leads out of the stretch, the same goes backwards.
    """
    found = np.full((2, len(low)), -1, dtype=np.int64)
    middle = (low + high + 1) // 2
    for side, first, step in (("left", middle, 0), ("right", middle - 1, -1)):
        left = np.flatnonzero(found[0] < 0)
        at = first[left]
        while len(left):
            inside = at < high[left] if step == 0 else at > low[left]
            left, at = left[inside], at[inside]
            other = np.searchsorted(b, a[at], side) + step
            end = np.where(other >= 0, b[other], 0)
            equal = end == a[at]
            found[:, left[equal]] = at[equal], other[equal]
            left, at = left[~equal], np.searchsorted(a, end[~equal], side) + step
    return found[0], found[1]


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both have; both ascend from above 0 to the same last end."""
    low, high = np.array([[-1], [-1]]), np.array([[len(a) - 1], [len(b) - 1]])
    found = [high]
    while True:
        # A stretch that is one token of either list cannot be cut again.
        several = (high - low > 1).all(axis=0)
        low, high = low[:, several], high[:, several]
        if not low.size:
            break
        cut = np.array(_cut_near_middle(a, b, low[0], high[0]))
        split = cut[0] >= 0
        low, cut, high = low[:, split], cut[:, split], high[:, split]
        found.append(cut)
        # Each stretch is followed by its other half, so that lookups go through the lists in order.
        low, high = (np.stack(halves, axis=2).reshape(2, -1) for halves in ((low, cut), (cut, high)))
    places = np.concatenate(found, axis=1)
    return tuple(np.sort(places, axis=1))


class Aligner:
    """Aligns texts under one byte-level and one sentencepiece vocabulary."""

    def __init__(self, byte_level: bytes, piece: bytes) -> None:
        self.tokenizers = ByteTokenizer(byte_level), PieceTokenizer(piece)
        known = [[t.pieces.get(i, b"") for i in range(max(t.pieces) + 1)] for t in self.tokenizers]
        self.pieces = [pa.array(pieces, pa.large_binary()) for pieces in known]
        # Each id of either vocabulary with each of the marks that may follow it in the text of the groups.
        self.names = pa.array([f"{i}{mark}".encode() for pieces in known for mark in ("", ",", "|", ";") for i in range(len(pieces))],
                              pa.large_binary())

    def align(self, texts: list[str | None]) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, groups, links) of every text, links as (a ids, b ids, times)."""
        encoded = {i: self._encoded(text) for i, text in enumerate(texts) if text}
        encoded = {i: ids for i, ids in encoded.items() if ids}
        aligned = dict(zip(encoded, self._aligned(list(encoded.values())), strict=True)) if encoded else {}
        return [aligned.get(i, (0, 0, 0, 0, "", (np.zeros(0, np.int32),) * 3)) for i in range(len(texts))]

    def _encoded(self, text: str) -> list[np.ndarray] | None:
        """Both lists of ids, or nothing where a tokenizer does not keep the text's bytes."""
        ids = [np.array(t.encode(text), dtype=np.int64) for t in self.tokenizers]
        raw = b" " + text.encode()
        return ids if all(_joined(pieces, own)[1] == raw for pieces, own in zip(self.pieces, ids, strict=True)) else None

    def _aligned(self, texts: list[list[np.ndarray]]) -> Iterator[tuple]:
        """The result of each text, all taken as one long text: where one ends, both tokenizers cut."""
        a, b = (np.concatenate([ids[k] for ids in texts]) for k in (0, 1))
        ends_a, ends_b = (_joined(pieces, ids)[0] for pieces, ids in zip(self.pieces, (a, b), strict=True))
        stops_a, stops_b = (np.cumsum([len(ids[k]) for ids in texts]) for k in (0, 1))
        stops = ends_a[stops_a - 1]
        last_a, last_b = shared_cuts(ends_a, ends_b)
        groups = self._group_texts(a, b, last_a, last_b, stops_a, stops_b)
        n_groups = np.diff(np.searchsorted(last_a, stops_a - 1), prepend=-1).tolist()
        # Every end of either list closes exactly one overlap of two tokens.
        ends = np.sort(np.concatenate([ends_a, np.delete(ends_b, last_b)]), kind="stable")
        pairs = (a[np.searchsorted(ends_a, ends)] << 32) + b[np.searchsorted(ends_b, ends)]
        bounds = [0, *(np.searchsorted(ends, stops) + 1).tolist()]
        for i, (own_a, own_b) in enumerate(texts):
            pair, times = np.unique(pairs[bounds[i]:bounds[i + 1]], return_counts=True)
            links = (pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32)
            yield len(own_a), len(own_b), n_groups[i], bounds[i + 1] - bounds[i], groups[i], links

    def _group_texts(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                     stops_a: np.ndarray, stops_b: np.ndarray) -> list[str]:
        """Per text, its groups as ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` are the last tokens of all groups."""
        mark_a, mark_b = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
        mark_a[last_a], mark_b[last_b] = 2, 3
        mark_b[stops_b - 1] = 0
        size_a, size_b = map(len, self.pieces)
        names = np.empty(len(a) + len(b), dtype=np.int64)
        group_sizes = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        names[np.arange(len(a)) + np.repeat(np.concatenate([[0], last_b[:-1] + 1]), group_sizes[0])] = mark_a * size_a + a
        names[np.arange(len(b)) + np.repeat(last_a + 1, group_sizes[1])] = 4 * size_a + mark_b * size_b + b
        ends, data = _joined(self.names, names)
        stops = [0, *ends[stops_a + stops_b - 1].tolist()]
        return [str(data[x:y], "ascii") for x, y in zip(stops[:-1], stops[1:], strict=True)]


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, piece: bytes) -> Aligner:
    """An aligner that a Python worker keeps for its next task."""
    return Aligner(byte_level, piece)


def align_tokenizers(docs: DataFrame, byte_level: bytes, piece: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Tokens of both tokenizers for every text, in groups that cover the same bytes.

    ``byte_level`` is the content of a byte-level BPE vocabulary (A) in the tokenizers
    library's JSON format, ``piece`` of a sentencepiece model (B) that begins every
    text with a blank. Strings of special tokens inside texts are plain text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b`` (tokens);
    ``n_groups``; ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``); ``n_links`` (pairs of an A
    and a B token whose bytes overlap); ``links`` (each pair of ids once, with its
    number of ``times``).

    NULL and empty texts have no tokens, nor have texts that a tokenizer changes, such
    as by normalising them. Other columns are ignored.
    """
    spark = docs.sparkSession
    W.bound_batches(spark)
    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    files = spark.sparkContext.broadcast((byte_level, piece))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in (part for whole in batches for part in W.small_batches(whole, "text", _CHUNK_BYTES)):
            rows = aligner.align(batch.column("text").to_pylist())
            counts = [pa.array([row[i] for row in rows], pa.int64()) for i in range(4)]
            links = [pa.array(np.concatenate([row[5][i] for row in rows])) for i in range(3)]
            starts = np.cumsum([0, *[len(row[5][0]) for row in rows]], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([row[4] for row in rows], pa.string()),
                 pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays(links, ["a", "b", "times"]))], _COLUMNS)

    kinds = [texts.schema["doc_id"].dataType.simpleString(), *["long"] * 4, "string", "array<struct<a: int, b: int, times: int>>"]
    return texts.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in zip(_COLUMNS, kinds, strict=True)))


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: (a, b, links, best), best if no other A id has more links with b."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, scratch: Scratch) -> DataFrame:
    """``aligned`` (without ``links``) with the corpus-wide counts of each text's links.

    ``n_best``: links to the A id that their B id is linked with most often, ties
    included; ``count_sum``: sum over all links of how often their pair is linked.

    Pairs that hold a large part of all links are looked up in a broadcast table whose
    size is bounded by ``FREQUENT_PAIRS``. The others meet their counts in a shuffle,
    where none of them is frequent enough to overload a task.
    """
    aligned = scratch.store(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = scratch.store(count_links(aligned), "counts")
    total = counts.agg(F.sum("links")).first()[0] or 0
    frequent = F.col("links") * FREQUENT_PAIRS >= total
    pairs = aligned.select("row", F.inline("links"))
    common = F.broadcast(counts.where(frequent))
    rare = pairs.join(common.select("a", "b"), ["a", "b"], "left_anti").join(counts.where(~frequent), ["a", "b"])
    sums = pairs.join(common, ["a", "b"]).unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
