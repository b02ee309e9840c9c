"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of ASCII letters, digits and non-ASCII characters of the
lower-cased text; everything else separates words. The functions run inside
Spark tasks on Arrow batches. They work on pieces of about one megabyte that end
between words, so a single very long text needs no more memory than many short
ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PIECE_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
SHINGLE_WORDS = 5

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_BYTE_KEYS = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small in bytes as well as in rows, unless the session sets its own bound."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, str(2**31 - 1))) >= 2**31 - 1:
        spark.conf.set(key, str(BATCH_BYTES))


def small_batches(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``size`` bytes of text each; a longer text is a part of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(lengths, dtype=np.int64), 0
    while begin < batch.num_rows:
        used = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, used + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE_BYTES + 4096), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * PIECE_BYTES:
            _POWERS[base] = known
    return known[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the offset at which each begins (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    begin = 0
    while begin < len(data):
        end = begin + PIECE_BYTES
        while end < len(data):
            gaps = np.flatnonzero(~_WORD_BYTE[data[end:end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += 4096
        end = min(end, len(data))
        yield begin, end
        begin = end


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, in order, and where each text's words begin."""
    data, texts = text_bytes(column)
    hashes, positions = [], []
    inverse = pow(_BASE, -1, 2**64)
    for begin, end in _pieces(data):
        piece = data[begin:end]
        inside = np.zeros(len(piece) + 2, dtype=bool)
        inside[1:-1] = _WORD_BYTE[piece]
        cut = np.zeros(len(piece) + 1, dtype=bool)
        cut[texts[np.searchsorted(texts, begin):np.searchsorted(texts, end, "right")] - begin] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[piece] * _powers(_BASE, len(piece)), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _powers(inverse, len(piece) + 1)[starts]))
        positions.append(starts + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), texts)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; a shorter text is one run, an empty one none."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = (total + words[i:len(words) - size + 1 + i]) * np.uint64(_BASE)
    return mix(total)


def gram_hashes(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of ``size`` bytes, piece by piece, each with the number of its text.

    Whatever separates words counts as a blank, and each text ends with one.
    """
    data, texts = text_bytes(column)
    inverse = _powers(pow(_BASE, -1, 2**64), 2 * PIECE_BYTES)
    for begin in range(0, len(data), PIECE_BYTES):
        piece = data[begin:begin + PIECE_BYTES + size - 1]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        keys = np.where(_WORD_BYTE[piece], _BYTE_KEYS[piece], _BYTE_KEYS[32])
        np.cumsum(keys * _powers(_BASE, len(piece)), out=sums[1:])
        count = len(piece) - size + 1
        if count > 0:
            owner = np.searchsorted(texts, np.arange(begin, begin + count), "right") - 1
            whole = texts[owner + 1] >= np.arange(begin + size, begin + size + count)
            yield mix((sums[size:] - sums[:-size]) * inverse[:count])[whole], owner[whole]
