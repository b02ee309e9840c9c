"""Rules against texts that are too short or repeat themselves.

Repetition is measured with a suffix array over the words of each text. Neighbours in
the array share their longest common beginnings, so the deepest interval of common
prefixes around a suffix is the longest passage starting there that occurs again. The
union of these spans says how much of a text is repeated, and the longest of them how
long a passage is.

A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W

MIN_WORDS = 50
WINDOW_WORDS = 3
MAX_WINDOW_PERCENT = 50
# Shorter repeats are turns of phrase rather than copied passages.
MIN_PASSAGE_WORDS = 8
MAX_COVERED = 0.3
MAX_PASSAGE_WORDS = 100
SYMBOLS = "#*$%&|<>"
# Texts are taken together up to this many words; a longer text is taken alone.
_CHUNK_WORDS = 1 << 20
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat", "longest_start")


def _prefix_ranks(first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of a sequence, and for each power of two the rank of every suffix by that many first words.

    Each turn doubles the length compared and sorts only suffixes that still tie; it
    ends when none do.
    """
    n = len(first)
    order = np.argsort(first, kind="stable")

    def ranked(keys_differ: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(keys_differ, slots, 0))

    slots = np.arange(n)
    new = np.ones(n, dtype=bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    rank = np.empty(n, dtype=np.int32)
    rank[order] = ranked(new, slots)
    levels, length = [rank], 1
    while True:
        start = rank[order]
        tied = np.zeros(n, dtype=bool)
        same = start[1:] == start[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order, levels
        own = order[slots]
        after = own + length
        following = np.where(after < n, rank[np.minimum(after, n - 1)], -1).astype(np.int64)
        key = (rank[own].astype(np.int64) << 32) + following + 1
        turn = np.argsort(key, kind="stable")
        order[slots], key = own[turn], key[turn]
        new = np.ones(len(slots), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[order[slots]] = ranked(new, slots)
        levels.append(rank)
        length *= 2


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest run of words from there that occurs elsewhere too."""
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    order, levels = _prefix_ranks(words)
    a, b, common = order[:-1], order[1:], np.zeros(n - 1, dtype=np.int64)
    alive = np.flatnonzero(words[a] == words[b])
    for power in range(len(levels) - 1, -1, -1):
        x, y = a[alive] + common[alive], b[alive] + common[alive]
        inside = np.maximum(x, y) < n
        equal = inside & (levels[power][np.minimum(x, n - 1)] == levels[power][np.minimum(y, n - 1)])
        common[alive[equal]] += 1 << power
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered(longest: np.ndarray, least: int, window: int | None = None) -> np.ndarray:
    """Which words lie in a repeated run of ``least`` words or more; ``window`` marks runs of that length only."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, dtype=np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + (window or longest[starts]), 1)
    return np.cumsum(change[:-1]) > 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(bounds) - 1, dtype=np.int64)
    filled = np.diff(bounds) > 0
    if filled.any():
        total[filled] = np.add.reduceat(flags, bounds[:-1][filled], dtype=np.int64)
    return total


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word (equal words share one) and where the words of each text begin."""
    words = pc.ascii_split_whitespace(texts)
    flat, offsets = words.flatten(), words.offsets.to_numpy()
    offsets = offsets - offsets[0]
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode().indices.to_numpy()[filled]
    return codes, np.concatenate([[0], np.cumsum(filled)])[offsets]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the number of lines with a word that equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    flat, owner = lines.flatten(), pc.list_parent_indices(lines).to_numpy()
    filled = pc.not_equal(pc.ascii_trim_whitespace(flat), "").to_numpy(zero_copy_only=False)
    keys = (owner.astype(np.int64) << 32) + flat.dictionary_encode().indices.to_numpy()
    keys, owner = keys[filled], owner[filled]
    _, first = np.unique(keys, return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``_COUNTS`` for every text of a batch."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    data, bounds = W.text_bytes(texts, lower=False)
    white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    found = {"word_chars": _per_text(~white & ((data & 0xC0) != 0x80), bounds),
             "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), bounds),
             "n_dup_lines": _repeated_lines(texts)}
    codes, starts = _split_words(texts)
    found["n_words"] = np.diff(starts)
    rest = {name: np.zeros(len(texts), dtype=np.int64) for name in ("n_repeat_words", "covered_words", "longest_repeat", "longest_start")}
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _CHUNK_WORDS, "right")) - 1)
        own, cuts = codes[starts[first]:starts[last]].astype(np.int64), starts[first:last + 1] - starts[first]
        # Words of different texts differ, so that repeats stay within one text.
        longest = longest_repeats(own + (np.repeat(np.arange(last - first), np.diff(cuts)) << 32))
        rest["n_repeat_words"][first:last] = _per_text(covered(longest, WINDOW_WORDS, WINDOW_WORDS), cuts)
        rest["covered_words"][first:last] = _per_text(covered(longest, MIN_PASSAGE_WORDS), cuts)
        for i in np.flatnonzero(np.diff(cuts)):
            text = longest[cuts[i]:cuts[i + 1]]
            at = int(text.argmax())
            rest["longest_repeat"][first + i], rest["longest_start"][first + i] = text[at], at
        first = last
    return found | rest


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS,
                max_window_percent: int = MAX_WINDOW_PERCENT, max_covered: float = MAX_COVERED,
                max_passage: int = MAX_PASSAGE_WORDS) -> DataFrame:
    """Counts of every text and whether it passes the rules.

    Returns one row per row of ``docs``: ``doc_id``; ``n_words``; ``word_chars``
    (characters in words); ``n_symbols`` (characters of ``SYMBOLS``); ``n_dup_lines``
    (lines with a word that equal an earlier one); ``n_repeat_words`` (words in runs of
    three words that occur more than once); ``covered_words`` (words in repeated
    passages of ``MIN_PASSAGE_WORDS`` or more); ``longest_repeat`` (words of the longest
    passage that occurs again) and ``longest_start`` (its first word, from 0);
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_window_percent`` of them in repeated runs of three); ``kept`` (passes that, has
    no more than ``max_covered`` of its words in repeated passages and no repeated
    passage over ``max_passage`` words).

    All occurrences of a passage count, the first included, and they may overlap. NULL
    and empty texts have no words and fail. Rows that repeat an id are judged each on
    its own; other columns are ignored.
    """
    W.bound_batches(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(found[name], pa.int64()) for name in _COUNTS]],
                                             ["doc_id", *_COUNTS])

    counts = texts.mapInArrow(measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                              + ", ".join(f"{name} long" for name in _COUNTS))
    few = F.col("n_words") < min_words
    repeated = 100 * F.col("n_repeat_words") > max_window_percent * F.col("n_words")
    copied = (F.col("covered_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_passage)
    return counts.withColumn("base_failed", few | repeated).withColumn("kept", ~(F.col("base_failed") | copied))
