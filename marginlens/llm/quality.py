"""Text quality by a generalised additive model with pairwise interactions.

A few dozen measures describe a text: which characters it is made of, how long its
words are, how much of it repeats. Each measure has a lookup table from its value,
in bins, to a part of the score, and some pairs of measures share a table. The
tables are learned by boosting in turns: round after round, each measure gets a
very small tree fitted to what the others leave unexplained. Scoring adds up table
entries, and every entry can be read and checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W
from marginlens.llm.labelled import bounded_sample

TRAIN_ROWS = 20_000
GOOD_FROM = 0.3
BINS = 24
PAIR_BINS = 8
ROUNDS = 150
PAIRS = 6
PAIR_ROUNDS = 60
RATE = 0.1
_DAMPING = 2.0

# Kinds of bytes that are counted.
KINDS = {"lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "blank": " \t",
         "line": "\n", "stop": ".", "comma": ",", "shout": "!?", "bar": "|", "symbol": "#$%&*@^~_=+<>\\/{}[]"}
_KIND = np.full(256, len(KINDS), dtype=np.int64)
for _number, _characters in enumerate(KINDS.values()):
    _KIND[list(_characters.encode())] = _number
_KIND[0x80:] = len(KINDS) + 1

MEASURES = ("words", "word_length", "upper", "digit", "line", "stop", "comma", "shout", "bar", "symbol", "other_mark", "non_ascii",
            "distinct_words", "distinct_triples", "repeated_word", "top_word")


def measure_texts(column: pa.Array) -> np.ndarray:
    """The measures of every text, one row each; all 0 for a text without words."""
    n = len(column)
    data, starts = W.text_bytes(column, lower=False)
    counts = np.zeros((n, len(KINDS) + 2))
    for begin in range(0, len(data), W.PIECE_BYTES):
        piece = data[begin:begin + W.PIECE_BYTES]
        owner = np.searchsorted(starts, np.arange(begin, begin + len(piece)), "right") - 1
        counts += np.bincount(owner * counts.shape[1] + _KIND[piece], minlength=counts.size).reshape(counts.shape)
    hashes, places = W.word_hashes(column)
    out = np.zeros((n, len(MEASURES)))
    for i in np.flatnonzero(np.diff(places)):
        words = hashes[places[i]:places[i + 1]]
        triples = W.shingles(words, 3)
        _, often = np.unique(words, return_counts=True)
        kinds = dict(zip((*KINDS, "other_mark", "non_ascii"), counts[i], strict=True))
        letters = kinds["lower"] + kinds["upper"] + kinds["non_ascii"]
        per_word = [kinds[k] / len(words) for k in ("line", "stop", "comma", "shout", "bar", "symbol", "other_mark")]
        out[i] = [np.log1p(len(words)), (letters + kinds["digit"]) / len(words), kinds["upper"] / max(letters, 1),
                  kinds["digit"] / max(letters, 1), *per_word, kinds["non_ascii"] / max(letters, 1), len(often) / len(words),
                  len(np.unique(triples)) / len(triples), np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0,
                  often.max() / len(words)]
    return out


@dataclass(frozen=True)
class QualityModel:
    """``tables``: per measure the part of the log-odds for each of its bins; ``pairs``: the same for two measures at once."""

    base: float
    edges: tuple[np.ndarray, ...]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        bins = _bins(measures, self.edges)
        total = self.base + sum(self.tables[i][bins[:, i]] for i in range(len(self.edges)))
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _bins(measures: np.ndarray, edges: tuple[np.ndarray, ...]) -> np.ndarray:
    return np.column_stack([np.searchsorted(own, measures[:, i], "right") for i, own in enumerate(edges)])


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + _DAMPING)


def _small_tree(slope: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """Step for every bin of one measure: the bins cut into at most ``splits`` + 1 ranges."""
    ends = [0, len(slope)]
    left_slope, left_weight = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            cuts = np.arange(a + 1, b)
            if len(cuts):
                s, w = left_slope[[a, b]], left_weight[[a, b]]
                gains = (_gain(left_slope[cuts] - s[0], left_weight[cuts] - w[0]) + _gain(s[1] - left_slope[cuts], w[1] - left_weight[cuts])
                         - _gain(s[1] - s[0], w[1] - w[0]))
                best = max(best, (float(gains.max()), int(cuts[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        ends = sorted([*ends, best[1]])
    step = np.zeros(len(slope))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + _DAMPING)
    return step


def _small_pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step of the best cut of two measures into four quarters."""
    def quarters(values: np.ndarray) -> np.ndarray:
        sums = values.cumsum(0).cumsum(1)
        low, row, column, total = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1], sums[-1, -1]
        return np.stack([low, row - low, column - low, total - row - column + low])

    slopes, weights = quarters(slope), quarters(weight)
    gains = _gain(slopes, weights).sum(axis=0)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    values = slopes[:, a, b] / (weights[:, a, b] + _DAMPING)
    step = np.empty(slope.shape)
    step[:a + 1, :b + 1], step[:a + 1, b + 1:], step[a + 1:, :b + 1], step[a + 1:, b + 1:] = values
    return float(gains.max()), step


def fit_tables(measures: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn the lookup tables from measured texts and their 0/1 labels."""
    share = np.clip(good.mean(), 0.001, 0.999) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = tuple(np.quantile(own, inner) if len(own) else inner for own in measures.T)
    bins = _bins(measures, edges)
    tables = np.zeros((measures.shape[1], BINS))
    total = np.full(len(good), base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS if len(good) else 0):
        for i in range(len(edges)):
            slope, weight = (np.bincount(bins[:, i], x, BINS) for x in residual())
            step = RATE * _small_tree(slope, weight)
            tables[i] += step
            total += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS

    def pair_sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        cell = coarse[:, a] * PAIR_BINS + coarse[:, b]
        return tuple(np.bincount(cell, x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for x in residual())

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda ab: -_small_pair_tree(*pair_sums(*ab))[0]) if len(good) else []
    pairs = {ab: np.zeros((PAIR_BINS, PAIR_BINS)) for ab in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in pairs.items():
            step = RATE * _small_pair_tree(*pair_sums(a, b))[1]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return QualityModel(base, edges, tables, pairs)


def fit_quality(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                train_rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit the model on rows labelled 1 (good) or 0, at most about ``train_rows`` of them.

    Only the text describes a row. Rows without a label are left out; without any
    labelled row every text scores 0.5.
    """
    W.bound_batches(labelled.sparkSession)
    known = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"),
                            F.col(label_column).cast("int").alias("good")).where("good is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), pa.array(
                list(measure_texts(batch.column("text"))), pa.list_(pa.float64()))], ["id", "good", "measures"])

    rows = bounded_sample(known, "id", train_rows).mapInArrow(describe, "id string, good int, measures array<double>").toArrow()
    order = np.argsort(np.array(rows["id"].to_pylist(), dtype=object), kind="stable")
    measures = np.array(rows["measures"].to_pylist(), dtype=float).reshape(len(order), len(MEASURES))[order]
    return fit_tables(measures, rows["good"].to_numpy().astype(float)[order])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
                  good_from: float = GOOD_FROM) -> DataFrame:
    """Quality of every document from its whole text: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``good_from`` on).

    NULL and empty texts, and texts without a word, are scored as such, not left out.
    """
    spark = docs.sparkSession
    W.bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(measure_texts(batch.column("_text")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= good_from).astype(np.int32))],
                                             [id_column, "score", "predicted"])

    return rows.mapInArrow(score, f"`{id_column}` {dict(rows.dtypes)[id_column]}, score double, predicted int")
