"""Toxicity categories by a chain of linear classifiers.

The categories are predicted in order, and each model sees the predictions for the
earlier ones beside the text. While training it sees out-of-fold predictions, made
by models that did not know the row, so it learns to trust them only as far as
they hold on new texts.

Where labels only say toxic or not, ``find_kinds`` derives categories from the words
that toxic texts have and others lack: those that occur together form one kind.

Texts are described by how often short runs of characters occur. That also finds
words that no list names, in any language the labels cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W
from marginlens.llm.labelled import bounded_sample

# Rows that the models are fitted on; the driver holds their features.
TRAIN_ROWS = 6_000
GRAM_BYTES = 5
HASH_BITS = 20
FEATURES = 768
FOLDS = 3
TOXIC_FROM = 0.5
_STEPS = 200
# Texts described at a time: their features take far more memory than short texts do.
_TEXTS_AT_ONCE = 1_000
# Kinds are made of at most so many words, each at least this telling against the most telling one.
KIND_WORDS, TELLING = 200, 0.2


@dataclass(frozen=True)
class ToxicityChain:
    """``columns``: feature of each hashed gram or -1. ``models``: per category its weights for the features, then for the
    log-odds of all earlier categories, then the constant."""

    categories: tuple[str, ...]
    columns: np.ndarray
    models: tuple[np.ndarray, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        seen = features
        found = []
        for model in self.models:
            found.append(_predict(seen, model))
            seen = np.column_stack([seen, _log_odds(found[-1])])
        return np.column_stack(found)


def _predict(features: np.ndarray, model: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ model[:-1] + model[-1], -30, 30)))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    clipped = np.clip(probability, 0.001, 0.999)
    return np.log(clipped / (1 - clipped))


def _fit(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; without rows, a model that always says one half."""
    if not len(features):
        return np.zeros(features.shape[1] + 1)
    rows = np.column_stack([features, np.ones(len(features))])
    probe = np.ones(rows.shape[1])
    for _ in range(20):
        probe = rows.T @ (rows @ probe)
        probe /= np.linalg.norm(probe)
    rate = 1 / (0.3 * np.linalg.norm(rows @ probe) ** 2 + penalty)
    model = ahead = np.zeros(rows.shape[1])
    momentum = 1.0
    for _ in range(_STEPS):
        slope = rows.T @ (_predict(features, ahead) - target) + penalty * np.append(ahead[:-1], 0)
        following = ahead - rate * slope
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = following + (momentum - 1) / faster * (following - model)
        model, momentum = following, faster
    return model


def _rates(counts: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
    """How often each gram occurs in 200 words of average length, damped."""
    return np.log1p(counts * (200 * 6) / np.maximum(n_grams, 120)[:, None])


def _count_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for hashes, owner in W.gram_hashes(column, GRAM_BYTES):
        yield (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), owner


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(begin, _TEXTS_AT_ONCE)


def _features(column: pa.Array, columns: np.ndarray) -> np.ndarray:
    """Rate of every chosen gram in every text."""
    counts = np.zeros(len(column) * FEATURES)
    n_grams = np.zeros(len(column))
    for grams, owner in _count_grams(column):
        n_grams += np.bincount(owner, minlength=len(column))
        place = columns[grams]
        hit = np.flatnonzero(place >= 0)
        np.add.at(counts, owner[hit] * FEATURES + place[hit], 1)
    return _rates(counts.reshape(-1, FEATURES), n_grams)


def _choose_grams(known: DataFrame, n_categories: int) -> list[int]:
    """The grams whose presence sets the rows of a category apart, each category having its turn.

    Otherwise the category with the clearest words would take all places.
    """
    names = [f"c{i}" for i in range(n_categories)]

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = np.array(batch.column("target").to_pylist(), dtype=float).reshape(-1, n_categories)
            keys = [np.unique((owner << HASH_BITS) + grams) for grams, owner in _count_grams(batch.column("text"))]
            keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
            grams, at = np.unique(keys & ((1 << HASH_BITS) - 1), return_inverse=True)
            inside = [np.bincount(at, target[keys >> HASH_BITS, i], len(grams)) for i in range(n_categories)]
            # Gram -1 stands for the rows themselves.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(grams, -1)), pa.array(np.append(np.bincount(at, minlength=len(grams)), float(len(target)))),
                 *[pa.array(np.append(x, target[:, i].sum())) for i, x in enumerate(inside)]], ["gram", "n", *names])

    sums = known.mapInArrow(presence, "gram long, n double, " + ", ".join(f"{c} double" for c in names)).groupBy("gram").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).where("n > 3 or gram = -1").persist()
    try:
        totals = sums.where("gram = -1").first()
        rankings = []
        for name in names if totals else []:
            positive, rest = max(totals[name], 1.0), max(totals["n"] - totals[name], 1.0)
            apart = F.col(name) / positive - (F.col("n") - F.col(name)) / rest
            share = F.col("n") / totals["n"]
            best = sums.where("gram >= 0").orderBy(F.desc(apart * apart / (share * (1 - share) + 1e-9)), "gram").limit(FEATURES)
            rankings.append([row.gram for row in best.select("gram").collect()])
    finally:
        sums.unpersist()
    turns = [gram for turn in zip(*rankings, strict=True) for gram in turn]
    return list(dict.fromkeys(turns))[:FEATURES]


def _distinct_words(text_column: str) -> Column:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def find_kinds(labelled: DataFrame, kinds: int = 2, label_column: str = "toxic", text_column: str = "text") -> list[list[str]]:
    """The words that set toxic rows (label 1) apart from the others (label 0), in ``kinds`` groups.

    Toxic rows are clustered by these words, and a word belongs to the cluster where it is
    most frequent. Groups are empty if there are too few such words or rows; rows without
    a label are left out.
    """
    rows = labelled.select(F.col(label_column).cast("double").alias("label"), _distinct_words(text_column).alias("words"))
    rows = rows.where("label is not null").persist()
    try:
        n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        apart = F.sum("label") / max(toxic, 1.0) - F.sum(1 - F.col("label")) / max(n - toxic, 1.0)
        share = F.count("*") / max(n, 1)
        scored = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(
            apart.alias("apart"), (apart * apart / (share * (1 - share) + 1e-9)).alias("score"))
        best = scored.where("apart > 0").orderBy(F.desc("score"), "word").limit(KIND_WORDS).collect()
        telling = [row.word for row in best if row.score >= TELLING * best[0].score]
        if len(telling) < kinds or toxic < kinds:
            return [[] for _ in range(kinds)]
        counts = CountVectorizerModel.from_vocabulary(telling, "words", "counts", minTF=0, binary=True)
        held = rows.where((F.col("label") == 1) & F.arrays_overlap("words", F.lit(telling)))
        vectors = Normalizer(inputCol="counts", outputCol="features").transform(counts.transform(held))
        centres = KMeans(k=kinds, seed=1).fit(vectors.coalesce(1)).clusterCenters()
    finally:
        rows.unpersist()
    owner = np.argmax(centres, axis=0)
    return [[word for word, own in zip(telling, owner, strict=True) if own == kind] for kind in range(kinds)]


def with_kinds(labelled: DataFrame, kinds: list[list[str]], label_column: str = "toxic", text_column: str = "text") -> DataFrame:
    """``labelled`` with a column ``kind_1``, ``kind_2`` ... per group of words: 1 for toxic rows that hold one of them, else 0."""
    for number, words in enumerate(kinds, 1):
        holds = F.arrays_overlap(_distinct_words(text_column), F.lit(words)) if words else F.lit(False)
        labelled = labelled.withColumn(f"kind_{number}", F.col(label_column).cast("int") * holds.cast("int"))
    return labelled


def fit_toxicity(labelled: DataFrame, categories: tuple[str, ...], id_column: str = "doc_id", text_column: str = "text",
                 train_rows: int = TRAIN_ROWS) -> ToxicityChain:
    """Fit the chain on rows with a 0/1 column per category, in the order of ``categories``.

    At most about ``train_rows`` rows are used. Rows with a NULL in any category are
    left out, NULL texts are empty. A category without both kinds of rows gets a
    model that predicts its share everywhere.
    """
    W.bound_batches(labelled.sparkSession)
    known = labelled.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                            F.array(*[F.col(c).cast("int") for c in categories]).alias("target"))
    known = bounded_sample(known.where(~F.exists("target", lambda x: x.isNull())), "id", train_rows)

    chosen = _choose_grams(known, len(categories))
    columns = np.full(1 << HASH_BITS, -1, dtype=np.int16)
    columns[chosen] = np.arange(len(chosen))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            features = _features(batch.column("text"), columns).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("target"),
                                              pa.array([row.tobytes() for row in features], pa.binary())], ["id", "target", "features"])

    rows = known.mapInArrow(describe, "id string, target array<int>, features binary").toArrow()
    order = np.argsort(np.array(rows["id"].to_pylist(), dtype=object), kind="stable")
    target = np.array(rows["target"].to_pylist(), dtype=np.float32).reshape(len(order), len(categories))[order]
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(order), FEATURES)[order]

    fold = np.arange(len(features)) % FOLDS
    models = []
    for positive in target.T:
        unseen = np.zeros(len(features))
        for part in range(FOLDS):
            unseen[fold == part] = _predict(features[fold == part], _fit(features[fold != part], positive[fold != part]))
        models.append(_fit(features, positive))
        features = np.column_stack([features, _log_odds(unseen)])
    return ToxicityChain(tuple(categories), columns, tuple(models))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_column: str = "doc_id", text_column: str = "text",
                   toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Probability of every category for every document, from its whole text.

    Returns one row per row of ``docs``: its id, one double per category and
    ``is_toxic``, whether the last category of the chain reaches ``toxic_from``.
    NULL and empty texts are scored as texts without any character run.
    """
    spark = docs.sparkSession
    W.bound_batches(spark)
    shared = spark.sparkContext.broadcast(chain)
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in _parts(batches):
            found = model.probabilities(_features(batch.column("_text"), model.columns))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(p) for p in found.T], pa.array(found[:, -1] >= toxic_from)],
                [id_column, *model.categories, "is_toxic"])

    kinds = ", ".join(f"`{c}` double" for c in chain.categories)
    return rows.mapInArrow(score, f"`{id_column}` {dict(rows.dtypes)[id_column]}, {kinds}, is_toxic boolean")
