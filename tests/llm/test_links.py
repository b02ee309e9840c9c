"""Near-duplicate operators against brute force on rows invented for the tests."""

import random
import re

import numpy as np

from marginlens.llm.embedding_links import embedding_links
from marginlens.llm.ngram_join import choose_bands, ngram_join


def groups_of(pairs, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995


def test_ngram_join_equals_brute_force(spark, scratch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "...", "one two", "One  two!", "same", "same"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 40, 200]))
        for edits in (0, 0, 1, 3, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(words, k=30_000)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")

    def grams(text):
        found = re.findall(r"[a-z0-9]+", (text or "").lower())
        size = min(5, len(found))
        return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()

    sets = [grams(t) for t in texts]
    pairs = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    root = groups_of(pairs, range(len(texts)))
    rows = ngram_join(docs, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_links == sum(row.doc_id in pair for pair in pairs)
        assert row.group_id == root[row.doc_id] and row.kept == (row.doc_id == root[row.doc_id])


def test_embedding_links_equal_brute_force(spark, scratch):
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(8):
        base = rng.standard_normal(32)
        vectors += [base * scale + rng.standard_normal(32) * noise for scale, noise in ((1, 0), (5, 0), (1, 0.1), (1, 0.3), (1, 0.5))]
    rows = [(i, [float(x) for x in v], i % 2 if i > 20 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None), (201, [1e-300] * 32, 0), (202, [1e300] * 32, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or a[0] in range(100, 200) or b[0] in range(100, 200):
            return False
        x, y = (np.array(v[1]) / np.abs(v[1]).max() for v in (a, b))
        return x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= 0.93

    pairs = [(a[0], b[0]) for i, b in enumerate(rows) for a in rows[:i] if linked(a, b)]
    root = groups_of(pairs, [r[0] for r in rows])
    for row in embedding_links(frame, scratch).collect():
        assert row.n_links == sum(row.vec_id in pair for pair in pairs), row
        assert row.component_id == root[row.vec_id]


def test_empty_tables(spark, scratch):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
    from marginlens.llm.storage import Scratch
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_links(empty, Scratch(spark, "test")).count() == 0
