"""The Merkle manifest against a plain Python version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marginlens.llm.manifest import fold_proof, merkle_manifest, proof_digest
from marginlens.llm.storage import Scratch

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def top_and_proofs(nodes):
    """Top of a tree and the siblings of each leaf, from the bottom up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for begin in range(0, len(nodes), 3):
            run = nodes[begin:begin + 3]
            for i in range(len(run)):
                for leaf in owners[begin + i]:
                    proofs[leaf] += run[:i] + run[i + 1:]
            above.append(digest(*run))
            above_owners.append(sum(owners[begin:begin + 3], []))
        nodes, owners = above, above_owners
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((own, *top_and_proofs([leaf_of(r) for r in own])))
    root, above = top_and_proofs([top for _, top, _ in trees])
    return sorted((str(r[0]), leaf_of(r), top, root, digest(*proof, *over))
                  for (own, top, proofs), over in zip(trees, above, strict=True) for r, proof in zip(own, proofs, strict=True))


def made_up(sizes):
    """Rows of sources of the given sizes."""
    return [(1000 * k + 7 * i % 1000, source, None if i % 9 == 4 else f"line\nof {i} é") for k, (source, n) in enumerate(sizes.items())
            for i in range(n)]


@pytest.mark.parametrize("rows", [
    made_up({"a": 1}), made_up({"a": 4}), made_up({None: 1, "b": 2}),
    made_up({"B": 100, "a": 28, None: 10, "": 3, "é": 1, "z": 9, "10": 27}),
    [(1, "a", "same")] * 5 + [(None, None, None)] * 2 + [(None, "a", ""), (1, "a", "other")],
])
def test_manifest_equals_plain_version(spark, scratch, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit("x")).withColumn("leaf", F.lit(1))
    found = merkle_manifest(docs, scratch, COLUMNS).withColumn("folds", fold_proof(F.col("claimed"), F.col("proof")) == F.col("root"))
    got = found.withColumn("digest", proof_digest(F.col("proof"))).collect()
    assert all(r.folds for r in got)
    assert sorted((str(r.id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.digest) for r in got) == expected(rows)


def test_changed_row_does_not_lead_to_the_root(spark, scratch):
    docs = spark.createDataFrame(made_up({"a": 30, "b": 5}), "doc_id long, source string, text string")
    claimed = F.unhex(F.sha2(F.lit("something else"), 256))
    found = merkle_manifest(docs, scratch, COLUMNS, claimed=claimed)
    assert found.where(fold_proof(F.col("claimed"), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle_manifest(docs, Scratch(spark, "test"), COLUMNS).count() == 0
