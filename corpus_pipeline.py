"""Turns raw documents into a sharded training mix.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, the rest is mixed from its sources by weight, and
every row gets its shard. Each stage is written as Parquet and read again, so a
stage that fails can be repeated from the one before it.

Document ids may be NULL or repeated, so a stage decides by the place of each row in
its files. It stores these decisions alone, never a copy of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import jobs
from marginlens.llm.decontaminate import benchmark_passages
from marginlens.llm.mixing import mix_sources, words_taken
from marginlens.llm.ngram_join import ngram_join
from marginlens.llm.sharding import assign_shards
from marginlens.llm.storage import Scratch, unused_name, with_row_key
from marginlens.llm.toxicity import score_toxicity
from marginlens.operators.joins import broadcast_if_small

BROADCAST_KEYS = 2_000_000


def _without(docs: DataFrame, key: str, rejected: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs`` whose key is not in the one column of ``rejected``, without that key."""
    rejected = scratch.store(rejected.toDF(key).distinct(), "rejected")
    scratch.drop_all_but("rejected", "files", "rows")
    small, _ = broadcast_if_small(rejected, BROADCAST_KEYS)
    return docs.join(small, key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    scratch = Scratch(spark, "toxicity")
    docs, key = with_row_key(docs, scratch)
    scores = score_toxicity(docs, jobs.toxicity_model(spark, sf_dir), key)
    return _without(docs, key, scores.where("is_toxic").select(key), scratch)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    scratch = Scratch(spark, "copies")
    docs, key = with_row_key(docs, scratch)
    return _without(docs, key, ngram_join(docs, scratch, key).where("not kept").select("doc_id"), scratch)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    scratch = Scratch(spark, "passages")
    docs, key = with_row_key(docs, scratch)
    found = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key)
    return _without(docs, key, found.select("doc_id"), scratch)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    A document that the mix takes in part is there if more than half of it is taken;
    one without words stays once.
    """
    scratch, columns = Scratch(spark, "mix"), docs.columns
    docs, key = with_row_key(docs, scratch)
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    name = unused_name(docs, "times")
    counts = words_taken(mix_sources(docs, scratch, row_column=key)).select(F.col("row_id").alias(key), times.alias(name))
    counts = scratch.store(counts.where(F.col(name) > 0), "counts")
    scratch.drop_all_but("counts", "files", "rows")
    small, _ = broadcast_if_small(counts, BROADCAST_KEYS)
    copies = F.explode(F.sequence(F.lit(1), F.col(name)))
    return docs.join(small, key).select(*[F.col(f"`{c}`") for c in columns], copies.alias(name)).drop(name)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard."""
    return assign_shards(docs, ["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_by_source),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; only the last stage's rows stay stored."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop_all_but(f"stage-{number}")
    return docs
