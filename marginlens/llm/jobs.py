"""Corpus jobs: each takes a SparkSession and the folder of corpus tables.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding, label) are Parquet tables in that folder. Every job reads its
tables whole.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.decontaminate import benchmark_passages
from marginlens.llm.embedding_links import embedding_links
from marginlens.llm.html_text import extract_main_text
from marginlens.llm.labelled import bounded_sample
from marginlens.llm.licences import fit_licences, scan_licences
from marginlens.llm.manifest import as_hex, fold_proof, merkle_manifest, proof_digest, row_digest
from marginlens.llm.mixing import mix_sources, words_taken
from marginlens.llm.ngram_join import ngram_join
from marginlens.llm.quality import TRAIN_ROWS as QUALITY_ROWS
from marginlens.llm.quality import fit_quality, score_quality
from marginlens.llm.repetition import judge_texts
from marginlens.llm.sharding import assign_shards
from marginlens.llm.storage import Scratch
from marginlens.llm.token_alignment import align_tokenizers, score_links
from marginlens.llm.toxicity import TRAIN_ROWS as TOXICITY_ROWS
from marginlens.llm.toxicity import ToxicityChain, find_kinds, fit_toxicity, score_toxicity, with_kinds


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard."""
    return assign_shards(_table(spark, root, "documents"), ["doc_id"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Lines of documents that state a licence, with its family."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return scan_licences(docs, fit_licences(docs))


def toxicity_model(spark: SparkSession, root: str) -> ToxicityChain:
    """The toxicity chain fitted on a bounded sample of the labelled documents, with two kinds of toxic texts found there."""
    labels = bounded_sample(_table(spark, root, "labels").where("toxic is not null"), "doc_id", TOXICITY_ROWS)
    labelled = _table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id")
    kinds = find_kinds(labelled)
    return fit_toxicity(with_kinds(labelled, kinds), (*[f"kind_{i}" for i in range(1, len(kinds) + 1)], "toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each toxicity category for every document."""
    return score_toxicity(_table(spark, root, "documents"), toxicity_model(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-equal texts and number of links of every document."""
    return ngram_join(_table(spark, root, "documents"), Scratch(spark, "ngram-join"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-equal vectors and number of links of every embedding."""
    return embedding_links(_table(spark, root, "embeddings"), Scratch(spark, "embedding-links"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of all ids is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = bounded_sample(_table(spark, root, "labels").where(~held_out & F.col("quality").isNotNull()), "doc_id", QUALITY_ROWS)
    model = fit_quality(docs.join(F.broadcast(labels.select("doc_id", "quality")), "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    mix = mix_sources(_table(spark, root, "documents"), Scratch(spark, "mix"))
    return words_taken(mix).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def verify_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle digests of all documents, held against copies of which half have lost their line ends.

    ``folded_root`` is what a copy's digest and the document's proof lead to; a copy
    that was changed does not lead to the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    claimed = row_digest(*[F.col(c) for c in columns[:-1]], copy)
    rows = merkle_manifest(_table(spark, root, "documents"), Scratch(spark, "manifest"), columns, claimed=claimed)
    folded = rows.withColumn("folded", fold_proof(F.col("claimed"), F.col("proof")))
    return folded.select(F.col("id").alias("doc_id"), *[as_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                         proof_digest(F.col("proof")).alias("proof_sha256"), as_hex(F.col("folded")).alias("folded_root"),
                         (F.col("folded") == F.col("root")).alias("verified"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether it passes the rules on them."""
    return judge_texts(_table(spark, root, "documents"))


def align_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under a byte-level and a sentencepiece vocabulary, aligned.

    ``tokenizers`` is the folder of both vocabularies on the driver, by default the one
    that the environment names in TOKENIZER_DIR.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    files = [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokenizers(_table(spark, root, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), Scratch(spark, "token-alignment"))
