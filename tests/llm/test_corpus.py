"""Classifiers on held-out rows, source mixing and sharding."""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from marginlens.llm import jobs, toxicity
from marginlens.llm.mixing import mix_sources, source_targets, words_taken
from marginlens.llm.sharding import SHARDS, assign_shards, lookup_table
from marginlens.llm.storage import Scratch
from marginlens.llm.toxicity import find_kinds, fit_toxicity, score_toxicity, with_kinds
from tests.conftest import data


def test_kinds_of_toxic_texts_follow_the_words_used_together(spark):
    # Made-up insults: two circles of words that never mix, within the same prose.
    toxic = [f"well {a} and {b} he said" for x in (("dolt", "oaf", "twit"), ("vile", "foul", "rotten")) for a in x for b in x if a != b]
    rows = [(text, 1) for text in toxic * 3] + [("well and so he said", 0)] * 40 + [(None, 1), ("", 0), ("vile", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    kinds = find_kinds(labelled)
    assert sorted(sorted(words) for words in kinds) == [["dolt", "oaf", "twit"], ["foul", "rotten", "vile"]]
    marked = with_kinds(labelled, kinds).where("toxic is not null")
    assert marked.where("kind_1 + kind_2 = 1").count() == len(toxic) * 3 == marked.where("toxic = 1").count() - 1
    assert find_kinds(labelled.limit(0)) == [[], []]
    assert with_kinds(labelled, [[], []]).where("kind_1 + kind_2 > 0").count() == 0


def test_many_short_texts_are_described_in_parts():
    batch = pa.RecordBatch.from_pydict({"text": ["short"] * 2500})
    assert [part.num_rows for part in toxicity._parts(iter([batch]))] == [1000, 1000, 500]


def test_toxic_documents_that_training_did_not_see(spark):
    docs = spark.read.parquet(f"{data('sf0.1')}/documents.parquet").select("doc_id", "text")
    rows = docs.join(spark.read.parquet(f"{data('sf0.1')}/labels.parquet").select("doc_id", F.col("toxic").alias("label")), "doc_id")
    unseen = F.col("doc_id") % 4 == 0
    chain = fit_toxicity(rows.where(~unseen).withColumn("any", F.col("label")), ("any", "label"))
    scores = score_toxicity(docs.where(unseen), chain).select("doc_id", "is_toxic").join(rows, "doc_id")
    counts = Counter((r.label, r.is_toxic) for r in scores.collect())
    assert counts[1, True] >= 0.85 * (counts[1, True] + counts[1, False])
    assert counts[0, True] <= 0.01 * (counts[0, True] + counts[0, False])


def test_quality_on_held_out_documents(spark):
    labels = spark.read.parquet(f"{data('sf0.1')}/labels.parquet")
    rows = jobs.document_quality(spark, data("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_odd_texts_get_scores(spark):
    assert jobs.document_quality(spark, data("odd")).where("score between 0 and 1").count() == 1000
    assert jobs.toxic_documents(spark, data("odd")).where("toxic between 0 and 1").count() == 1000


def test_pipeline_stages_with_null_and_repeated_ids(spark):
    root = data("sf0.001")
    item = spark.read.parquet(f"{root}/benchmark.parquet").first()["text"]
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")

    def after(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return Counter((r.doc_id, r.text) for r in stage(spark, docs, root).collect())

    rows = [(1, a, "s"), (1, a, "s"), (1, b, "s"), (None, c, "s"), (None, c, "s"), (None, d, "s")]
    assert after(corpus_pipeline.keep_one_of_copies, rows) == Counter([(1, a), (1, b), (None, c), (None, d)])
    rows = [(1, item, "s"), (1, a, "s"), (None, item, "s"), (None, b, "s")]
    assert after(corpus_pipeline.drop_benchmark_passages, rows) == Counter([(1, a), (None, b)])
    rows = [(1, "", "s"), (1, "", "s"), (None, "", "s"), (None, None, "s"), (2, a, "s")]
    mixed = after(corpus_pipeline.mix_by_source, rows)
    assert (mixed[1, ""], mixed[None, ""], mixed[None, None]) == (2, 1, 1)


def test_targets_share_the_excess(spark):
    sizes = {"a": 100, "b": 10, "c": 1000, None: 50}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    # 1740 words over weights 5, 2, 1, 5: a, b and NULL stop at twice their size, c gets the rest.
    assert got == {"a": 200, "b": 20, None: 100, "c": 1420}


def test_mix_meets_its_targets(spark, scratch):
    docs = [(i, " ".join(["w"] * (i % 90)), None if i % 11 == 0 else f"s{min(i % 7, 3)}") for i in range(900)]
    rows = words_taken(mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), scratch)).collect()
    assert len(rows) == 900 and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_slots_decide_what_is_taken(spark, scratch):
    # Sources from one document to thousands of words, the whole schedule rebuilt in Python.
    docs = [(i, " ".join(["w"] * (3 + i % 40)), "tiny" if i == 0 else "small" if i < 9 else "abc"[i % 3]) for i in range(2500)]
    mix = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), scratch)
    targets = {r.source: r.target for r in mix.documents.collect()}
    order, block = sorted(targets), max(1, sum(map(int, targets.values())) // (1_000 * len(targets)))
    room = {s: max(targets[s], 16.0 * block) for s in order}
    given, slots = dict.fromkeys(order, 0), {s: [] for s in order}
    for slot in range(math.ceil(2 * sum(room.values()) / block)):
        point, source = slot * 1_327_217_885 % 2**31 / 2**31 * sum(room.values()), 0
        while point >= room[order[source]] and source < len(order) - 1:
            point -= room[order[source]]
            source += 1
        if given[order[source]] < int(targets[order[source]]):
            given[order[source]] += block
            slots[order[source]].append(slot)
    used = mix.segments.join(mix.documents, "row_id").groupBy("source").agg(F.sum("n_words").alias("n"), F.collect_set("slot").alias("slots"))
    for row in used.collect():
        assert row.n == int(targets[row.source]) and sorted(row.slots) == slots[row.source]


def test_a_shorter_schedule_takes_less(spark):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "repeat('w ', 20) AS text", "cast(id % 4 AS string) AS source")
    half = words_taken(mix_sources(docs, Scratch(spark, "test"), length=0.5))
    for row in half.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("target")).collect():
        assert abs(row.n / row.target - 0.5) < 0.01
    assert mix_sources(docs.limit(0), Scratch(spark, "test")).segments.count() == 0


def test_segments_alternate_between_sources(spark, scratch):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('w ', 50) AS text", "cast(id % 2 AS string) AS source")
    mix = mix_sources(docs, scratch)
    half = 45_000 // 22 / 2  # 45,000 words in blocks of 22
    early = mix.segments.where(F.col("slot") < half).join(mix.documents, "row_id").groupBy("source").agg(
        F.sum("n_words").alias("n"), F.first("target").alias("target")).collect()
    assert all(abs(r.n / r.target - 0.5) < 0.02 for r in early)


def test_shards_are_even_and_stable():
    table, fewer = lookup_table(SHARDS), lookup_table(SHARDS[:-1])
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(SHARDS[a] != SHARDS[b] for a, b in zip(table, fewer, strict=True)) < 0.05 * len(table)


def test_a_hot_key_is_spread_and_others_stay_together(spark):
    rows = spark.range(40_000).selectExpr("CASE WHEN id < 20000 THEN NULL ELSE id div 2 END AS key", "id AS slot", "'x' AS shard")
    placed = assign_shards(rows, ["key"])
    assert placed.columns == ["key", "slot", "shard"] and placed.count() == 40_000
    assert placed.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert placed.groupBy("shard").count().agg(F.max("count")).first()[0] < 900
    one_key = rows.withColumn("key", F.lit(1))
    assert assign_shards(one_key, ["key"]).select("shard").distinct().count() == 1
    assert assign_shards(one_key, ["key"], spread=2_000).groupBy("shard").count().agg(F.max("count")).first()[0] < 1_500


def test_more_rows_move_no_row(spark):
    rows = spark.range(5_000).selectExpr("id % 7 AS key", "id AS n")
    few = {r.n: r.shard for r in assign_shards(rows.where("n < 300"), ["key"], spread=16).collect()}
    many = {r.n: r.shard for r in assign_shards(rows, ["key"], spread=16).collect()}
    assert len(few) == 300 and few.items() <= many.items()
    assert assign_shards(rows.limit(0), ["key"]).count() == 0
