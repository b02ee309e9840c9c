"""Mix of documents from several sources in given proportions.

The mix is a row of slots, each filled with a block of equally many words. Slot i
belongs to the source on whose part of the cumulative weights the i-th point of
the golden-ratio sequence falls, so every stretch of the mix holds the sources in
nearly their proportions. A source's documents form a shuffled tape, read again
from the start when it ends, and its n-th slot takes the n-th block of the tape.
Nothing is taken without a slot: a source is done when its target is reached or the
slots end, and slots that fall to it later stay empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.storage import Scratch
from marginlens.operators.joins import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 16_384
# A small source still has to span many blocks for its place in the mix to be even.
SLOTS_PER_SOURCE = 1_000
# Every source has room for this many blocks at least, so that its slots come early enough.
LEAST_BLOCKS = 16
ROWS_PER_RANGE = 2_000
BROADCAST_SOURCES = 100_000
_CELLS = 4_096
# The golden ratio's fraction as a multiple of 2^-31; products of two such numbers fit into 64 bits.
_GOLDEN_STEP, _GOLDEN_SCALE = 1_327_217_885, 2**31


@dataclass(frozen=True)
class Mix:
    """``documents``: one row per document with its source's figures; ``segments``: the words taken, slot by slot."""

    documents: DataFrame
    segments: DataFrame


def count_words(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, given (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn. No target
    exceeds ``max_repeats`` times the source's size; the excess goes to the others
    by weight. Sorted by size per weight, the sources that reach their limit come
    first, so one running sum settles all rounds of this.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), "source")
    fullest = Window.orderBy("room", "source_no")
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    chosen = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sources.withColumn("source_no", F.row_number().over(order)).withColumn(
        "weight", F.element_at(chosen, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
    limited = numbered.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))).withColumn(
        "room", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levels = limited.withColumn("level", level).withColumn("open", F.col("room") > F.col("level"))
    # The first source with room to spare fixes the level for all that follow.
    final = F.min(F.when(F.col("open"), F.struct("room", "source_no", "level"))).over(every)["level"]
    return levels.select("source", "source_no", "source_size",
                         F.least(F.col("limit"), F.coalesce(F.col("weight") * final, F.col("limit"))).alias("target"))


def _running(df: DataFrame, group: str, part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` before each row of its group, added up part by part so that no task sorts a whole group."""
    totals = df.groupBy(group, part).agg(F.sum(value).alias("part_total"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, part, F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(totals, [group, part]).withColumn(name, F.col(name) + F.col("part_start")).drop("part_start", part)


def mix_sources(docs: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 11, row_column: str | None = None, length: float = 1.0) -> Mix:
    """Plan a mix that takes ``total_share`` of all words, split over the sources by weight.

    ``documents`` has one row per row of ``docs``: row_id (``row_column``, a unique
    number, if given), doc_id, size (words),
    source, source_size, target (words to take from its source). ``segments`` has
    the words taken: row_id, slot (position in the mix), first_word and n_words
    within the document. Each source's segments add up to its target, rounded
    down, and no document is taken more than ``max_repeats`` times. A ``length`` below 1
    ends the schedule after that part of it, so every source gives about that part.

    NULL is a source of its own. Documents without words take no part but keep
    their row. The same documents always give the same mix.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                        count_words(F.col(text_column)).alias("size"),
                        (F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row_id"))
    # Stored, so that the row numbers stay the same for every later step.
    sized = scratch.store(sized, "sized")
    sources = scratch.store(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                                           total_share, max_repeats), "sources")
    n_sources, total = sources.agg(F.count("*"), F.coalesce(F.sum(F.floor("target")), F.lit(0))).first()
    block = max(1, min(BLOCK_WORDS, total // (SLOTS_PER_SOURCE * max(n_sources, 1))))
    ranges = 1 << max(0, math.ceil(math.log2(max(sized.count(), 1) / ROWS_PER_RANGE)))

    known, _ = broadcast_if_small(sources, BROADCAST_SOURCES)
    documents = sized.join(known, sized["source"].eqNullSafe(known["source"])).select(
        "row_id", "doc_id", "size", sized["source"], "source_no", "source_size", "target")
    shuffled = documents.where("size > 0").withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn(
        "part", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges))
    tape = _running(shuffled, "source_no", "part", ["key", "row_id"], F.col("size"), "start")

    copies = tape.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn(
        "start", F.col("start") + F.col("copy") * F.col("source_size")).withColumn(
        "end", F.least(F.col("start") + F.col("size"), F.floor("target"))).where("start < end")
    blocks = copies.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    first = F.greatest("start", F.col("block") * block)
    taken = blocks.select("row_id", "source_no", "block", (first - F.col("start")).alias("first_word"),
                          (F.least("end", (F.col("block") + 1) * block) - first).alias("n_words"))

    known = sources.where("target > 0").withColumn("room", F.greatest("target", F.lit(float(LEAST_BLOCKS * block))))
    due = (known.agg(F.sum("room")).first()[0] or 0) / block
    # Points stray from their proportions by a few; a whole schedule is twice as long as its blocks need.
    slots = math.ceil(due * (2 if length >= 1 else length))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.floor(F.col("id") / ROWS_PER_RANGE).alias("part"), (
        F.pmod(F.col("id") * _GOLDEN_STEP, F.lit(_GOLDEN_SCALE)) / _GOLDEN_SCALE).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    upto = F.sum("room").over(Window.orderBy("source_no")) / F.sum("room").over(Window.partitionBy())
    spans = known.withColumn("upto", upto).withColumn(
        "after", F.coalesce(F.lag("upto").over(Window.orderBy("source_no")), F.lit(0.0)))
    spans = spans.select("source_no", "after", "upto", F.explode(F.sequence(
        F.floor(F.col("after") * _CELLS), F.floor(F.col("upto") * _CELLS))).alias("cell"))
    drawn = points.join(spans, "cell").where("point >= after and point < upto").select("source_no", "slot", "part")
    ranked = _running(drawn, "source_no", "part", ["slot"], F.lit(1), "block")
    segments = taken.join(ranked, ["source_no", "block"]).select("row_id", "slot", "first_word", "n_words")
    return Mix(documents.drop("source_no"), segments)


def words_taken(mix: Mix) -> DataFrame:
    """``mix.documents`` with ``taken``, the words that the mix takes of each, repeats counted, and ``first_slot``, where it first appears."""
    taken = mix.segments.groupBy("row_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return mix.documents.join(taken, "row_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
