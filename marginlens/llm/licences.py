"""Licence notices in documents: a trained classifier proposes, known wordings confirm.

Documents are cut into paragraphs and these, their lines joined, into overlapping
pieces. A logistic regression over hashed words and word pairs tells for each piece
how likely its most notice-like run of words is a licence notice, so text around a
notice does not hide it. Pieces below a probability calibrated on prose held out
from training are of unknown kind. A second regression names the likely families of
the others, for that run and for each line alone, which are then compared with the
known wordings of these families. A licence's bare name is a notice only if it has its
line nearly for itself; within a sentence it is prose about the licence.

No text comes close enough to a wording without one of its telling words, so texts
that hold none of them skip the classifier.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.labelled import bounded_sample

PIECE_WORDS, PIECE_STEP = 40, 25
# Documents whose text stands for ordinary prose while training.
PROSE_DOCUMENTS = 400
PROSE_PIECES = 4_000
HASHED_GRAMS = 1 << 13
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of the wordings that texts of any kind hold.
EVERYDAY_WORDS = {"a", "and", "any", "applicable", "associated", "authors", "by", "conditions", "following", "for", "free", "from", "general",
                  "in", "is", "later", "law", "made", "may", "of", "on", "or", "part", "public", "purpose", "related", "source", "subject",
                  "terms", "that", "the", "this", "to", "under", "use", "version", "with", "without", "work", "writing", "you"}
# Share of prose that may pass as a licence before the comparison with wordings.
FALSE_ALARMS = 0.001
MIN_SIMILARITY = 0.6
# Families at least this probable are compared; similar names such as Mozilla's and Eclipse's licence need it.
LIKELY_FAMILY = 0.01
# Further words that a line may hold beside a licence's bare name.
WORDS_BESIDE_NAME = 3

# Common notices of each family, as their authors publish them; the last is the short form that often stands alone:
# the licence's name, or in the last family a whole notice.
WORDINGS = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License 2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "MIT License",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met.",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD",
        "BSD 3-Clause License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation.",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL",
        "GNU General Public License",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL",
        "GNU Lesser General Public License",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Mozilla Public License 2.0",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL",
        "GNU Affero General Public License",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
        "Eclipse Public License 2.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "ISC License",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
        "Released under the Unlicense.",
    ],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
        "Boost Software License 1.0",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "CC BY 4.0",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "CC BY-SA 4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "CC BY-NC 4.0",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released into the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "CC0 1.0 Universal",
    ],
    "all-rights-reserved": [
        "Copyright 2024 the authors. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced or distributed without prior written permission.",
        "All rights reserved.",
    ],
}


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` and ``constant``: log-odds of a notice, per hashed gram; ``sure_from``: the least probability of one;
    ``families``: names the family from the vectors that ``vectors`` makes."""

    weights: tuple[float, ...]
    constant: float
    sure_from: float
    vectors: CountVectorizerModel
    families: LogisticRegressionModel

    def best_run(self, words: Column) -> Column:
        """(score, first, size): the run of words most like a notice, its log-odds and place from 1, in one pass."""
        table = F.split(F.lit(",".join(f"{w:.6g}" for w in self.weights)), ",").cast("array<double>")
        none = F.struct(F.lit(float("-inf")).alias("score"), F.lit(1).alias("first"), F.lit(0).alias("size"))
        start = F.struct(none.alias("best"), none.alias("run"), F.lit(0).cast("long").alias("last"))

        def add(state: Column, own: Column) -> Column:
            run = state["run"]
            goes_on = run["score"] > 0
            before = F.when(goes_on, state["last"]).otherwise(F.lit(0).cast("long"))
            weight = F.get(table, _bucket(own)) + F.get(table, _bucket(F.xxhash64(before, own)))
            longer = F.struct((F.greatest(run["score"], F.lit(0.0)) + weight).alias("score"),
                              F.when(goes_on, run["first"]).otherwise(run["first"] + run["size"]).alias("first"),
                              F.when(goes_on, run["size"] + 1).otherwise(1).alias("size"))
            return F.struct(F.greatest(state["best"], run).alias("best"), longer.alias("run"), own.alias("last"))

        hashes = F.transform(words, lambda w: F.xxhash64(w))
        return F.aggregate(hashes, start, add, lambda state: F.greatest(state["best"], state["run"]))

    def probability(self, run: Column) -> Column:
        """Probability that a run found by ``best_run`` is a notice."""
        return 1 / (1 + F.exp(-(run["score"] + self.constant)))


def _bucket(value: Column) -> Column:
    return F.pmod(value, F.lit(HASHED_GRAMS)).cast("int")


def _words(text: Column) -> Column:
    """Lower-cased words without ASCII marks; a year or version is several words."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def telling_words(min_similarity: float = MIN_SIMILARITY) -> list[str]:
    """Words of which a text needs one to be as similar as ``min_similarity`` to any known wording.

    They are chosen so that the word triples of a wording without any of them are too few
    for that similarity. Everyday words come last and long words first, as they are rare in other texts.
    """
    chosen: set[str] = set()
    for text in (text for texts in WORDINGS.values() for text in texts):
        words = [word for word in re.split(BETWEEN_WORDS, text.lower()) if word]
        triples = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
        for word in sorted(set(words), key=lambda word: (word not in chosen, word in EVERYDAY_WORDS, -len(word), word)):
            if sum(chosen.isdisjoint(triple) for triple in triples) < min_similarity * len(triples):
                break
            chosen.add(word)
    return sorted(chosen)


def _grams(words: Column) -> Column:
    """Buckets of the words and of each word with the one before it; the first follows 0."""
    own = F.transform(words, lambda w: F.xxhash64(w))
    before = F.slice(F.concat(F.array(F.lit(0).cast("long")), own), 1, F.size(words))
    return F.transform(F.concat(own, F.zip_with(before, own, lambda a, b: F.xxhash64(a, b))), _bucket)


def _triples(words: Column) -> Column:
    """Every three words in a row; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - 2))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, 3), " "))


def _pieces(words: Column, size: int, step: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (size - step)), F.lit(step))
    return F.transform(starts, lambda at: F.slice(words, at, size))


def _wordings(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(number).alias("wording"), F.lit(text).alias("text"),
                     F.lit(number == len(texts) - 1 and family != "all-rights-reserved").alias("is_name"))
            for family, texts in WORDINGS.items() for number, text in enumerate(texts)]
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", _words(F.col("text")))


def _text_pieces(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, content, at, words, lines, sizes): overlapping pieces of each text that has words, its lines joined.

    ``content`` tells texts with the same id apart, ``at`` is the number of words before
    the piece, ``lines`` has the line of each word, from 0, and ``sizes`` the words of that line.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("content"),
                        F.transform(F.split(text, r"\r?\n|\r"), _words).alias("by_line"))
    joined = lines.select("doc_id", "content", F.flatten("by_line").alias("words"), F.flatten(
        F.transform("by_line", lambda words, line: F.array_repeat(line, F.size(words)))).alias("lines"), F.flatten(
        F.transform("by_line", lambda words: F.array_repeat(F.size(words), F.size(words)))).alias("sizes"))
    pieces = F.arrays_zip(_pieces(F.col("words"), PIECE_WORDS, PIECE_STEP).alias("words"),
                          _pieces(F.col("lines"), PIECE_WORDS, PIECE_STEP).alias("lines"),
                          _pieces(F.col("sizes"), PIECE_WORDS, PIECE_STEP).alias("sizes"))
    return joined.select("doc_id", "content", F.posexplode(pieces).alias("number", "piece")).where(F.size("piece.words") > 0).select(
        "doc_id", "content", (F.col("number") * PIECE_STEP).alias("at"), "piece.words", "piece.lines", "piece.sizes")


def _parts(least_gap: int) -> Column:
    """(start, words): a piece cut where the line number grows by ``least_gap``: 1 gives lines, 2 paragraphs."""
    size = F.size("words")
    starts = F.filter(F.sequence(F.lit(1), size), lambda at: (at == 1) | (
        F.get("lines", at - 1) - F.get("lines", at - 2) >= least_gap))
    return F.transform(starts, lambda at, i: F.struct(at.alias("start"), F.slice(
        F.col("words"), at, F.coalesce(F.get(starts, i + 1), size + 1) - at).alias("words")))


def fit_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 prose_documents: int = PROSE_DOCUMENTS) -> LicenceModel:
    """Train on the known wordings, whole and in parts, against the text of about ``prose_documents`` documents."""
    spark = docs.sparkSession
    family = F.array_position(F.lit(list(WORDINGS)), F.col("family")) - 1
    known = _wordings(spark).select(F.lit(1.0).alias("notice"), family.cast("double").alias("family"), F.explode(
        F.concat(F.array("words"), _pieces(F.col("words"), 12, 4))).alias("words"))
    legal = F.exists("words", lambda w: w.isin("license", "licence", "licensed", "copyright", "copyrighted", "gnu", "rights", "cc"))
    prose = _text_pieces(bounded_sample(docs, id_column, prose_documents), id_column, text_column).where(~legal)
    # Notices without those words are no prose either.
    known_triples = F.broadcast(_wordings(spark).agg(F.flatten(F.collect_list(_triples(F.col("words")))).alias("known")))
    prose = prose.crossJoin(known_triples).where(~F.arrays_overlap(_triples(F.col("words")), "known"))
    prose = prose.orderBy(F.xxhash64("words")).limit(PROSE_PIECES).select(
        F.lit(0.0).alias("notice"), F.lit(None).cast("double").alias("family"), "words")
    tokens = _grams(F.col("words")).cast("array<string>")
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(HASHED_GRAMS)], "tokens", "features", minTF=0, binary=False)
    rows = vectors.transform(known.union(prose).select(
        "notice", "family", "words", tokens.alias("tokens"), F.pmod(F.xxhash64("words"), F.lit(4)).alias("part"),
        F.when(F.col("notice") == 1, 10.0).otherwise(1.0).alias("weight"))).coalesce(1).persist()
    try:
        settings = {"maxIter": 25, "regParam": 0.001, "standardization": False, "featuresCol": "features"}
        notice = LogisticRegression(labelCol="notice", weightCol="weight", **settings).fit(rows.where("notice = 1 or part > 0"))
        families = LogisticRegression(labelCol="family", family="multinomial", **settings).fit(rows.where("notice = 1"))
        model = LicenceModel(tuple(notice.coefficients), notice.intercept, 0.5, vectors, families)
        held_out = rows.where("notice = 0 and part = 0").select(model.probability(model.best_run(F.col("words"))).alias("p"))
        alarms = held_out.approxQuantile("p", [1 - FALSE_ALARMS], 0.0)
    finally:
        rows.unpersist()
    return replace(model, sure_from=max(0.5, *alarms) if alarms else 0.5)


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text",
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Licence notices found in the whole text of every document.

    Returns one row per line in which a notice begins: doc_id, line (from 0), family,
    probability, wording (number of the closest one in ``WORDINGS``) and similarity
    (share of its word triples found). A notice may go on over several lines. A line
    with notices of several families has a row for each. Documents without a notice,
    among them NULL and empty texts, have no row. Documents that share both id and text
    count as one.
    """
    spark = docs.sparkSession
    telling = F.arrays_overlap(_words(F.col(text_column).cast("string")), F.lit(telling_words(min_similarity)))
    pieces = _text_pieces(docs.where(telling), id_column, text_column).withColumn("run", model.best_run(F.col("words")))
    sure = pieces.where(model.probability(F.col("run")) >= model.sure_from)
    # Neighbouring notices can be of different families, so every line and paragraph of a piece is judged alone too.
    parts = sure.select("doc_id", "content", "at", "lines", "sizes", F.explode(F.array_union(_parts(1), _parts(2))).alias("part")).select(
        "doc_id", "content", "at", "lines", "sizes", "part.start", "part.words").withColumn("run", model.best_run(F.col("words")))
    parts = parts.withColumn("notice", model.probability(F.col("run"))).where(F.col("notice") >= model.sure_from)
    run = F.slice("words", F.col("run.first"), F.col("run.size"))
    chances = F.arrays_zip(F.lit(list(WORDINGS)).alias("name"), vector_to_array("probability").alias("chance"))
    likely = F.filter(chances, lambda family: family["chance"] >= LIKELY_FAMILY)["name"]
    named = model.families.transform(model.vectors.transform(parts.withColumn("tokens", _grams(run).cast("array<string>")))).select(
        "doc_id", "content", "at", "lines", "sizes", "start", "words", F.col("notice").alias("probability"),
        F.explode(likely).alias("family"))

    # One row per known wording.
    known = F.broadcast(_wordings(spark).select("family", "wording", "is_name", F.size("words").alias("length"), F.array_distinct(_triples(F.col("words"))).alias("expected")))
    compared = named.withColumn("found", _triples(F.col("words"))).join(known, "family").withColumn(
        "shared", F.size(F.array_intersect("found", "expected"))).withColumn("similarity", F.col("shared") / F.size("expected"))
    places = F.filter(F.sequence(F.lit(0), F.size("found") - 1), lambda i: F.array_contains("expected", F.get("found", i)))
    before = F.col("at") + F.col("start")
    beside = F.get("sizes", F.col("start") - 1 + F.get("places", F.lit(0))) - F.col("length")
    notices = compared.where(F.col("similarity") >= min_similarity).withColumn("places", places).where(
        ~F.col("is_name") | (beside <= WORDS_BESIDE_NAME)).select("doc_id", "content", F.struct(
        "shared", "similarity", (-F.col("wording")).alias("earlier"), "probability", "family",
        F.get("lines", F.col("start") - 1 + F.get("places", F.lit(0))).alias("line"),
        (before + F.array_min("places")).alias("first"), (before + F.array_max("places") + 2).alias("last")).alias("notice"))
    # The same words can match in several pieces, parts and wordings: the match with most of them counts.
    matches = notices.groupBy("doc_id", "content").agg(F.collect_set("notice").alias("all"))
    fullest = F.filter("all", lambda one: ~F.exists("all", lambda other: (other > one) & (
        other["first"] <= one["last"]) & (one["first"] <= other["last"])))
    return matches.select("doc_id", F.explode(fullest).alias("notice")).groupBy("doc_id", "notice.line", "notice.family").agg(
        F.max("notice").alias("best")).select("doc_id", "line", "family", "best.probability", (-F.col("best.earlier")).alias("wording"),
                                              "best.similarity")
