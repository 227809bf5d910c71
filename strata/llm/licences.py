"""Licence notices in texts, by a trained paragraph classifier.

A multinomial logistic regression over hashed word pairs and single words tells the
licence families, and text that is no notice, apart. It learns from variations of
the notices below and from all ordinary paragraphs that have a telling word of some
notice. These calibrate it too: the least probability that a family needs lets at most one
in a thousand ordinary paragraphs through. A prediction counts only if the paragraph also
contains most of the word pairs of one of the family's notices.

Training and scoring are Spark ML transformers and column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import checkpointed, read_table

UNKNOWN = "unknown"
OVERLAP = 0.6
NOT_A_NOTICE = 0.3
LET_THROUGH = 0.001
# Usual notices of each licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "agpl": [
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "boost": ["Distributed under the Boost Software License, Version 1.0", "SPDX-License-Identifier: BSL-1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ],
}


def word_pairs(paragraph: Column) -> Column:
    """Pairs of neighbouring words in lower case, with the ends of the paragraph as
    words; words are runs of letters, digits, points and hyphens."""
    words = F.regexp_extract_all(F.lower(F.coalesce(paragraph, F.lit(""))), F.lit(r"([\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*)"), F.lit(1))
    edge = F.array(F.lit(""))
    # The one-element array keeps the words, so that they are looked for once.
    pairs = F.transform(
        F.array(words),
        lambda w: F.zip_with(F.concat(edge, w), F.concat(w, edge), lambda a, b: F.concat_ws(" ", a, b)),
    )
    return F.get(pairs, F.lit(0))


def _inner_pairs(notice: str) -> list[str]:
    """Pairs of neighbouring words inside a notice; its ends may lie anywhere in a text."""
    words = re.findall(r"[^\W_]+(?:[.\-][^\W_]+)*", notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _contained(terms: Column, notices: list[str]) -> Column:
    """The largest part of any notice's word pairs that ``terms`` has."""
    shares = [F.size(F.array_intersect(F.lit(pairs), terms)) / len(pairs) for pairs in map(_inner_pairs, notices)]
    return F.greatest(*shares, F.lit(0.0))


@dataclass
class LicenceModel:
    """A fitted classifier with its families and least probability."""

    scorer: PipelineModel
    families: list[str]
    least: float


def _terms(paragraph: Column) -> Column:
    both = F.transform(
        F.array(word_pairs(paragraph)),
        lambda pairs: F.concat(pairs, F.transform(pairs, lambda pair: F.substring_index(pair, " ", 1))),
    )
    return F.get(both, F.lit(0))


def _telling_words() -> str:
    """A pattern that every lower-case text with enough of a notice's word pairs matches:
    of each notice, so many words that without them too few pairs are left."""
    telling = set()
    for notice in (n for ns in NOTICES.values() for n in ns):
        pairs = [pair.split(" ") for pair in _inner_pairs(notice)]
        left = pairs
        for word in sorted({w for pair in pairs for w in pair}, key=lambda w: (-len(w), w)):
            if len(left) < OVERLAP * len(pairs):
                break
            telling.add(word)
            left = [pair for pair in left if word not in pair]
    # Looking for them only where a word starts takes a fraction of the time.
    return rf"(?<![a-z0-9])(?:{'|'.join(map(re.escape, sorted(telling)))})"


def _has_telling_word(text: Column) -> Column:
    return F.lower(text).rlike(_telling_words())


def _fitted(examples: DataFrame, features: int) -> PipelineModel:
    """A scorer learnt from ``examples(label, text, copies)``. Classes weigh the same
    however many paragraphs each has."""
    sizes = examples.groupBy("label").agg((F.lit(100.0) / F.sum("copies")).alias("share"))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True)
    ready = hashing.transform(examples.join(F.broadcast(sizes), "label").withColumn("terms", _terms(F.col("text"))))
    ready = checkpointed(ready.select("label", (F.col("copies") * F.col("share")).alias("weight"), "features"))
    regression = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=40, family="multinomial")
    fitted: LogisticRegressionModel = regression.fit(ready)
    return PipelineModel([hashing, fitted])


def train_licences(paragraphs: DataFrame, column: str, features: int = 1 << 14) -> LicenceModel:
    """A classifier of the families in ``NOTICES``. It learns what is no notice from every
    one of ``paragraphs`` that has a telling word but little of any notice; paragraphs
    without such a word never have enough of a notice to be taken for one.

    The least probability comes from all of these paragraphs too: each half is scored by
    a classifier that learnt from the other half."""
    spark = paragraphs.sparkSession
    families = [*NOTICES, UNKNOWN]
    notices = spark.createDataFrame([(float(i), n) for i, f in enumerate(NOTICES) for n in NOTICES[f]], "label double, text string")
    # Variations: parts of a notice, and other words before and after it.
    words = F.split("text", " ")
    n = F.size(words)
    cuts = F.array(
        F.col("text"),
        F.array_join(F.slice(words, 1, F.greatest(F.lit(3), n - 1)), " "),
        F.array_join(F.slice(words, F.lit(2), n), " "),
        F.concat(F.lit("Copyright 2020 The Authors. "), F.col("text")),
        F.concat(F.col("text"), F.lit(". See the LICENSE file for details.")),
    )
    filler = spark.createDataFrame([("See the file for details",), ("All rights reserved",), ("",)], "text string")
    no_notice = F.lit(float(len(NOTICES))).alias("label")
    known = notices.select("label", F.explode(cuts).alias("text")).unionByName(filler.select(no_notice, "text"))
    known = known.withColumn("copies", F.lit(1).cast("long"))

    every_notice = [n for family in NOTICES.values() for n in family]
    telling = paragraphs.where(_has_telling_word(F.col(column))).groupBy(F.col(column).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    ordinary = telling.where(_contained(word_pairs(F.col("text")), every_notice) < NOT_A_NOTICE)
    ordinary = checkpointed(ordinary.select(no_notice, "text", "copies", (F.xxhash64("text") % 2 == 0).alias("first")))

    def scored(half: str, other: str) -> DataFrame:
        scorer = _fitted(known.unionByName(ordinary.where(other).drop("first")), features)
        probabilities = vector_to_array("probability")
        best = F.array_max(F.slice(probabilities, 1, len(NOTICES)))
        held = scorer.transform(ordinary.where(half).withColumn("terms", _terms(F.col("text"))))
        # Rounded up, so that there are few different values however many paragraphs.
        return held.select((F.ceil(best * 10_000) / 10_000).alias("best"), "copies")

    least = 0.5
    asked = ordinary.agg(F.sum("copies")).first()[0] or 0
    let_through = paragraphs.count() * LET_THROUGH
    if asked > let_through:
        held = scored("first", "NOT first").unionByName(scored("NOT first", "first"))
        least = max(least, held.select(F.percentile("best", 1 - let_through / asked, F.col("copies"))).first()[0])
    return LicenceModel(_fitted(known.unionByName(ordinary.drop("first")), features), families, least)


def find_licences(paragraphs: DataFrame, column: str, model: LicenceModel, overlap: float = OVERLAP) -> DataFrame:
    """The rows of ``paragraphs`` that hold a licence notice, with ``family``, its
    ``probability`` and ``contained``, the part of the best fitting notice's word
    pairs that the paragraph has (``overlap`` or more). Null paragraphs hold none."""
    named = paragraphs.where(F.col(column).isNotNull()).withColumn("terms", _terms(F.col(column)))
    scored = model.scorer.transform(named).withColumn("probabilities", vector_to_array("probability"))
    family = F.element_at(F.lit(model.families), F.col("prediction").cast("int") + 1)
    likely = (
        scored.withColumn("family", family)
        .withColumn("probability", F.array_max("probabilities"))
        .where((F.col("family") != UNKNOWN) & (F.col("probability") >= model.least))
    )
    shares = [F.when(F.col("family") == f, _contained(F.col("terms"), ns)) for f, ns in NOTICES.items()]
    confirmed = likely.withColumn("contained", F.coalesce(*shares))
    return confirmed.where(F.col("contained") >= overlap).select(*paragraphs.columns, "family", "probability", "contained")


def _line_runs(text: Column) -> Column:
    """``(paragraph, lines, notice)`` for every run of lines that may hold a notice: number
    of the first line, how many there are, and the lines.

    A run has a line with a telling word. A notice over several lines fills those between
    the first and the last, so they have no more letters than the longest notice, and
    there are no more lines than it has words."""
    notices = [n for ns in NOTICES.values() for n in ns]
    most_lines, most_letters = max(len(n.split()) for n in notices), max(map(len, notices))

    def runs(lines: Column) -> Column:
        sizes = F.transform(lines, lambda line: F.length(F.trim(line)))
        numbers = F.filter(
            F.transform(lines, lambda line, at: F.when(_has_telling_word(line), at)), lambda at: at.isNotNull()
        )

        def around(telling: Column) -> Column:
            def starting(at: Column) -> Column:
                ends = F.sequence(telling, F.least(at + most_lines, F.size(lines)) - 1)
                return F.transform(ends, lambda end: F.struct(at.alias("at"), (end - at + 1).alias("n")))

            return F.flatten(F.transform(F.sequence(F.greatest(telling - most_lines + 1, F.lit(0)), telling), starting))

        def short_inside(run: Column) -> Column:
            inner = F.slice(sizes, run["at"] + 2, F.greatest(run["n"] - 2, F.lit(0)))
            return F.aggregate(inner, F.lit(0), lambda total, size: total + size) <= most_letters

        found = F.filter(F.array_distinct(F.flatten(F.transform(numbers, around))), short_inside)
        return F.transform(
            found,
            lambda run: F.struct(
                run["at"].alias("paragraph"),
                run["n"].alias("lines"),
                F.array_join(F.slice(lines, run["at"] + 1, run["n"]), "\n").alias("notice"),
            ),
        )

    # The one-element array keeps the lines, so that the text is split once.
    return F.get(F.transform(F.array(F.split(text, "\n")), runs), F.lit(0))


def _best_runs(found: DataFrame) -> DataFrame:
    """Of the runs found for the same document and family that share lines, the one
    with most of a notice, then the shortest, then the first."""
    best_first = F.struct((-F.col("contained")).alias("missing"), "lines", "paragraph", "notice", "probability", "contained")
    runs = found.groupBy("row", "doc_id", "family").agg(F.sort_array(F.collect_list(best_first)).alias("runs"))

    def add(kept: Column, run: Column) -> Column:
        def meets(other: Column) -> Column:
            return (other["paragraph"] < run["paragraph"] + run["lines"]) & (run["paragraph"] < other["paragraph"] + other["lines"])

        return F.when(F.exists(kept, meets), kept).otherwise(F.concat(kept, F.array(run)))

    kept = F.aggregate("runs", F.slice("runs", 1, 0), add)
    return runs.select("doc_id", "family", F.explode(kept).alias("run")).select(
        "doc_id", "run.paragraph", "run.notice", "family", "run.probability", "run.contained"
    )


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents: document, number from 0 of the paragraph
    (line) it starts in, the lines it is wrapped over, and the licence family. A repeated
    row repeats its notices; an empty table has none."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    paragraphs = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "notice"))
    # Most documents have no telling word at all.
    likely = docs.where(_has_telling_word(F.col("text")))
    runs = likely.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.explode(_line_runs(F.col("text"))).alias("run"))
    found = find_licences(runs.select("row", "doc_id", "run.*"), "notice", train_licences(paragraphs, "notice"))
    return _best_runs(found)
