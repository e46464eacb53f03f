"""Find licence notices with a trained paragraph classifier.

A naive Bayes model over hashed word n-grams tells families of licences from
each other and from ordinary text.  It learns its "none" class from all ordinary
paragraphs of the corpus, and a prediction counts only if the paragraph also shares
most of its word pairs with a known notice of that family.  Training and scoring
use Spark's own ML stages and column functions.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.rows import evaluate_once, materialize
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_table

# Standard notices of each licence family, or the sentences that they consist of.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "cc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
            "either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
# Ordinary sentences that share words with the notices.
OTHERS = ["All rights reserved.", "You need a license to drive a car.", "The license of the restaurant was released.",
          "This work is subject to the terms of the contract.", "The general public was free to use the software.",
          "Version 2.0 of the program is under development.", "Permission to film was granted by the city.",
          "The source of the river is found under the hill.", "Released under pressure.", "Licensed doctors only."]
FEATURES = 1 << 12


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}.]+|\\.(?=\\s|$)"), lambda w: w != "")


def _plain_words(notice: str) -> list[str]:
    """The words of a notice, which is ASCII, as :func:`_words` takes them from a column."""
    return [w for w in re.split(r"[^a-z0-9.]+|\.(?=\s|$)", notice.lower()) if w]


def _pairs(words: str) -> Column:
    """Each word joined to the one after it."""
    return F.transform(words, lambda w, i: F.concat(w, F.lit(" "), F.coalesce(F.get(words, i + 1), F.lit(""))))


def _known_pairs(pairs: str) -> Column:
    """How many of the ``pairs`` occur in some notice."""
    words = [_plain_words(n) for texts in NOTICES.values() for n in texts]
    known = sorted({f"{a} {b}" for w in words for a, b in zip(w, [*w[1:], ""])})
    return F.size(F.filter(pairs, lambda p: p.isin(known)))


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    paired = evaluate_once(paragraphs, *paragraphs.columns, _pairs("words").alias("pairs"))
    return paired.withColumn("terms", F.concat("words", "pairs"))


def _hashing() -> HashingTF:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")


class LicenseClassifier:
    """The fitted classifier and its confidence threshold."""

    def __init__(self, model, threshold: float):
        self.model, self.threshold, self.families = model, threshold, ["none", *NOTICES]

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family`` and ``confidence``; the family is null for ordinary text."""
        chances = vector_to_array("probability")
        best = F.array_position(chances, F.array_max(chances)).cast("int")
        scored = self.model.transform(_hashing().transform(paragraphs))
        return scored.withColumn("confidence", F.array_max(chances)).withColumn("family", F.when(
            (best > 1) & (F.col("confidence") >= self.threshold),
            F.element_at(F.array(*map(F.lit, self.families)), best))).drop(
            "features", "rawPrediction", "probability", "prediction")


def _read_once(paragraphs: DataFrame, least: int) -> DataFrame:
    """``(notice, half, features)`` of each paragraph, stored in the shared folder.

    Words cost far more to cut and hash than to store, so later steps read this.
    ``notice`` holds the paragraph if it has ``least`` word pairs of the notices or
    consists mostly of them.  ``half`` is 0 or 1 for ordinary text, and null for
    paragraphs that speak of licences or consist mostly of a notice's word pairs.
    """
    spark = paragraphs.sparkSession
    giveaway = {w for texts in NOTICES.values() for n in texts for w in _plain_words(n) if w.startswith("licen")}
    paired = evaluate_once(paragraphs, *paragraphs.columns, _pairs("words").alias("pairs"))
    counted = evaluate_once(paired, *paired.columns, _known_pairs("pairs").alias("hits"))
    mostly = F.col("hits") * 2 >= F.size("pairs")
    # Notices are common in some corpora and must not be learned as ordinary text.
    ordinary = ~mostly & ~F.arrays_overlap("words", F.array(*map(F.lit, sorted(giveaway))))
    parts = evaluate_once(
        counted, F.when(mostly | (F.col("hits") >= least), F.struct(*paragraphs.columns, "hits")).alias("notice"),
        F.when(ordinary, F.pmod(F.xxhash64("words"), F.lit(2))).alias("half"), F.concat("words", "pairs").alias("terms"))
    path = fresh_dir(spark, "license_notices")
    _hashing().transform(parts).drop("terms").write.parquet(path)
    return spark.read.parquet(path)


def _fit(ordinary: DataFrame, false_rate: float) -> LicenseClassifier:
    """Fit on the notices, their fragments and the ``features`` of ordinary text."""
    known = [(i, t) for i, texts in enumerate([OTHERS, *NOTICES.values()]) for t in texts]
    notices = ordinary.sparkSession.createDataFrame(known, "label int, text string").select(
        "label", _words(F.col("text")).alias("words"))
    notices = materialize(notices)
    # Also learn each notice without any one of its words.
    partial = notices.select("label", F.explode(F.transform("words", lambda _, i: F.filter(
        "words", lambda _, j: i != j))).alias("words"))
    trained = _hashing().transform(_with_terms(notices.union(partial))).select("label", "features", F.lit(1.0).alias("weight"))
    trained = materialize(trained.coalesce(1))
    # The model depends on sums over the rows alone.  So one pass takes the mean of each
    # half, and a mean that weighs as much as its rows teaches the same as they do.
    means = materialize(ordinary.groupBy("half").agg(
        Summarizer.metrics("mean", "count").summary(F.col("features")).alias("of")).select(
        "half", F.lit(0).alias("label"), F.col("of.mean").alias("features"), F.col("of.count").cast("double").alias("weight")))
    bayes = NaiveBayes(smoothing=0.1, weightCol="weight")
    fit = lambda rows: bayes.fit(trained.union(rows.select("label", "features", "weight")))
    chances = vector_to_array("probability")
    others = fit(means.where("half = 0")).transform(ordinary.where("half = 1"))
    passed = others.select(F.array_max(F.slice(chances, 2, len(NOTICES))).alias("chance")).agg(
        F.percentile_approx("chance", F.lit(1 - false_rate), F.lit(10_000))).first()[0]
    return LicenseClassifier(fit(means), max(0.5, passed or 0.0))


def fit_licenses(paragraphs: DataFrame, false_rate: float = 0.001) -> LicenseClassifier:
    """Fit on the notices, their fragments and all ordinary paragraphs of the corpus.

    Ordinary are those that neither speak of licences nor consist mostly of a
    notice's word pairs.  The threshold lets at most ``false_rate`` of one half
    of them pass as a notice when the model is fitted on the other.
    """
    return _fit(_read_once(paragraphs.select("words"), 1).where("half is not null"), false_rate)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_overlap: float = 0.6) -> DataFrame:
    """``(id, paragraph, lines, family, confidence, overlap)`` of each notice found.

    A notice is a line, or a run of adjacent ``lines`` that each consist
    mostly of a notice's word pairs, as in a wrapped notice.  A run counts only
    if none of its lines is a notice by itself.  ``paragraph`` is the number of
    the first line, from 0.  ``overlap`` is the share of the word pairs of the
    closest notice of that family that the text holds.  Null and empty texts
    have no notices; ids may be null or repeated.
    """
    # The row number keeps apart the lines of rows that repeat an id.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                           F.col(f"`{text_col}`").cast("string").alias("text"))
    lines = numbered.select("row", "id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    # Word lists are read once per word, so they must not be split anew each time.
    paragraphs = evaluate_once(lines, "row", "id", "paragraph", _words(F.col("line")).alias("words")).where("size(words) > 0")
    known = docs.sparkSession.createDataFrame(
        [(f, t) for f, texts in NOTICES.items() for t in texts], "family string, text string")
    known = known.withColumn("words", _words(F.col("text"))).select(
        "family", F.array_distinct(_pairs("words")).alias("known"))
    # No text can pass the comparison below on fewer pairs of the notices.
    least = min(math.ceil(min_overlap * len(r.known)) for r in known.collect())
    stored = _read_once(paragraphs, least)
    likely = stored.where("notice is not null").select("notice.*")

    # Adjacent lines share the difference of their number and their rank.
    rank = F.row_number().over(Window.partitionBy("row").orderBy("paragraph"))
    in_runs = likely.withColumn("run", F.col("paragraph") - rank)
    runs = in_runs.groupBy("row", "run").agg(
        F.first("id").alias("id"), F.min("paragraph").alias("paragraph"), F.count("*").alias("lines"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("paragraph", "words"))), lambda p: p.words)).alias("words"))
    single = in_runs.where(F.col("hits") >= least).drop("hits").withColumn("lines", F.lit(1).cast("long"))
    possible = _with_terms(single.unionByName(runs.where("lines > 1")))
    found = _fit(stored.where("half is not null"), false_rate=0.001).predict(possible).where("family is not null")
    notices = (found.join(F.broadcast(known.groupBy("family").agg(F.collect_list("known").alias("notices"))), "family")
               .withColumn("overlap", F.array_max(F.transform("notices", lambda n: F.size(
                   F.array_intersect("pairs", n)) / F.size(F.array_distinct(n)))))
               .where(F.col("overlap") >= min_overlap))
    fewest = F.min("lines").over(Window.partitionBy("row", "run"))
    return notices.withColumn("fewest", fewest).where("lines = fewest").select(
        "id", "paragraph", "lines", "family", "confidence", "overlap")


def run_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents: ``(doc_id, paragraph, family, ...)``."""
    return license_notices(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
