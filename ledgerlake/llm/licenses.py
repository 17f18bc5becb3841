"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word pairs names the licence family of each
line and of overlapping windows of a paragraph, so notices are found where
lines are wrapped and in long paragraphs. It is trained here, on notices of the
known families and on ordinary lines. A prediction counts only above a
probability that ordinary lines do not reach, and only if the window holds most
of a notice of that family. Scoring runs as Spark expressions: word pairs join
the few that carry a weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import join_results
from ledgerlake.session import cut_lineage

# Sentences and headings that mark each family, in its licence text or in the notices that authors write.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability",
        "SPDX-License-Identifier: MIT"],
    "bsd": [
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
        "GNU General Public License version 2 only",
        "GNU General Public License Version 3, 29 June 2007",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0-only"],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        "redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
        "In no event shall the authors be liable for any claim, damages or other liability",
        "SPDX-License-Identifier: Unlicense"],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights"],
    "proprietary": [
        "All rights reserved.",
        "This document is confidential and proprietary."],
}
# Lines that speak of licences, or in their words, without naming a known one.
OTHER_NOTICES = [
    "Licensed under the terms of the agreement.", "This work is licensed under its own terms.", "Released under the name of the author.",
    "See the License for details.", "A driving license is required.", "The license was released in version 2.0 of the work.",
    "You may not use this file except in writing.", "You may not use this file except in the office.", "Not all rights reserved.",
    "Some rights reserved.", "The software is provided to the general public.", "The work was released into the wild.",
    "Permission is hereby granted to enter the building.", "The authors shall be liable for any damages.",
]
UNKNOWN = "unknown"
# Windows as (words, step): one size holds the longest notice, one parts short notices that follow each other.
LONGEST = 24
WINDOWS = ((LONGEST, 8), (8, 4))
# What all ordinary lines weigh together in training, and one alone at most; a notice weighs 1.
ORDINARY_WEIGHT, LINE_WEIGHT = 300.0, 0.2
_MENTIONS = r"(?i)licen[cs]|copyright|rights reserved|public domain|spdx|\bcc0?\b"


@dataclass
class LicenseModel:
    families: list[str]
    intercepts: list[float]
    weights: DataFrame  # pair, weights (one for each family)
    notices: DataFrame  # family, pairs
    min_probability: float


def pairs(line: str) -> Column:
    """Word pairs of a text column; letters and digits make words, case does not count. A single word pairs with nothing."""
    tokens = f"filter(split(lower({line}), '[^\\\\p{{L}}\\\\p{{N}}]+'), x -> x != '')"
    return F.expr(f"transform(array({tokens}), t -> transform(sequence(1, greatest(size(t) - 1, 1)),"
                  " i -> concat_ws(' ', get(t, i - 1), get(t, i))))[0]")


def located_pairs(text: str) -> Column:
    """Word pairs of a text column in order, as structs of line and pair. Wrapped lines run on; blank lines leave a gap of ``LONGEST``."""
    words = "transform(filter(split(lower(l), '[^\\\\p{L}\\\\p{N}]+'), x -> x != ''), w -> struct(i AS line, w AS word))"
    gap = f"array_repeat(struct(i AS line, '' AS word), {LONGEST})"
    return F.expr(f"transform(array(flatten(transform(split({text}, '\\n'), (l, i) -> if(trim(BOTH ' \\t\\r' FROM l) = '', {gap}, {words})))),"
                  " t -> zip_with(t, slice(t, 2, size(t)), (a, b) -> struct(a.line, concat_ws(' ', a.word, b.word) AS pair)))[0]")


def _shortened(notice: str) -> list[str]:
    """A notice, and it without its first or last words: lines rarely hold it whole."""
    words = notice.split()
    cut = len(words) // 4
    return list(dict.fromkeys([notice, " ".join(words[cut:]), " ".join(words[:len(words) - cut])]))


def ordinary_lines(docs: DataFrame, known: list[str], notices: list[list[str]]) -> DataFrame:
    """Lines of all documents that neither mention licences nor hold half of one of the ``notices``, given by their pairs.

    The model sees only the ``known`` pairs of a line, so lines that agree in them
    are one row: fold (0 or 1, by a hash of the line), pairs, and the number of ``lines``.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(~F.col("line").rlike(_MENTIONS))
    seen = lines.select(F.pmod(F.xxhash64("line"), F.lit(2)).cast("int").alias("fold"),
                        F.array_sort(F.filter(pairs("line"), lambda p: p.isin(known))).alias("pairs"))
    templates = F.array(*[F.array(*map(F.lit, notice)) for notice in notices])
    return cut_lineage(seen.groupBy("fold", "pairs").agg(F.count("*").alias("lines"))).where(
        ~F.exists(templates, lambda t: F.size(F.array_intersect(t, F.col("pairs"))) >= 0.5 * F.size(t)))


def train(docs: DataFrame, false_alarms: float = 0.001) -> LicenseModel:
    """Fit the classifier on the notices and on the ordinary lines of all documents.

    Half of those lines only set the least probability, which at most
    ``false_alarms`` of them may exceed.
    """
    spark = docs.sparkSession
    known = [(family, text, 1.0) for family, notices in NOTICES.items() for notice in notices for text in _shortened(notice)]
    known += [(UNKNOWN, text, LINE_WEIGHT) for notice in OTHER_NOTICES for text in _shortened(notice)]
    rows = spark.createDataFrame(known, "family string, line string, weight double").select("family", pairs("line").alias("pairs"), "weight")
    whole = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    compared = spark.createDataFrame(whole, "family string, line string").select("family", F.array_distinct(pairs("line")).alias("pairs"))
    vocabulary = CountVectorizer(inputCol="pairs", outputCol="features", vocabSize=1 << 14).fit(rows)
    ordinary = ordinary_lines(docs, vocabulary.vocabulary, [r["pairs"] for r in compared.collect()])
    counts = dict(ordinary.groupBy("fold").agg(F.sum("lines")).collect())
    weight = min(LINE_WEIGHT, ORDINARY_WEIGHT / counts.get(0, 1))
    examples = rows.union(ordinary.where("fold = 0").select(F.lit(UNKNOWN), "pairs", F.col("lines") * weight))
    indexer = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.2, maxIter=60, weightCol="weight").fit(
        indexer.transform(vocabulary.transform(examples)))
    matrix = model.coefficientMatrix.toArray()
    weights = spark.createDataFrame(
        [(pair, [float(x) for x in matrix[:, k]]) for k, pair in enumerate(vocabulary.vocabulary)],
        "pair string, weights array<double>")
    out = LicenseModel(list(indexer.labels), [float(x) for x in model.interceptVector], weights, compared, 0.5)
    tested = ordinary.where("fold = 1").select(F.monotonically_increasing_id().alias("line"), "lines", F.posexplode("pairs").alias("position", "pair"))
    reached = (classify(tested.join(F.broadcast(weights), "pair"), ["line", "lines"], out)
               .where((F.col("family") != UNKNOWN) & (F.col("probability") > out.min_probability))
               .groupBy(F.ceil("probability", F.lit(4)).cast("double")).agg(F.sum("lines")))  # few rows, however many lines
    out.min_probability = max(out.min_probability, least_probability(dict(reached.collect()), counts.get(1, 0), false_alarms))
    return out


def least_probability(reached: Iterable[float] | Mapping[float, int], lines: int, false_alarms: float) -> float:
    """Probability above which at most a share of ``false_alarms`` of all ``lines`` lies; those not in ``reached`` count as 0.

    ``reached`` lists the probability of each line, or maps probabilities to how many lines have them.
    """
    allowed = int(lines * false_alarms)
    for probability, n in sorted(Counter(reached).items(), reverse=True):
        allowed -= n
        if allowed < 0:
            return probability
    return 0.0


def classify(weighted: DataFrame, keys: list[str], model: LicenseModel) -> DataFrame:
    """Most probable family of each group of weighted word pairs: ``keys``, family, probability, found (its pairs with their position and line).

    Equal rows of a table bring every pair as often as they occur; each counts once.
    """
    place = [c for c in ("position", "line", "pair") if c not in keys]
    matched = weighted.groupBy(*keys).agg(*[F.sum(F.col("weights")[k]).alias(f"sum_{k}") for k in range(len(model.families))],
                                          F.collect_set(F.struct(*place)).alias("found"), F.count("*").alias("pairs_read"))
    matched = matched.withColumn("copies", F.col("pairs_read") / F.size("found"))
    scores = [F.struct((F.col(f"sum_{k}") / F.col("copies") + bias).alias("score"), F.lit(name).alias("family"))
              for k, (name, bias) in enumerate(zip(model.families, model.intercepts))]
    best = matched.select(*keys, "found", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    total = F.expr("aggregate(scores, 0D, (sum, s) -> sum + exp(s.score - best.score))")
    return best.select(*keys, "found", F.col("best.family").alias("family"), (1 / total).alias("probability"))


def find_licenses(docs: DataFrame, model: LicenseModel, min_overlap: float = 0.6) -> DataFrame:
    """Licence notices of every document: (doc_id, notices), an array of (line, family, probability, overlap).

    ``line`` is where the notice starts, from 0. ``overlap`` is the share of a
    notice's word pairs that the text holds there, for the closest notice of the
    family; below ``min_overlap`` the prediction is dropped. Of predictions for the
    same words the one with most pairs stays. Documents without a notice have an empty array.
    """
    keys = ["doc_id", "text_key"]
    named = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    located = (named.select(*keys, F.posexplode(located_pairs("text")).alias("position", "item"))
               .select(*keys, "position", "item.line", "item.pair"))
    windows = [(F.lit(0), F.col("line"))] + [
        (F.lit(size), F.floor(F.col("position") / step).cast("int") - k) for size, step in WINDOWS for k in range(size // step)]
    weighted = located.join(F.broadcast(model.weights), "pair").withColumn(
        "window", F.explode(F.array(*[F.struct(size.alias("size"), number.alias("number")) for size, number in windows])))
    likely = classify(weighted, [*keys, "window"], model).where(
        (F.col("family") != UNKNOWN) & (F.col("probability") > model.min_probability))

    # a notice starts where most of its pairs, counted back by their place in it, say so
    starts = F.array_sort(F.transform("hits", lambda h: h["position"] - F.array_position("pairs", h["pair"]) + 1))
    confirmed = (likely.join(F.broadcast(model.notices), "family")
                 .withColumn("hits", F.filter("found", lambda f: F.array_contains("pairs", f["pair"])))
                 .withColumn("n", F.size(F.array_distinct("hits.pair"))).withColumn("overlap", F.col("n") / F.size("pairs"))
                 .where((F.col("n") > 0) & (F.col("overlap") >= min_overlap))
                 .withColumn("start", F.get(starts, F.floor(F.size("hits") / 2).cast("int")))
                 .withColumn("line", F.array_min(F.filter("hits", lambda h: h["position"] >= F.col("start"))["line"]))
                 .groupBy(*keys, "family", "start")
                 .agg(F.max(F.struct("n", "overlap", "probability", "line", (F.col("start") + F.size("pairs")).alias("end"))).alias("best"))
                 .withColumn("rank", F.struct("best", -F.col("start"), "family")))
    near = Window.partitionBy(*keys).orderBy("start").rangeBetween(-LONGEST, LONGEST)
    better = F.exists("rivals", lambda r: (r["start"] < F.col("best.end")) & (F.col("start") < r["rank"]["best"]["end"])
                      & (r["rank"] > F.col("rank")))
    found = (confirmed.withColumn("rivals", F.collect_list(F.struct("start", "rank")).over(near)).where(~better)
             .groupBy(*keys).agg(F.array_sort(F.collect_list(
                 F.struct("best.line", "family", "best.probability", "best.overlap"))).alias("notices")))
    none = F.array().cast(found.schema["notices"].dataType)
    return join_results(named.drop("text"), found).select("doc_id", F.coalesce("notices", none).alias("notices"))
