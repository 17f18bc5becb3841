"""Language identification: multinomial naive Bayes over hashed character n-grams.

``train`` counts n-grams with Spark on a bounded sample of labelled documents
and returns log-probability matrices, one for each block of languages;
``predict`` broadcasts them and scores whole texts in numpy, one sparse gather
per document and block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.memory import release_memory

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"
# Added to every count; small, since most buckets stay empty.
SMOOTHING = 0.01
# Characters hashed at once; longer texts are read in blocks of this many.
BLOCK = 1 << 20
# Languages that are counted and scored at once.
LANGUAGES = 200

_NO_LETTERS = re.compile(r"[\W\d_]+")
# Fractions, raised and circled digits and the like count as word characters, but are no letters.
_NUMERALS = np.array([c.isalnum() and not c.isalpha() for c in map(chr, range(0x20000))])
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@dataclass
class LanguageModel:
    """Languages and their log-probabilities: ``weights[block][bucket, language]``, with the languages of all blocks in order."""

    languages: list[str]
    prior: np.ndarray
    weights: list[np.ndarray]


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams, block by block; case and non-letters do not count."""
    letters = _NO_LETTERS.sub(" ", text.lower())
    if not letters.isascii():
        codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
        if _NUMERALS.take(codes, mode="clip").any():
            letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    if not letters.strip():
        return
    letters = f" {letters.strip()} "
    for at in range(0, len(letters), BLOCK):
        block = letters[at:at + BLOCK + max(SIZES) - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(block, np.uint32).astype(np.uint64)
        for size in SIZES:
            starts = min(BLOCK, len(codes) - size + 1)
            if starts <= 0:
                continue
            mixed = np.full(starts, size, np.uint64)
            for k in range(size):
                mixed = (mixed + codes[k:k + starts]) * np.uint64(_MIX[k])
            yield (mixed >> np.uint64(48)).astype(np.int64)


def train(docs: DataFrame, docs_per_language: int = 2000, block: int = LANGUAGES) -> LanguageModel:
    """Fit the model on ``text`` and ``lang`` of ``docs``.

    Rows without text or language are ignored. Of each language about
    ``docs_per_language`` documents are used, picked by a hash of their text (all
    of them where there are fewer). Every language is learned, ``block`` of them at a
    time; each takes 256 KB in the model.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().collect()
    names = sorted(r["lang"] for r in counts)
    if not names:
        return LanguageModel([], np.zeros(0), [])
    size = {r["lang"]: r["count"] for r in counts}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(BUCKETS, np.int64)
                for text in texts:
                    for g in grams(text):
                        total += np.bincount(g, minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    weights = []
    for at in range(0, len(names), block):
        index = {name: k for k, name in enumerate(names[at:at + block])}
        rate = F.create_map(*[F.lit(x) for name in index for x in (name, docs_per_language / size[name])])
        # languages of other blocks have no rate
        sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30))
        rows = (sample.mapInPandas(count, "lang string, bucket long, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
        table = np.full((BUCKETS, len(index)), SMOOTHING)
        np.add.at(table, (rows["bucket"].to_numpy(np.int64), rows["lang"].map(index).to_numpy(np.int64)),
                  rows["n"].to_numpy(float))
        weights.append(np.log(table / table.sum(axis=0)).astype(np.float32))
    prior = np.log(np.array([size[n] for n in names], float) / sum(size.values()))
    return LanguageModel(names, prior, weights)


def classify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Most probable language and its probability; ``und`` and 0 for a text without letters."""
    total, found = model.prior.astype(float), False
    for g in grams(text or ""):
        found = True
        # the n-gram sizes overlap, so each counts only its share of the evidence
        at = 0
        for block in model.weights:
            total[at:at + block.shape[1]] += block.take(g, axis=0).sum(axis=0, dtype=float) / len(SIZES)
            at += block.shape[1]
    if not found or not model.languages:
        return UNKNOWN, 0.0
    likely = np.exp(total - total.max())
    best = int(likely.argmax())
    return model.languages[best], float(likely[best] / likely.sum())


def predict(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """Struct column ``lang, score`` for a text column of ``docs``. Ties go to the first language by name."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.prior, model.weights))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([classify(t, known) for t in texts], columns=["lang", "score"])
        release_memory()

    return F.pandas_udf(score, "lang string, score double").asNondeterministic()(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents in a learned language, with their own columns.

    Rejected are texts without letters and those whose best language is less
    probable than ``min_score``.
    """
    names = docs.columns
    found = docs.select(F.struct(*names).alias("doc"), predict(docs, F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score)).select("doc.*")
