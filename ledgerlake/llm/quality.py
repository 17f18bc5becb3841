"""Text quality by positive-unlabelled learning.

Only documents known to be good are trusted as labels; everything else is
unlabelled web text, a mix of good and bad. A linear model over hashed
character shapes minimises the non-negative unbiased risk of that mix, given
the share of good documents in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 11
# Bytes turned into features at once; longer texts are read in blocks of this many.
BLOCK = 1 << 20

# Shapes of bytes: lower letter, capital, digit, blank; other characters stand for themselves.
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[ord("a"):ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")
_SHAPES[[9, 13]] = ord(" ")


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed shape trigrams, a vector of length 1 (empty text: zeros)."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, max(len(data) - 2, 0), BLOCK):
        shape = _SHAPES[data[at:at + BLOCK + 2]]
        mixed = (shape[:-2] * 0x9E3779B1 + shape[1:-1]) * np.uint32(0x85EBCA77) + shape[2:]
        counts += np.bincount((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.4,
        decay: float = 1e-5) -> QualityModel:
    """Minimise ``prior * R(P, +) + max(0, R(U, -) - prior * R(P, -))`` with logistic loss by Adam.

    The bracket estimates the risk of the bad part of the unlabelled texts, which
    cannot be negative: below zero it has no say until the positives bring it back.
    """
    w = np.zeros(positive.shape[1] + 1, np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    w[-1] = np.log(prior / (1 - prior))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    mean = lambda rows, factor: np.append(factor @ rows, factor.sum()) / len(rows)
    for step in range(1, steps + 1):
        zp, zu = positive @ w[:-1] + w[-1], unlabelled @ w[:-1] + w[-1]
        as_bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad = mean(unlabelled, sigmoid(zu)) - prior * mean(positive, sigmoid(zp))
        slope = prior * mean(positive, sigmoid(zp) - 1) + (bad if as_bad >= 0 else 0)
        slope[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w = w - rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Fit on about ``sample`` trusted good documents and as many unlabelled ones.

    ``labels`` (doc_id, quality) gives the trusted documents and, as its share
    of good ones, the class prior. Documents without text are not used.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    found = marked.agg(F.avg("quality"), F.sum("quality")).first()
    if not found[1]:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0)
    prior = min(max(float(found[0]), 0.01), 0.99)
    texts = docs.where("text is not null")
    pick = lambda df, seed, n: df.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < sample / max(n, 1) * (1 << 30))
    trusted = pick(marked.where("quality = 1"), 1, found[1]).select("doc_id")
    positive = texts.join(F.broadcast(trusted), "doc_id", "left_semi")
    unlabelled = pick(texts, 2, texts.count())
    vector = F.pandas_udf(lambda t: t.map(lambda x: features(x).astype(np.float32).tobytes()), "binary")

    def matrix(rows: DataFrame) -> np.ndarray:
        found = rows.select(vector("text").alias("x")).toPandas()["x"]
        return np.frombuffer(b"".join(found), np.float32).reshape(-1, FEATURES)

    good, mixed = matrix(positive), matrix(unlabelled)
    return fit(good, mixed, prior) if len(good) and len(mixed) else QualityModel(np.zeros(FEATURES, np.float32), 0.0)


def score(docs: DataFrame, text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; a text without letters or null gets what the features alone say."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for texts in batches:
            z = np.array([features(t) @ weights + bias for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return F.pandas_udf(rate, "double").asNondeterministic()(text)
