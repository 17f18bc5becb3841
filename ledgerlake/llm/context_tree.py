"""Language-model scoring by context-tree weighting.

Every byte is eight binary decisions. Each decision is predicted by
Krichevsky-Trofimov estimates in the contexts of the 0 to 5 bytes before it,
and the tree of contexts is weighted so that every depth counts by how well it
explains the training texts.

Documents are dealt into buckets. A bucket reports its distinct words and
6-byte strings; their counts are summed over the corpus, the tree is evaluated
for each string, and every bucket gets back just the entries it asked for. So
the model may grow with the corpus, and no task holds more than a bucket needs.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir, cut_lineage

DEPTH = 5
# Contexts of this many bytes and more are counted in tasks: the strings under one of them, at most
# 256 ** 3, stay together. Shorter contexts are counted for the whole corpus.
TASK_DEPTH = 3
# Text bytes in a bucket, and strings evaluated in one task, about.
BUCKET_BYTES = 10_000_000
STRINGS_PER_TASK = 50_000
# Bytes turned into strings at once.
BLOCK = 1_000_000
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, then one end mark."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    shift = np.log(x)
    for k in range(1, 8):
        shift = shift + np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def strings(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of the texts with the 5 bytes before it, nearest first, as one integer; and each text's start and end.

    A text is its words and an end mark, with blanks between; before a text stand end marks. Entries between an end and the next start belong to no text.
    """
    gap = END * DEPTH
    data = np.frombuffer(gap + gap[1:].join(docs), np.uint8).astype(np.int64)
    size = len(data) - DEPTH
    out = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        out |= data[DEPTH - back:DEPTH - back + size] << (8 * (DEPTH + 1 - back))
    lengths = np.array([len(d) for d in docs])
    starts = np.cumsum(lengths + DEPTH - 1) - lengths - DEPTH + 1
    return out, starts, starts + lengths


def _blocks(rows: list) -> Iterator[list]:
    """Runs of (…, text bytes) rows of about BLOCK bytes."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _word_keys(words: list[bytes]) -> np.ndarray:
    """Negative 64-bit hashes of words; strings have positive keys."""
    from xxhash import xxh3_64_intdigest

    return (np.array([xxh3_64_intdigest(w) for w in words], np.uint64) | np.uint64(1 << 63)).view(np.int64)


def _sum_by_key(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of sorted parts, and the sums of their counts."""
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")  # merges the sorted parts
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(np.concatenate([n for _, n in parts])[order], starts)


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words and strings of each bucket, with their counts in its training texts: (bucket, key, n)."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    held: dict[int, tuple[Counter, list]] = {}
    for batch in batches:
        for bucket, rows in batch.groupby("bucket"):
            words, parts = held.setdefault(bucket, (Counter(), []))
            for block in _blocks([(out, unpack(text)) for out, text in zip(rows["held_out"], rows["text"])]):
                for held_out, text in block:
                    own = [*text.split(), END]
                    words.update(dict.fromkeys(own, 0) if held_out else own)
                for flag in (False, True):
                    if texts := [text for held_out, text in block if held_out == flag]:
                        found, starts, ends = strings(texts)
                        inside = np.ones(len(found), bool)
                        for k in range(DEPTH - 1):
                            inside[ends[:-1] + k] = False
                        keys, n = np.unique(found[inside], return_counts=True)
                        parts.append((keys, n * (not flag)))
            if len(parts) > 16:
                parts[:] = [_sum_by_key(parts)]
    for bucket, (words, parts) in held.items():
        keys, n = _sum_by_key(parts)
        yield pd.DataFrame({"bucket": bucket, "key": np.concatenate([_word_keys(list(words)), keys]),
                            "n": np.concatenate([np.fromiter(words.values(), np.int64, len(words)), n])})


def _parent(nodes: np.ndarray) -> np.ndarray:
    """The same bits in the context that is a byte shorter."""
    return (nodes >> 16) << 8 | (nodes & 255)


def _tree(keys: np.ndarray, n: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes of the contexts of TASK_DEPTH and more bytes: ids, counts, weighted log-probability, and the place of each (string, bit).

    A node is a context and the bits of the byte known so far, led by a 1.
    """
    byte, context = keys & 255, keys >> 8
    known = np.concatenate([(1 << b) | (byte >> (8 - b)) for b in range(8)])
    bit = np.concatenate([byte >> (7 - b) & 1 for b in range(8)])
    times = np.tile(n, 8).astype(float)
    levels = []
    for depth in range(DEPTH, TASK_DEPTH - 1, -1):
        ids, place = np.unique(np.tile(context >> (8 * (DEPTH - depth)), 8) << 8 | known, return_inverse=True)
        ones = np.bincount(place, times * bit, len(ids))
        zeros = np.bincount(place, times, len(ids)) - ones
        own = block_probability(zeros, ones)
        if levels:
            below = levels[-1]
            parent = np.searchsorted(ids, _parent(below["ids"]))
            split = np.bincount(parent, below["weighted"], len(ids))
            weighted = np.logaddexp(own, split) - np.log(2)
        else:
            weighted = own
        levels.append({"ids": ids, "zeros": zeros, "ones": ones, "weighted": weighted, "place": place,
                       "stop": np.exp(own - weighted - (np.log(2) if levels else 0))})
    return levels


def _together(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    found = list(batches)
    return pd.concat(found) if found else None


def _crowns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the contexts of TASK_DEPTH bytes contribute to the shorter ones above them."""
    rows = _together(batches)
    if rows is not None:
        top = _tree(rows["key"].to_numpy(), rows["n"].to_numpy())[-1]
        sums = pd.DataFrame({"node": _parent(top["ids"]), "zeros": top["zeros"], "ones": top["ones"], "weighted": top["weighted"]})
        yield sums.groupby("node", as_index=False).sum()


def _top(crowns: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of 2, 1 and 0 bytes: their sorted nodes, the weight of each node's own estimate, and that estimate of a 1."""
    nodes, place = np.unique(crowns["node"].to_numpy(np.int64), return_inverse=True)
    sums = [crowns[c].to_numpy(float) for c in ("zeros", "ones", "weighted")]
    levels = []
    for _ in range(TASK_DEPTH):
        zeros, ones, split = (np.bincount(place, x, len(nodes)) for x in sums)
        own = block_probability(zeros, ones)
        weighted = np.logaddexp(own, split) - np.log(2)
        levels.append((nodes, np.exp(own - np.log(2) - weighted), (ones + 0.5) / (zeros + ones + 1)))
        nodes, place = np.unique(_parent(nodes), return_inverse=True)
        sums = [zeros, ones, weighted]
    return levels


def _evaluate(top):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Log10-probability of the last byte of every string after the others."""
        rows = _together(batches)
        if rows is None:
            return
        keys = rows["key"].to_numpy()
        bits = np.concatenate([keys >> (7 - b) & 1 for b in range(8)])
        mixed = None
        for level in _tree(keys, rows["n"].to_numpy()):
            place = level["place"]
            count = np.where(bits == 1, level["ones"][place], level["zeros"][place])
            own = (count + 0.5) / (level["zeros"][place] + level["ones"][place] + 1)
            stop = level["stop"][place]
            mixed = own if mixed is None else stop * own + (1 - stop) * mixed
        known = np.concatenate([(1 << b) | ((keys & 255) >> (8 - b)) for b in range(8)])
        for length, (nodes, stops, ones) in zip(range(TASK_DEPTH - 1, -1, -1), top.value):
            node = np.searchsorted(nodes, np.tile(keys >> (8 * (DEPTH + 1 - length)), 8) << 8 | known)
            own = np.where(bits == 1, ones[node], 1 - ones[node])
            mixed = stops[node] * own + (1 - stops[node]) * mixed
        yield pd.DataFrame({"key": keys, "value": np.log10(mixed).reshape(8, -1).sum(axis=0)})

    return run


class _Lookup:
    """Values of sorted keys, mostly by one look into a table; keys that share a place are searched."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(int(len(keys) * 8).bit_length(), 1))
        place = self._place(keys)
        self.table = np.full(1 << (64 - int(self.shift)), np.nan)
        self.table[place] = values
        shared = np.bincount(place, minlength=len(self.table)) > 1
        self.table[shared] = np.nan
        self.keys, self.values = keys[shared[place]], values[shared[place]]

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        out = self.table[self._place(keys)]
        missing = np.flatnonzero(np.isnan(out))
        out[missing] = self.values[np.searchsorted(self.keys, keys[missing])]
        return out


SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, word_sum double, score double, n_bytes long,"
          " train_tokens long, train_words long")


def _score(docs: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Scores of a bucket's texts, and one row with the words it counts for the whole corpus."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    names = [part.split()[0] for part in SCORED.split(", ")]
    model = model.sort_values("key")
    keys, values = model["key"].to_numpy(), model["value"].to_numpy()
    first_string = int(np.searchsorted(keys, 0))
    counted = values[:first_string][model["counted"].to_numpy()[:first_string]]
    counts = _Lookup(keys[:first_string], np.log10(values[:first_string] + 0.1))
    words: dict[bytes, float] = {}
    lookup = _Lookup(keys[first_string:], values[first_string:])
    rows = [(None, None, None, None, None, None, None, int(counted.sum()), int((counted > 0).sum()))]
    for block in _blocks([(i, out, unpack(text)) for i, out, text in zip(docs["doc_id"], docs["held_out"], docs["text"])]):
        found, starts, ends = strings([text for *_, text in block])
        sums = np.add.reduceat(np.append(lookup.get(found), 0.0), np.stack([starts, ends], 1).ravel())[::2]
        split = [[*text.split(), END] for *_, text in block]
        block_words = list(chain.from_iterable(split))
        logs = np.fromiter(map(words.get, block_words, repeat(np.nan)), float, len(block_words))
        unseen = np.flatnonzero(np.isnan(logs)).tolist()
        if new := list({block_words[i] for i in unseen}):
            words.update(zip(new, counts.get(_word_keys(new)).tolist()))
            logs[unseen] = [words[block_words[i]] for i in unseen]
        sizes = np.array([len(own) for own in split])
        first = np.cumsum(sizes) - sizes
        per_text = zip(block, sizes.tolist(), np.add.reduceat((logs > -0.99).astype(np.int64), first).tolist(),
                       np.add.reduceat(logs, first).tolist(), sums.tolist(), (ends - starts).tolist())
        rows += [(None if pd.isna(doc_id) else int(doc_id), held_out, size, known, word_sum, total, length, None, None)
                 for (doc_id, held_out, _), size, known, word_sum, total, length in per_text]
    out = pd.DataFrame(rows, columns=names)
    return out.astype({n: "Int64" for n in names if n in ("doc_id", "n_tokens", "n_known", "n_bytes", "train_tokens", "train_words")})


def score(docs: DataFrame, held_out: Column, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Log10-probability of every text under a model of the texts that are not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and the end mark), n_known (those
    that occur in training texts), train_tokens, base_score (words drawn one by
    one, with 0.1 added to each count), score (the context tree) and
    bits_per_byte, the code length that the tree needs for a byte of the text. All read
    the lower-case words in order; a null text is an end mark alone.
    """
    import zstandard

    def shrink(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(level=1).compress
        return pd.Series([pack(b" ".join(tokens(t))) for t in texts])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    dealt = cut_lineage(docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket"), "doc_id", held_out.alias("held_out"),
        F.pandas_udf(shrink, "binary")("text").alias("text"))).repartition(buckets, "bucket")
    path = f"{checkpoint_dir(docs.sparkSession)}/context-tree-{uuid.uuid4().hex}"
    (dealt.mapInPandas(_entries, "bucket int, key long, n long").groupBy("key")
     .agg(F.sum("n").alias("n"), F.collect_list("bucket").alias("buckets")).write.parquet(path))
    entries = docs.sparkSession.read.parquet(path)

    found = entries.where("key >= 0").select("key", "n")
    tasks = max(1, found.count() // STRINGS_PER_TASK)
    found = found.repartition(tasks, F.shiftright("key", 8 * (DEPTH + 1 - TASK_DEPTH)))  # by the nearest bytes, whose subtree stays whole
    crowns = (found.mapInPandas(_crowns, "node long, zeros double, ones double, weighted double").groupBy("node")
              .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted")).toPandas())
    top = docs.sparkSession.sparkContext.broadcast(_top(crowns))
    values = found.mapInPandas(_evaluate(top), "key long, value double")
    model = (entries.where("key >= 0").join(values, "key").select("buckets", "key", "value")
             .union(entries.where("key < 0").select("buckets", "key", F.col("n").cast("double")))
             .select(F.posexplode("buckets").alias("nth", "bucket"), "key", "value")
             .select("bucket", "key", "value", (F.col("nth") == 0).alias("counted")))
    scored = cut_lineage(dealt.groupBy("bucket").cogroup(model.repartition(buckets, "bucket").groupBy("bucket"))
                         .applyInPandas(_score, SCORED))
    total, words = scored.agg(F.sum("train_tokens"), F.sum("train_words")).first()
    total, words = total or 0, words or 0
    return scored.where("n_tokens is not null").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_sum") - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (words + 1)))).alias("base_score"), "score",
        (F.col("score") / F.col("n_bytes") * -log2(10)).alias("bits_per_byte"))
