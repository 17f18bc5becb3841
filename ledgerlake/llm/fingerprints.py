"""Document fingerprints by content-defined chunking.

A gear hash rolls over the bytes of a text and cuts it where the hash meets a
condition, so an edit moves only the cuts near it. The condition is strict
before the normal chunk length and loose after it, which keeps lengths close
together. The digests of the chunks, weighted by length, are the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, NORMAL, LONGEST = 16, 48, 192
# A position may end a chunk if so many top bits of its hash are 0, before and after the normal length.
STRICT_BITS, LOOSE_BITS = 7, 4
# Documents in a range of ids, about, and most ranges; a range is streamed, so it may be larger.
DOCS_PER_RANGE, MOST_RANGES = 5000, 10_000
# Bytes hashed at once.
BLOCK = 1 << 20

# One random number for each byte value, the same in every run.
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)


def _gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash at each byte over the 16 bytes up to it: the sum of their numbers, each doubled once for each byte since."""
    out = GEAR[data]
    for step in (1, 2, 4, 8):
        shifted = out.copy()
        shifted[step:] += out[:-step] << np.uint32(step)
        out = shifted
    return out


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``."""
    view = np.frombuffer(data, np.uint8)
    strict, loose = [], []
    for at in range(0, len(view), BLOCK):
        before = min(at, 15)
        hashed = _gear_hash(view[at - before:at + BLOCK])[before:]
        ends = np.flatnonzero(hashed < 1 << (32 - LOOSE_BITS))
        loose.append(ends + at + 1)
        strict.append(ends[hashed[ends] < 1 << (32 - STRICT_BITS)] + at + 1)
    strict, loose = (np.concatenate(x).tolist() if x else [] for x in (strict, loose))
    points, start, s, w, size = [], 0, 0, 0, len(view)
    n_strict, n_loose = len(strict), len(loose)
    while start < size:
        while s < n_strict and strict[s] < start + SHORTEST:
            s += 1
        if s < n_strict and strict[s] <= start + NORMAL:
            end = strict[s]
        else:
            while w < n_loose and loose[w] <= start + NORMAL:
                w += 1
            end = min(loose[w] if w < n_loose else size, start + LONGEST, size)
        points.append(end)
        start = end
    return points


def chunk_weights(text: str) -> dict[int, int]:
    """Digest of each distinct chunk of a text and the chunk's length in bytes."""
    from xxhash import xxh3_64_intdigest

    data = text.encode("utf-8", "surrogatepass")
    found, start = {}, 0
    for end in cut_points(data):
        found[xxh3_64_intdigest(data[start:end]) >> 24] = end - start
        start = end
    return found


def render(chunks: dict[int, int]) -> str:
    """Fingerprint as text: ``digest:length`` in hexadecimal, sorted and comma-joined (empty text: empty)."""
    return ",".join(["%010x:%x" % c for c in sorted(chunks.items())])


def containment(chunks: dict[int, int], other: dict[int, int]) -> float:
    """Share of a fingerprint's length whose chunks the other has too; nothing is contained in nothing wholly."""
    if not chunks:
        return 0.0 if other else 1.0
    return sum(n for digest, n in chunks.items() if digest in other) / sum(chunks.values())


def in_id_order(docs: DataFrame, docs_per_range: int = DOCS_PER_RANGE) -> DataFrame:
    """Texts dealt into ranges of ids: (part, guest, doc_id, tie, text), sorted within partitions.

    Every range ends with a ``guest``, a copy of the document that follows its
    last one; after the very last comes the very first. Rows of one id are
    ordered by ``tie``, a hash of their text; a null id comes first. Only the
    limits of the ranges reach the driver.
    """
    ids = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("text").alias("tie"))
    ranges = min(max(1, ids.count() // docs_per_range), MOST_RANGES)
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or [])) if ranges > 1 else []

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, doc_id.to_numpy(np.int64), side="left").astype(np.int32))

    first = sorted(ids.select(part_of("doc_id").alias("part"), "doc_id", "tie").groupBy("part")
                   .agg(F.min(F.struct("doc_id", "tie")).alias("id")).collect())
    follows = {tuple(row["id"]): first[k - 1]["part"] for k, row in enumerate(first)}

    @F.pandas_udf("array<int>")
    def parts_of(doc_id: pd.Series, tie: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, doc_id.to_numpy(np.int64), side="left").tolist()
        return pd.Series([[p] if (before := follows.get(key)) is None else [p, before] for p, key in zip(own, zip(doc_id, tie))])

    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    return (docs.select(F.posexplode(parts_of(key, F.xxhash64("text"))).alias("guest", "part"), "doc_id",
                        F.xxhash64("text").alias("tie"), "text")
            .repartition(max(len(first), 1), "part")
            .sortWithinPartitions("part", "guest", F.asc_nulls_first("doc_id"), "tie"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
          " near_edited double, near_next double")


def compare_with_edited(docs: DataFrame, docs_per_range: int = DOCS_PER_RANGE) -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose last half is the start of the next document.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, and the
    containment of the document's fingerprint in that of the edited text
    (``near_edited``) and of the next document (``near_next``). A single
    document is its own next one; repeated rows follow each other.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the document whose next one is still to come
        for batch in batches:
            rows = []
            for part, guest, doc_id, text in zip(batch["part"], batch["guest"], batch["doc_id"], batch["text"]):
                text = text or ""
                chunks = chunk_weights(text)
                if held and held[0] == part:
                    _, held_id, own, own_chunks = held
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_chunks = chunk_weights(edited)
                    rows.append((held_id, len(own), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                 render(own_chunks), render(edited_chunks), containment(own_chunks, edited_chunks),
                                 containment(own_chunks, chunks)))
                held = None if guest else (part, None if pd.isna(doc_id) else int(doc_id), text, chunks)
            found = pd.DataFrame(rows, columns=names)
            yield found.astype({"doc_id": "Int64"})

    return in_id_order(docs, docs_per_range).select("part", "guest", "doc_id", "text").mapInPandas(run, RESULT)
