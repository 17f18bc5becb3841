"""Near-duplicate groups by SimHash, compared at the anchor points of a covering code.

A fingerprint is cut into three bands. Of two fingerprints that differ in at
most four bits, at least one band differs in at most one. The anchors of a band
are its values whose lowest 15 bits are a word of the Hamming code, which
covers every value within one bit. Each fingerprint lives at its nearest anchor
and visits all anchors within two bits (covering radius plus threshold), so
such a pair meets at the home of either one. Whole fingerprints are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import drop_documents, join_results
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.memory import release_memory
from ledgerlake.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
# Bits of a fingerprint in each band: (lowest bit, width).
BANDS = ((0, 22), (22, 21), (43, 21))
# Homes compared in one task and anchor; an anchor with more is split.
TILE = 4096
# Visitors compared with all homes of a tile at once.
STRIP = 256
# Pairs of an anchor up to which they are simply listed.
FEW_PAIRS = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half the hashes of its word shingles.

    A-Z count as lower case; a text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(len(tokens) - shingle + 1, 1)
    last = ends[min(shingle, len(tokens)) - 1:]
    counts, block = np.zeros(64, np.int64), 1 << 16
    for at in range(0, count, block):
        spans = zip(starts[at:min(at + block, count)].tolist(), last[at:at + block].tolist())
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * counts > count).tolist()))


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))
        release_memory()

    return F.pandas_udf(run, "long")(text)


def homes(values: np.ndarray) -> np.ndarray:
    """Nearest anchor of each band value: the bit that the syndrome of the lowest 15 bits names is flipped."""
    syndrome = np.zeros_like(values)
    for k in range(15):
        syndrome ^= (values >> k & 1) * (k + 1)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (anchor, fp, at_home) of fingerprints: one home and all visits in each band."""
    for batch in batches:
        fp = batch["fp"].to_numpy(np.int64)
        for band, (low, width) in enumerate(BANDS):
            value = (fp >> low) & ((1 << width) - 1)
            home = homes(value)
            # the anchors within two bits are the homes of all values within one
            visits = np.sort(np.stack([home, *[homes(value ^ (1 << k)) for k in range(width)]], axis=1), axis=1)
            new = np.ones(visits.shape, bool)
            new[:, 1:] = visits[:, 1:] != visits[:, :-1]
            row, _ = np.nonzero(new)
            yield pd.DataFrame({"anchor": (band << 22) | np.concatenate([home, visits[new]]),
                                "fp": np.concatenate([fp, fp[row]]),
                                "at_home": np.repeat([True, False], [len(fp), len(row)])})


def _compare(home: np.ndarray, visitors: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of an anchor that are within ``max_bits``, directly or over others.

    ``label`` holds, for each home, another one that it is linked to already, so a
    dense group yields about one link for each member and not one for each pair.
    """
    label = np.arange(len(home))
    none = len(home)
    for at in range(0, len(visitors), STRIP):
        strip = visitors[at:at + STRIP]
        near = np.bitwise_count(home[:, None] ^ strip[None, :]) <= max_bits
        rows, cols = near.any(axis=1), near.any(axis=0)
        if not cols.any():
            continue
        near, old = near[np.ix_(rows, cols)], label[rows]
        new = old
        while True:
            least = np.where(near, new[:, None], none).min(axis=0)
            lower = np.minimum(new, np.where(near, least[None, :], none).min(axis=1))
            if (lower == new).all():
                break
            new = lower
        changed = new != old
        yield home[rows][changed], home[new[changed]]
        yield strip[cols], home[least]
        label[rows] = new


def _links(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare the fingerprints of each (anchor, tile); the rows come sorted by them, homes first."""
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rest is None or not len(rest):
                continue
            key = rest["anchor"].to_numpy() * (1 << 32) + rest["tile"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
            if batch is not None:  # the last group may go on
                if len(starts) == 2:
                    continue
                starts = starts[:-1]
            fp = rest["fp"].to_numpy(np.int64).view(np.uint64)
            lived = np.add.reduceat(rest["at_home"].to_numpy(np.int64)[:starts[-1]], starts[:-1])
            visits = np.diff(starts) - lived
            pairs = lived * visits
            found = []
            few = np.flatnonzero((pairs > 0) & (pairs <= FEW_PAIRS))
            for part in np.array_split(few, max(1, int(pairs[few].sum()) >> 21)):
                n = pairs[part]
                group = np.repeat(part, n)
                nth = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
                a = fp[starts[group] + nth // visits[group]]
                b = fp[starts[group] + lived[group] + nth % visits[group]]
                near = np.bitwise_count(a ^ b) <= max_bits
                found.append((a[near], b[near]))
            for g in np.flatnonzero(pairs > FEW_PAIRS):
                middle = starts[g] + lived[g]
                found.extend(_compare(fp[starts[g]:middle], fp[middle:starts[g + 1]], max_bits))
            if found:
                u, v = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pd.DataFrame({"u": u, "v": v})[u != v].drop_duplicates()
            rest = rest.iloc[starts[-1]:]
        del rest
        release_memory()

    return run


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between distinct fingerprints (column ``fp``) that join every near pair, directly or over others.

    An anchor with many homes is split into tiles of homes, each of which all its visitors see.
    """
    if max_bits > 5:
        raise ValueError("three bands find all pairs only up to 5 differing bits")
    met = fps.mapInPandas(_meetings, "anchor long, fp long, at_home boolean")
    crowded = (met.where("at_home").groupBy("anchor").count().where(F.col("count") > TILE)
               .select("anchor", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    dealt = met.join(crowded, "anchor", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tile = F.when(F.col("at_home"), F.array(F.pmod(F.xxhash64("fp"), F.col("tiles")))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiled = dealt.select("anchor", "fp", "at_home", F.explode(tile).alias("tile"))
    return (tiled.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile", F.desc("at_home"))
            .mapInPandas(_links(max_bits), "u long, v long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, text_key, fp, component_id, component_key).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that links reach, the
    document's own included, and ``component_key`` the hash of that document's text. Equal fingerprints are compared once, however many documents share them.
    """
    marked = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprints(F.col("text"), shingle).alias("fp")))
    # documents without an id come last
    first = marked.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    groups = connected_components(near_links(first.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    known = first.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = known.groupBy("root").agg(F.min("first").alias("least"))
    of_group = known.join(least, "root").select(
        "fp", F.col("least.doc_id").alias("component_id"), F.col("least.text_key").alias("component_key"))
    return marked.join(of_group, "fp").select("doc_id", "text_key", "fp", "component_id", "component_key")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays, with its own columns.

    Of rows that repeat that id and text one stays; in a group without any id, one document.
    """
    found = cut_lineage(near_duplicates(docs, shingle, max_bits))
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    kept = drop_documents(docs, found.where(~stays))
    repeated = found.where(stays).groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")
    repeated = cut_lineage(repeated)
    if repeated.isEmpty():
        return kept
    packed = kept.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    again = join_results(packed, repeated, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return drop_documents(kept, repeated).union(again.select("doc.*"))
