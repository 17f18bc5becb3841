"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted to all vectors in a few rounds. The nearest entry is
found in a tree over the entries (GNAT): a node's split points keep, for each
child, the least and greatest distance to its entries, and a child that cannot
hold an entry as near as the best so far is left out whole. Components are
whole numbers, so distances are exact and ties go to the lower index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import bounded_broadcast, cut_lineage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Components are multiplied by this and rounded down.
SCALE = 1024
# Greatest scaled component; squared distances stay exact in 64-bit floats up to it.
GREATEST = 1 << 20

# Entries under a node that are compared one by one, and split points of a larger node.
SMALL_NODE, SPLITS = 24, 12
# Distances are widened by this share before they rule out a child, far more than their rounding error.
MARGIN = 1e-9


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, exact for whole numbers up to GREATEST."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


class EntryTree:
    """Nearest-entry search over the rows of ``entries``."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None) -> None:
        self.index = np.arange(len(entries)) if index is None else index
        self.points, self.children = entries, []
        if len(entries) <= SMALL_NODE:
            return
        # Split points far from each other: each next one is the entry farthest from those before.
        chosen, nearest = [0], _squared(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squared(entries, entries[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            return
        chosen = np.sort(chosen)
        others = np.setdiff1d(np.arange(len(entries)), chosen)
        distances = _squared(entries[others], entries[chosen])
        owner, distances = distances.argmin(1), np.sqrt(distances)
        self.points = entries[chosen]
        for split in range(len(chosen)):
            mine = owner == split
            if mine.any():
                self.children.append((split, distances[mine].min(0) * (1 - MARGIN), distances[mine].max(0) * (1 + MARGIN),
                                      EntryTree(entries[others[mine]], self.index[others[mine]])))
        self.index = self.index[chosen]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each query, the lower one of equally near entries, and its squared distance."""
        found, best = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), np.inf)
        self._search(queries, np.arange(len(queries)), found, best)
        return found, best.astype(np.int64)

    def _search(self, queries: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        if not len(rows):
            return
        squared = _squared(queries[rows], self.points)
        closest = squared.argmin(1)
        distance, index = squared[np.arange(len(rows)), closest], self.index[closest]
        better = (distance < best[rows]) | ((distance == best[rows]) & (index < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], index[better]
        distances = np.sqrt(squared) if self.children else None
        # The child of the closest split point first: what it finds rules out more of the others.
        for own in (True, False):
            for split, least, most, child in self.children:
                at = np.flatnonzero((closest == split) == own)
                reach = np.sqrt(best[rows[at]])[:, None] * (1 + MARGIN)
                possible = ((distances[at] - reach <= most) & (distances[at] + reach >= least)).all(1)
                child._search(queries, rows[at[possible]], found, best)


def _parts(vectors: pa.Array) -> list[np.ndarray]:
    """The parts of scaled vectors, each as a matrix with one row per vector."""
    whole = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return np.array_split(whole, PARTS, axis=1)


def scaled_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` whose vector can be coded, with its whole-number components as ``scaled``.

    Left out are null and empty vectors, those with null or non-finite components, and those of another length than
    most. Scaled components beyond plus or minus 2^20 are set to that limit.
    """
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(column, lambda x: F.greatest(F.lit(-GREATEST), F.least(F.lit(GREATEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    rows = cut_lineage(vectors.where(sound & (F.size(column) > 0)).withColumn("scaled", whole))
    usual = rows.groupBy(F.size("scaled").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("scaled") == (usual["length"] if usual else 0))


def train(scaled: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook (entries by components) for each part of the ``scaled`` vectors.

    They start as the vectors of the 256 smallest vec_ids (or all, if there are fewer). In each round every vector joins
    its nearest entries, and each entry moves to the mean of its vectors, rounded down; unused entries stay. Tasks send
    sums for each entry, and only the sums of all tasks reach the driver: 256 numbers for each component.
    """
    first = scaled.orderBy("vec_id", "scaled").select("scaled").limit(ENTRIES).collect()
    codebooks = [c.astype(np.int64) for c in _parts(pa.array([r[0] for r in first], pa.list_(pa.int32())))] if first else []
    for _ in range(rounds if first else 0):
        trees = [EntryTree(c.astype(np.float64)) for c in codebooks]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = [np.zeros(t_shape, np.int64) for t_shape in shapes], np.zeros((PARTS, ENTRIES), np.int64)
            for batch in batches:
                for part, (tree, rows) in enumerate(zip(trees, _parts(batch.column(0)))):
                    entry, _ = tree.nearest(rows)
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    if len(used):
                        sums[part][used] += np.add.reduceat(rows[order].astype(np.int64), starts)
                    counts[part] += np.bincount(entry, minlength=ENTRIES)
            for part, total in enumerate(sums):
                entry, place = np.nonzero(np.broadcast_to(counts[part][:len(total), None] > 0, total.shape))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(entry), part, np.int32)), pa.array(entry.astype(np.int32)), pa.array(place.astype(np.int32)),
                     pa.array(total[entry, place]), pa.array(counts[part][entry])], names=["part", "entry", "place", "total", "n"])

        shapes = [c.shape for c in codebooks]
        sums = scaled.select("scaled").mapInArrow(add_up, "part int, entry int, place int, total long, n long")
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            codebooks[row["part"]][row["entry"], row["place"]] = row["total"] // row["n"]
    return codebooks


def encode(scaled: Column, codebooks: Sequence[np.ndarray]) -> Column:
    """Struct column of a scaled vector's ``code``, two hex digits for each part, and its ``error``, the squared distance."""
    trees = [EntryTree(c.astype(np.float64)) for c in codebooks]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = [tree.nearest(rows) for tree, rows in zip(trees, _parts(vectors))]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(found)
            codes = [digits[at:at + width] for at in range(0, len(digits), width)]
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))], names=["code", "error"])

    return F.arrow_udf(find, "struct<code:string,error:long>")(scaled)


def decode(code: str, codebooks: Sequence[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([c[entry] for c, entry in zip(codebooks, bytes.fromhex(code))]) / SCALE


def codebooks_digest(codebooks: Sequence[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors (vec_id, ``column``, label) and the codebooks to read them with.

    Returns vec_id, label, code, error and label_error, the error of all vectors of the same label (null labels count as
    one). Vectors that ``scaled_vectors`` leaves out have no code.
    """
    scaled = scaled_vectors(vectors, column)
    codebooks = train(scaled)
    coded = cut_lineage(scaled.select("vec_id", "label", encode(F.col("scaled"), codebooks).alias("found"))
                        .select("vec_id", "label", "found.code", "found.error"))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(errors), F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), codebooks
