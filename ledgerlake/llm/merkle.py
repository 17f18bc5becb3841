"""Merkle manifest of a dataset: one digest for the whole, and a short proof for each record.

Records are the leaves. Within a group, every 16 neighbours are hashed into a
parent, and so on up to one subroot; the subroots form the root in the same
way. On each level a window over the runs of 16 gives a node the digests up to
15 places before and after it, and the first node of a run hashes the parent.
With the siblings on its way up, a record can be checked against the root
without reading any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

FANOUT = 16
# Records in a range of ids that is numbered by one task, about.
ROWS_PER_RANGE = 50_000
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record in lower-case hex; each value counts with its length in bytes, so values can't run into each other."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def fold(digest: Column, path: Column) -> Column:
    """Root that a leaf digest leads to with the siblings of its ``path``."""
    return F.aggregate(path, digest, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _numbered(rows: DataFrame, rows_per_range: int) -> DataFrame:
    """Add ``place``, gapless from 0 within each ``tree`` by ``key`` and ``digest``, and ``nodes``, the size of the tree.

    Rows are sorted into ranges over all tasks, and each range is numbered by itself; so neither a large tree nor many
    equal keys end up in one task.
    """
    rows = cut_lineage(rows.withColumn("tie", F.monotonically_increasing_id()))
    ranges = max(1, rows.count() // rows_per_range)
    dealt = cut_lineage(rows.repartitionByRange(ranges, "tree", "key", "digest", "tie").withColumn("range", F.spark_partition_id()))
    sizes = dealt.groupBy("tree", "range").count()
    whole = Window.partitionBy("tree")
    starts = sizes.select("tree", "range", F.sum("count").over(whole).alias("nodes"),
                          (F.sum("count").over(whole.orderBy("range")) - F.col("count")).alias("start"))
    nth = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "digest", "tie")) - 1
    return cut_lineage(dealt.withColumn("nth", nth).join(starts, ["tree", "range"])
                       .withColumn("place", F.col("start") + F.col("nth")).drop("range", "start", "nth", "tie"))


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add ``run``, the parent's place, and the digests of the run's others before and after each node.

    Offsets that leave the run (before its first slot or past its length) give nothing. The only node of a tree's
    level has no run: ``siblings`` is null.
    """
    runs = level.withColumn("run", F.expr(f"place div {FANOUT}"))
    slots = Window.partitionBy("tree", "run").orderBy("place")
    near = lambda shift, steps: F.concat(*[F.coalesce(shift("digest", k).over(slots), F.lit("")) for k in steps])
    siblings = F.struct(near(F.lag, range(FANOUT - 1, 0, -1)).alias("left"), near(F.lead, range(1, FANOUT)).alias("right"))
    return runs.withColumn("siblings", F.when(F.col("nodes") > 1, siblings))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, and the one node that is left of each (tree, digest)."""
    levels, level = [], leaves
    largest = leaves.agg(F.max("nodes")).first()[0] or 0
    while largest > 1 or not levels:
        levels.append(level)
        first = _with_siblings(level).where(F.col("place") % FANOUT == 0)
        parent = F.when(F.col("nodes") > 1, F.sha2(F.concat("digest", "siblings.right"), 256)).otherwise(F.col("digest"))
        level = cut_lineage(first.select("tree", F.col("run").alias("place"), parent.alias("digest"),
                                         F.ceil(F.col("nodes") / FANOUT).alias("nodes")))
        largest = -(-largest // FANOUT)
    return levels, level.select("tree", "digest")


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their tree's row in ``tops``; their ``path`` starts with the siblings inside the tree."""
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(levels):
        joined = _with_siblings(level).join(above, ["tree", "run"])
        path = F.when(F.col("siblings").isNull(), F.col("path")).otherwise(F.concat(F.array("siblings"), "path"))
        kept = [c for c in level.columns if c != "place"]
        above = joined.select(*kept, F.col("place").alias("run"), *carried, path.alias("path")).drop(*(
            [] if level is levels[0] else ["digest", "nodes"]))
    return above


def prove(docs: DataFrame, keep: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Manifest of ``docs`` (doc_id, source, lang, n_chars, text), one row for each record.

    Returns doc_id, leaf, subroot (of the source), root (of all), path (siblings from the leaf to the root, for
    ``fold``) and the columns named in ``keep``. Within a source, records go by doc_id, null first, and those of equal
    id by digest; a null source is a source of its own and comes first. An empty table has no rows and no root.
    """
    hidden = {f"_{i}": name for i, name in enumerate(keep)}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree"), F.col("doc_id").alias("key"),
        record_digest(*[F.col(c) for c in RECORD]).alias("digest"), *[F.col(f"`{c}`").alias(h) for h, c in hidden.items()])
    levels, subroots = _levels(_numbered(leaves, rows_per_range))
    sources = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), rows_per_range)
    upper, top = _levels(sources)
    tops = top.select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    proven = _with_paths(upper, tops).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, proven).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "path",
        *[F.col(h).alias(c) for h, c in hidden.items()])


def verify(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check records against a stored manifest: doc_id and ``verified``, with one row for each id on either side.

    Changed, missing and added records are not verified. Ids must be unique; null ids match each other.
    """
    now = docs.select(F.col("doc_id").alias("_doc_id"), record_digest(*[F.col(c) for c in RECORD]).alias("now"))
    both = manifest.join(now, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "full")
    return both.select(F.coalesce("doc_id", "_doc_id").alias("doc_id"),
                       F.coalesce(fold(F.col("now"), F.col("path")) == F.col("root"), F.lit(False)).alias("verified"))
