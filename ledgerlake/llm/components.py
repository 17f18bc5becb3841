"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


# Parts that the neighbours of a node are dealt into, so that a node with very many is no single task's work.
PARTS = 32


def _to_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``least``: the smallest of u and its v."""
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)))
    least = (dealt.groupBy("u", "part").agg(F.min("v").alias("least"))
             .select("u", "part", F.min("least").over(Window.partitionBy("u")).alias("least")))
    return dealt.join(least, ["u", "part"]).select("u", "v", F.least("u", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph given as pairs (u, v).

    Returns (node, root) with the smallest node of the component as root, also
    for the root itself. In each pass larger neighbours, then smaller ones,
    are hooked to a node's smallest neighbour, until the graph is a set of
    stars; long chains shrink by half or more in a pass. Nothing is collected:
    a pass writes its pairs to the checkpoint folder. Loops and repeated pairs do no harm.
    """
    stars = cut_lineage(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct())
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        joined = _to_least(large)
        small = joined.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        stars = cut_lineage(small.union(joined.select("u", "least")).where("u > v").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
