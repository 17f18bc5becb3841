"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a pseudo-random number from the key; the shard with the best
weighted draw takes the record. A new shard can only win records for itself,
so growing from n to n + 1 shards moves about 1 / (n + 1) of them, all into the
new one. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

# About how many rows are numbered by one window partition.
ROWS_PER_BLOCK = 20_000


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0 to ``len(weights) - 1``) of a key; a shard gets records in proportion to its weight.

    A weight of 0 takes nothing. Equal draws go to the higher shard number. A null key is a key of its own.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    name = F.coalesce(key.cast("string"), F.lit("\0null"))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.pmod(F.xxhash64(name, F.lit(shard)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            draws.append(F.struct((F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(rows: DataFrame, group: str, key: str, name: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``, without a task per group.

    Rows are dealt into blocks by a hash of ``key``; each block is numbered by
    itself and starts where the blocks before it end. The numbers are stable for the same rows.
    """
    blocks = max(1, rows.count() // rows_per_block)
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_block").count()
              .select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    order = Window.partitionBy(group, "_block").orderBy(key, *[c for c in rows.columns if c not in (group, key)])
    return (dealt.withColumn("_nth", F.row_number().over(order) - 1)
            .join(starts, [group, "_block"])
            .select(*rows.columns, (F.col("_start") + F.col("_nth")).alias(name)))


def assign_shards(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Shard of every document by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (gapless from 0 within the shard) and grown_shard, the shard after one
    more shard of ``new_weight`` joined. Repeated ids share a shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        rendezvous(F.col("doc_id"), weights).alias("shard"),
        rendezvous(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"))
    return number_within(cut_lineage(rows), "shard", "doc_id", "slot")


def write_shards(docs: DataFrame, weights: Sequence[float], path: str) -> None:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard; ``path`` must not exist."""
    docs.withColumn("shard", rendezvous(F.col("doc_id"), weights)).write.partitionBy("shard").parquet(path)
