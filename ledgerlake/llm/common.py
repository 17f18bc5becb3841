"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

# Most rows of (doc_id, text_key) that are shipped to every task when documents are dropped.
DROP_BROADCAST_ROWS = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds


def drop_documents(docs: DataFrame, dropped: DataFrame, max_broadcast: int = DROP_BROADCAST_ROWS) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``text_key``, a hash of the text, are in ``dropped``; null ids match each other.

    The keys are written once and counted there; up to ``max_broadcast`` of them
    are broadcast, so the texts are not shuffled, and more are joined by a shuffle.
    """
    keys = cut_lineage(dropped.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct())
    if keys.count() <= max_broadcast:
        keys = F.broadcast(keys)
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.xxhash64("text").eqNullSafe(F.col("_text_key"))
    return docs.join(keys, same, "left_anti").select(*docs.columns)


def join_results(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``doc_id`` and ``text_key``, a hash of the text; null ids and null keys match each other."""
    other = right.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("text_key").eqNullSafe(F.col("_text_key"))
    return left.join(other, same, how).drop("_doc_id", "_text_key")
