"""Merge of a batch into a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import cut_lineage
from ledgerlake.sources.versions import read_version, write_version

# New files per micro-batch: a backlog is merged in bounded steps.
FILES_PER_BATCH = 1_000


def newest_by_key(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine stored and new rows so that a key in the batch replaces its stored row (null keys match each other)."""
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        new = batch.select(*[F.col(k).alias(f"_new_{k}") for k in key]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key]
        return current.join(new, same, "left_anti").unionByName(batch)

    return combine


def merge_into(batch: DataFrame, path: str, schema: StructType, by: str,
               combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the table at ``path``, partitioned by ``by``, as ``combine(stored rows, batch)`` says.

    Only partitions that the batch touches are read and written again, and the
    new version appears in one step.
    """
    batch = cut_lineage(batch.select(*schema.fieldNames()).distinct())
    touched = [r[0] for r in batch.select(by).distinct().collect()]
    if touched:
        # Listed values prune the scan to their partitions.
        hit = F.col(by).isin(*[v for v in touched if v is not None])
        if None in touched:
            hit = hit | F.col(by).isNull()
        current = read_version(batch.sparkSession, path, schema).where(hit)
        write_version(combine(current, batch).select(*schema.fieldNames()), path, by, touched)
