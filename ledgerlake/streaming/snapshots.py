"""Streaming pick-up of sheet exports: each tab keeps only its latest export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.sheets import latest_snapshots
from ledgerlake.session import job_dir
from ledgerlake.sources.tables import stream_table, schema
from ledgerlake.sources.versions import read_version
from ledgerlake.streaming.merge import FILES_PER_BATCH, merge_into

SNAPSHOT_SCHEMA = schema(
    "sheet STRING, snapshot_id BIGINT, exported_at TIMESTAMP, row_number INT, row_json STRING")


def keep_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of each sheet's latest export among stored and new ones, once per row number."""
    return latest_snapshots(current.unionByName(batch)).distinct()


def refresh(exports: DataFrame, store: str, checkpoint: str) -> None:
    """Merge new exports per sheet: a newer export replaces the sheet's rows whole,
    an older one changes nothing, whatever the arrival order."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, store, SNAPSHOT_SCHEMA, "sheet", keep_latest)

    q = (exports.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def refresh_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each tab's latest export as sheet exports arrive; restartable and replay-safe."""
    base = job_dir(spark, "refresh_snapshots", data_dir)
    refresh(stream_table(spark, data_dir, "sheet_rows", max_files=FILES_PER_BATCH), f"{base}/store", f"{base}/checkpoint")
    return read_version(spark, f"{base}/store", SNAPSHOT_SCHEMA)
