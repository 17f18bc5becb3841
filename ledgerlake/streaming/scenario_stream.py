"""Streaming build of the scenario fact and its quarantine from delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.scenarios import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    LINE_KEY,
    REJECT_COLUMNS,
    fact_from_parsed,
    parsed_lines,
    rejects_from_parsed,
)
from ledgerlake.session import job_dir
from ledgerlake.sources.tables import read_table, schema, stream_table
from ledgerlake.sources.versions import read_version
from ledgerlake.streaming.merge import FILES_PER_BATCH, merge_into, newest_by_key

# Lines of one export in a partition of the store, so that partitions stay bounded as exports grow.
LINES_PER_PARTITION = 10_000_000

# Clean lines have no ``reason``; quarantined ones have one, and their texts.
_EXTRA = schema("reason STRING, month_text STRING, amount_text STRING, lines STRING")
LINES_SCHEMA = type(FACT_SCHEMA)(FACT_SCHEMA.fields + _EXTRA.fields)


def ingest_lines(lines: DataFrame, dimension_map: DataFrame, store: str, checkpoint: str) -> None:
    """Run the stream until every available line is processed.

    Each micro-batch is parsed like the batch build. Fact and quarantine share
    one store with one row per line, the latest delivery winning, so a line may
    move between the two and both always show the same batches.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).persist()
        try:
            rows = fact_from_parsed(parsed, dimension_map).unionByName(rejects_from_parsed(parsed), allowMissingColumns=True)
            block = F.coalesce(F.col("line_no"), F.lit(0)) / LINES_PER_PARTITION
            rows = rows.withColumn("lines", F.concat_ws("-", "source_file", F.floor(block).cast("string")))
            merge_into(rows, store, LINES_SCHEMA, "lines", newest_by_key(LINE_KEY))
        finally:
            parsed.unpersist()

    q = (lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stored_fact(spark: SparkSession, store: str) -> DataFrame:
    """Clean lines of the store."""
    return read_version(spark, store, LINES_SCHEMA).where("reason is null").select(*FACT_COLUMNS)


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined lines of the store, with the reason."""
    return read_version(spark, store, LINES_SCHEMA).where("reason is not null").select(*REJECT_COLUMNS)


def scenario_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored scenario fact current from export lines as they land."""
    base = job_dir(spark, "scenario_fact_stream", data_dir)
    ingest_lines(stream_table(spark, data_dir, "tpv_rows", max_files=FILES_PER_BATCH),
                 read_table(spark, data_dir, "dimension_map"), f"{base}/lines", f"{base}/checkpoint")
    return stored_fact(spark, f"{base}/lines")
