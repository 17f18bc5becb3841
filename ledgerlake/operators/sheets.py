"""Operators over sheet cells: header rows bound per block, latest snapshots.

A sheet export interleaves titles, header rows and data rows. A header row
names the months of its columns for the rows below it, until the next header
of the same snapshot; binding headers per block keeps stacked pivots whose
blocks cover different months apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import bounded_broadcast

# Row numbers of one snapshot that are handled together.
ROWS_PER_RANGE = 10_000


def row_labels(cells: DataFrame, cols: list[int]) -> DataFrame:
    """One row per sheet row with the text of the listed columns as ``c<N>``
    and whether each was a number as ``n<N>``, plus the row's cell count.

    Only the listed columns are shuffled; rows with none of them are absent.
    """
    aggs = [F.max(F.when(F.col("col_idx") == i, F.col("text"))).alias(f"c{i}") for i in cols]
    aggs += [F.max(F.when(F.col("col_idx") == i, F.col("is_number"))).alias(f"n{i}") for i in cols]
    aggs += [F.max("n_cells").alias("n_cells")]
    return cells.where(F.col("col_idx").isin(*cols)).groupBy(
        "snapshot_id", "sheet", "exported_at", "row_number").agg(*aggs)


def bind_blocks(rows: DataFrame, is_header: Column, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``header_row``: the latest header at or above each row in its snapshot.

    A forward fill in two steps: within ranges of row numbers, and from each
    range to the next through its last header. The work grows with the rows,
    however many of them are headers, and no task holds a whole export.
    """
    flagged = rows.withColumn("_is_header", F.coalesce(is_header, F.lit(False))).withColumn(
        "_range", F.floor(F.col("row_number") / rows_per_range))
    header = F.max(F.when(F.col("_is_header"), F.col("row_number")))
    before = Window.partitionBy("snapshot_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = flagged.groupBy("snapshot_id", "_range").agg(header.alias("_last")).select(
        "snapshot_id", "_range", F.max("_last").over(before).alias("_carried"))
    above = Window.partitionBy("snapshot_id", "_range").orderBy("row_number")
    return (flagged.withColumn("_own", header.over(above)).join(carried, ["snapshot_id", "_range"])
            .withColumn("header_row", F.coalesce("_own", "_carried")).drop("_range", "_own", "_carried"))


def header_months(cells: DataFrame, headers: DataFrame, month_of: Column, min_col: int = 1) -> DataFrame:
    """Month named by each header cell: ``(snapshot_id, header_row, col_idx, month)``."""
    keys = bounded_broadcast(headers.select("snapshot_id", "row_number"))
    h = cells.join(keys, ["snapshot_id", "row_number"], "left_semi")
    return h.where(F.col("col_idx") >= min_col).select(
        "snapshot_id", F.col("row_number").alias("header_row"), "col_idx", month_of.alias("month")
    ).where(F.col("month").isNotNull())


def month_cells(data_rows: DataFrame, cells: DataFrame, months: DataFrame) -> DataFrame:
    """Each data row crossed with its block's month columns, with the cell found there.

    Data rows meet the month columns of their own header through a broadcast
    equi-join on ``(snapshot_id, header_row)`` (a large export does not skew
    it); cells are attached by their unique position.
    """
    slots = data_rows.join(bounded_broadcast(months), ["snapshot_id", "header_row"])
    c = cells.select("snapshot_id", "row_number", "col_idx", "text", "is_number")
    return slots.join(c, ["snapshot_id", "row_number", "col_idx"], "left")


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """Rows of each sheet's latest export: greatest ``exported_at``, then ``snapshot_id``.

    The choice (one row per tab) is broadcast, so a tab with most of the rows
    does not skew the filter.
    """
    snaps = rows.select("sheet", "snapshot_id", "exported_at").distinct()
    best = snaps.groupBy("sheet").agg(F.max(F.struct("exported_at", "snapshot_id")).alias("b")).select(
        "sheet", F.col("b.snapshot_id").alias("snapshot_id"))
    return rows.join(bounded_broadcast(best), ["sheet", "snapshot_id"], "left_semi")
