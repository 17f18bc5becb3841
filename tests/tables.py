"""Small input tables written by tests into a fresh folder."""

from __future__ import annotations

import datetime as dt

from ledgerlake.sources.tables import TPV_ROWS_SCHEMA

DELIVERED = dt.datetime(2026, 9, 10, 12, 0, 0)


def tpv_line(source_file: str, line_no: int, month_text: str, amount_text: str, **dims) -> dict:
    row = {f.name: None for f in TPV_ROWS_SCHEMA.fields}
    row.update(source_file=source_file, line_no=line_no, delivered_at=DELIVERED, month_text=month_text,
               amount_text=amount_text, kind="TPV")
    row.update(dims)
    return row


def write_tables(spark, folder, tpv_rows: list[dict], rates: list[tuple] | None = None) -> str:
    spark.createDataFrame(tpv_rows, TPV_ROWS_SCHEMA).coalesce(1).write.parquet(f"{folder}/tpv_rows.parquet")
    spark.createDataFrame([("channel", "FIELD", "FIELD SALES")], "dimension string, source_value string, target_value string") \
        .coalesce(1).write.parquet(f"{folder}/dimension_map.parquet")
    if rates is not None:
        spark.createDataFrame(rates, "segment string, product string, method string, rate decimal(9,8)") \
            .coalesce(1).write.parquet(f"{folder}/rates.parquet")
    return str(folder)
