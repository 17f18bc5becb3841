"""Spreadsheet snapshots as cells.

Each snapshot row is a JSON object: ``row_number`` then ``col_N`` keys in sheet
order, with numbers or text as values. Cells keep the column order of the text
and whether the value was a number, with numbers kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One key-value pair of a flat JSON object: the key, then a string or scalar literal.
_PAIR = r'"((?:[^"\\]|\\.)*+)"\s*+:\s*+("(?:[^"\\]|\\.)*+"|[^,}\s]++)'


def sheet_cells(rows: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per ``col_N`` cell.

    Output: ``snapshot_id, sheet, exported_at, row_number, col_idx, col_pos,
    text, is_number, n_cells``. ``text`` is a string's decoded content or a
    number's literal; ``n_cells`` counts the row's cells; rows whose JSON does
    not parse give no cells.
    """
    parsed = rows.select(
        "snapshot_id",
        "sheet",
        "exported_at",
        "row_number",
        F.from_json("row_json", "map<string,string>").alias("decoded"),
        F.arrays_zip(
            F.regexp_extract_all("row_json", F.lit(_PAIR), 1).alias("k"),
            F.regexp_extract_all("row_json", F.lit(_PAIR), 2).alias("raw"),
        ).alias("pairs"),
    ).where(F.col("decoded").isNotNull())
    cells = F.filter("pairs", lambda p: p["k"].rlike(r"^col_[0-9]+$"))
    cols = parsed.select(
        "snapshot_id",
        "sheet",
        "exported_at",
        "row_number",
        "decoded",
        F.size(cells).alias("n_cells"),
        F.posexplode(cells).alias("pos", "p"),
    )
    raw = F.col("p.raw")
    is_number = raw.rlike(r"^-?[0-9]")
    return cols.select(
        "snapshot_id",
        "sheet",
        "exported_at",
        "row_number",
        F.substring(F.col("p.k"), 5, 12).cast("int").alias("col_idx"),
        (F.col("pos") + 1).cast("int").alias("col_pos"),
        F.when(is_number, raw).otherwise(F.element_at("decoded", F.col("p.k"))).alias("text"),
        is_number.alias("is_number"),
        "n_cells",
    )
