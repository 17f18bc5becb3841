"""Input tables: one Parquet table per name below a data folder."""

from __future__ import annotations

import csv
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(), "TIMESTAMP": TimestampType(),
    "DATE": DateType(), "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "BINARY": BinaryType(),
}


def schema(columns: str) -> StructType:
    """A flat schema from ``"name TYPE, ..."`` (simple types and DECIMAL(p,s)).

    Built without a running session, so schemas can be module constants.
    """
    fields = []
    for part in re.split(r",(?![^()]*\))", columns):
        name, typ = part.strip().split(None, 1)
        typ = typ.strip().upper()
        dec = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", typ)
        fields.append(StructField(name, DecimalType(int(dec[1]), int(dec[2])) if dec else _SIMPLE[typ], True))
    return StructType(fields)

# Delivered scenario export lines: every field is text except the line identity
# and delivery time, so that nothing is coerced before the parsing rules run.
TPV_ROWS_SCHEMA = schema(
    "source_file STRING, line_no BIGINT, delivered_at TIMESTAMP, scenario_label STRING,"
    " month_text STRING, kind STRING, bu STRING, product STRING, portfolio STRING,"
    " portfolio_alt STRING, channel STRING, sub_channel STRING, segment STRING,"
    " lifecycle STRING, method STRING, release_schema STRING, financing_type STRING,"
    " installments STRING, amount_text STRING, comment STRING"
)

SHEET_ROWS_SCHEMA = schema(
    "snapshot_id BIGINT, sheet STRING, exported_at TIMESTAMP, row_number INT, row_json STRING"
)

SCHEMAS = {"tpv_rows": TPV_ROWS_SCHEMA, "sheet_rows": SHEET_ROWS_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; fixed schemas where the job needs them."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Open table ``name`` as a file stream with its fixed schema.

    A table stored as a folder (``<name>.parquet/`` of part files) is streamed
    as that folder, so new part files are picked up as they land; a table
    stored as one file is picked up from ``data_dir`` by its name.
    """
    from ledgerlake.session import is_directory

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def scan_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated text with a header; every column is text and empty fields are NULL."""
    return spark.read.option("sep", "\t").option("header", "true").option("inferSchema", "false").csv(path)


def first_lines(spark: SparkSession, path: str, n: int) -> list[str]:
    """The first ``n`` lines of a text file, or of the first file of a folder by name."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath() for f in fs.listStatus(place) if not f.getPath().getName().startswith(("_", ".")) and f.getLen()]
    if not files:
        raise ValueError(f"{path}: no lines")
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(min(files, key=lambda f: f.getName())), "UTF-8"))
    try:
        lines = [reader.readLine() for _ in range(n)]
    finally:
        reader.close()
    if None in lines:
        raise ValueError(f"{path}: fewer than {n} lines")
    return lines


def scan_offset_header(spark: SparkSession, path: str, header_row: int, sep: str = "\t") -> DataFrame:
    """Delimited text whose header is on line ``header_row`` (1-based) after title lines.

    ``path`` is a file, or a folder whose first file by name starts with those
    lines. Every column is text, fields may be quoted, and empty ones are NULL;
    blank lines are no rows. The text stays splittable: equal lines are alike, so
    it does not matter which copy goes, and of each title or header line one is
    left out and all others are data.
    """
    first = first_lines(spark, path, header_row)
    names = [name.strip() for name in next(csv.reader([first[-1]], delimiter=sep))]
    text = spark.read.text(path).where("value != ''")
    again = text.where(F.col("value").isin(*first)).groupBy("value").count()
    heads = F.create_map(*[F.lit(x) for pair in Counter(first).items() for x in pair])
    copies = F.array_repeat("value", (F.col("count") - heads[F.col("value")]).cast("int"))
    lines = text.where(~F.col("value").isin(*first)).union(again.select(F.explode(copies)))
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    row = F.from_csv("value", fields, {"sep": sep, "quote": '"', "escape": '"', **spaces})
    return lines.select(row.alias("row")).select(*[F.col(f"row.c{i}").alias(name) for i, name in enumerate(names)])
