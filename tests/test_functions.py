"""Column functions on hand-built values, including odd ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import parse_amount, sheet_value
from ledgerlake.functions.text import clean_dim, month_key
from ledgerlake.sources.sheets import sheet_cells


@pytest.mark.parametrize("text,want", [
    ("202601", 202601), (" 202601 ", 202601), ("202.601", 202601), ("202.512", 202512),
    ("jan./26", 202601), ("FEV./26", 202602), ("dez./25", 202512), ("Jan 26", 202601),
    ("feb 26", 202602), ("2026-Jan", 202601), ("2025-dec", 202512),
    ("Total", None), ("", None), (None, None), ("202613", None), ("feb./26", None),
    ("jan/26", None), ("199901", None), ("2026-Fev", None),
])
def test_month_key(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(month_key("t").alias("m")).first()["m"]
    assert got == want


@pytest.mark.parametrize("text,dialect,value,bad", [
    ("1.234.567,89", "ptbr", Decimal("1234567.89"), False),
    ("-12,5", "ptbr", Decimal("-12.5"), False),
    ("1.234", "ptbr", Decimal("1234"), False),
    ("1234.56", "ptbr", None, True),
    ("0", "ptbr", Decimal("0"), False),
    ("-", "ptbr", None, False),
    ("", "plain", None, False),
    (None, "comma", None, False),
    ("abc", "ptbr", None, True),
    ("#REF!", "plain", None, True),
    ("1234.56", "plain", Decimal("1234.56"), False),
    ("1.234,5", "plain", None, True),
    ("-1234,56", "comma", Decimal("-1234.56"), False),
    ("1.234,56", "comma", None, True),
    ("12,", "comma", None, True),
])
def test_parse_amount(spark, text, dialect, value, bad):
    df = spark.createDataFrame([(text, dialect)], "t string, d string")
    v, b = parse_amount(F.col("t"), F.col("d"))
    lit_v, lit_b = parse_amount(F.col("t"), dialect)
    row = df.select(v.alias("v"), b.alias("b"), lit_v.alias("lv"), lit_b.alias("lb")).first()
    assert (row["v"], row["b"]) == (value, bad)
    assert (row["lv"], row["lb"]) == (value, bad)


def test_clean_dim(spark):
    df = spark.createDataFrame([(" field sales ",), ("",), ("-",), (None,), (" - ",)], "d string")
    assert [r[0] for r in df.select(clean_dim("d")).collect()] == ["FIELD SALES", None, None, None, None]


def test_sheet_value(spark):
    df = spark.createDataFrame(
        [("632.248,68", False), ("1.5", True), ("", False), ("-", False), ("n/d", False), ("1e3", True)],
        "t string, n boolean")
    v, b = sheet_value(F.col("t"), F.col("n"))
    got = [(r[0], r[1]) for r in df.select(v, b).collect()]
    assert got == [(Decimal("632248.68"), False), (Decimal("1.5"), False), (None, False), (None, False),
                   (None, True), (Decimal("1000"), False)]


def test_sheet_cells_keep_order_type_and_literals(spark):
    # Row objects made up for the test; the second is malformed JSON.
    rows = spark.createDataFrame([
        (1, "s", 7, '{"row_number": 7, "col_3": 1.50, "col_10": "632.248,68", "col_1": " Fi\\"eld \\u00e9 ", '
                    '"col_2": -0.0, "col_12": null}'),
        (1, "s", 8, '{"row_number": 8, "col_1": '),
    ], "snapshot_id long, sheet string, row_number int, row_json string").withColumn(
        "exported_at", F.current_timestamp())
    got = [(r.col_idx, r.col_pos, r.text, r.is_number) for r in sheet_cells(rows).orderBy("col_pos").collect()]
    assert got == [
        (3, 1, "1.50", True), (10, 2, "632.248,68", False), (1, 3, ' Fi"eld é ', False),
        (2, 4, "-0.0", True), (12, 5, None, False),
    ]
