"""Sheet loaders on made-up snapshots."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.sheets import bind_blocks
from ledgerlake.plans import sheets

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def write_sheet(spark, folder, rows):
    """rows: (snapshot_id, sheet, exported_at, row_number, {col_N: value})."""
    data = [(sid, sheet, ts, rn, json.dumps({"row_number": rn, **cells})) for sid, sheet, ts, rn, cells in rows]
    spark.createDataFrame(data, "snapshot_id long, sheet string, exported_at timestamp, row_number int, row_json string") \
        .coalesce(1).write.parquet(f"{folder}/sheet_rows.parquet")
    return str(folder)


def test_stacked_blocks_bind_their_own_months_and_sections(spark, tmp_path):
    s = "stacked_pivots_XX"
    rows = [
        (1, s, T0, 1, {"col_1": "Plan volume"}),
        (1, s, T0, 2, {"col_1": "Channel", "col_2": "Device", "col_3": "Jan 25", "col_4": "Feb 25"}),
        (1, s, T0, 3, {"col_1": " Field Sales ", "col_2": "MINI", "col_3": 10.5, "col_4": "1.234,5"}),
        (1, s, T0, 5, {"col_1": "Actual volume"}),
        (1, s, T0, 6, {"col_1": "Channel", "col_2": "Device", "col_3": "Jan 26", "col_4": "Feb 26"}),
        (1, s, T0, 7, {"col_1": "FIELD SALES", "col_2": "MINI", "col_3": "-", "col_4": "n/d"}),
        (1, s, T0, 8, {"col_1": "Field sales", "col_2": "MINI", "col_3": 3, "col_4": 4}),
        (1, s, T0, 9, {"col_1": "Others", "col_2": "MINI", "col_3": 1, "col_4": 1}),
    ]
    d = write_sheet(spark, tmp_path, rows)
    vals = {(r.row_number, r.month): (r.value, r.bad) for r in sheets.sheet_month_values(spark, d).collect()}
    assert vals[(3, 202501)] == (Decimal("10.5"), False)
    assert vals[(3, 202502)] == (Decimal("1234.5"), False)
    assert vals[(7, 202601)] == (None, False)
    assert vals[(7, 202602)] == (None, True)
    assert (3, 202601) not in vals
    sect = {(r.section, r.month): (r.value, r.row_number) for r in sheets.sheet_sections(spark, d).collect()}
    assert sect[("plan", 202501)] == (Decimal("10.5"), 3)
    assert sect[("actual", 202601)] == (Decimal("3"), 8)  # the later row of the key wins
    assert len(sect) == 4


def test_headcount_latest_export_and_repeated_header(spark, tmp_path):
    h = "headcount_XX"
    hdr = {"col_1": "CENARIO", "col_2": "CANAL", "col_3": "SUBBU", "col_4": "CARGO", "col_5": "ROLE",
           "col_6": "jan./26", "col_7": "fev./26"}
    rows = [
        (1, h, T0, 1, hdr),
        (1, h, T0, 2, {"col_1": "plano", "col_2": "Field", "col_3": "P", "col_4": "E", "col_5": "R0", "col_6": 1, "col_7": 2}),
        (2, h, T0 + dt.timedelta(days=1), 1, hdr),
        (2, h, T0 + dt.timedelta(days=1), 2, {"col_1": " realizado ", "col_2": "Field", "col_3": "P", "col_4": "E",
                                              "col_5": "R0", "col_6": 5, "col_7": ""}),
        (2, h, T0 + dt.timedelta(days=1), 3, {**hdr, "col_1": "cenario"}),
    ]
    d = write_sheet(spark, tmp_path, rows)
    got = sorted((r.scenario, r.channel, r.month, r.headcount) for r in sheets.headcount_load(spark, d).collect())
    assert got == [("REALIZADO", "FIELD", 202601, 5), ("REALIZADO", "FIELD", 202602, None)]


def test_forecast_version_and_cost_plan_months(spark, tmp_path):
    rows = [
        (1, "forecast_versioned_XX", T0, 1, {"col_1": "Forecast ABR v2", "col_2": "BU", "col_3": "Segment",
                                              "col_4": "202604", "col_5": "202605"}),
        (1, "forecast_versioned_XX", T0, 2, {"col_1": "", "col_2": "PAYMENTS", "col_3": "SMB", "col_4": 7, "col_5": "-"}),
        (2, "cost_plan_XX", dt.datetime(2025, 12, 31, 23, 30), 1,
         {"col_1": "Channel", "col_2": "Account", "col_3": "J A N", "col_4": "f e b", "col_5": "D E Z"}),
        (2, "cost_plan_XX", dt.datetime(2025, 12, 31, 23, 30), 2,
         {"col_1": "FIELD SALES", "col_2": "Media", "col_3": -1.5, "col_4": -2, "col_5": -3}),
    ]
    d = write_sheet(spark, tmp_path, rows)
    fc = sorted((r.version, r.month, r.value) for r in sheets.forecast_sheet_load(spark, d).collect())
    assert fc == [("Forecast 3+9 v2", 202604, Decimal("7")), ("Forecast 3+9 v2", 202605, None)]
    cp = sorted((r.month, r.amount) for r in sheets.cost_plan_load(spark, d).collect())
    assert cp == [(202501, Decimal("-1.5")), (202502, Decimal("-2")), (202512, Decimal("-3"))]


def test_multi_metric_rules_and_unmatched_report(spark, tmp_path):
    m = "multi_metric_XX"
    rows = [
        (1, m, T0, 1, {"col_1": "Metric", "col_2": "Scenario", "col_3": "Channel", "col_4": "jan./26"}),
        (1, m, T0, 2, {"col_1": "TPV total", "col_2": "Plan", "col_3": " telesales ", "col_4": 9}),
        (1, m, T0, 3, {"col_1": "Churn", "col_2": "Actual", "col_3": "X", "col_4": 1}),
    ]
    d = write_sheet(spark, tmp_path, rows)
    got = sorted((r.row_number, r.metric, r.scenario, r.channel, r.month, r.value)
                 for r in sheets.classify_sheet_rows(spark, d).collect())
    assert got == [(2, "volume", "plan", "TELESALES", 202601, Decimal("9")), (3, None, "actual", "X", None, None)]


def test_headers_are_carried_over_ranges_of_rows(spark):
    # A header on every tenth row of one snapshot, none in the other's first rows, and ranges much smaller than a block.
    rows = [(1, n, n % 10 == 0) for n in range(3, 400)] + [(2, n, n == 50) for n in range(1, 90, 7)] + [(2, 50, True)]
    table = spark.createDataFrame(rows, "snapshot_id long, row_number int, head boolean").repartition(6)
    for size in (4, 37, 10_000):
        got = {(r["snapshot_id"], r["row_number"]): r["header_row"] for r in bind_blocks(table, F.col("head"), size).collect()}
        assert got == {(s, n): max((m for t, m, head in rows if t == s and head and m <= n), default=None) for s, n, _ in rows}
