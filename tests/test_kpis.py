"""Variance and rate jobs on small made-up exports with hand-computed answers."""

from decimal import Decimal

from ledgerlake.plans import rates, variance
from tests.tables import tpv_line, write_tables

A = "actual_2026_b000.tsv"
P = "plan_2026_b000.tsv"


def test_growth_reads_missing_month_as_zero_and_january_from_december(spark, tmp_path):
    rows = [
        tpv_line("actual_2025_b000.tsv", 1, "202512", "100", channel="X"),
        tpv_line("actual_2025_b000.tsv", 2, "202503", "25", channel="X"),
        tpv_line(A, 1, "202601", "150", channel="X"),
        tpv_line(A, 2, "202603", "50", channel="X"),
        tpv_line(P, 1, "202603", "200.00", channel="X"),
    ]
    d = write_tables(spark, tmp_path, rows)
    got = {r.month: r for r in variance.period_growth(spark, d).collect()}
    jan, mar = got[202601], got[202603]
    assert (jan.mom_abs, jan.mom_pct, jan.trend) == (Decimal("50"), 50.0, "up")
    assert (mar.mom_abs, mar.mom_pct) == (Decimal("50"), 0.0)  # February is missing: base 0
    assert (mar.yoy_abs, mar.yoy_pct, mar.attainment_pct) == (Decimal("25"), 100.0, 25.0)
    assert 202602 not in got


def test_top_channels_ties_by_name_and_needs_an_actual(spark, tmp_path):
    rows = [tpv_line(A, i, "202608", "10", channel=c) for i, c in enumerate(["B", "A", "C", "D", "E", "F"], 1)]
    rows.append(tpv_line(P, 1, "202608", "99.00", channel="G"))  # plan only: not ranked
    d = write_tables(spark, tmp_path, rows)
    got = [(r.rank, r.channel) for r in variance.top_channels(spark, d).orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E")]


def test_paired_variance_counts_plan_only_beside_actuals(spark, tmp_path):
    rows = [
        tpv_line(A, 1, "202601", "0", channel="X", lifecycle="NEW"),  # a zero actual counts
        tpv_line(P, 1, "202601", "50.00", channel="X", lifecycle="NEW"),
        tpv_line(A, 2, "202602", "120", channel="X", lifecycle="NEW"),
        tpv_line(P, 2, "202602", "100.00", channel="X", lifecycle="NEW"),
        tpv_line(P, 3, "202603", "999.00", channel="X", lifecycle="NEW"),  # no actual: left out
        tpv_line(A, 3, "202602", "-", channel="X", lifecycle="OLD"),  # only a NULL actual
        tpv_line(P, 4, "202602", "7.00", channel="X", lifecycle="OLD"),
    ]
    d = write_tables(spark, tmp_path, rows)
    (r,) = variance.paired_variance(spark, d).collect()
    assert (r.actual_ytd, r.plan_ytd) == (Decimal("120"), Decimal("150"))
    assert abs(r.variance_pct - (-20.0)) < 1e-9


def test_rate_tiers(spark, tmp_path):
    rows = [
        tpv_line(A, 1, "202601", "100", segment="SMB", product="P1", method="CREDIT"),
        tpv_line(A, 2, "202601", "100", segment="SMB", product="P2", method="CREDIT"),
        tpv_line(A, 3, "202601", "100", segment=None, product="P1", method="CREDIT"),
        tpv_line(A, 4, "202601", "100", segment="ENTERPRISE", product="P1", method="PIX"),
        tpv_line(A, 5, "202601", "100", segment="ENTERPRISE", product="P9", method="DEBIT"),
        tpv_line(A, 6, "202601", "100", segment="SMB", product="P1", method="VOUCHER"),
    ]
    table = [
        ("SMB", "P1", "CREDIT", Decimal("0.02")),
        ("SMB", None, "CREDIT", Decimal("0.03")),
        ("LONG TAIL", "P1", "CREDIT", Decimal("0.04")),
        ("SMB", "P1", "PIX", Decimal("0")),  # zero means unknown
        ("LONG TAIL", "P1", "PIX", Decimal("0.05")),
        ("KEY ACCOUNTS", None, "DEBIT", Decimal("0.06")),
    ]
    d = write_tables(spark, tmp_path, rows, rates=table)
    got = {(r.segment, r.product, r.method): (round(r.rate, 8), r.tier) for r in rates.resolve_rates(spark, d).collect()}
    assert got[("SMB", "P1", "CREDIT")] == (0.02, 1)
    assert got[("SMB", "P2", "CREDIT")] == (0.03, 2)
    assert got[(None, "P1", "CREDIT")] == (0.03, 3)  # mean of 0.02 and 0.04
    assert got[("ENTERPRISE", "P1", "PIX")] == (0.05, 4)
    assert got[("ENTERPRISE", "P9", "DEBIT")] == (0.06, 4)
    assert got[("SMB", "P1", "VOUCHER")] == (0.0, 5)


def test_compare_merges_bank_transfer_into_pix(spark, tmp_path):
    rows = [
        tpv_line(A, 1, "202601", "60", method="PIX", bu="B1"),
        tpv_line(A, 2, "202601", "25", method="BANK_TRANSFER", bu="B1"),
        tpv_line(A, 3, "202601", "15", method="OTHER", bu=None),
        tpv_line(P, 1, "202601", "50.00", method="CREDIT", bu="B1"),
    ]
    d = write_tables(spark, tmp_path, rows)
    got = {(r.breakdown, r.key): r for r in variance.compare_scenarios(spark, d).collect()}
    pix = got[("method", "PIX")]
    assert (pix.amount_a, pix.share_a, pix.amount_b, pix.share_b) == (Decimal("85"), 85, Decimal("0"), 0)
    assert got[("method", "VOUCHER")].share_a == 0
    assert got[("total", None)].change == 1.0
    assert got[("bu", None)].amount_a == Decimal("15")
    assert len([k for k in got if k[0] == "method"]) == 5


def test_nested_cube_keeps_scenarios_outside_the_window(spark, tmp_path):
    from ledgerlake.plans import scenarios

    rows = [
        tpv_line("actual_2024_b000.tsv", 1, "202403", "5", bu="B1"),
        tpv_line(A, 1, "202601", "2,6", bu="B1", method="PIX"),
        tpv_line(P, 1, "202601", "0.4", bu=None, method="PIX"),
        tpv_line("fcst_0+12_b000.tsv", 1, "202401", "7,0", bu="B2"),  # only before the window
    ]
    d = write_tables(spark, tmp_path, rows)
    got = {r.scenario: r for r in scenarios.nested_cube_export(spark, d).collect()}
    assert set(got) == {"ACTUAL", "PLAN", "FCST 0+12"}
    assert got["FCST 0+12"].total == [0] * 24 and got["FCST 0+12"].by_bu == {"B2": [0] * 24}
    assert got["ACTUAL"].total[12] == 3 and got["ACTUAL"].by_bu["B1"][12] == 3
    assert got["PLAN"].total[12] == 0 and got["PLAN"].by_bu == {}
    assert "PIX" not in got["PLAN"].by_method  # all-zero method arrays are dropped


def test_splice_remap_adds_colliding_keys_and_plan_source_adds_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    from ledgerlake.operators.scenarios import splice_forecasts
    from ledgerlake.plans import scenarios

    rows = [
        tpv_line(A, 1, "202601", "10", bu="ADQ"),
        tpv_line(A, 2, "202601", "5", bu="PAYMENTS"),
        tpv_line("fcst_1+11_b000.tsv", 1, "202602", "7,0", bu="ADQ"),
    ]
    d = write_tables(spark, tmp_path, rows)
    versions = spark.createDataFrame([("FCST 1+11", 202602, 1)], "version string, first_month int, actual_months int")
    out = splice_forecasts(scenarios.volume(spark, d), versions, 2026, ["bu"], remap={"bu": {"ADQ": "PAYMENTS"}})
    got = sorted((r.month, r.bu, r.source, r.amount) for r in out.collect())
    assert got == [(202601, "PAYMENTS", "actual", Decimal("15")), (202602, "PAYMENTS", "forecast", Decimal("7"))]
    plan = spark.createDataFrame([("PLAN", 202601, None, None, "PIX", Decimal("1.005"))],
                                 "scenario string, month int, product string, portfolio string, method string, amount decimal(28,6)")
    recs = scenarios.method_records(scenarios.volume(spark, d).withColumn("method", F.lit("PIX")), plan)
    assert sorted((r.scenario, r.amount) for r in recs.collect()) == [
        ("ACTUAL", Decimal("15.00")), ("FCST 1+11", Decimal("7.00")), ("PLAN", Decimal("1.00"))]


def test_actual_only_kpis_compare_with_previous_period(spark, tmp_path):
    rows = [
        tpv_line(A, 1, "202601", "30", channel="X"),
        tpv_line(A, 2, "202602", "50", channel="X"),
        tpv_line("actual_2025_b000.tsv", 1, "202511", "20", channel="X"),
        tpv_line("actual_2025_b000.tsv", 2, "202512", "20", channel="X"),
        tpv_line("actual_2025_b000.tsv", 3, "202510", "999", channel="X"),  # outside the previous period
        tpv_line(A, 3, "202602", "10", channel="Y"),
        tpv_line(P, 1, "202602", "5.00", channel="Y"),  # Y has a plan: left out
    ]
    d = write_tables(spark, tmp_path, rows)
    (r,) = variance.actual_only_kpis(spark, d).collect()
    assert (r.channel, r.months, r.mean_current, r.mean_previous, r.change_abs, r.change_pct) == \
        ("X", 2, 40.0, 20.0, 20.0, 100.0)
