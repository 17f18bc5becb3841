"""Hand-computed cases at the boundaries of rounding, overlapping periods, open months and size checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators.rates import attach_rates
from ledgerlake.plans import reports, variance

VOLUME = "scenario string, month int, channel string, bu string, method string, amount decimal(28,6)"


def volume(spark, rows):
    return spark.createDataFrame([(s, m, c, "BU", method, Decimal(a)) for s, m, c, method, a in rows], VOLUME)


def test_millions_are_rounded_once(spark):
    values = ["49999.995", "50000", "-49999.995", "1250000", None]
    df = spark.createDataFrame([(v and Decimal(v),) for v in values], "v decimal(38,6)")
    assert [r[0] for r in df.select(reports.ptbr_millions(F.col("v"))).collect()] == ["0,0", "0,1", "0,0", "1,3", ""]


def test_overlapping_sides_count_for_both(spark):
    rows = volume(spark, [("ACTUAL", 202601, "A", "PIX", "10"), ("ACTUAL", 202602, "A", "PIX", "5")])
    got = variance.compare(rows, ("ACTUAL", (202601, 202601)), ("ACTUAL", (202601, 202612)))
    total = got.where("breakdown = 'total'").first()
    assert (total["amount_a"], total["amount_b"]) == (10, 15)


def test_channel_planned_later_in_the_year_has_a_plan(spark):
    rows = volume(spark, [("ACTUAL", 202601, "A", "PIX", "10"), ("PLAN", 202611, "A", "PIX", "5"), ("ACTUAL", 202601, "B", "PIX", "4")])
    assert [r["channel"] for r in variance.actual_only(rows, 2026).collect()] == ["B"]


def test_open_month_is_no_actual(spark):
    rows = volume(spark, [(s, m, "A", "PIX", "10") for s in ("ACTUAL", "FCST 6+6") for m in (202608, 202609)])
    versions = spark.createDataFrame([("FCST 6+6", 202607, 6)], "version string, first_month int, actual_months int")
    assert [r["month"] for r in variance.accuracy(rows, versions).collect()] == [202608]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_rates_are_found_with_and_without_broadcast(spark, max_broadcast):
    rates = spark.createDataFrame([("SMB", "POINT", "PIX", Decimal("0.02")), ("SMB", None, "PIX", Decimal("0.01"))],
                                  "segment string, product string, method string, rate decimal(9,8)")
    rows = spark.createDataFrame([("SMB", "POINT", "PIX"), ("SMB", "QR", "PIX"), ("SMB", None, None)],
                                 "segment string, product string, method string")
    got = {r["product"]: (r["rate"], r["tier"]) for r in attach_rates(rows, rates, max_broadcast=max_broadcast).collect()}
    assert got == {"POINT": (0.02, 1), "QR": (0.01, 2), None: (0.0, 5)}


def test_default_series_fill_a_thin_feed(spark):
    from ledgerlake.operators.scenarios import complete_series

    schema = "country string, metric string, channel string, month int, value int"
    live = spark.createDataFrame(
        [("BR", m, "FIELD", 202601, 1) for m in ("volume", "headcount", "investment")] + [("BR", "volume", None, 202601, 1)]
        + [("MX", "volume", "FIELD", 202601, 1), ("CL", "volume", "FIELD", 202601, 1)], schema)
    defaults = spark.createDataFrame(
        [("BR", "volume", "FIELD", 202602, 9), ("BR", "volume", None, 202602, 9), ("BR", "headcount", "INSIDE", 202602, 9),
         ("MX", "headcount", "FIELD", 202602, 9), ("MX", "volume", "FIELD", 202602, 9), ("AR", "volume", "FIELD", 202602, 9)], schema)
    got = complete_series(live, defaults, "country", ["metric", "channel"])
    rows = {(r.country, r.metric, r.channel, r.value, r.from_default) for r in got.collect()}
    assert {r for r in rows if r[0] == "BR"} == {
        ("BR", "volume", "FIELD", 1, False), ("BR", "headcount", "FIELD", 1, False), ("BR", "investment", "FIELD", 1, False),
        ("BR", "volume", None, 1, False), ("BR", "headcount", "INSIDE", 9, True)}
    # too few live series: the defaults alone; no live ones: the defaults; no defaults: what is live
    assert {r for r in rows if r[0] != "BR"} == {
        ("MX", "headcount", "FIELD", 9, True), ("MX", "volume", "FIELD", 9, True), ("AR", "volume", "FIELD", 9, True),
        ("CL", "volume", "FIELD", 1, False)}
    assert got.count() == len(rows)
    assert complete_series(live.limit(0), defaults, "country", ["metric", "channel"]).count() == defaults.count()
    assert complete_series(live, defaults.limit(0), "country", ["metric", "channel"]).count() == live.count()
