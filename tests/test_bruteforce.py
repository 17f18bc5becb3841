"""Jobs without reference SQL against brute-force or exact counterparts."""

import json
import re

from pyspark.sql import functions as F

from ledgerlake.plans import activity, scenarios, sheets, variance
from ledgerlake.sources.tables import read_table


def test_seller_estimate_within_tolerance(spark, sf001):
    approx = {(r.period, r.site): r.sellers_approx for r in activity.seller_count_approx(spark, sf001).collect()}
    fact = read_table(spark, sf001, "ue_daily")
    exact = {(r.period, r.site): r.n for r in fact.groupBy("period", "site").agg(
        F.count_distinct(F.when(F.col("tpv_amount") > 0, F.col("seller_id"))).alias("n")).collect()}
    assert set(approx) == set(exact)
    rel = [abs(approx[k] - exact[k]) / exact[k] if exact[k] else float(approx[k] != 0) for k in exact]
    assert max(rel) <= 0.10
    assert sum(r <= 0.05 for r in rel) >= 0.99 * len(rel)


def _cells_by_python(row_json: str):
    pairs = json.loads(row_json, object_pairs_hook=list, parse_float=lambda s: ("num", s),
                       parse_int=lambda s: ("num", s))
    pos = 0
    for key, value in pairs:
        if not re.fullmatch(r"col_[0-9]+", key):
            continue
        pos += 1
        if isinstance(value, tuple):
            yield int(key[4:]), pos, value[1], True
        else:
            yield int(key[4:]), pos, value, False


def test_sheet_cells_match_python_json(spark, sf001):
    rows = read_table(spark, sf001, "sheet_rows").dropDuplicates(["snapshot_id", "row_number"]).collect()
    want = sorted((r.snapshot_id, r.row_number, *c) for r in rows for c in _cells_by_python(r.row_json))
    got = sorted((r.snapshot_id, r.row_number, r.col_idx, r.col_pos, r.text, r.is_number)
                 for r in sheets.sheet_cells(spark, sf001).collect())
    assert got == want


def test_nested_cube_matches_rounded_sums(spark, odd):
    cube = {r.scenario: r for r in scenarios.nested_cube_export(spark, odd).collect()}
    rows = scenarios.volume(spark, odd).where(F.col("month").between(202501, 202612)).collect()
    sums = {}
    for r in rows:
        for dim in ("total", "bu", "segment", "method"):
            key = None if dim == "total" else getattr(r, dim)
            if dim != "total" and key is None:
                continue
            slot = (r.month // 100 - 2025) * 12 + r.month % 100 - 1
            k = (r.scenario, dim, key)
            sums.setdefault(k, [None] * 24)
            if r.amount is not None:
                sums[k][slot] = (sums[k][slot] or 0) + r.amount
    for (scen, dim, key), arr in sums.items():
        want = [int(round(v)) if v is not None else 0 for v in arr]  # Python rounds half to even
        row = cube[scen]
        if dim == "total":
            assert row.total == want
        elif dim == "method" and not any(want):
            assert key not in row.by_method
        else:
            assert {"bu": row.by_bu, "segment": row.by_segment, "method": row.by_method}[dim][key] == want


def test_block_binding_matches_running_max_window(spark, sf001):
    from pyspark.sql import Window

    from ledgerlake.operators.sheets import bind_blocks, row_labels
    from ledgerlake.sources.sheets import sheet_cells

    cells = sheet_cells(read_table(spark, sf001, "sheet_rows").distinct())
    labels = row_labels(cells, [1, 2])
    is_header = F.col("c1").isin("Channel", "Metric") | F.upper(F.col("c1")).startswith("CENARIO")
    got = {(r.snapshot_id, r.row_number): r.header_row for r in bind_blocks(labels, is_header).collect()}
    w = Window.partitionBy("snapshot_id").orderBy("row_number").rowsBetween(Window.unboundedPreceding, 0)
    ref = labels.withColumn("h", F.max(F.when(is_header, F.col("row_number"))).over(w))
    want = {(r.snapshot_id, r.row_number): r.h for r in ref.collect()}
    assert got == want and any(v is not None for v in got.values())


def test_tpv_cube_splices_actuals_then_forecast(spark, sf001):
    cube = {r.scenario: r for r in scenarios.tpv_cube(spark, sf001).collect()}
    rows = scenarios.volume(spark, sf001).collect()
    versions = {r.version: r for r in read_table(spark, sf001, "versions").collect()}

    def monthly(scen, lo):
        out = {}
        for r in rows:
            if r.scenario == scen and r.month >= lo and r.amount is not None:
                out[r.month] = out.get(r.month, 0) + r.amount
        return out

    actual = monthly("ACTUAL", versions["ACTUAL"].first_month)
    for name, v in versions.items():
        if v.actual_months <= 0 or name not in cube:
            continue
        own = monthly(name, v.first_month)
        for m in range(1, 13):
            month = 202600 + m
            src = actual if m <= v.actual_months else own
            want = int(round(src.get(month, 0)))
            assert cube[name].total[12 + m - 1] == want, (name, month)
    plain_actual = [int(round(actual.get(202500 + m, 0))) for m in range(1, 13)]
    assert cube["ACTUAL"].total[:12] == plain_actual


def test_device_plan_actual_figures(spark, sf001):
    from ledgerlake.operators.sheets import latest_snapshots
    from ledgerlake.plans import dashboards
    from ledgerlake.plans.sheets import _rows, device_month_values
    from ledgerlake.sources.sheets import sheet_cells as explode

    cells = explode(latest_snapshots(_rows(spark, sf001, ["device_plan", "device_actuals"])))
    sums = {}
    for r in device_month_values(cells).collect():
        key = (r.sheet[-2:], r.channel.strip().upper(), r.device, r.month)
        side = "plan" if r.sheet.startswith("device_plan") else "actual"
        if r.value is not None:
            sums.setdefault(key, {}).setdefault(side, 0)
            sums[key][side] += r.value
        else:
            sums.setdefault(key, {})
    got = {(r.country, r.channel, r.device, r.month): r for r in dashboards.device_plan_actual(spark, sf001).collect()}
    assert set(got) == set(sums)
    running = {}
    for key in sorted(sums, key=lambda k: (k[:3], k[3])):
        want = sums[key]
        row = got[key]
        assert row.plan == want.get("plan") and row.actual == want.get("actual")
        if want.get("actual") is not None:
            running[key[:3]] = running.get(key[:3], 0) + want["actual"] - want.get("plan", 0)
        assert row.cumulative_gap == running.get(key[:3]), key
        assert row.plan_only == (want.get("actual") is None and want.get("plan") is not None)


def test_headcount_dashboard_channel_figures(spark, sf001):
    from ledgerlake.plans import dashboards

    hc = sheets.headcount_load(spark, sf001).collect()
    want = {}
    for r in hc:
        if r.scenario not in ("PLANO", "REALIZADO") or r.headcount is None:
            continue
        k = (r.sheet[-2:], r.channel, r.month)
        want.setdefault(k, {}).setdefault(r.scenario, 0)
        want[k][r.scenario] += r.headcount
    got = {(r.country, r.channel, r.month): r for r in dashboards.headcount_dashboard(spark, sf001).collect()
           if r.level == "channel"}
    for k, v in want.items():
        assert got[k].plan == v.get("PLANO") and got[k].actual == v.get("REALIZADO"), k


def test_stacked_pivot_feed_year_to_date(spark, sf001):
    from ledgerlake.operators.sheets import latest_snapshots
    from ledgerlake.plans import dashboards
    from ledgerlake.plans.sheets import _rows, device_month_values, sections
    from ledgerlake.sources.sheets import sheet_cells as explode

    cells = explode(latest_snapshots(_rows(spark, sf001, ["stacked_pivots"])))
    country = {r.snapshot_id: r.sheet[-2:] for r in cells.select("snapshot_id", "sheet").distinct().collect()}
    sums = {}
    for r in sections(cells, device_month_values(cells)).collect():
        k = (country[r.snapshot_id], r.channel, r.device, r.month)
        cell = sums.setdefault(k, {})
        if r.value is not None:
            cell[r.section] = cell.get(r.section, 0) + r.value
    got = {(r.country, r.channel, r.device, r.month): r for r in dashboards.tpv_monthly_dashboard(spark, sf001).collect()}
    assert set(got) == set(sums)
    ytd = {}
    for k in sorted(sums, key=lambda k: (k[:3], k[3])):
        year_key = (*k[:3], k[3] // 100)
        a, p = sums[k].get("actual"), sums[k].get("plan")
        if a is not None:
            acc = ytd.setdefault(year_key, [0, 0])
            acc[0] += a
            acc[1] += p or 0
        row = got[k]
        assert (row.actual, row.plan) == (a, p)
        if year_key in ytd:
            assert (row.ytd_actual, row.ytd_plan_paired) == tuple(ytd[year_key]), k
        else:
            assert row.ytd_actual is None and row.ytd_plan_paired is None


def test_scenario_dashboard_period_totals_and_mix(spark, sf001):
    from ledgerlake.plans import dashboards

    rows = scenarios.volume(spark, sf001).collect()
    last = max(r.month for r in rows if r.scenario == "ACTUAL" and r.amount is not None and r.month // 100 == 2026)
    bounds = {"YTD": (202601, last), "YTG": (last + 1, 202612), "FY": (202601, 202612)}
    feed = dashboards.scenario_dashboard(spark, sf001).collect()
    totals = {(r.scenario, r.period): r.value for r in feed if r.panel == "period_total"}
    want = {}
    for r in rows:
        for name, (lo, hi) in bounds.items():
            if lo <= r.month <= hi and r.amount is not None:
                want[(r.scenario, name)] = want.get((r.scenario, name), 0) + r.amount
    assert totals == want
    mix = {(r.scenario, r.key): r.share for r in feed if r.panel == "method_mix"}
    want_mix = {(r.scenario, r.method): r.share_pct for r in variance.mix_share(spark, sf001).collect()}
    assert mix == want_mix
    by_bu = {}
    for r in rows:
        if r.bu is not None and r.amount is not None and 202601 <= r.month <= 202612:
            by_bu[(r.scenario, r.bu)] = by_bu.get((r.scenario, r.bu), 0) + r.amount
    assert {(r.scenario, r.key): r.value for r in feed if r.panel == "period_total_by_bu" and r.period == "FY"} == by_bu
    compared = {r.scenario: r for r in feed if r.panel == "comparison_total"}
    assert {name: r.value for name, r in compared.items()} == {name: want[(name, "YTD")] if name == "ACTUAL" else sum(
        r.amount for r in rows if r.scenario == name and r.amount is not None and 202601 <= r.month <= last) for name in ("ACTUAL", "PLAN")}
    assert abs(compared["ACTUAL"].change - float(compared["ACTUAL"].value / compared["PLAN"].value - 1)) < 1e-9
    trend = {(r.key, r.month): r.share for r in feed if r.panel == "stitched_trend"}
    assert trend == {(r.method, r.month): r.share and round(r.share * 100, 1) for r in variance.stitched_trend(spark, sf001).collect()}


def test_slicers_hold_for_every_panel(spark):
    from ledgerlake.plans import dashboards

    rows = spark.createDataFrame(
        [("ACTUAL", 202601, "A", "X", "PIX", 10), ("ACTUAL", 202602, "A", "Y", None, 5), ("ACTUAL", 202602, "B", "X", "PIX", 100),
         ("PLAN", 202601, "A", "X", "PIX", 20), ("PLAN", 202603, "A", "X", "PIX", 7), ("PLAN", 202601, "A", "X", "DEBIT", 40)],
        "scenario string, month int, bu string, segment string, method string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    feed = dashboards.scenario_feed(rows, {"bu": ["A"], "method": ["PIX"]}).collect()
    values = {(r.panel, r.scenario, r.period, r.key): r.value for r in feed}
    assert values["period_total", "ACTUAL", "YTD", None] == 15 and values["period_total", "PLAN", "FY", None] == 27
    assert values["period_total_by_segment", "ACTUAL", "YTD", "Y"] == 5
    assert not [r for r in feed if r.key in ("B", "DEBIT") and r.value]
    assert values["comparison_total", "ACTUAL", "YTD", None] == 15 and values["comparison_total", "PLAN", "YTD", None] == 20
    assert [r.change for r in feed if r.panel == "comparison_total" and r.scenario == "ACTUAL"] == [-0.25]


def test_monthly_series_are_exported_by_year(spark):
    from ledgerlake.plans import dashboards

    feed = spark.createDataFrame(
        [("BR", "FIELD", "NEW", 202501, 1, 2), ("BR", "FIELD", "OLD", 202501, 10, None), ("BR", None, "NEW", 202602, 5, 6)],
        "country string, channel string, device string, month int, plan int, actual int")
    table = {tuple(r)[:5]: r for r in dashboards.yearly_series(feed).collect()}
    assert table["BR", "FIELD", "ALL", "plan", 2025].m01 == 11 and table["BR", "ALL", "ALL", "actual", 2025].m01 == 2
    assert table["BR", "FIELD", "OLD", "actual", 2025].m01 is None and table["BR", "", "NEW", "actual", 2026].m02 == 6


def test_channel_scorecard_figures(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    from ledgerlake.operators.sheets import latest_snapshots
    from ledgerlake.plans import dashboards
    from ledgerlake.plans.sheets import _rows, classify_rows
    from ledgerlake.sources.sheets import sheet_cells as explode

    def r2(v):
        return None if v is None else (v / Decimal(1_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    cells = explode(latest_snapshots(_rows(spark, sf001, ["multi_metric"])))
    sums = {}
    for r in classify_rows(cells).collect():
        if r.metric is None or r.month is None or r.value is None:
            continue
        k = (r.sheet[-2:], r.channel, r.month)
        sums.setdefault(k, {})
        sums[k][(r.scenario, r.metric)] = sums[k].get((r.scenario, r.metric), 0) + r.value
    live = {(k[0], k[1], *series) for k, figures in sums.items() for series in figures}
    defaulted = set()
    for d in read_table(spark, sf001, "default_series").collect():
        if (d.country, d.channel, d.scenario, d.metric) not in live:
            k = (d.country, d.channel, d.month)
            sums.setdefault(k, {})[(d.scenario, d.metric)] = d.value
            defaulted.add(k)
    latest = {}
    for o in read_table(spark, sf001, "overrides").collect():
        k = (o.channel, o.metric, o.month)
        if k not in latest or o.entered_at > latest[k].entered_at:
            latest[k] = o
    got = {(r.country, r.channel, r.month): r for r in dashboards.channel_scorecard(spark, sf001).collect()}
    assert set(sums) <= set(got)
    for k, v in sums.items():
        ov = {m: latest.get((k[1], m, k[2])) for m in ("volume", "investment", "headcount", "new_sellers")}
        ovv = {m: (o.value if o is not None else None) for m, o in ov.items()}
        vol = ovv["volume"] if ovv["volume"] is not None else v.get(("actual", "volume"))
        inv = ovv["investment"] if ovv["investment"] is not None else v.get(("actual", "investment"))
        hc = ovv["headcount"] if ovv["headcount"] is not None else v.get(("actual", "headcount"))
        row = got[k]
        assert row.defaulted == (k in defaulted), k
        assert row.volume_m == r2(vol) and row.plan_volume_m == r2(v.get(("plan", "volume"))), k
        assert row.investment_m == (None if inv is None else r2(abs(inv))), k
        assert row.headcount == (None if hc is None else int(hc.quantize(Decimal("1"), ROUND_HALF_UP))), k
        att = latest.get((k[1], "attainment", k[2]))
        assert row.overridden == (any(x is not None for x in ovv.values()) or
                                  (att is not None and att.attainment is not None)), k


def test_tpv_cube_maps_match_rounded_sums(spark, odd):
    from ledgerlake.operators.scenarios import apply_horizons, splice_forecasts
    from ledgerlake.plans.scenarios import SPLICE_DIMS

    rows = scenarios.volume(spark, odd)
    versions = read_table(spark, odd, "versions")
    kept = apply_horizons(rows, versions)
    spliced = splice_forecasts(kept, versions, 2026, SPLICE_DIMS).withColumnRenamed("version", "scenario")
    names = {r.scenario for r in spliced.select("scenario").distinct().collect()}
    inputs = [r for r in kept.collect() if r.scenario not in names] + spliced.collect()
    cube = {r.scenario: r for r in scenarios.tpv_cube(spark, odd).collect()}
    sums = {}
    for r in inputs:
        if r.amount is None or not (202501 <= r.month <= 202612):
            continue
        slot = (r.month // 100 - 2025) * 12 + r.month % 100 - 1
        for dim in SPLICE_DIMS:
            key = getattr(r, dim)
            if key is None:
                continue
            arr = sums.setdefault((r.scenario, dim, key), [0] * 24)
            arr[slot] += r.amount
        for a, b in (("bu", "segment"), ("bu", "method"), ("segment", "method")):
            if r[a] is not None and r[b] is not None:
                sums.setdefault((r.scenario, f"{a}_and_{b}", (r[a], r[b])), [0] * 24)[slot] += r.amount
    for (scen, dim, key), arr in sums.items():
        found = cube[scen][f"by_{dim}"]
        series = found[key[0]][key[1]] if isinstance(key, tuple) else found[key]
        assert series == [int(round(v)) for v in arr], (scen, dim, key)
