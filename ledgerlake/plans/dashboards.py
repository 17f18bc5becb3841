"""Dashboard feeds: each job returns one long table that a dashboard slices.

Every feed is a union of panels with a ``panel`` column naming the figure it
fills, so a single job serves every slice of a dashboard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_index
from ledgerlake.functions.numbers import SUM_TYPE, ratio
from ledgerlake.plans import variance as kpi
from ledgerlake.plans.reports import latest_overrides
from ledgerlake.plans.scenarios import domains, slice_rows, volume
from ledgerlake.plans.sheets import _rows, classify_rows, device_month_values, headcount, sections
from ledgerlake.operators.scenarios import complete_series
from ledgerlake.operators.sheets import latest_snapshots
from ledgerlake.session import bounded_broadcast, cut_lineage, job_dir
from ledgerlake.sources.sheets import sheet_cells
from ledgerlake.sources.sinks import write_delimited, write_json_records
from ledgerlake.sources.tables import read_table

PANEL_COLUMNS = ["panel", "scenario", "period", "key", "month", "value", "share", "rank", "change"]


def country_of(sheet: Column) -> Column:
    """Country of a sheet tab, from its name's suffix (``device_plan_BR`` gives ``BR``).

    Tabs of different countries hold local-currency figures, so feeds keep them apart.
    """
    return F.regexp_extract(sheet, r"_([A-Z]{2})$", 1)


def _panel(df: DataFrame, panel: str | Column, **cols: Column) -> DataFrame:
    defaults = {
        "scenario": F.lit(None).cast("string"), "period": F.lit(None).cast("string"),
        "key": F.lit(None).cast("string"), "month": F.lit(None).cast("int"),
        "value": F.lit(None).cast(SUM_TYPE), "share": F.lit(None).cast("double"),
        "rank": F.lit(None).cast("int"), "change": F.lit(None).cast("double"),
    }
    defaults.update(cols)
    panel = panel if isinstance(panel, Column) else F.lit(panel)
    return df.select(panel.alias("panel"), *[defaults[c].alias(c) for c in PANEL_COLUMNS[1:]])


SLICERS = ["bu", "segment", "method"]


def sliced_totals(rows: DataFrame, slicers: list[str], periods: dict[str, tuple[int, int]]) -> DataFrame:
    """Totals per scenario and period, overall (slicer ``all``) and for every value of each slicer, in one aggregation."""
    parts = F.array(F.struct(F.lit("all").alias("slicer"), F.lit(None).cast("string").alias("key")),
                    *[F.struct(F.lit(d).alias("slicer"), F.col(d).alias("key")) for d in slicers])
    sums = F.array(*[
        F.struct(F.lit(name).alias("period"),
                 F.sum(F.when(F.col("month").between(*b), F.col("amount"))).cast(SUM_TYPE).alias("value"))
        for name, b in periods.items()])
    cells = rows.select("scenario", "month", "amount", F.inline(parts)).where("slicer = 'all' OR key IS NOT NULL")
    return cells.groupBy("scenario", "slicer", "key").agg(sums.alias("sums")).select(
        "scenario", "slicer", "key", F.inline("sums")).where("value IS NOT NULL")


def scenario_feed(rows: DataFrame, selections: dict[str, list[str]] | None = None, first_month: int | None = None,
                  last_month: int | None = None, versus: tuple[str, str] = (kpi.ACTUAL, kpi.PLAN)) -> DataFrame:
    """All panels of the scenario comparison over the rows that pass the slicers.

    ``rows`` holds scenario, month, amount and the dimensions ``SLICERS``;
    ``selections`` gives the chosen values per dimension (none: all of them).
    ``versus`` names the two scenarios compared over the year to date; the
    first one's rows carry its relative ``change`` against the second.
    """
    rows = slice_rows(rows, selections or {}, first_month, last_month)
    periods = {name: b for name, b in kpi.periods(kpi.YEAR, kpi.last_actual_month(rows, kpi.YEAR)).items() if b}
    totals = sliced_totals(rows, SLICERS, periods)
    panel = F.when(F.col("slicer") == "all", "period_total").otherwise(F.concat(F.lit("period_total_by_"), "slicer"))
    panels = [_panel(totals, panel, scenario=F.col("scenario"), period=F.col("period"), key=F.col("key"), value=F.col("value"))]
    panels.append(_panel(kpi.mix(rows, "method"), "method_mix", scenario=F.col("scenario"), key=F.col("method"),
                         value=F.col("amount"), share=F.col("share_pct")))
    panels.append(_panel(kpi.top_method_totals(rows), "top_methods", scenario=F.lit(kpi.ACTUAL), key=F.col("method"),
                         value=F.col("actual"), rank=F.col("rank")))
    yoy = rows.where(F.col("scenario").isin(kpi.ACTUAL, kpi.PLAN)).groupBy(
        "scenario", (F.col("month") / 100).cast("int").alias("year"), (F.col("month") % 100).cast("int").alias("moy")
    ).agg(F.nullif(F.sum("amount").cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("value"))
    panels.append(_panel(yoy, "yoy_overlay", scenario=F.col("scenario"), period=F.col("year").cast("string"),
                         month=F.col("moy"), value=F.col("value")))
    panels.append(_panel(kpi.stitched(rows), "stitched_trend", key=F.col("method"), month=F.col("month"),
                         scenario=F.when(F.col("source") == "actual", kpi.ACTUAL).otherwise(kpi.FORECAST),
                         value=F.col("value"), share=F.round(F.col("share") * 100, 1)))
    if "YTD" in periods:
        a, b = versus
        sides = kpi.compare(rows, (a, periods["YTD"]), (b, periods["YTD"])).select("breakdown", "key", F.inline(F.array(
            F.struct(F.lit(a).alias("scenario"), F.col("amount_a").alias("value"), F.col("share_a").alias("share"), "change"),
            F.struct(F.lit(b).alias("scenario"), F.col("amount_b").alias("value"), F.col("share_b").alias("share"),
                     F.lit(None).cast("double").alias("change")))))
        panels.append(_panel(sides, F.concat(F.lit("comparison_"), "breakdown"), scenario=F.col("scenario"), period=F.lit("YTD"),
                             key=F.col("key"), value=F.col("value").cast(SUM_TYPE), share=F.col("share").cast("double"),
                             change=F.col("change").cast("double")))
    return reduce(DataFrame.unionByName, panels)


def scenario_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario comparison feed: totals of 2026 to date, to go and in full, also per slicer value; method mix, top
    methods, stitched trend with shares, year-on-year overlay, and actual against plan over the year to date."""
    return scenario_feed(cut_lineage(volume(spark, data_dir, SLICERS)))


HEADCOUNT_PLAN = "PLANO"
HEADCOUNT_ACTUAL = "REALIZADO"


def growth(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Month-on-month and year-on-year change of ``value`` per key (missing month = 0)."""
    w = Window.partitionBy(*keys).orderBy("_idx")
    g = df.withColumn("_idx", month_index("month"))
    prev = F.coalesce(F.sum(value).over(w.rangeBetween(-1, -1)), F.lit(0))
    ya = F.coalesce(F.sum(value).over(w.rangeBetween(-12, -12)), F.lit(0))
    g = g.withColumn("mom_abs", F.col(value) - prev).withColumn("_prev", prev) \
        .withColumn("yoy_abs", F.col(value) - ya).withColumn("_ya", ya)
    return g.withColumn("mom_pct", ratio(F.col("mom_abs"), F.col("_prev"), nonpositive_zero=True) * 100) \
        .withColumn("yoy_pct", ratio(F.col("yoy_abs"), F.col("_ya"), nonpositive_zero=True) * 100) \
        .drop("_idx", "_prev", "_ya")


def headcount_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount feed: plan, actual and attainment per country by channel and by
    channel and sub-BU per month, with month-on-month and year-on-year growth of
    the actual and the rank of each channel in its country and month.

    The feed is also written as one ``;`` file for spreadsheets, with the values
    of its filter lists (country, channel, sub-BU and month) beside it as JSON.
    """
    hc = cut_lineage(headcount(cut_lineage(sheet_cells(latest_snapshots(_rows(spark, data_dir, ["headcount"]))))))
    base = hc.where(F.col("scenario").isin(HEADCOUNT_PLAN, HEADCOUNT_ACTUAL)).withColumn(
        "country", country_of(F.col("sheet")))
    levels = base.groupingSets(
        [[F.col("country"), F.col("channel"), F.col("month")],
         [F.col("country"), F.col("channel"), F.col("sub_bu"), F.col("month")]],
        "country", "channel", "sub_bu", "month",
    ).agg(
        F.sum(F.when(F.col("scenario") == HEADCOUNT_PLAN, F.col("headcount"))).alias("plan"),
        F.sum(F.when(F.col("scenario") == HEADCOUNT_ACTUAL, F.col("headcount"))).alias("actual"),
        F.grouping_id().alias("_gid"),
    ).withColumn("level", F.when(F.col("_gid") == 0, "sub_bu").otherwise("channel")).drop("_gid")
    levels = levels.withColumn("attainment_pct", ratio(F.col("actual"), F.col("plan")) * 100)
    g = growth(levels.withColumn("_a", F.coalesce("actual", F.lit(0))),
               ["level", "country", "channel", "sub_bu"], "_a").drop("_a")
    # a month without an actual yet has no growth
    for change in ("mom_abs", "mom_pct", "yoy_abs", "yoy_pct"):
        g = g.withColumn(change, F.when(F.col("actual").isNotNull(), F.col(change)))
    rank = F.when(F.col("level") == "channel", F.row_number().over(
        Window.partitionBy("level", "country", "month").orderBy(F.col("actual").desc_nulls_last(), F.col("channel"))))
    feed = cut_lineage(g.withColumn("rank", rank.cast("int")).select(
        "level", "country", "channel", "sub_bu", "month", "plan", "actual", "attainment_pct",
        "mom_abs", "mom_pct", "yoy_abs", "yoy_pct", "rank"))
    folder = job_dir(spark, "headcount_dashboard", data_dir)
    write_delimited(feed, f"{folder}/export", ";", single_file=True)
    write_json_records(domains(feed, ["country", "channel", "sub_bu", "month"]), f"{folder}/filters")
    return feed


SCORE_METRICS = ["volume", "investment", "headcount", "new_sellers"]


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-sales-force scorecard per country, channel and month from the latest multi-metric sheets.

    Investment and volume in millions (investment as a positive spend),
    average volume per head and new sellers in thousands, rounded headcount,
    attainment of the planned headcount in percent. Default series stand in for
    the series (metric, scenario and channel) that a country's sheets lack, and
    for all of them where the sheets hold fewer than four; ``defaulted`` marks
    rows that use one. Manual overrides (latest entry per channel, metric and month;
    entries name no country, so they apply to the channel in every country)
    replace the figures they name.
    """
    cells = cut_lineage(sheet_cells(latest_snapshots(_rows(spark, data_dir, ["multi_metric"]))))
    columns = ["country", "metric", "scenario", "channel", "month", "value"]
    live = classify_rows(cells).where(F.col("metric").isNotNull() & F.col("month").isNotNull()) \
        .withColumn("country", country_of(F.col("sheet"))).select(*columns)
    defaults = read_table(spark, data_dir, "default_series").distinct().withColumn(
        "channel", F.upper(F.trim("channel"))).select(*columns)
    rows = complete_series(cut_lineage(live), defaults, "country", ["metric", "scenario", "channel"])
    g = rows.groupBy("country", "channel", "month").agg(*[
        F.sum(F.when((F.col("metric") == m) & (F.col("scenario") == sc), F.col("value"))).alias(f"{sc}_{m}")
        for m in SCORE_METRICS for sc in ("actual", "plan")
    ], F.max("from_default").alias("defaulted"))
    ov = latest_overrides(read_table(spark, data_dir, "overrides"))
    piv = ov.groupBy("channel", "month").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("value"))).alias(f"o_{m}") for m in SCORE_METRICS
    ], F.max(F.when(F.col("metric") == "attainment", F.col("attainment"))).alias("o_attainment"))
    j = g.join(bounded_broadcast(piv), ["channel", "month"], "left")
    vol = F.coalesce("o_volume", "actual_volume")
    inv = F.coalesce("o_investment", "actual_investment")
    hc = F.coalesce("o_headcount", "actual_headcount")
    ns = F.coalesce("o_new_sellers", "actual_new_sellers")
    vol_m = F.round(vol / 1_000_000, 2)
    plan_m = F.round(F.col("plan_volume") / 1_000_000, 2)
    out = j.select(
        "country", "channel", "month",
        F.round(F.abs(inv) / 1_000_000, 2).alias("investment_m"),
        vol_m.alias("volume_m"),
        plan_m.alias("plan_volume_m"),
        F.round(F.try_divide(vol, F.round(hc)) / 1_000, 2).alias("avg_volume_k"),
        F.round(ns / 1_000, 2).alias("new_sellers_k"),
        F.round(hc).cast("int").alias("headcount"),
        (F.coalesce("o_attainment", ratio(F.round(hc), F.col("plan_headcount"))) * 100).alias("attainment"),
        F.greatest(*[F.col(f"o_{m}").isNotNull() for m in SCORE_METRICS], F.col("o_attainment").isNotNull()).alias("overridden"),
        "defaulted",
    )
    return out


def device_plan_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device plan against actual per country, channel, device and month.

    Plan from the latest device-plan sheet of each country, actual from the
    latest device-actuals sheet; attainment, running gap over months with
    actuals, and plan-only (future) months flagged.
    """
    cells = cut_lineage(sheet_cells(latest_snapshots(_rows(spark, data_dir, ["device_plan", "device_actuals"]))))
    vals = device_month_values(cells).withColumn("country", country_of(F.col("sheet"))) \
        .withColumn("side", F.when(F.col("sheet").startswith("device_plan"), "plan").otherwise("actual")) \
        .withColumn("channel", F.upper(F.trim("channel")))
    g = vals.groupBy("country", "channel", "device", "month").agg(
        F.sum(F.when(F.col("side") == "plan", F.col("value"))).cast(SUM_TYPE).alias("plan"),
        F.sum(F.when(F.col("side") == "actual", F.col("value"))).cast(SUM_TYPE).alias("actual"),
    )
    w = Window.partitionBy("country", "channel", "device").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    gap = F.when(F.col("actual").isNotNull(), F.col("actual") - F.coalesce("plan", F.lit(0)))
    return g.select(
        "country", "channel", "device", "month", "plan", "actual",
        (ratio(F.col("actual"), F.col("plan")) * 100).alias("attainment_pct"),
        F.sum(gap).over(w).cast(SUM_TYPE).alias("cumulative_gap"),
        (F.col("actual").isNull() & F.col("plan").isNotNull()).alias("plan_only"),
    )


def yearly_series(feed: DataFrame) -> DataFrame:
    """Plan and actual of each year with a column per month, per country, channel and device and in total.

    ``ALL`` stands for every channel or device of the country; a month without figures stays NULL.
    """
    sides = feed.select(
        "country", F.coalesce("channel", F.lit("")).alias("channel"), F.coalesce("device", F.lit("")).alias("device"),
        (F.col("month") / 100).cast("int").alias("year"), (F.col("month") % 100).alias("_moy"),
        F.inline(F.array(*[F.struct(F.lit(side).alias("series"), F.col(side).alias("_value")) for side in ("plan", "actual")])))
    months = [F.sum(F.when(F.col("_moy") == m, F.col("_value"))).cast(SUM_TYPE).alias(f"m{m:02d}") for m in range(1, 13)]
    cells = sides.withColumn("channel", F.explode(F.array("channel", F.lit("ALL")))).withColumn(
        "device", F.explode(F.array("device", F.lit("ALL"))))
    return cells.groupBy("country", "channel", "device", "series", "year").agg(*months)


def tpv_monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume from the latest stacked-pivot sheets: actual and plan series per
    country, channel and device (the sheets' second label), like-for-like year
    to date (plan counted only in cells with an actual) and the variance.

    The series are also written as one ``;`` file for spreadsheets, a row per
    year and side with a column per month.
    """
    cells = cut_lineage(sheet_cells(latest_snapshots(_rows(spark, data_dir, ["stacked_pivots"]))))
    sheet_of = cells.select("snapshot_id", country_of(F.col("sheet")).alias("country")).distinct()
    sect = sections(cells, device_month_values(cells)).join(bounded_broadcast(sheet_of), "snapshot_id")
    g = sect.groupBy("country", "channel", "device", "month").agg(
        F.sum(F.when(F.col("section") == "actual", F.col("value"))).cast(SUM_TYPE).alias("actual"),
        F.sum(F.when(F.col("section") == "plan", F.col("value"))).cast(SUM_TYPE).alias("plan"),
    )
    w = Window.partitionBy("country", "channel", "device", (F.col("month") / 100).cast("int")).orderBy(
        "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paired_plan = F.when(F.col("actual").isNotNull(), F.coalesce("plan", F.lit(0)))
    out = g.select(
        "country", "channel", "device", "month", "actual", "plan",
        F.sum("actual").over(w).cast(SUM_TYPE).alias("ytd_actual"),
        F.sum(paired_plan).over(w).cast(SUM_TYPE).alias("ytd_plan_paired"),
    )
    feed = cut_lineage(out.withColumn(
        "ytd_variance_pct", (ratio(F.col("ytd_actual"), F.col("ytd_plan_paired")) - 1) * 100))
    table = yearly_series(feed).coalesce(1).sortWithinPartitions("country", "channel", "device", "year", F.desc("series"))
    write_delimited(table, job_dir(spark, "tpv_monthly_dashboard", data_dir) + "/export", ";", single_file=True)
    return feed
