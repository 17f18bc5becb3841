"""Variance analytics over the scenario fact: plan against actual, growth,
mix, rankings and period comparisons.

All jobs read volume rows of the scenario fact. Sums are exact decimals;
ratios are doubles and guarded against a zero or missing base.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import add_months_key, month_index
from ledgerlake.functions.numbers import SUM_TYPE, half_up_whole_percent, ratio
from ledgerlake.plans.refsql import over
from ledgerlake.plans.scenarios import volume
from ledgerlake.session import cut_lineage

ACTUAL = "ACTUAL"
PLAN = "PLAN"
FORECAST = "FCST 6+6 v2"
YEAR = 2026
REPORT_MONTH = 202608
PRIOR_MONTH = 202607


def _in_year(year: int) -> Column:
    return F.col("month").between(year * 100 + 1, year * 100 + 12)


def _sum_of(scenario: str, cond: Column | None = None) -> Column:
    hit = F.col("scenario") == scenario
    if cond is not None:
        hit = hit & cond
    return F.sum(F.when(hit, F.col("amount")))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(SUM_TYPE)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume per scenario, channel and lifecycle; all-NULL months stay NULL."""
    return volume(spark, data_dir, ["channel", "lifecycle"]).groupBy("scenario", "month", "channel", "lifecycle").agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount"))


def paired(rows: DataFrame, by: list[str], cell: list[str]) -> DataFrame:
    """Like-for-like actual against plan: plan counts only in cells with an actual."""
    cells = rows.groupBy(*by, *cell).agg(
        _sum_of(ACTUAL).alias("a"), F.coalesce(_sum_of(PLAN), F.lit(0)).alias("p"))
    kept = cells.where(F.col("a").isNotNull())
    g = kept.groupBy(*by).agg(F.sum("a").cast(SUM_TYPE).alias("actual_ytd"), F.sum("p").cast(SUM_TYPE).alias("plan_ytd"))
    return g.withColumn("variance_pct", (ratio(F.col("actual_ytd"), F.col("plan_ytd")) - 1) * 100)


def paired_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like-for-like 2026 year to date per channel: plan only in cells that have an actual."""
    rows = volume(spark, data_dir, ["channel", "lifecycle"], [ACTUAL, PLAN]).where(_in_year(YEAR))
    return paired(rows, ["channel"], ["lifecycle", "month"])


def full_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures for 2026."""
    rows = volume(spark, data_dir, []).where(_in_year(YEAR))
    per_month = rows.groupBy("month").agg(
        _sum_of(FORECAST).alias("f"), _sum_of(PLAN).alias("p"), _sum_of(ACTUAL).alias("a"),
        F.max(F.when(F.col("scenario") == ACTUAL, F.col("amount").isNotNull())).alias("has_actual"),
    )
    g = per_month.agg(
        _zero(F.sum("f")).alias("forecast_total"),
        _zero(F.sum("p")).alias("plan_total"),
        _zero(F.sum("a")).alias("actual_ytd"),
        _zero(F.sum(F.when(F.col("has_actual"), F.col("p")))).alias("plan_actual_months"),
    )
    return g.select(
        "forecast_total", "plan_total",
        (F.col("forecast_total") - F.col("plan_total")).cast(SUM_TYPE).alias("dev_abs"),
        (ratio(F.col("forecast_total"), F.col("plan_total")) - 1).alias("dev_pct"),
        "actual_ytd", "plan_actual_months",
        ratio(F.col("actual_ytd"), F.col("plan_actual_months")).alias("attainment"),
    )


def _levels(df: DataFrame, sets: list[list[str]], keys: list[str], names: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate over grouping sets and name each set's level from ``grouping_id``."""
    g = df.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(*aggs, F.grouping_id().alias("_gid"))
    full = len(keys)
    level = None
    for s, name in zip(sets, names):
        gid = sum(1 << (full - 1 - i) for i, k in enumerate(keys) if k not in s)
        level = F.when(F.col("_gid") == gid, F.lit(name)) if level is None else level.when(F.col("_gid") == gid, F.lit(name))
    return g.withColumn("level", level).drop("_gid")


def period_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, plan, difference and attainment for 202608: total, channel, channel and product."""
    rows = volume(spark, data_dir, ["channel", "product"]).where(F.col("month") == REPORT_MONTH)
    g = _levels(rows, [[], ["channel"], ["channel", "product"]], ["channel", "product"],
                ["total", "channel", "product"],
                [_zero(_sum_of(ACTUAL)).alias("actual"), _zero(_sum_of(PLAN)).alias("plan")])
    return g.select(
        "level", "channel", "product", "actual", "plan",
        (F.col("actual") - F.col("plan")).cast(SUM_TYPE).alias("diff"),
        (ratio(F.col("actual"), F.col("plan")) * 100).alias("attainment_pct"),
    )


def cumulative_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year totals of actual and plan with no month pairing, and their month counts."""
    rows = volume(spark, data_dir, [], [ACTUAL, PLAN]).where(_in_year(YEAR))
    g = rows.agg(
        _zero(_sum_of(ACTUAL)).alias("actual_total"),
        _zero(_sum_of(PLAN)).alias("plan_total"),
        F.count_distinct(F.when(F.col("scenario") == ACTUAL, F.col("month"))).alias("actual_months"),
        F.count_distinct(F.when(F.col("scenario") == PLAN, F.col("month"))).alias("plan_months"),
    )
    return g.select("actual_total", "plan_total",
                    (F.col("actual_total") - F.col("plan_total")).cast(SUM_TYPE).alias("gap"),
                    "actual_months", "plan_months")


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month and year-on-year change per channel, with attainment and a trend flag.

    Offsets are range frames on a month index, so a missing month reads as 0
    instead of shifting to the nearest present month.
    """
    rows = volume(spark, data_dir, ["channel"], [ACTUAL, PLAN]).where(F.col("scenario").isin(ACTUAL, PLAN))
    g = rows.groupBy("channel", "month").agg(
        _zero(_sum_of(ACTUAL)).alias("actual"), _zero(_sum_of(PLAN)).alias("plan"),
        F.max(F.col("scenario") == ACTUAL).alias("_has_actual"),
    ).withColumn("_idx", month_index("month"))
    w = Window.partitionBy("channel").orderBy("_idx")
    prev = F.coalesce(F.sum("actual").over(w.rangeBetween(-1, -1)), F.lit(0))
    year_ago = F.coalesce(F.sum("actual").over(w.rangeBetween(-12, -12)), F.lit(0))
    g = g.withColumn("_prev", prev.cast(SUM_TYPE)).withColumn("_ya", year_ago.cast(SUM_TYPE))
    mom = (F.col("actual") - F.col("_prev")).cast(SUM_TYPE)
    yoy = (F.col("actual") - F.col("_ya")).cast(SUM_TYPE)
    out = g.where("_has_actual").select(
        "channel", "month", "actual", "plan",
        mom.alias("mom_abs"), (ratio(mom, F.col("_prev"), nonpositive_zero=True) * 100).alias("mom_pct"),
        yoy.alias("yoy_abs"), (ratio(yoy, F.col("_ya"), nonpositive_zero=True) * 100).alias("yoy_pct"),
        (ratio(F.col("actual"), F.col("plan"), nonpositive_zero=True) * 100).alias("attainment_pct"),
    )
    return out.withColumn(
        "trend", F.when(F.col("mom_abs") > 0, "up").when(F.col("mom_abs") < 0, "down").otherwise("flat"))


YOY_SERIES = [(ACTUAL, 2024), (ACTUAL, 2025), (ACTUAL, 2026), (PLAN, 2026)]


def yoy_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen scenario-year series on one January-December axis; zero sums show as NULL."""
    rows = volume(spark, data_dir, [], [ACTUAL, PLAN])
    cols = []
    for scen, year in YOY_SERIES:
        s = F.sum(F.when((F.col("scenario") == scen) & ((F.col("month") / 100).cast("int") == year), F.col("amount")))
        cols.append(F.nullif(s.cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias(f"{scen.lower()}_{year}"))
    g = rows.groupBy((F.col("month") % 100).cast("int").alias("month_of_year")).agg(*cols)
    axis = spark.range(1, 13).select(F.col("id").cast("int").alias("month_of_year"))
    return axis.join(g, "month_of_year", "left")


def last_actual_month(rows: DataFrame, year: int) -> int | None:
    """Greatest month of ``year`` with an actual of non-NULL amount (one scalar)."""
    r = rows.where(_in_year(year) & (F.col("scenario") == ACTUAL) & F.col("amount").isNotNull()).agg(
        F.max("month")).first()
    return r[0]


def periods(year: int, last: int | None) -> dict[str, tuple[int, int] | None]:
    first, end = year * 100 + 1, year * 100 + 12
    ytd = (first, last) if last else None
    ytg = None if last == end else ((last + 1) if last else first, end)
    return {"YTD": ytd, "YTG": ytg, "FY": (first, end)}


def resolve_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """YTD, YTG and FY of 2026 from the last actual month, with the scenarios holding data."""
    rows = cut_lineage(volume(spark, data_dir, []))
    bounds = periods(YEAR, last_actual_month(rows, YEAR))
    counts = []
    for name, b in bounds.items():
        if b is None:
            continue
        hit = F.col("month").between(*b) & F.col("amount").isNotNull()
        counts.append(F.struct(F.lit(name).alias("period"), F.lit(b[0]).alias("first_month"),
                               F.lit(b[1]).alias("last_month"), F.count(F.when(hit, 1)).alias("rows")))
    g = rows.groupBy("scenario").agg(F.array(*counts).alias("p"))
    return g.select("scenario", F.inline("p")).where("rows > 0")


COMPARE_METHODS = ["CREDIT", "DEBIT", "PIX", "ACCOUNT_MONEY", "VOUCHER"]
METHOD_ALIASES = {"BANK_TRANSFER": "PIX"}


def compare(rows: DataFrame, a: tuple[str, tuple[int, int]], b: tuple[str, tuple[int, int]]) -> DataFrame:
    """Scenario-period A against B: total, BU split and five fixed methods with shares."""
    def side(s):
        scen, (lo, hi) = s
        return (F.col("scenario") == scen) & F.col("month").between(lo, hi)

    in_a, in_b = side(a), side(b)
    method = F.col("method")
    for src, tgt in METHOD_ALIASES.items():
        method = F.when(method == src, F.lit(tgt)).otherwise(method)
    rows = rows.where(in_a | in_b).withColumn("_in_a", in_a).withColumn("_in_b", in_b).withColumn("_m", method)

    a_amt = lambda cond: _zero(F.sum(F.when(F.col("_in_a") & cond, F.col("amount"))))
    b_amt = lambda cond: _zero(F.sum(F.when(F.col("_in_b") & cond, F.col("amount"))))
    totals = rows.agg(
        F.array(
            F.struct(F.lit("total").alias("breakdown"), F.lit(None).cast("string").alias("key"),
                     a_amt(F.lit(True)).alias("amount_a"), b_amt(F.lit(True)).alias("amount_b")),
            *[F.struct(F.lit("method").alias("breakdown"), F.lit(m).alias("key"),
                       a_amt(F.col("_m") == m).alias("amount_a"), b_amt(F.col("_m") == m).alias("amount_b"))
              for m in COMPARE_METHODS],
        ).alias("r"),
        a_amt(F.lit(True)).alias("_ta"), b_amt(F.lit(True)).alias("_tb"),
    ).select(F.explode("r").alias("r"), "_ta", "_tb").select("r.*", "_ta", "_tb")
    shares = totals.select(
        "breakdown", "key", "amount_a", "amount_b",
        F.when(F.col("breakdown") == "method", half_up_whole_percent(F.col("amount_a"), F.col("_ta"))).alias("share_a"),
        F.when(F.col("breakdown") == "method", half_up_whole_percent(F.col("amount_b"), F.col("_tb"))).alias("share_b"),
    )
    bus = rows.groupBy(F.col("bu").alias("key")).agg(
        a_amt(F.lit(True)).alias("amount_a"), b_amt(F.lit(True)).alias("amount_b")
    ).select(F.lit("bu").alias("breakdown"), "key", "amount_a", "amount_b",
             F.lit(None).cast("int").alias("share_a"), F.lit(None).cast("int").alias("share_b"))
    both = shares.unionByName(bus)
    return both.select("breakdown", "key", "amount_a", "amount_b",
                       (ratio(F.col("amount_a"), F.col("amount_b")) - 1).alias("change"), "share_a", "share_b")


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual YTD 2026 against plan over the same months."""
    rows = cut_lineage(volume(spark, data_dir, ["bu", "method"], [ACTUAL, PLAN]))
    ytd = periods(YEAR, last_actual_month(rows, YEAR))["YTD"] or (YEAR * 100 + 1, YEAR * 100)
    return compare(rows, (ACTUAL, ytd), (PLAN, ytd))


def mix(rows: DataFrame, dim: str, within: str = "scenario") -> DataFrame:
    """Share of each ``dim`` value in its group's volume, in percent to one decimal."""
    g = rows.where(F.col(dim).isNotNull()).groupBy(within, dim).agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    w = Window.partitionBy(within)
    g = g.withColumn("_total", F.sum("amount").over(w)).withColumn("_any_pos", F.max(F.col("amount") > 0).over(w))
    share = F.when(F.col("_total") > 0, F.floor(F.lit(1000) * F.col("amount") / F.col("_total") + F.lit(0.5)) / 10) \
        .otherwise(F.lit(0.0))
    return g.where("_any_pos").select(within, dim, "amount", share.cast("double").alias("share_pct"))


def mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment method in its scenario's volume, in percent to one decimal."""
    return mix(volume(spark, data_dir, ["method"]), "method")


def actual_months_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario by method over the months that have actuals only (0 when none).

    Every scenario gets every method of the input: the rows are summed first,
    and the pairs that lack a sum are added from the two short lists of names.
    """
    rows = cut_lineage(volume(spark, data_dir, ["method"]).where(_in_year(YEAR)))
    actual_months = rows.where((F.col("scenario") == ACTUAL) & F.col("amount").isNotNull()).select("month").distinct()
    # At most twelve months of one year: a proven bound.
    marked = rows.join(F.broadcast(actual_months.withColumn("_am", F.lit(True))), "month", "left")
    sums = cut_lineage(marked.groupBy("scenario", "method").agg(F.sum(F.when(F.col("_am"), F.col("amount"))).alias("amount")))
    pairs = sums.select("scenario").distinct().crossJoin(sums.select("method").distinct())
    every = sums.unionByName(pairs.withColumn("amount", F.lit(None).cast(sums.schema["amount"].dataType)))
    return every.groupBy("scenario", "method").agg(_zero(F.sum("amount")).alias("amount"))


def top(df: DataFrame, key: str, value: str, k: int, extra: list[str] = ()) -> DataFrame:
    """Top ``k`` keys by value descending, ties by key ascending, ranked 1..k.

    ``orderBy().limit()`` plans a per-partition top-k and a small merge, so no
    single task sees the whole input.
    """
    best = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, value, *extra)


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five channels with the most actual volume in 202608, with their plan."""
    rows = volume(spark, data_dir, ["channel"]).where((F.col("month") == REPORT_MONTH) & F.col("channel").isNotNull())
    g = rows.groupBy("channel").agg(
        _zero(_sum_of(ACTUAL)).alias("actual"), _zero(_sum_of(PLAN)).alias("plan"),
        F.max(F.col("scenario") == ACTUAL).alias("_ranked"))
    return top(g.where("_ranked"), "channel", "actual", 5, ["plan"])


def top_method_totals(rows: DataFrame) -> DataFrame:
    g = rows.where((F.col("scenario") == ACTUAL) & F.col("method").isNotNull()).groupBy("method").agg(
        _zero(F.sum("amount")).alias("actual"))
    return top(g, "method", "actual", 5)


def top_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five payment methods with the most actual volume over all months."""
    return top_method_totals(volume(spark, data_dir, ["method"]))


def stitched(rows: DataFrame) -> DataFrame:
    """Monthly trend of the top methods: actual where present, else the forecast, with the share of the month's total."""
    keys = top_method_totals(rows).select("method")
    year = rows.where(_in_year(YEAR) & F.col("method").isNotNull())
    per = year.groupBy("method", "month").agg(_sum_of(ACTUAL).alias("a"), _sum_of(FORECAST).alias("f"))
    w = Window.partitionBy("month")
    per = per.withColumn("_ta", F.sum("a").over(w)).withColumn("_tf", F.sum("f").over(w))
    # The keys are the top five methods: a proven bound for the broadcast.
    picked = per.join(F.broadcast(keys), "method", "left_semi").where(F.col("a").isNotNull() | F.col("f").isNotNull())
    use_a = F.col("a").isNotNull()
    total = F.when(use_a, F.col("_ta")).otherwise(F.col("_tf"))
    value = F.when(use_a, F.col("a")).otherwise(F.col("f")).cast(SUM_TYPE)
    return picked.select(
        "method", "month", value.alias("value"),
        F.when(use_a, "actual").otherwise("forecast").alias("source"),
        F.when(total > 0, value.cast("double") / total.cast("double")).alias("share"),
    )


def stitched_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of the top methods: actual where present, else the forecast, with shares."""
    return stitched(cut_lineage(volume(spark, data_dir, ["method"], [ACTUAL, FORECAST])))


def drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and sub-channel rows for 202608 with plan variance and month-on-month."""
    rows = volume(spark, data_dir, ["channel", "sub_channel"], [ACTUAL, PLAN]).where(
        F.col("month").isin(REPORT_MONTH, PRIOR_MONTH) & F.col("scenario").isin(ACTUAL, PLAN))
    now = F.col("month") == REPORT_MONTH
    g = _levels(rows, [["channel"], ["channel", "sub_channel"]], ["channel", "sub_channel"],
                ["channel", "sub_channel"],
                [_zero(_sum_of(ACTUAL, now)).alias("actual"), _zero(_sum_of(PLAN, now)).alias("plan"),
                 _zero(_sum_of(ACTUAL, F.col("month") == PRIOR_MONTH)).alias("prev")])
    return g.select(
        "level", "channel", "sub_channel", "actual", "plan", "prev",
        ((ratio(F.col("actual"), F.col("plan")) - 1) * 100).alias("plan_var_pct"),
        ((ratio(F.col("actual"), F.col("prev")) - 1) * 100).alias("mom_pct"),
    )


def month_columns(year: int) -> list[tuple[str, int]]:
    return [(f"m{m:02d}", year * 100 + m) for m in range(1, 13)]


def pivot_rows(rows: DataFrame, year: int) -> DataFrame:
    """Actual volume matrix: total, channel and channel-product rows by calendar month."""
    actual = rows.where((F.col("scenario") == ACTUAL) & _in_year(year))
    months = [F.sum(F.when(F.col("month") == m, F.col("amount"))).cast(SUM_TYPE).alias(name)
              for name, m in month_columns(year)]
    g = _levels(actual, [[], ["channel"], ["channel", "product"]], ["channel", "product"],
                ["total", "channel", "product"], months)
    return g.select("level", "channel", "product", *[n for n, _ in month_columns(year)])


def pivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel by month matrix of 2026 actual volume, with product rows and a total row."""
    return pivot_rows(volume(spark, data_dir, ["channel", "product"], [ACTUAL]), YEAR)


def average_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly actual and plan per channel over the channel's months with actuals."""
    rows = volume(spark, data_dir, ["channel"], [ACTUAL, PLAN]).where(_in_year(YEAR))
    per = rows.groupBy("channel", "month").agg(
        F.coalesce(_sum_of(ACTUAL), F.lit(0)).alias("a"), F.coalesce(_sum_of(PLAN), F.lit(0)).alias("p"),
        F.max(F.col("scenario") == ACTUAL).alias("_has"))
    g = per.where("_has").groupBy("channel").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("a").cast("double")).alias("mean_actual"),
        F.avg(F.col("p").cast("double")).alias("mean_plan"))
    return g.select("channel", "months", "mean_actual", "mean_plan",
                    ratio(F.col("mean_actual"), F.col("mean_plan")).alias("attainment"),
                    (F.col("mean_actual") - F.col("mean_plan")).alias("mean_gap"))


# Reference SQL (DuckDB) over the reference scenario fact (see scenarios.SCENARIO_FACT_SQL).
def _over_volume(body: str) -> str:
    from ledgerlake.plans.scenarios import SCENARIO_FACT_SQL

    return over("v", f"SELECT * FROM ({SCENARIO_FACT_SQL}) WHERE kind = 'TPV'", body)


MONTHLY_SERIES_SQL = _over_volume("""
SELECT scenario, month, channel, lifecycle, CAST(sum(amount) AS DECIMAL(38,6)) AS amount FROM v GROUP BY ALL
""")

TOP_METHODS_SQL = _over_volume("""
SELECT CAST(row_number() OVER (ORDER BY actual DESC, method) AS INT) AS rank, method, actual FROM (
  SELECT method, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS actual
  FROM v WHERE scenario = 'ACTUAL' AND method IS NOT NULL GROUP BY method)
ORDER BY actual DESC, method LIMIT 5
""")

CUMULATIVE_GAP_SQL = _over_volume("""
SELECT a AS actual_total, p AS plan_total, CAST(a - p AS DECIMAL(38,6)) AS gap, am AS actual_months, pm AS plan_months
FROM (SELECT CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS DECIMAL(38,6)) AS a,
             CAST(coalesce(sum(CASE WHEN scenario = 'PLAN' THEN amount END), 0) AS DECIMAL(38,6)) AS p,
             count(DISTINCT CASE WHEN scenario = 'ACTUAL' THEN month END) AS am,
             count(DISTINCT CASE WHEN scenario = 'PLAN' THEN month END) AS pm
      FROM v WHERE month BETWEEN 202601 AND 202612)
""")

PAIRED_VARIANCE_SQL = _over_volume("""
WITH cells AS (
  SELECT channel, lifecycle, month, sum(CASE WHEN scenario = 'ACTUAL' THEN amount END) AS a,
    coalesce(sum(CASE WHEN scenario = 'PLAN' THEN amount END), 0) AS p
  FROM v WHERE month BETWEEN 202601 AND 202612 GROUP BY ALL),
g AS (SELECT channel, CAST(sum(a) AS DECIMAL(38,6)) AS actual_ytd, CAST(sum(p) AS DECIMAL(38,6)) AS plan_ytd
      FROM cells WHERE a IS NOT NULL GROUP BY channel)
SELECT *, CASE WHEN plan_ytd <> 0 THEN (CAST(actual_ytd AS DOUBLE) / CAST(plan_ytd AS DOUBLE) - 1) * 100 END
  AS variance_pct FROM g
""")

MIX_SHARE_SQL = _over_volume("""
WITH g AS (SELECT scenario, method, CAST(sum(amount) AS DECIMAL(38,6)) AS amount
           FROM v WHERE method IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(amount) OVER (PARTITION BY scenario) AS total,
             bool_or(amount > 0) OVER (PARTITION BY scenario) AS any_pos FROM g)
SELECT scenario, method, amount,
  CASE WHEN total > 0 THEN floor(1000 * CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) + 0.5) / 10 ELSE 0.0 END
  AS share_pct
FROM t WHERE any_pos
""")

PERIOD_ATTAINMENT_SQL = _over_volume("""
WITH g AS (
  SELECT channel, product, GROUPING(channel, product) AS gid,
    CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS DECIMAL(38,6)) AS actual,
    CAST(coalesce(sum(CASE WHEN scenario = 'PLAN' THEN amount END), 0) AS DECIMAL(38,6)) AS plan
  FROM v WHERE month = 202608 GROUP BY GROUPING SETS ((), (channel), (channel, product)))
SELECT CASE gid WHEN 3 THEN 'total' WHEN 1 THEN 'channel' ELSE 'product' END AS level, channel, product, actual, plan,
  CAST(actual - plan AS DECIMAL(38,6)) AS diff,
  CASE WHEN plan <> 0 THEN CAST(actual AS DOUBLE) / CAST(plan AS DOUBLE) * 100 END AS attainment_pct
FROM g
""")

DRILLDOWN_SQL = _over_volume("""
WITH g AS (
  SELECT channel, sub_channel, GROUPING(channel, sub_channel) AS gid,
    CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' AND month = 202608 THEN amount END), 0) AS DECIMAL(38,6)) AS actual,
    CAST(coalesce(sum(CASE WHEN scenario = 'PLAN' AND month = 202608 THEN amount END), 0) AS DECIMAL(38,6)) AS plan,
    CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' AND month = 202607 THEN amount END), 0) AS DECIMAL(38,6)) AS prev
  FROM v WHERE month IN (202607, 202608) AND scenario IN ('ACTUAL', 'PLAN')
  GROUP BY GROUPING SETS ((channel), (channel, sub_channel)))
SELECT CASE gid WHEN 1 THEN 'channel' ELSE 'sub_channel' END AS level, channel, sub_channel, actual, plan, prev,
  CASE WHEN plan <> 0 THEN (CAST(actual AS DOUBLE) / CAST(plan AS DOUBLE) - 1) * 100 END AS plan_var_pct,
  CASE WHEN prev <> 0 THEN (CAST(actual AS DOUBLE) / CAST(prev AS DOUBLE) - 1) * 100 END AS mom_pct
FROM g
""")

PIVOT_MATRIX_SQL = _over_volume(f"""
WITH g AS (
  SELECT channel, product, GROUPING(channel, product) AS gid,
    {", ".join(f"CAST(sum(CASE WHEN month = {2026 * 100 + m} THEN amount END) AS DECIMAL(38,6)) AS m{m:02d}" for m in range(1, 13))}
  FROM v WHERE scenario = 'ACTUAL' AND month BETWEEN 202601 AND 202612
  GROUP BY GROUPING SETS ((), (channel), (channel, product)))
SELECT CASE gid WHEN 3 THEN 'total' WHEN 1 THEN 'channel' ELSE 'product' END AS level, channel, product,
  {", ".join(f"m{m:02d}" for m in range(1, 13))}
FROM g
""")

AVERAGE_KPIS_SQL = _over_volume("""
WITH m AS (
  SELECT channel, month, coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS a,
    coalesce(sum(CASE WHEN scenario = 'PLAN' THEN amount END), 0) AS p, bool_or(scenario = 'ACTUAL') AS has
  FROM v WHERE month BETWEEN 202601 AND 202612 GROUP BY ALL),
g AS (SELECT channel, count(*) AS months, avg(CAST(a AS DOUBLE)) AS mean_actual, avg(CAST(p AS DOUBLE)) AS mean_plan
      FROM m WHERE has GROUP BY channel)
SELECT channel, months, mean_actual, mean_plan, CASE WHEN mean_plan <> 0 THEN mean_actual / mean_plan END AS attainment,
  mean_actual - mean_plan AS mean_gap FROM g
""")

GROWTH_SQL = _over_volume("""
WITH g AS (
  SELECT channel, month, CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS DECIMAL(38,6)) AS actual,
    CAST(coalesce(sum(CASE WHEN scenario = 'PLAN' THEN amount END), 0) AS DECIMAL(38,6)) AS plan,
    bool_or(scenario = 'ACTUAL') AS has
  FROM v WHERE scenario IN ('ACTUAL', 'PLAN') GROUP BY ALL),
j AS (
  SELECT g.*, coalesce(p.actual, 0) AS prev, coalesce(y.actual, 0) AS ya FROM g
  LEFT JOIN g p ON p.channel IS NOT DISTINCT FROM g.channel
    AND p.month = CASE WHEN g.month % 100 = 1 THEN g.month - 89 ELSE g.month - 1 END
  LEFT JOIN g y ON y.channel IS NOT DISTINCT FROM g.channel AND y.month = g.month - 100)
SELECT channel, month, actual, plan, CAST(actual - prev AS DECIMAL(38,6)) AS mom_abs,
  CASE WHEN prev > 0 THEN CAST(actual - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 ELSE 0 END AS mom_pct,
  CAST(actual - ya AS DECIMAL(38,6)) AS yoy_abs,
  CASE WHEN ya > 0 THEN CAST(actual - ya AS DOUBLE) / CAST(ya AS DOUBLE) * 100 ELSE 0 END AS yoy_pct,
  CASE WHEN plan > 0 THEN CAST(actual AS DOUBLE) / CAST(plan AS DOUBLE) * 100 ELSE 0 END AS attainment_pct,
  CASE WHEN actual - prev > 0 THEN 'up' WHEN actual - prev < 0 THEN 'down' ELSE 'flat' END AS trend
FROM j WHERE has
""")

YOY_SQL = _over_volume("""
SELECT a.m AS month_of_year,
  CAST(nullif(sum(CASE WHEN scenario = 'ACTUAL' AND month // 100 = 2024 THEN amount END), 0) AS DECIMAL(38,6)) AS actual_2024,
  CAST(nullif(sum(CASE WHEN scenario = 'ACTUAL' AND month // 100 = 2025 THEN amount END), 0) AS DECIMAL(38,6)) AS actual_2025,
  CAST(nullif(sum(CASE WHEN scenario = 'ACTUAL' AND month // 100 = 2026 THEN amount END), 0) AS DECIMAL(38,6)) AS actual_2026,
  CAST(nullif(sum(CASE WHEN scenario = 'PLAN' AND month // 100 = 2026 THEN amount END), 0) AS DECIMAL(38,6)) AS plan_2026
FROM (SELECT CAST(range AS INT) AS m FROM range(1, 13)) a LEFT JOIN v ON v.month % 100 = a.m
GROUP BY a.m
""")

FULL_YEAR_SQL = _over_volume("""
WITH y AS (SELECT * FROM v WHERE month BETWEEN 202601 AND 202612),
am AS (SELECT DISTINCT month FROM y WHERE scenario = 'ACTUAL' AND amount IS NOT NULL),
t AS (SELECT
  CAST(coalesce((SELECT sum(amount) FROM y WHERE scenario = 'FCST 6+6 v2'), 0) AS DECIMAL(38,6)) AS f,
  CAST(coalesce((SELECT sum(amount) FROM y WHERE scenario = 'PLAN'), 0) AS DECIMAL(38,6)) AS p,
  CAST(coalesce((SELECT sum(amount) FROM y WHERE scenario = 'ACTUAL'), 0) AS DECIMAL(38,6)) AS a,
  CAST(coalesce((SELECT sum(amount) FROM y WHERE scenario = 'PLAN' AND month IN (SELECT month FROM am)), 0)
       AS DECIMAL(38,6)) AS pa)
SELECT f AS forecast_total, p AS plan_total, CAST(f - p AS DECIMAL(38,6)) AS dev_abs,
  CASE WHEN p <> 0 THEN CAST(f AS DOUBLE) / CAST(p AS DOUBLE) - 1 END AS dev_pct, a AS actual_ytd,
  pa AS plan_actual_months, CASE WHEN pa <> 0 THEN CAST(a AS DOUBLE) / CAST(pa AS DOUBLE) END AS attainment
FROM t
""")

RESOLVE_PERIODS_SQL = _over_volume("""
WITH l AS (SELECT max(month) AS last FROM v WHERE scenario = 'ACTUAL' AND amount IS NOT NULL
           AND month BETWEEN 202601 AND 202612),
p AS (SELECT 'YTD' AS period, 202601 AS first_month, last AS last_month FROM l WHERE last IS NOT NULL
      UNION ALL SELECT 'YTG', CASE WHEN last IS NULL THEN 202601 ELSE last + 1 END, 202612 FROM l
        WHERE last IS NULL OR last < 202612
      UNION ALL SELECT 'FY', 202601, 202612)
SELECT v.scenario, p.period, p.first_month, p.last_month, count(*) AS rows
FROM v JOIN p ON v.month BETWEEN p.first_month AND p.last_month WHERE v.amount IS NOT NULL GROUP BY ALL
""")

ACTUAL_MONTHS_SQL = _over_volume("""
WITH y AS (SELECT * FROM v WHERE month BETWEEN 202601 AND 202612),
am AS (SELECT DISTINCT month FROM y WHERE scenario = 'ACTUAL' AND amount IS NOT NULL),
s AS (SELECT DISTINCT scenario FROM y), m AS (SELECT DISTINCT method FROM y)
SELECT s.scenario, m.method, CAST(coalesce((SELECT sum(amount) FROM y WHERE y.scenario = s.scenario
   AND y.method IS NOT DISTINCT FROM m.method AND y.month IN (SELECT month FROM am)), 0) AS DECIMAL(38,6)) AS amount
FROM s CROSS JOIN m
""")

TOP_CHANNELS_SQL = _over_volume("""
WITH g AS (SELECT channel, CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS DECIMAL(38,6)) AS actual,
             CAST(coalesce(sum(CASE WHEN scenario = 'PLAN' THEN amount END), 0) AS DECIMAL(38,6)) AS plan
           FROM v WHERE month = 202608 AND channel IS NOT NULL GROUP BY channel
           HAVING bool_or(scenario = 'ACTUAL'))
SELECT CAST(row_number() OVER (ORDER BY actual DESC, channel COLLATE "C") AS INT) AS rank, channel, actual, plan
FROM g ORDER BY actual DESC, channel COLLATE "C" LIMIT 5
""")

STITCHED_SQL = _over_volume("""
WITH top AS (SELECT method FROM v WHERE scenario = 'ACTUAL' AND method IS NOT NULL GROUP BY method
             ORDER BY coalesce(sum(amount), 0) DESC, method COLLATE "C" LIMIT 5),
pm AS (SELECT method, month, sum(CASE WHEN scenario = 'ACTUAL' THEN amount END) AS a,
         sum(CASE WHEN scenario = 'FCST 6+6 v2' THEN amount END) AS f
       FROM v WHERE month BETWEEN 202601 AND 202612 AND method IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(a) OVER (PARTITION BY month) AS ta, sum(f) OVER (PARTITION BY month) AS tf FROM pm)
SELECT method, month, CAST(coalesce(a, f) AS DECIMAL(38,6)) AS value,
  CASE WHEN a IS NOT NULL THEN 'actual' ELSE 'forecast' END AS source,
  CASE WHEN (CASE WHEN a IS NOT NULL THEN ta ELSE tf END) > 0
       THEN CAST(coalesce(a, f) AS DOUBLE) / CAST(CASE WHEN a IS NOT NULL THEN ta ELSE tf END AS DOUBLE) END AS share
FROM t WHERE method IN (SELECT method FROM top) AND (a IS NOT NULL OR f IS NOT NULL)
""")

COMPARE_SQL = _over_volume("""
WITH l AS (SELECT max(month) AS last FROM v WHERE scenario = 'ACTUAL' AND amount IS NOT NULL
           AND month BETWEEN 202601 AND 202612),
r AS (SELECT v.*, v.scenario = 'ACTUAL' AS in_a,
        CASE WHEN method = 'BANK_TRANSFER' THEN 'PIX' ELSE method END AS m
      FROM v, l WHERE v.scenario IN ('ACTUAL', 'PLAN') AND v.month BETWEEN 202601 AND l.last),
tot AS (SELECT coalesce(sum(CASE WHEN in_a THEN amount END), 0) AS ta,
               coalesce(sum(CASE WHEN NOT in_a THEN amount END), 0) AS tb FROM r),
methods AS (SELECT unnest(['CREDIT', 'DEBIT', 'PIX', 'ACCOUNT_MONEY', 'VOUCHER']) AS key),
rows AS (
  SELECT 'total' AS breakdown, NULL AS key, ta AS a, tb AS b, NULL AS sa, NULL AS sb FROM tot
  UNION ALL
  SELECT 'bu', bu, coalesce(sum(CASE WHEN in_a THEN amount END), 0), coalesce(sum(CASE WHEN NOT in_a THEN amount END), 0),
    NULL, NULL FROM r GROUP BY bu
  UNION ALL
  SELECT 'method', k.key, coalesce(sum(CASE WHEN in_a THEN amount END), 0), coalesce(sum(CASE WHEN NOT in_a THEN amount END), 0),
    NULL, NULL FROM methods k LEFT JOIN r ON r.m = k.key GROUP BY k.key)
SELECT breakdown, key, CAST(a AS DECIMAL(38,6)) AS amount_a, CAST(b AS DECIMAL(38,6)) AS amount_b,
  CASE WHEN b <> 0 THEN CAST(a AS DOUBLE) / CAST(b AS DOUBLE) - 1 END AS change,
  CASE WHEN breakdown = 'method' AND ta <> 0 THEN CAST(floor(100 * a / ta + 0.5) AS INT) END AS share_a,
  CASE WHEN breakdown = 'method' AND tb <> 0 THEN CAST(floor(100 * b / tb + 0.5) AS INT) END AS share_b
FROM rows, tot
""")


OPEN_MONTH = 202609


def accuracy(rows: DataFrame, versions: DataFrame, open_month: int = OPEN_MONTH) -> DataFrame:
    """Each forecast version against the actuals of its own forecast months.

    A version's forecast months are those from its first month on; a month
    counts once it is closed (before ``open_month``) and has a non-NULL actual.
    """
    from ledgerlake.session import bounded_broadcast

    v = bounded_broadcast(versions.where(F.col("actual_months") > 0).select(
        F.col("version").alias("scenario"), "first_month"))
    fc = rows.join(v, "scenario").where(F.col("month") >= F.col("first_month")).groupBy(
        F.col("scenario").alias("version"), "month").agg(F.sum("amount").alias("forecast"))
    closed = F.col("month") < open_month
    act = rows.where((F.col("scenario") == ACTUAL) & F.col("amount").isNotNull() & closed).groupBy("month").agg(
        F.sum("amount").alias("actual"))
    j = fc.join(act, "month")
    err = (F.col("forecast") - F.col("actual")).cast(SUM_TYPE)
    return j.select(
        "version", "month", F.col("forecast").cast(SUM_TYPE).alias("forecast"),
        F.col("actual").cast(SUM_TYPE).alias("actual"), err.alias("error"),
        ratio(F.abs(err), F.abs(F.col("actual"))).alias("abs_pct_error"),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error of every N+M version in the months that now have actuals."""
    from ledgerlake.sources.tables import read_table

    return accuracy(cut_lineage(volume(spark, data_dir, [])), read_table(spark, data_dir, "versions"))


FORECAST_ACCURACY_SQL = _over_volume("""
WITH fc AS (SELECT v.scenario AS version, v.month, sum(v.amount) AS forecast FROM v
            JOIN versions x ON v.scenario = x.version AND x.actual_months > 0 AND v.month >= x.first_month
            GROUP BY ALL),
act AS (SELECT month, sum(amount) AS actual FROM v
        WHERE scenario = 'ACTUAL' AND amount IS NOT NULL AND month < 202609 GROUP BY month)
SELECT version, month, CAST(forecast AS DECIMAL(38,6)) AS forecast, CAST(actual AS DECIMAL(38,6)) AS actual,
  CAST(forecast - actual AS DECIMAL(38,6)) AS error,
  CASE WHEN actual <> 0 THEN abs(CAST(forecast - actual AS DOUBLE)) / abs(CAST(actual AS DOUBLE)) END AS abs_pct_error
FROM fc JOIN act USING (month)
""")


def actual_only(rows: DataFrame, year: int) -> DataFrame:
    """KPI cards for series without a plan: the year-to-date monthly average
    against the same number of months just before, with the change.

    Year to date runs from January to the last month of ``year`` with an
    actual; groups (channels) with any plan row in the year are left out.
    """
    last = last_actual_month(rows, year)
    if last is None:
        return rows.sparkSession.createDataFrame(
            [], "channel string, months int, mean_current double, mean_previous double, change_abs double, change_pct double")
    k = last % 100
    first_prev = add_months_key(F.lit(year * 100 + 1), -k)
    cur = F.col("month").between(year * 100 + 1, last)
    prev = (F.col("month") >= first_prev) & (F.col("month") < year * 100 + 1)
    g = rows.groupBy("channel").agg(
        F.max(_in_year(year) & (F.col("scenario") == PLAN)).alias("_has_plan"),
        F.max(cur & (F.col("scenario") == ACTUAL)).alias("_has_actual"),
        F.sum(F.when(cur & (F.col("scenario") == ACTUAL), F.col("amount"))).alias("_cur"),
        F.sum(F.when(prev & (F.col("scenario") == ACTUAL), F.col("amount"))).alias("_prev"),
    )
    mean_cur = (F.coalesce("_cur", F.lit(0)).cast("double") / k)
    mean_prev = (F.coalesce("_prev", F.lit(0)).cast("double") / k)
    out = g.where(F.col("_has_actual") & ~F.coalesce("_has_plan", F.lit(False))).select(
        "channel", F.lit(k).alias("months"), mean_cur.alias("mean_current"), mean_prev.alias("mean_previous"))
    return out.withColumn("change_abs", F.col("mean_current") - F.col("mean_previous")).withColumn(
        "change_pct", ratio(F.col("change_abs"), F.col("mean_previous")) * 100)


def actual_only_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with 2026 actuals and no plan: YTD monthly average against the previous period."""
    return actual_only(cut_lineage(volume(spark, data_dir, ["channel"], [ACTUAL, PLAN])), YEAR)


ACTUAL_ONLY_SQL = _over_volume("""
WITH l AS (SELECT max(month) AS last FROM v WHERE scenario = 'ACTUAL' AND amount IS NOT NULL
           AND month BETWEEN 202601 AND 202612),
p AS (SELECT last, last % 100 AS k,
        CAST(strftime(date '2026-01-01' - to_months(CAST(last % 100 AS INT)), '%Y%m') AS INT) AS first_prev FROM l),
g AS (SELECT channel,
        bool_or(scenario = 'PLAN' AND month BETWEEN 202601 AND 202612) AS has_plan,
        bool_or(scenario = 'ACTUAL' AND month BETWEEN 202601 AND p.last) AS has_actual,
        sum(CASE WHEN scenario = 'ACTUAL' AND month BETWEEN 202601 AND p.last THEN amount END) AS cur,
        sum(CASE WHEN scenario = 'ACTUAL' AND month >= p.first_prev AND month < 202601 THEN amount END) AS prev,
        any_value(p.k) AS k
      FROM v, p GROUP BY channel)
SELECT channel, CAST(k AS INT) AS months, CAST(coalesce(cur, 0) AS DOUBLE) / k AS mean_current,
  CAST(coalesce(prev, 0) AS DOUBLE) / k AS mean_previous,
  CAST(coalesce(cur, 0) AS DOUBLE) / k - CAST(coalesce(prev, 0) AS DOUBLE) / k AS change_abs,
  CASE WHEN coalesce(prev, 0) <> 0 THEN (CAST(coalesce(cur, 0) AS DOUBLE) / k - CAST(coalesce(prev, 0) AS DOUBLE) / k)
       / (CAST(coalesce(prev, 0) AS DOUBLE) / k) * 100 END AS change_pct
FROM g WHERE has_actual AND NOT coalesce(has_plan, false)
""")
