"""Scenario jobs over delivered volume exports (``tpv_rows``).

Export lines of actuals, plans and rolling forecasts become one clean monthly
scenario fact; the jobs here store, replace, relabel, splice and break that
fact down for dashboards and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import (
    month_first_day,
    month_label_name,
    month_label_num,
    quarter_label,
)
from ledgerlake.functions.numbers import SUM_TYPE
from ledgerlake.functions.text import clean_dim
from ledgerlake.operators import scenarios as ops
from ledgerlake.operators.scenarios import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, LINE_KEY
from ledgerlake.plans.refsql import over
from ledgerlake.session import bounded_broadcast, bounded_values, cut_lineage, job_dir
from ledgerlake.sources.sinks import write_delimited, write_json_records
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import read_version, write_version

VOLUME = "TPV"


def fact(spark: SparkSession, data_dir: str, dims: list[str] = DIMENSIONS, scenarios: list[str] | None = None) -> DataFrame:
    """The clean scenario fact built from the delivered lines (not stored), with the named dimensions and scenarios."""
    return ops.scenario_fact(read_table(spark, data_dir, "tpv_rows"), read_table(spark, data_dir, "dimension_map"), dims, scenarios)


def volume(spark: SparkSession, data_dir: str, dims: list[str] = DIMENSIONS, scenarios: list[str] | None = None) -> DataFrame:
    """Scenario-fact rows of the volume kind, with the named dimensions and scenarios."""
    return fact(spark, data_dir, list(dict.fromkeys(["kind", *dims])), scenarios).where(F.col("kind") == VOLUME)


def profile(df: DataFrame) -> DataFrame:
    """Load report per scenario: rows, NULL amounts, month range, months, volume total."""
    return df.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sort_array(F.collect_set("month")).alias("months"),
        F.coalesce(F.sum(F.when(F.col("kind") == VOLUME, F.col("amount"))), F.lit(0)).cast(SUM_TYPE).alias("total"),
    )


def build_scenario_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean monthly scenario fact from delivered exports: parsed months, exact amounts, conformed dimensions.

    Writes the fact partitioned by scenario, its quarantine, a sorted
    tab-separated export with a header and the load report per scenario.
    """
    out = job_dir(spark, "scenario_fact", data_dir)
    parsed = cut_lineage(ops.parsed_lines(read_table(spark, data_dir, "tpv_rows")))
    write_version(ops.fact_from_parsed(parsed, read_table(spark, data_dir, "dimension_map")), f"{out}/fact", "scenario")
    built = read_fact_store(spark, f"{out}/fact")
    ops.rejects_from_parsed(parsed).write.mode("overwrite").parquet(f"{out}/rejects")
    write_delimited(built.orderBy("scenario", "month", *DIMENSIONS, *LINE_KEY), f"{out}/export_tsv", "\t")
    profile(built).write.mode("overwrite").parquet(f"{out}/load_report")
    return built


def scenario_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of delivered lines whose month or amount does not parse, with the reason."""
    return ops.scenario_rejects(read_table(spark, data_dir, "tpv_rows"))


def profile_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load report per scenario: rows, NULL amounts, month range, months present, volume total."""
    return profile(fact(spark, data_dir, ["kind"]))


def upsert(store_path: str, batch: DataFrame, name: str) -> None:
    """Replace scenario ``name`` in the stored fact with ``batch``, whole.

    Only that scenario's partition is rewritten, so applying the same batch
    twice gives the same store. An empty batch is refused.
    """
    if batch.isEmpty():
        raise ValueError(f"refusing to replace scenario {name!r} with an empty batch")
    write_version(batch.withColumn("scenario", F.lit(name)).select(*FACT_COLUMNS), store_path, "scenario", [name])


def read_fact_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a stored scenario fact."""
    return read_version(spark, path, FACT_SCHEMA)


def upsert_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact, then replace its PLAN with a re-delivered 2026 plan."""
    path = job_dir(spark, "upsert_scenario", data_dir) + "/fact"
    write_version(fact(spark, data_dir), path, "scenario")
    batch = read_fact_store(spark, path).where((F.col("scenario") == "PLAN") & (F.col("month") >= 202601))
    upsert(path, batch, "PLAN")
    return read_fact_store(spark, path)


SCENARIO_RENAMES = {"FCST 6+6 v2": "FCST 6+6", "FCST 3+9": "FCST 4+8"}


def rename_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel forecast versions by exact name, merging into labels that already exist."""
    return ops.rename_scenarios(fact(spark, data_dir, []), SCENARIO_RENAMES).select(
        *LINE_KEY, "scenario", "month", "amount")


def clear_open_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero the still-open month of actuals (202609)."""
    return ops.clear_months(fact(spark, data_dir, []), "ACTUAL", [202609]).select(
        *LINE_KEY, "scenario", "month", "amount")


def apply_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows of known versions only, each from its own first month on."""
    versions = read_table(spark, data_dir, "versions")
    return ops.apply_horizons(fact(spark, data_dir, []), versions).select(*LINE_KEY, "scenario", "month", "amount")


SPLICE_DIMS = ["bu", "segment", "product", "method", "channel", "portfolio"]


def splice_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every N+M forecast of 2026: N months of actuals, then the forecast."""
    rows = cut_lineage(volume(spark, data_dir, SPLICE_DIMS).where(F.col("month").between(202601, 202612)))
    return ops.splice_forecasts(rows, read_table(spark, data_dir, "versions"), 2026, SPLICE_DIMS)


def scenario_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, six one-way and three two-way volume breakdowns per scenario and month."""
    return ops.breakdowns(volume(spark, data_dir, SPLICE_DIMS), ["scenario", "month"]).select(
        "scenario", "month", "breakdown", "key1", "key2", "amount")


REBUILD_SCENARIO = "FCST 6+6 v2"
REBUILD_HIDDEN = {"channel": ["RESELLERS"]}


def rebuild_cube(rows: DataFrame, scenario: str, hidden: dict[str, list[str]]) -> DataFrame:
    """One-way cube of one scenario, amounts rounded half to even to whole units.

    Keys rounding to 0 in every month are left out; the total is kept.
    """
    cube = ops.breakdowns(rows.where(F.col("scenario") == scenario), ["month"], two_way=[], hidden=hidden)
    rounded = cube.select(
        F.lit(scenario).alias("scenario"), "breakdown", F.col("key1").alias("key"), "month",
        F.coalesce(F.bround("amount", 0), F.lit(0)).cast("bigint").alias("amount"),
    )
    w = Window.partitionBy("breakdown", "key")
    flagged = rounded.withColumn("_any", F.max(F.abs("amount")).over(w))
    return flagged.where((F.col("breakdown") == "total") | (F.col("_any") != 0)).drop("_any")


def rebuild_scenario_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one scenario of the stored cube; other scenarios' rows stay."""
    cube = rebuild_cube(volume(spark, data_dir, SPLICE_DIMS, [REBUILD_SCENARIO]), REBUILD_SCENARIO, REBUILD_HIDDEN)
    path = job_dir(spark, "scenario_cube_store", data_dir) + "/cube"
    write_version(cube, path, "scenario", [REBUILD_SCENARIO])
    return read_version(spark, path, cube.schema).where(F.col("scenario") == REBUILD_SCENARIO)


def method_records(rows: DataFrame, plan_by_method: DataFrame | None = None) -> DataFrame:
    """Volume per scenario, month, product, portfolio and method, rounded to cents.

    ``plan_by_method`` optionally adds plan rows kept in a separate source
    (columns ``scenario, month, product, portfolio, method, amount``).
    """
    rows = rows.select("scenario", "month", "product", "portfolio", "method", "amount")
    if plan_by_method is not None:
        rows = rows.unionByName(plan_by_method.select(*rows.columns))
    g = rows.where(F.col("method").isNotNull()).groupBy(
        "scenario", "month", "product", "portfolio", "method"
    ).agg(F.bround(F.sum("amount"), 2).cast("decimal(38,2)").alias("amount"))
    return g.where(F.col("amount").isNotNull() & (F.col("amount") != 0))


def method_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact method records, published as JSON with NULL keys left out."""
    recs = cut_lineage(method_records(volume(spark, data_dir, ["product", "portfolio", "method"])))
    write_json_records(recs, job_dir(spark, "method_fact", data_dir) + "/records")
    return recs


CUBE_FIRST_MONTH = 202501
CUBE_SLOTS = 24


def nested_cube(rows: DataFrame, dims: dict[str, str], drop_zero: set[str], first_month: int, slots: int,
                pairs: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Per scenario, a total month array and a map per dimension from key to array.

    ``pairs`` adds maps over two dimensions, from the first key to a map from the second key to array.
    Amounts are rounded half to even to whole units; NULL keys count only in the total.
    """
    pairs = pairs or {}
    cube = ops.breakdowns(rows, ["scenario", "month"], one_way=list(dims.values()), two_way=list(pairs.values()))
    cube = cube.withColumn("value", F.coalesce(F.bround("amount", 0), F.lit(0)).cast("bigint"))
    series = ops.nest_series(cube, ["scenario", "breakdown", "key1", "key2"], first_month, slots)
    if pairs:
        series = series.groupBy("scenario", "breakdown", "key1").agg(
            F.max(F.when(F.col("key2").isNull(), F.col("series"))).alias("series"),
            F.map_from_entries(F.collect_list(F.when(F.col("key2").isNotNull(), F.struct("key2", "series")))).alias("parts"))
    has_value = F.exists("series", lambda x: x != 0)
    aggs = [F.max(F.when(F.col("breakdown") == "total", F.col("series"))).alias("total")]
    for out, d in dims.items():
        keep = (F.col("breakdown") == d) & (has_value if out in drop_zero else F.lit(True))
        aggs.append(
            F.map_from_entries(F.collect_list(F.when(keep, F.struct("key1", "series")))).alias(out)
        )
    for out, (a, b) in pairs.items():
        aggs.append(F.map_from_entries(F.collect_list(
            F.when(F.col("breakdown") == f"{a}_{b}", F.struct("key1", "parts")))).alias(out))
    per = series.groupBy("scenario").agg(*aggs)
    empty = F.array_repeat(F.lit(0).cast("bigint"), slots)
    return per.withColumn("total", F.coalesce("total", empty))


def nested_cube_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard feed: 24-month arrays per scenario, written as one JSON document each."""
    dims = {"by_bu": "bu", "by_segment": "segment", "by_method": "method"}
    out = cut_lineage(
        nested_cube(volume(spark, data_dir, list(dims.values())), dims, {"by_method"}, CUBE_FIRST_MONTH, CUBE_SLOTS)
        .select("scenario", "total", "by_bu", "by_segment", "by_method")
    )
    write_json_records(out.repartition("scenario"), job_dir(spark, "nested_cube", data_dir) + "/docs", ["scenario"])
    return out


def tpv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard volume cube: horizons applied, N+M forecasts spliced, nine breakdowns as 24-month arrays.

    Known versions from their own first month on, each N+M forecast spliced
    with actuals, then every scenario broken down by all six dimensions and by
    pairs of business unit, segment and method into 24-month whole-unit arrays (2025-2026). Spliced forecasts replace the raw
    forecast rows of the same name.
    """
    rows = volume(spark, data_dir, SPLICE_DIMS)
    versions = read_table(spark, data_dir, "versions")
    kept = cut_lineage(ops.apply_horizons(rows, versions))
    spliced = ops.splice_forecasts(kept, versions, 2026, SPLICE_DIMS).withColumnRenamed("version", "scenario")
    spliced_names = spliced.select("scenario").distinct()
    plain = kept.join(bounded_broadcast(spliced_names), "scenario", "left_anti").select(
        "scenario", "month", *SPLICE_DIMS, "amount")
    combined = plain.unionByName(spliced.select("scenario", "month", *SPLICE_DIMS, "amount"))
    dims = {f"by_{d}": d for d in SPLICE_DIMS}
    pairs = {f"by_{a}_and_{b}": (a, b) for a, b in ops.TWO_WAY}
    return nested_cube(combined, dims, set(), CUBE_FIRST_MONTH, CUBE_SLOTS, pairs)


def business_unit(df: DataFrame, dimension_map: DataFrame, default: str = "UNASSIGNED") -> DataFrame:
    """Stated BU, else the BU implied by the product, else ``default``; with the source."""
    implied = bounded_broadcast(
        dimension_map.where(F.col("dimension") == "bu_of_product")
        .dropDuplicates(["source_value"])
        .select(F.col("source_value").alias("_prod"), F.col("target_value").alias("_bu"))
    )
    j = df.join(implied, F.col("product") == F.col("_prod"), "left")
    return j.select(
        *df.columns,
        F.coalesce("bu", "_bu", F.lit(default)).alias("bu_final"),
        F.when(F.col("bu").isNotNull(), "stated").when(F.col("_bu").isNotNull(), "product")
        .otherwise("default").alias("bu_source"),
    )


def derive_business_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business unit of every fact row: stated, else implied by the product, else a default."""
    dmap = read_table(spark, data_dir, "dimension_map")
    return business_unit(fact(spark, data_dir, ["product", "bu"]), dmap).select(
        *LINE_KEY, "product", "bu", "bu_final", "bu_source")


def portfolio_group(primary, secondary):
    """Named primary patterns first, then the secondary column, else NULL."""
    p = clean_dim(primary)
    s = clean_dim(secondary)
    return (
        F.when(p == "TTP", F.lit("TTP"))
        .when(p.contains("HUNT"), F.lit("HUNTING"))
        .when(p.startswith("BS"), F.lit("BS"))
        .otherwise(s)
    )


def resolve_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio group of every delivered line from its two portfolio columns, by precedence."""
    lines = ops.distinct_lines(read_table(spark, data_dir, "tpv_rows"))
    return lines.select(*LINE_KEY, portfolio_group(F.col("portfolio"), F.col("portfolio_alt")).alias("portfolio_group"))


DOMAIN_DIMENSIONS = ["scenario", *DIMENSIONS]


def domains(df: DataFrame, dims: list[str]) -> DataFrame:
    """Sorted distinct non-NULL values per dimension, with their 1-based position."""
    long = df.select(*[F.col(d).cast("string") for d in dims]).unpivot([], dims, "dimension", "value")
    vals = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return vals.select("dimension", "value", F.row_number().over(w).cast("int").alias("position"))


def dimension_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of every dimension of the fact, to fill filter lists."""
    return domains(fact(spark, data_dir), DOMAIN_DIMENSIONS)


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter and display labels of every month key in the fact."""
    months = fact(spark, data_dir, []).select("month").where(F.col("month").isNotNull()).distinct()
    return months.select(
        "month",
        (F.col("month") / 100).cast("int").alias("year"),
        quarter_label("month").alias("quarter"),
        month_label_num("month").alias("label_num"),
        month_label_name("month").alias("label_name"),
        month_first_day("month").alias("first_day"),
    )


def first_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario, channel and month, the first delivered line instead of a sum."""
    first = volume(spark, data_dir, ["channel"]).groupBy("scenario", "channel", "month").agg(
        F.min(F.struct("source_file", "line_no", "amount")).alias("f"))
    return first.select("scenario", "channel", "month", "f.amount", "f.source_file", "f.line_no")


def month_spine(start: int, end: int) -> list[int]:
    out, m = [], start
    while m <= end:
        out.append(m)
        m = m + 1 if m % 100 < 12 else (m // 100 + 1) * 100 + 1
    return out


def densify(df: DataFrame, keys: list[str], start: int, end: int) -> DataFrame:
    """Complete each series to the month spine: ``start..end`` plus months in the data.

    Each series keeps a small month-to-sum map (one entry per month it has),
    and the spine is laid over it; a missing month is 0 and flagged ``filled``.
    """
    data_months = bounded_values(df.where("month is not null"), "month", 100_000, "month spine")
    spine = sorted(set(month_spine(start, end)) | set(data_months))
    sums = df.groupBy(*keys, "month").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    per = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("_m"))
    spine_col = F.array(*[F.lit(m) for m in spine])
    exploded = per.select(*keys, "_m", F.explode(spine_col).alias("month"))
    have = F.map_contains_key("_m", F.col("month"))
    return exploded.select(
        *keys, "month",
        F.when(have, F.col("_m")[F.col("month")]).otherwise(F.lit(0).cast(SUM_TYPE)).alias("amount"),
        (~have).alias("filled"),
    )


def densify_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario-channel series on a complete month spine, missing months as 0."""
    return densify(cut_lineage(volume(spark, data_dir, ["channel"])), ["scenario", "channel"], 202401, 202609)


def trailing_window(as_of_month: int, n: int = 12) -> tuple[int, int]:
    """The ``n`` months ending the month before ``as_of_month``."""
    months = month_spine(200001, as_of_month)
    return months[-n - 1], months[-2]


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per scenario over 202509..202608 (as of 2026-09-15), Januaries hidden."""
    start, end = trailing_window(202609)
    rows = volume(spark, data_dir, []).where(F.col("month").between(start, end) & ~((F.col("month") % 100).isin(1)))
    return rows.groupBy("scenario", "month").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))


def slice_rows(df: DataFrame, selections: dict[str, list[str]], start: int | None, end: int | None,
               null_passes: tuple[str, ...] = ("method",)) -> DataFrame:
    """Dashboard slicer.

    A selection that is empty, or that lists every value the column holds, is
    off. Rows with a NULL in a ``null_passes`` column pass that column's filter.
    Month bounds are inclusive and optional.
    """
    active = {c: v for c, v in selections.items() if v}
    if active:
        # One pass tells, per column, whether any value lies outside its selection.
        outside = df.agg(*[
            F.max(F.col(c).isNotNull() & ~F.col(c).isin(*v)).alias(f"_{i}") for i, (c, v) in enumerate(active.items())
        ]).first()
    out = df
    for i, (col, chosen) in enumerate(active.items()):
        if not outside[i]:
            continue
        cond = F.col(col).isin(*chosen)
        if col in null_passes:
            cond = cond | F.col(col).isNull()
        out = out.where(cond)
    if start is not None:
        out = out.where(F.col("month") >= start)
    if end is not None:
        out = out.where(F.col("month") <= end)
    return out


def slice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard slicers over the volume fact: selections, month bounds, methodless rows pass."""
    rows = cut_lineage(volume(spark, data_dir, ["channel", "method", "segment"]))
    sliced = slice_rows(
        rows,
        {"scenario": ["ACTUAL", "PLAN"], "method": ["PIX", "CREDIT"], "segment": [], "channel": []},
        202501, 202606,
    )
    return sliced.select(*LINE_KEY, "scenario", "month", "channel", "method", "segment", "amount")


def scenario_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and plan on the union of their months, tagged actual, overlap or future plan."""
    rows = volume(spark, data_dir, [], ["ACTUAL", "PLAN"]).where(F.col("scenario").isin("ACTUAL", "PLAN"))
    g = rows.groupBy("month").agg(
        F.sum(F.when(F.col("scenario") == "ACTUAL", F.col("amount"))).cast(SUM_TYPE).alias("actual"),
        F.sum(F.when(F.col("scenario") == "PLAN", F.col("amount"))).cast(SUM_TYPE).alias("plan"),
        F.max(F.col("scenario") == "ACTUAL").alias("_a"),
        F.max(F.col("scenario") == "PLAN").alias("_p"),
    )
    tag = F.when(F.col("_a") & F.col("_p"), "overlap").when(F.col("_a"), "actual").otherwise("future_plan")
    return g.select("month", "actual", "plan", tag.alias("tag"))


def fill_missing_series(spark: SparkSession, data_dir: str, min_live: int = 4) -> DataFrame:
    """Live channel series (actuals) completed with default series (plan)."""
    rows = volume(spark, data_dir, ["channel"], ["ACTUAL", "PLAN"]).where(F.col("month").between(202601, 202612))
    sums = cut_lineage(rows.where(F.col("scenario").isin("ACTUAL", "PLAN")).groupBy("scenario", "channel", "month").agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount")))
    live = sums.where(F.col("scenario") == "ACTUAL")
    default = sums.where(F.col("scenario") == "PLAN")
    live_channels = live.select("channel").distinct()
    n_live = live_channels.count()
    if n_live >= min_live:
        missing = default.join(live_channels, live_channels["channel"].eqNullSafe(default["channel"]), "left_anti")
        out = live.withColumn("origin", F.lit("live")).unionByName(missing.withColumn("origin", F.lit("default")))
    else:
        out = default.withColumn("origin", F.lit("default"))
    return out.select("channel", "month", "amount", "origin")


_PT_LIST = "['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez']"
_EN_LIST = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def month_sql(expr: str) -> str:
    """Reference SQL (DuckDB) expression: month key of a lower-case, trimmed label."""
    return f"""CASE
      WHEN regexp_full_match({expr}, '20[0-9]{{2}}(0[1-9]|1[0-2])') THEN CAST({expr} AS INT)
      WHEN regexp_full_match({expr}, '20[0-9][.][0-9](0[1-9]|1[0-2])') THEN CAST(replace({expr}, '.', '') AS INT)
      WHEN regexp_full_match({expr}, '[a-z]{{3}}[.]/[0-9]{{2}}') AND list_position({_PT_LIST}, left({expr}, 3)) IS NOT NULL
        THEN (2000 + CAST(right({expr}, 2) AS INT)) * 100 + list_position({_PT_LIST}, left({expr}, 3))
      WHEN regexp_full_match({expr}, '[a-z]{{3}} [0-9]{{2}}') AND list_position({_EN_LIST}, left({expr}, 3)) IS NOT NULL
        THEN (2000 + CAST(right({expr}, 2) AS INT)) * 100 + list_position({_EN_LIST}, left({expr}, 3))
      WHEN regexp_full_match({expr}, '20[0-9]{{2}}-[a-z]{{3}}') AND list_position({_EN_LIST}, right({expr}, 3)) IS NOT NULL
        THEN CAST(left({expr}, 4) AS INT) * 100 + list_position({_EN_LIST}, right({expr}, 3))
    END"""


def _conform_sql(d: str) -> str:
    clean = f"nullif(nullif(upper(trim({d})), ''), '-')"
    return (f"coalesce((SELECT any_value(target_value) FROM dimension_map m WHERE m.dimension = '{d}' "
            f"AND m.source_value = {clean}), {clean}) AS {d}")


# Reference SQL (DuckDB) of the export-line parse: line identity, month
# layouts, dialect amounts and conformed dimensions. The result has the
# scenario fact's columns plus ``bad_month`` and ``bad_amount``.
PARSED_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM tpv_rows),
p AS (
  SELECT *, lower(trim(month_text)) AS mt,
    CASE WHEN starts_with(source_file, 'actual_') THEN 'ptbr' WHEN starts_with(source_file, 'plan_') THEN 'plain'
         WHEN starts_with(source_file, 'fcst_') THEN 'comma' END AS dialect
  FROM lines),
q AS (
  SELECT *,
    {month_sql('mt')} AS month,
    amount_text IS NULL OR amount_text IN ('', '-') AS blank,
    CASE dialect
      WHEN 'ptbr' THEN regexp_full_match(amount_text, '-?([0-9]{{1,3}}([.][0-9]{{3}})+|[0-9]+)(,[0-9]+)?')
      WHEN 'plain' THEN regexp_full_match(amount_text, '-?[0-9]+([.][0-9]+)?')
      WHEN 'comma' THEN regexp_full_match(amount_text, '-?[0-9]+(,[0-9]+)?')
      ELSE false END AS valid
  FROM p)
SELECT source_file, line_no,
  CASE WHEN starts_with(source_file, 'actual_') THEN 'ACTUAL' WHEN starts_with(source_file, 'plan_') THEN 'PLAN'
       WHEN regexp_full_match(source_file, 'fcst_(.+)_[^_]*')
       THEN 'FCST ' || replace(regexp_extract(source_file, '^fcst_(.+)_[^_]*$', 1), '_', ' ') END AS scenario,
  month,
  CASE WHEN NOT blank AND valid THEN CAST(CASE dialect
       WHEN 'ptbr' THEN replace(replace(amount_text, '.', ''), ',', '.')
       WHEN 'comma' THEN replace(amount_text, ',', '.') ELSE amount_text END AS DECIMAL(28,6)) END AS amount,
  {", ".join(_conform_sql(d) for d in DIMENSIONS)},
  month IS NULL AS bad_month, NOT blank AND NOT coalesce(valid, false) AS bad_amount,
  month_text, amount_text
FROM q
"""

# Reference SQL (DuckDB) of the scenario fact.
SCENARIO_FACT_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM ({PARSED_LINES_SQL}) WHERE NOT bad_month AND NOT bad_amount
"""

# Reference SQL (DuckDB) of the quarantine.
REJECTS_SQL = f"""
SELECT source_file, line_no, CASE WHEN bad_month THEN 'bad_month' ELSE 'bad_amount' END AS reason,
  month_text, amount_text
FROM ({PARSED_LINES_SQL}) WHERE bad_month OR bad_amount
"""

# Reference SQL (DuckDB) of the scenario timeline.
TIMELINE_SQL = f"""
SELECT month,
  CAST(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END) AS DECIMAL(38,6)) AS actual,
  CAST(sum(CASE WHEN scenario = 'PLAN' THEN amount END) AS DECIMAL(38,6)) AS plan,
  CASE WHEN bool_or(scenario = 'ACTUAL') AND bool_or(scenario = 'PLAN') THEN 'overlap'
       WHEN bool_or(scenario = 'ACTUAL') THEN 'actual' ELSE 'future_plan' END AS tag
FROM ({SCENARIO_FACT_SQL}) WHERE kind = 'TPV' AND scenario IN ('ACTUAL', 'PLAN') GROUP BY month
"""


def _over_fact(body: str, volume_only: bool = True) -> str:
    """Reference SQL body over the reference fact, as view ``v``."""
    cond = "WHERE kind = 'TPV'" if volume_only else ""
    return over("v", f"SELECT * FROM ({SCENARIO_FACT_SQL}) {cond}", body)


# Reference SQL (DuckDB) of the simple row-level jobs.
RENAME_SQL = _over_fact("""
SELECT source_file, line_no, CASE scenario WHEN 'FCST 6+6 v2' THEN 'FCST 6+6' WHEN 'FCST 3+9' THEN 'FCST 4+8'
  ELSE scenario END AS scenario, month, amount FROM v
""", volume_only=False)

CLEAR_OPEN_MONTH_SQL = _over_fact("""
SELECT source_file, line_no, scenario, month,
  CASE WHEN scenario = 'ACTUAL' AND month = 202609 THEN CAST(0 AS DECIMAL(28,6)) ELSE amount END AS amount FROM v
""", volume_only=False)

HORIZONS_SQL = _over_fact("""
SELECT v.source_file, v.line_no, v.scenario, v.month, v.amount
FROM v JOIN versions x ON v.scenario = x.version AND v.month >= x.first_month
""", volume_only=False)

BUSINESS_UNIT_SQL = _over_fact("""
, b AS (SELECT source_value, any_value(target_value) AS target_value FROM dimension_map
        WHERE dimension = 'bu_of_product' GROUP BY source_value)
SELECT source_file, line_no, product, bu, coalesce(bu, b.target_value, 'UNASSIGNED') AS bu_final,
  CASE WHEN bu IS NOT NULL THEN 'stated' WHEN b.target_value IS NOT NULL THEN 'product' ELSE 'default' END AS bu_source
FROM v LEFT JOIN b ON v.product = b.source_value
""", volume_only=False)

PORTFOLIO_SQL = """
WITH l AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no,
             nullif(nullif(upper(trim(portfolio)), ''), '-') AS p,
             nullif(nullif(upper(trim(portfolio_alt)), ''), '-') AS s FROM tpv_rows)
SELECT source_file, line_no,
  CASE WHEN p = 'TTP' THEN 'TTP' WHEN contains(p, 'HUNT') THEN 'HUNTING' WHEN starts_with(p, 'BS') THEN 'BS'
       ELSE s END AS portfolio_group
FROM l
"""

FIRST_SERIES_SQL = _over_fact("""
SELECT scenario, channel, month, amount, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY scenario, channel, month ORDER BY source_file, line_no) AS rn FROM v)
WHERE rn = 1
""")

TRAILING_SQL = _over_fact("""
SELECT scenario, month, CAST(sum(amount) AS DECIMAL(38,6)) AS amount FROM v
WHERE month BETWEEN 202509 AND 202608 AND month % 100 <> 1 GROUP BY ALL
""")

SLICE_SQL = _over_fact("""
SELECT source_file, line_no, scenario, month, channel, method, segment, amount FROM v
WHERE scenario IN ('ACTUAL', 'PLAN') AND (method IN ('PIX', 'CREDIT') OR method IS NULL)
  AND month BETWEEN 202501 AND 202606
""")

DENSIFY_SQL = _over_fact("""
, months AS (SELECT DISTINCT m FROM (
      SELECT CAST(strftime(d, '%Y%m') AS INT) AS m
      FROM range(DATE '2024-01-01', DATE '2026-10-01', INTERVAL 1 MONTH) t(d)
      UNION SELECT month FROM v)),
series AS (SELECT DISTINCT scenario, channel FROM v),
sums AS (SELECT scenario, channel, month, sum(amount) AS amount FROM v GROUP BY ALL)
SELECT s.scenario, s.channel, m.m AS month,
  CAST(CASE WHEN x.month IS NULL THEN 0 ELSE x.amount END AS DECIMAL(38,6)) AS amount, x.month IS NULL AS filled
FROM series s CROSS JOIN months m
LEFT JOIN sums x ON s.scenario = x.scenario AND s.channel IS NOT DISTINCT FROM x.channel AND m.m = x.month
""")

FILL_SERIES_SQL = _over_fact("""
, sums AS (SELECT scenario, channel, month, CAST(sum(amount) AS DECIMAL(38,6)) AS amount FROM v
           WHERE month BETWEEN 202601 AND 202612 AND scenario IN ('ACTUAL', 'PLAN') GROUP BY ALL),
live AS (SELECT * FROM sums WHERE scenario = 'ACTUAL'),
dflt AS (SELECT * FROM sums WHERE scenario = 'PLAN'),
n AS (SELECT count(DISTINCT coalesce(channel, chr(0))) AS k FROM live)
SELECT channel, month, amount, 'live' AS origin FROM live WHERE (SELECT k FROM n) >= 4
UNION ALL
SELECT channel, month, amount, 'default' AS origin FROM dflt
WHERE (SELECT k FROM n) < 4 OR NOT EXISTS (SELECT 1 FROM live l WHERE l.channel IS NOT DISTINCT FROM dflt.channel)
""")

DOMAINS_SQL = _over_fact("""
, long AS (UNPIVOT (SELECT scenario, kind, bu, product, portfolio, channel, sub_channel, segment, lifecycle, method,
                           release_schema, financing_type, installments FROM v)
           ON COLUMNS(*) INTO NAME dimension VALUE value)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "C") AS INT) AS position
FROM (SELECT DISTINCT dimension, value FROM long WHERE value IS NOT NULL)
""", volume_only=False)

PROFILE_SQL = _over_fact("""
SELECT scenario, count(*) AS rows, count(*) - count(amount) AS null_amounts, min(month) AS first_month,
  max(month) AS last_month, list_sort(list_distinct(list(month))) AS months,
  CAST(coalesce(sum(CASE WHEN kind = 'TPV' THEN amount END), 0) AS DECIMAL(38,6)) AS total
FROM v GROUP BY scenario
""", volume_only=False)

CALENDAR_SQL = _over_fact("""
SELECT month, month // 100 AS year, 'Q' || CAST(((month % 100) - 1) // 3 + 1 AS VARCHAR) AS quarter,
  strftime(make_date(month // 100, month % 100, 1), '%m/%y') AS label_num,
  strftime(make_date(month // 100, month % 100, 1), '%b/%y') AS label_name,
  make_date(month // 100, month % 100, 1) AS first_day
FROM (SELECT DISTINCT month FROM v)
""", volume_only=False)

METHOD_FACT_SQL = _over_fact("""
SELECT * FROM (
  SELECT scenario, month, product, portfolio, method, CAST(round_even(sum(amount), 2) AS DECIMAL(38,2)) AS amount
  FROM v WHERE method IS NOT NULL GROUP BY ALL)
WHERE amount IS NOT NULL AND amount <> 0
""")

CUBE_SQL = _over_fact("""
, g AS (SELECT scenario, month, bu, segment, product, method, channel, portfolio, sum(amount) AS amount,
               GROUPING(bu, segment, product, method, channel, portfolio) AS gid
        FROM v GROUP BY GROUPING SETS ((scenario, month), (scenario, month, bu), (scenario, month, segment),
          (scenario, month, product), (scenario, month, method), (scenario, month, channel),
          (scenario, month, portfolio), (scenario, month, bu, segment), (scenario, month, bu, method),
          (scenario, month, segment, method)))
SELECT scenario, month,
  CASE gid WHEN 63 THEN 'total' WHEN 31 THEN 'bu' WHEN 47 THEN 'segment' WHEN 55 THEN 'product'
    WHEN 59 THEN 'method' WHEN 61 THEN 'channel' WHEN 62 THEN 'portfolio' WHEN 15 THEN 'bu_segment'
    WHEN 27 THEN 'bu_method' WHEN 43 THEN 'segment_method' END AS breakdown,
  CASE gid WHEN 63 THEN NULL WHEN 31 THEN bu WHEN 47 THEN segment WHEN 55 THEN product WHEN 59 THEN method
    WHEN 61 THEN channel WHEN 62 THEN portfolio WHEN 15 THEN bu WHEN 27 THEN bu WHEN 43 THEN segment END AS key1,
  CASE gid WHEN 15 THEN segment WHEN 27 THEN method WHEN 43 THEN method END AS key2,
  CAST(amount AS DECIMAL(38,6)) AS amount
FROM g
WHERE gid = 63 OR (CASE gid WHEN 31 THEN bu WHEN 47 THEN segment WHEN 55 THEN product WHEN 59 THEN method
    WHEN 61 THEN channel WHEN 62 THEN portfolio WHEN 15 THEN bu WHEN 27 THEN bu WHEN 43 THEN segment END) IS NOT NULL
  AND (gid NOT IN (15, 27, 43) OR (CASE gid WHEN 15 THEN segment ELSE method END) IS NOT NULL)
""")

SPLICE_SQL = _over_fact("""
, ver AS (SELECT version, actual_months FROM versions
          WHERE actual_months > 0 AND version IN (SELECT scenario FROM v WHERE month BETWEEN 202601 AND 202612)),
rows AS (
  SELECT x.version, v.*, 'actual' AS source FROM v JOIN ver x
    ON v.scenario = 'ACTUAL' AND v.month BETWEEN 202601 AND 202600 + x.actual_months
  UNION ALL
  SELECT x.version, v.*, 'forecast' AS source FROM v JOIN ver x
    ON v.scenario = x.version AND v.month BETWEEN 202601 + x.actual_months AND 202612)
SELECT version, month, bu, segment, product, method, channel, portfolio, source,
  CAST(sum(amount) AS DECIMAL(38,6)) AS amount
FROM rows GROUP BY ALL
""")

REBUILD_CUBE_SQL = _over_fact("""
, f AS (SELECT * FROM v WHERE scenario = 'FCST 6+6 v2'),
g AS (
  SELECT 'total' AS breakdown, NULL AS key, month, sum(amount) AS amount FROM f GROUP BY month
  UNION ALL SELECT 'bu', bu, month, sum(amount) FROM f WHERE bu IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'segment', segment, month, sum(amount) FROM f WHERE segment IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'product', product, month, sum(amount) FROM f WHERE product IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'method', method, month, sum(amount) FROM f WHERE method IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'channel', channel, month, sum(amount) FROM f
            WHERE channel IS NOT NULL AND channel <> 'RESELLERS' GROUP BY ALL
  UNION ALL SELECT 'portfolio', portfolio, month, sum(amount) FROM f WHERE portfolio IS NOT NULL GROUP BY ALL),
r AS (SELECT breakdown, key, month, CAST(coalesce(round_even(amount, 0), 0) AS BIGINT) AS amount FROM g)
SELECT 'FCST 6+6 v2' AS scenario, breakdown, key, month, amount FROM r
QUALIFY breakdown = 'total' OR max(abs(amount)) OVER (PARTITION BY breakdown, key) <> 0
""")

UPSERT_SQL = _over_fact("""
SELECT * FROM v WHERE scenario <> 'PLAN'
UNION ALL
SELECT * FROM v WHERE scenario = 'PLAN' AND month >= 202601
""", volume_only=False)

LATEST_SNAPSHOTS_SQL = """
WITH r AS (SELECT DISTINCT ON (snapshot_id, row_number) * FROM sheet_rows),
best AS (SELECT sheet, arg_max(snapshot_id, (exported_at, snapshot_id)) AS snapshot_id FROM r GROUP BY sheet)
SELECT r.sheet, r.snapshot_id, r.exported_at, r.row_number, r.row_json FROM r JOIN best USING (sheet, snapshot_id)
"""
