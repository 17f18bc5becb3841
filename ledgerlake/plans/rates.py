"""Take-rate jobs: resolve a rate per segment, product and method, project
revenue as volume times rate, and test revenue against rate overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import SUM_TYPE, ratio
from ledgerlake.operators.rates import attach_rates
from ledgerlake.plans.scenarios import volume
from ledgerlake.plans.variance import FORECAST, PLAN, YEAR, _in_year, last_actual_month, periods
from ledgerlake.session import bounded_broadcast, cut_lineage, job_dir
from ledgerlake.sources.tables import read_table

COMBO = ["segment", "product", "method"]


def resolve_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A take rate and its fallback tier for every combination in the fact."""
    combos = volume(spark, data_dir, COMBO).select(*COMBO).distinct()
    return attach_rates(combos, read_table(spark, data_dir, "rates")).select(*COMBO, "rate", "tier")


def revenue(rows: DataFrame, by: list[str], rate_col: str = "rate") -> DataFrame:
    """Volume, revenue (volume times rate) and implied take rate per group."""
    g = rows.groupBy(*by).agg(
        F.sum("amount").cast(SUM_TYPE).alias("volume"),
        F.sum(F.col("amount").cast("double") * F.col(rate_col)).alias("revenue"),
    )
    return g.withColumn("take_rate", ratio(F.col("revenue"), F.col("volume")))


def project_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected 2026 revenue per scenario and segment."""
    rows = volume(spark, data_dir, COMBO).where(_in_year(YEAR))
    rated = attach_rates(rows, read_table(spark, data_dir, "rates"))
    return revenue(rated, ["scenario", "segment"]).select("scenario", "segment", "volume", "revenue", "take_rate")


# Rate overrides by segment and method (a what-if grid).
RATE_OVERRIDES = [("SMB", "CREDIT", 0.03), ("LONG TAIL", "PIX", 0.004)]


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-go revenue of the forecast and the plan under stored and overridden rates."""
    rows = cut_lineage(volume(spark, data_dir, COMBO))
    ytg = periods(YEAR, last_actual_month(rows, YEAR))["YTG"]
    scoped = rows.where(F.col("scenario").isin(FORECAST, PLAN))
    scoped = scoped.where(F.col("month").between(*ytg)) if ytg else scoped.where(F.lit(False))
    rated = attach_rates(scoped, read_table(spark, data_dir, "rates"))
    grid = spark.createDataFrame(RATE_OVERRIDES, "o_segment string, o_method string, o_rate double")
    j = rated.join(F.broadcast(grid), (F.col("segment") == F.col("o_segment")) & (F.col("method") == F.col("o_method")), "left")
    j = j.withColumn("rate_override", F.coalesce("o_rate", "rate"))
    g = j.groupBy("scenario").agg(
        F.sum("amount").cast(SUM_TYPE).alias("volume"),
        F.sum(F.col("amount").cast("double") * F.col("rate")).alias("revenue_base"),
        F.sum(F.col("amount").cast("double") * F.col("rate_override")).alias("revenue_override"),
    )
    return g.select("scenario", "volume", "revenue_base", "revenue_override",
                    ratio(F.col("revenue_base"), F.col("volume")).alias("rate_base"),
                    ratio(F.col("revenue_override"), F.col("volume")).alias("rate_override"))


def _over_volume_2026(body: str) -> str:
    from ledgerlake.plans.scenarios import SCENARIO_FACT_SQL

    return f"WITH v AS (SELECT * FROM ({SCENARIO_FACT_SQL}) WHERE kind = 'TPV'), {body}"


REVENUE_LEVEL, VOLUME_SLUG = "A Gross Revenue", "kpi_tpv"


def take_rates(cube: DataFrame, slug_map: DataFrame) -> DataFrame:
    """Revenue over volume per segment, product and method, and per segment and method for any product (NULL).

    A rate without positive volume is 0, which means unknown.
    """
    clean = lambda c: F.nullif(F.upper(F.trim(c)), F.lit("")).alias(c)
    revenue_slugs = slug_map.where((F.col("slug_class") == "line") & (F.col("level1") == REVENUE_LEVEL)).select("slug")
    rows = cube.join(bounded_broadcast(revenue_slugs.withColumn("is_revenue", F.lit(True))), "slug", "left").where(
        F.col("is_revenue") | (F.col("slug") == VOLUME_SLUG)).select(
        clean("segment"), clean("operation_product").alias("product"), clean("method"), "is_revenue", "amount")
    part = lambda hit: F.sum(F.when(hit, F.col("amount")))
    sums = rows.where("segment is not null and method is not null").groupBy(*COMBO).agg(
        part(F.col("is_revenue")).alias("revenue"), part(F.col("is_revenue").isNull()).alias("volume"))
    # Every row counts for any product, and for its own if it has one.
    both = sums.select("segment", "method", F.explode(F.array_compact(F.array(
        F.struct(F.lit(None).cast("string").alias("product")), F.when(F.col("product").isNotNull(), F.struct("product"))))).alias("p"),
        "revenue", "volume")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(c)
    g = both.groupBy("segment", F.col("p.product").alias("product"), "method").agg(total("revenue"), total("volume"))
    return g.withColumn("rate", ratio(F.col("revenue"), F.col("volume"), nonpositive_zero=True))


def derive_take_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewed take-rate table from the long P&L cube, written for later revenue projections."""
    rates = cut_lineage(take_rates(read_table(spark, data_dir, "pnl_cube"), read_table(spark, data_dir, "slug_map")))
    rates.select(*COMBO, "rate").write.mode("overwrite").parquet(job_dir(spark, "take_rates", data_dir) + "/rates")
    return rates


# Reference SQL (DuckDB) of the derived take rates.
TAKE_RATES_SQL = f"""
WITH r AS (
  SELECT nullif(upper(trim(segment)), '') AS segment, nullif(upper(trim(operation_product)), '') AS product,
    nullif(upper(trim(method)), '') AS method, amount,
    slug IN (SELECT slug FROM slug_map WHERE slug_class = 'line' AND level1 = '{REVENUE_LEVEL}') AS is_revenue
  FROM pnl_cube WHERE slug = '{VOLUME_SLUG}'
    OR slug IN (SELECT slug FROM slug_map WHERE slug_class = 'line' AND level1 = '{REVENUE_LEVEL}')),
k AS (SELECT * FROM r WHERE segment IS NOT NULL AND method IS NOT NULL),
g AS (
  SELECT segment, product, method, is_revenue, amount FROM k WHERE product IS NOT NULL
  UNION ALL SELECT segment, NULL, method, is_revenue, amount FROM k)
SELECT segment, product, method, CAST(coalesce(sum(amount) FILTER (is_revenue), 0) AS DECIMAL(38,6)) AS revenue,
  CAST(coalesce(sum(amount) FILTER (NOT is_revenue), 0) AS DECIMAL(38,6)) AS volume,
  CASE WHEN coalesce(sum(amount) FILTER (NOT is_revenue), 0) > 0
    THEN CAST(coalesce(sum(amount) FILTER (is_revenue), 0) AS DOUBLE) / CAST(sum(amount) FILTER (NOT is_revenue) AS DOUBLE) ELSE 0 END AS rate
FROM g GROUP BY segment, product, method
"""

# Reference SQL (DuckDB) of the rate fallback, as a lateral lookup per combination.
_RATE_LOOKUP = """
pos AS (SELECT DISTINCT segment, product, method, CAST(rate AS DOUBLE) AS rate FROM rates WHERE rate > 0),
prio AS (SELECT * FROM (VALUES ('SMB', 1), ('LONG TAIL', 2), ('KEY ACCOUNTS', 3), ('ENTERPRISE', 4)) t(segment, k)),
tiers AS (
  SELECT c.segment, c.product, c.method,
    (SELECT rate FROM pos p WHERE p.segment = c.segment AND p.product = c.product AND p.method = c.method) AS r1,
    (SELECT rate FROM pos p WHERE p.segment = c.segment AND p.product IS NULL AND p.method = c.method) AS r2,
    CASE WHEN c.segment IS NULL THEN coalesce(
      (SELECT avg(rate) FROM pos p WHERE p.product = c.product AND p.method = c.method),
      (SELECT avg(rate) FROM pos p WHERE p.product IS NULL AND p.method = c.method)) END AS r3,
    coalesce(
      (SELECT rate FROM pos p JOIN prio USING (segment) WHERE p.product = c.product AND p.method = c.method
       ORDER BY prio.k LIMIT 1),
      (SELECT rate FROM pos p JOIN prio USING (segment) WHERE p.product IS NULL AND p.method = c.method
       ORDER BY prio.k LIMIT 1)) AS r4
  FROM combos c),
resolved AS (
  SELECT segment, product, method, coalesce(r1, r2, r3, r4, 0.0) AS rate,
    CAST(CASE WHEN r1 IS NOT NULL THEN 1 WHEN r2 IS NOT NULL THEN 2 WHEN r3 IS NOT NULL THEN 3
              WHEN r4 IS NOT NULL THEN 4 ELSE 5 END AS INT) AS tier
  FROM tiers)
"""

RESOLVE_RATES_SQL = _over_volume_2026(f"""
combos AS (SELECT DISTINCT segment, product, method FROM v), {_RATE_LOOKUP}
SELECT * FROM resolved
""")

PROJECT_REVENUE_SQL = _over_volume_2026(f"""
combos AS (SELECT DISTINCT segment, product, method FROM v), {_RATE_LOOKUP}
, g AS (SELECT v.scenario, v.segment, CAST(sum(v.amount) AS DECIMAL(38,6)) AS volume,
          sum(CAST(v.amount AS DOUBLE) * r.rate) AS revenue
        FROM v JOIN resolved r ON v.segment IS NOT DISTINCT FROM r.segment AND v.product IS NOT DISTINCT FROM r.product
          AND v.method IS NOT DISTINCT FROM r.method
        WHERE v.month BETWEEN 202601 AND 202612 GROUP BY ALL)
SELECT scenario, segment, volume, revenue,
  CASE WHEN volume <> 0 THEN revenue / CAST(volume AS DOUBLE) END AS take_rate FROM g
""")

RATE_SENSITIVITY_SQL = _over_volume_2026(f"""
combos AS (SELECT DISTINCT segment, product, method FROM v), {_RATE_LOOKUP}
, l AS (SELECT max(month) AS last FROM v WHERE scenario = 'ACTUAL' AND amount IS NOT NULL
        AND month BETWEEN 202601 AND 202612),
o AS (SELECT * FROM (VALUES ('SMB', 'CREDIT', 0.03), ('LONG TAIL', 'PIX', 0.004)) t(segment, method, rate)),
x AS (SELECT v.scenario, v.amount, r.rate AS base, coalesce(o.rate, r.rate) AS over
      FROM v CROSS JOIN l
      JOIN resolved r ON v.segment IS NOT DISTINCT FROM r.segment AND v.product IS NOT DISTINCT FROM r.product
        AND v.method IS NOT DISTINCT FROM r.method
      LEFT JOIN o ON o.segment = v.segment AND o.method = v.method
      WHERE v.scenario IN ('FCST 6+6 v2', 'PLAN') AND l.last < 202612
        AND v.month BETWEEN l.last + 1 AND 202612),
g AS (SELECT scenario, CAST(sum(amount) AS DECIMAL(38,6)) AS volume, sum(CAST(amount AS DOUBLE) * base) AS revenue_base,
        sum(CAST(amount AS DOUBLE) * over) AS revenue_override FROM x GROUP BY scenario)
SELECT scenario, volume, revenue_base, revenue_override,
  CASE WHEN volume <> 0 THEN revenue_base / CAST(volume AS DOUBLE) END AS rate_base,
  CASE WHEN volume <> 0 THEN revenue_override / CAST(volume AS DOUBLE) END AS rate_override
FROM g
""")
