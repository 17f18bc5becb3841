"""P&L detail jobs over the long P&L cube (``pnl_cube``) and its slug map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import SUM_TYPE
from ledgerlake.operators.pnl import check_unique_key
from ledgerlake.plans.refsql import over
from ledgerlake.session import BROADCAST_MAX_ROWS
from ledgerlake.sources.tables import read_table

DETAIL_DIMS = [
    "month", "month_date", "sub_bu", "portfolio", "portfolio_group", "slug", "operation_product", "method",
    "tap_type", "segment", "buyer_segment", "seller_segment", "channel", "processor", "financing_type",
]
SLUG_COLUMNS = ["slug_class", "code", "name", "level1", "level2", "level3", "note"]

# Tax slugs measuring the same cost two ways; a basis counts one of them.
TAX_SLUGS = {"economic": "tax_economic", "accounting": "tax_accounting"}


def group_portfolio(portfolio: Column) -> Column:
    """Portfolio group, case-sensitive, first rule wins."""
    return (
        F.when(portfolio.contains("ACQ"), F.lit("ACQUISITION"))
        .when(portfolio.contains("ENG"), F.lit("LEGACY"))
        .when(portfolio == "NA NA", F.lit("LEGACY"))
        .when(portfolio.isNull() | (F.trim(portfolio) == ""), F.lit("LEGACY"))
        .otherwise(portfolio)
    )


def detail(cube: DataFrame, slug_map: DataFrame, since: int) -> DataFrame:
    """Monthly detail: sum by month and dimensions, portfolio group, slug class."""
    map_rows = check_unique_key(slug_map, "slug", "slug_map")
    rows = cube.where(F.col("month") >= since).withColumn("portfolio_group", group_portfolio(F.col("portfolio")))
    g = rows.groupBy(*DETAIL_DIMS).agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    m = slug_map.select(F.col("slug").alias("_slug"), *[F.col(c).alias(f"_m_{c}") for c in SLUG_COLUMNS],
                        F.lit(True).alias("_known"))
    m = F.broadcast(m) if map_rows <= BROADCAST_MAX_ROWS else m
    j = g.join(m, F.col("slug") == F.col("_slug"), "left")
    fallback = {"slug_class": F.lit("review"), "code": F.lit("Z.99.99"), "name": F.col("slug"), "note": F.lit("unmapped")}
    cols = [
        F.when(F.col("_known").isNotNull(), F.col(f"_m_{c}")).otherwise(fallback.get(c, F.lit(None).cast("string"))).alias(c)
        for c in SLUG_COLUMNS
    ]
    return j.select(*DETAIL_DIMS, "amount", *cols)


def pnl_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly P&L detail of the long cube from 2024-01, with portfolio groups and slug classes."""
    return detail(read_table(spark, data_dir, "pnl_cube"), read_table(spark, data_dir, "slug_map"), 202401)


def detail_lines(det: DataFrame, basis: str) -> DataFrame:
    """Line slugs counting one tax basis."""
    other = [s for b, s in TAX_SLUGS.items() if b != basis]
    return det.where((F.col("slug_class") == "line") & ~F.col("slug").isin(*other))


def level_margins(lines: DataFrame, dims: list[str]) -> DataFrame:
    """Level totals and the running margin by level1 text, NULL level last."""
    g = lines.groupBy(*dims, "level1").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    w = Window.partitionBy(*dims).orderBy(F.col("level1").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("cumulative", F.sum(F.coalesce("amount", F.lit(0))).over(w).cast(SUM_TYPE))


def pnl_detail_margins(spark: SparkSession, data_dir: str, basis: str = "economic") -> DataFrame:
    """Margin-level totals and running margin per month, sub-BU and portfolio group (one tax basis)."""
    det = pnl_detail(spark, data_dir)
    return level_margins(detail_lines(det, basis), ["month", "sub_bu", "portfolio_group"]).select(
        "month", "sub_bu", "portfolio_group", "level1", "amount", "cumulative")


def reconcile_detail(det: DataFrame, basis: str) -> DataFrame:
    """Each control slug against all lines up to its level (NULL last), with the review total.

    Controls stand among the lines in level order, so a level needs no lines of its own.
    """
    dims = ["month", "sub_bu"]
    lines = detail_lines(det, basis).groupBy(*dims, "level1").agg(F.sum("amount").alias("line"))
    controls = det.where(F.col("slug_class") == "control").groupBy(*dims, "slug", "level1").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("control"))
    up_to = Window.partitionBy(*dims).orderBy(F.col("level1").asc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = controls.unionByName(lines, allowMissingColumns=True).withColumn(
        "cumulative", F.coalesce(F.sum("line").over(up_to), F.lit(0)).cast(SUM_TYPE))
    review = det.where(F.col("slug_class") == "review").groupBy(*dims).agg(F.sum("amount").alias("review_total"))
    return placed.where(F.col("slug").isNotNull()).join(review, dims, "left").select(
        *dims, "slug", "level1", "control", "cumulative",
        (F.col("control") - F.col("cumulative")).cast(SUM_TYPE).alias("gap"),
        F.coalesce("review_total", F.lit(0)).cast(SUM_TYPE).alias("review_total"))


def reconcile_detail_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each control slug against the margin of all lines up to its level, per month and sub-BU."""
    return reconcile_detail(pnl_detail(spark, data_dir), "economic")


# Reference SQL (DuckDB) of the P&L detail.
DETAIL_SQL = """
WITH g AS (
  SELECT month, month_date, sub_bu, portfolio,
    CASE WHEN contains(portfolio, 'ACQ') THEN 'ACQUISITION'
         WHEN contains(portfolio, 'ENG') THEN 'LEGACY'
         WHEN portfolio = 'NA NA' THEN 'LEGACY'
         WHEN portfolio IS NULL OR trim(portfolio) = '' THEN 'LEGACY'
         ELSE portfolio END AS portfolio_group,
    slug, operation_product, method, tap_type, segment, buyer_segment, seller_segment, channel, processor,
    financing_type, CAST(sum(amount) AS DECIMAL(38,6)) AS amount
  FROM pnl_cube WHERE month >= 202401 GROUP BY ALL)
SELECT g.*, coalesce(m.slug_class, 'review') AS slug_class,
  CASE WHEN m.slug IS NULL THEN 'Z.99.99' ELSE m.code END AS code,
  CASE WHEN m.slug IS NULL THEN g.slug ELSE m.name END AS name,
  m.level1, m.level2, m.level3,
  CASE WHEN m.slug IS NULL THEN 'unmapped' ELSE m.note END AS note
FROM g LEFT JOIN slug_map m ON g.slug = m.slug
"""


def _over_detail(body: str) -> str:
    return over("det", DETAIL_SQL, body)


# Reference SQL (DuckDB) of the detail margins (economic tax basis).
DETAIL_MARGINS_SQL = _over_detail("""
WITH g AS (SELECT month, sub_bu, portfolio_group, level1, CAST(sum(amount) AS DECIMAL(38,6)) AS amount
           FROM det WHERE slug_class = 'line' AND slug <> 'tax_accounting' GROUP BY ALL)
SELECT *, CAST(sum(coalesce(amount, 0)) OVER (PARTITION BY month, sub_bu, portfolio_group
  ORDER BY level1 COLLATE "C" NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS cumulative
FROM g
""")

RECONCILE_DETAIL_SQL = _over_detail("""
WITH l AS (SELECT * FROM det WHERE slug_class = 'line' AND slug <> 'tax_accounting'),
c AS (SELECT month, sub_bu, slug, level1, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS control
      FROM det WHERE slug_class = 'control' GROUP BY ALL),
m AS (SELECT c.month, c.sub_bu, c.slug, c.level1, c.control,
        CAST(coalesce(sum(l.amount), 0) AS DECIMAL(38,6)) AS cumulative
      FROM c LEFT JOIN l ON l.month = c.month AND l.sub_bu = c.sub_bu AND (c.level1 IS NULL OR l.level1 <= c.level1)
      GROUP BY ALL),
r AS (SELECT month, sub_bu, sum(amount) AS review_total FROM det WHERE slug_class = 'review' GROUP BY ALL)
SELECT m.*, CAST(m.control - m.cumulative AS DECIMAL(38,6)) AS gap,
  CAST(coalesce(r.review_total, 0) AS DECIMAL(38,6)) AS review_total
FROM m LEFT JOIN r ON r.month = m.month AND r.sub_bu = m.sub_bu
""")
