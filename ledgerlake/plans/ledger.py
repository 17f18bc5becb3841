"""Jobs over the versioned managerial ledger (``ledger``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions.calendar import quarter_label
from ledgerlake.functions.numbers import ratio
from ledgerlake.session import cut_lineage, job_dir
from ledgerlake.sources.sinks import publish_snapshot
from ledgerlake.sources.tables import read_table

EXTRACT_SCENARIOS = ["ACTUAL", "BUDGET 2026", "FCST 3+9", "FCST 6+6"]
EXTRACT_COLUMNS = [
    "scenario", "month", "year", "quarter", "bu", "macro_bu", "product",
    "pl_level1", "pl_level2", "pl_level3", "pl_level4", "pl_level5",
    "mgmt_level1", "mgmt_level2", "mgmt_level3", "mgmt_level4", "ebit_tag", "amount",
]


def extract(ledger: DataFrame, scenarios: list[str], currency: str, country: str, since: int) -> DataFrame:
    """Filtered ledger rows with a quarter; equal rows (amount included) appear once."""
    rows = ledger.where(
        F.col("scenario").isin(*scenarios) & (F.col("currency") == currency)
        & (F.col("country") == country) & (F.col("month") >= since)
    )
    out = rows.select(
        *[c for c in EXTRACT_COLUMNS if c not in ("quarter", "amount")],
        quarter_label("month").alias("quarter"),
        F.coalesce("amount", F.lit(0).cast(DecimalType(18, 2))).alias("amount"),
    )
    return out.select(*EXTRACT_COLUMNS).distinct()


def pnl_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered ledger extract with quarters, published as a snapshot with refresh time and row count."""
    path = job_dir(spark, "pnl_extract", data_dir)
    rows = extract(read_table(spark, data_dir, "ledger"), EXTRACT_SCENARIOS, "LC", "BR", 202501)
    snap = cut_lineage(rows)
    publish_snapshot(snap, path)
    return snap


def ledger_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against BUDGET 2026 per country, month and top P&L level (local currency, 2026)."""
    rows = read_table(spark, data_dir, "ledger").where(
        (F.col("currency") == "LC") & F.col("month").between(202601, 202612)
        & F.col("scenario").isin("ACTUAL", "BUDGET 2026"))
    money = DecimalType(38, 2)
    g = rows.groupBy("country", "month", "pl_level1").agg(
        F.coalesce(F.sum(F.when(F.col("scenario") == "ACTUAL", F.col("amount"))), F.lit(0)).cast(money).alias("actual"),
        F.coalesce(F.sum(F.when(F.col("scenario") == "BUDGET 2026", F.col("amount"))), F.lit(0)).cast(money).alias("budget"),
    )
    return g.select("country", "month", "pl_level1", "actual", "budget",
                    (F.col("actual") - F.col("budget")).cast(money).alias("gap"),
                    ratio(F.col("actual"), F.col("budget")).alias("attainment"))


# Reference SQL (DuckDB) of the ledger extract.
EXTRACT_SQL = """
SELECT DISTINCT scenario, month, year, 'Q' || CAST(((month % 100) - 1) // 3 + 1 AS VARCHAR) AS quarter,
  bu, macro_bu, product, pl_level1, pl_level2, pl_level3, pl_level4, pl_level5,
  mgmt_level1, mgmt_level2, mgmt_level3, mgmt_level4, ebit_tag,
  CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS amount
FROM ledger
WHERE scenario IN ('ACTUAL', 'BUDGET 2026', 'FCST 3+9', 'FCST 6+6') AND currency = 'LC' AND country = 'BR'
  AND month >= 202501
"""

# Reference SQL (DuckDB) of actual against budget.
LEDGER_VARIANCE_SQL = """
WITH g AS (
  SELECT country, month, pl_level1,
    CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS DECIMAL(38,2)) AS actual,
    CAST(coalesce(sum(CASE WHEN scenario = 'BUDGET 2026' THEN amount END), 0) AS DECIMAL(38,2)) AS budget
  FROM ledger
  WHERE currency = 'LC' AND month BETWEEN 202601 AND 202612 AND scenario IN ('ACTUAL', 'BUDGET 2026')
  GROUP BY ALL)
SELECT country, month, pl_level1, actual, budget, CAST(actual - budget AS DECIMAL(38,2)) AS gap,
  CASE WHEN budget <> 0 THEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) END AS attainment
FROM g
"""


def line_variance(ledger: DataFrame, year: int, currency: str = "LC",
                  actual: str = "ACTUAL", budget: str = "BUDGET 2026") -> DataFrame:
    """Actual against budget down the P&L hierarchy: levels 1 to 3 with subtotals.

    One aggregation over grouping sets; ``node_level`` tells a subtotal from a
    NULL level value.
    """
    money = DecimalType(38, 2)
    rows = ledger.where(
        (F.col("currency") == currency) & F.col("month").between(year * 100 + 1, year * 100 + 12)
        & F.col("scenario").isin(actual, budget))
    keys = ["country", "month", "pl_level1", "pl_level2", "pl_level3"]
    sets = [keys[:3], keys[:4], keys]
    g = rows.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(
        F.coalesce(F.sum(F.when(F.col("scenario") == actual, F.col("amount"))), F.lit(0)).cast(money).alias("actual"),
        F.coalesce(F.sum(F.when(F.col("scenario") == budget, F.col("amount"))), F.lit(0)).cast(money).alias("budget"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).otherwise(1).cast("int")
    return g.select("country", "month", level.alias("node_level"), "pl_level1", "pl_level2", "pl_level3",
                    "actual", "budget", (F.col("actual") - F.col("budget")).cast(money).alias("gap"),
                    ratio(F.col("actual"), F.col("budget")).alias("attainment"))


def ledger_line_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against BUDGET 2026 per country and month down P&L levels 1 to 3, with subtotals."""
    return line_variance(read_table(spark, data_dir, "ledger"), 2026)


# Reference SQL (DuckDB) of the hierarchical variance.
LINE_VARIANCE_SQL = """
WITH g AS (
  SELECT country, month, pl_level1, pl_level2, pl_level3, GROUPING(pl_level1, pl_level2, pl_level3) AS gid,
    CAST(coalesce(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END), 0) AS DECIMAL(38,2)) AS actual,
    CAST(coalesce(sum(CASE WHEN scenario = 'BUDGET 2026' THEN amount END), 0) AS DECIMAL(38,2)) AS budget
  FROM ledger WHERE currency = 'LC' AND month BETWEEN 202601 AND 202612 AND scenario IN ('ACTUAL', 'BUDGET 2026')
  GROUP BY GROUPING SETS ((country, month, pl_level1), (country, month, pl_level1, pl_level2),
    (country, month, pl_level1, pl_level2, pl_level3)))
SELECT country, month, CAST(CASE gid WHEN 0 THEN 3 WHEN 1 THEN 2 ELSE 1 END AS INT) AS node_level,
  pl_level1, pl_level2, pl_level3, actual, budget, CAST(actual - budget AS DECIMAL(38,2)) AS gap,
  CASE WHEN budget <> 0 THEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) END AS attainment
FROM g
"""
