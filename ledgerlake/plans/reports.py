"""Channel reports: manual overrides over computed figures and the
Portuguese-locale export of the actual-volume matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import SUM_TYPE, ratio
from ledgerlake.plans.scenarios import volume
from ledgerlake.plans.variance import ACTUAL, PLAN, YEAR, month_columns, pivot_rows
from ledgerlake.session import bounded_broadcast, cut_lineage, job_dir
from ledgerlake.sources.sinks import write_delimited
from ledgerlake.sources.tables import read_table


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """The latest entry per channel, metric and month."""
    return overrides.groupBy("channel", "metric", "month").agg(
        F.max_by(F.struct("value", "attainment"), "entered_at").alias("o")
    ).select("channel", "metric", "month", "o.value", "o.attainment")


def with_overrides(computed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace computed actual and attainment by manual entries, column by column.

    A volume override replaces ``actual`` only; attainment has its own override.
    """
    latest = latest_overrides(overrides)
    vol = latest.where((F.col("metric") == "volume") & F.col("value").isNotNull()).select(
        F.col("channel").alias("_vc"), F.col("month").alias("_vm"), F.col("value").alias("_v"))
    att = latest.where((F.col("metric") == "attainment") & F.col("attainment").isNotNull()).select(
        F.col("channel").alias("_ac"), F.col("month").alias("_am"), F.col("attainment").alias("_a"))
    j = computed.join(bounded_broadcast(vol), (F.col("channel") == F.col("_vc")) & (F.col("month") == F.col("_vm")), "left") \
        .join(bounded_broadcast(att), (F.col("channel") == F.col("_ac")) & (F.col("month") == F.col("_am")), "left")
    return j.select(
        "channel", "month",
        F.coalesce(F.col("_v").cast(SUM_TYPE), F.col("actual")).alias("actual"),
        "plan",
        F.coalesce("_a", "attainment").alias("attainment"),
        (F.col("_v").isNotNull() | F.col("_a").isNotNull()).alias("overridden"),
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actual, plan and attainment per channel with manual overrides."""
    rows = volume(spark, data_dir, ["channel"], [ACTUAL, PLAN]).where(F.col("scenario").isin(ACTUAL, PLAN))
    computed = rows.groupBy("channel", "month").agg(
        F.sum(F.when(F.col("scenario") == ACTUAL, F.col("amount"))).cast(SUM_TYPE).alias("actual"),
        F.sum(F.when(F.col("scenario") == PLAN, F.col("amount"))).cast(SUM_TYPE).alias("plan"),
    ).withColumn("attainment", ratio(F.col("actual"), F.col("plan")))
    return with_overrides(computed, read_table(spark, data_dir, "overrides"))


def ptbr_millions(value: Column) -> Column:
    """A value in millions, rounded half up to one decimal, written ``1.234.567,8``."""
    # rounded before the division, whose result Spark rounds itself
    scaled = F.round(value, -5) / F.lit(1_000_000)
    return F.when(value.isNull(), F.lit("")).otherwise(F.translate(F.format_number(scaled, 1), ",.", ".,"))


def locale_report(rows: DataFrame, year: int) -> DataFrame:
    """Channel by month report of actual volume, in millions, for pt-BR spreadsheets."""
    m = pivot_rows(rows, year).where(F.col("level").isin("total", "channel"))
    names = [n for n, _ in month_columns(year)]
    label = F.when(F.col("level") == "total", "TOTAL").otherwise(F.coalesce("channel", F.lit("")))
    return m.select(
        label.alias("channel"), *[ptbr_millions(F.col(n)).alias(n) for n in names],
        (F.col("level") == "total").alias("_last"),
    ).orderBy("_last", "channel").drop("_last")


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel by month actual volume in millions for pt-BR spreadsheets, written as one ``;`` file."""
    rep = cut_lineage(locale_report(volume(spark, data_dir, ["channel", "product"], [ACTUAL]), YEAR))
    write_delimited(rep, job_dir(spark, "report_export", data_dir) + "/report", ";", single_file=True)
    return rep


# Reference SQL (DuckDB) of the overrides report.
OVERRIDES_SQL = """
WITH v AS (SELECT * FROM ({fact}) WHERE kind = 'TPV' AND scenario IN ('ACTUAL', 'PLAN')),
c AS (SELECT channel, month, CAST(sum(CASE WHEN scenario = 'ACTUAL' THEN amount END) AS DECIMAL(38,6)) AS actual,
        CAST(sum(CASE WHEN scenario = 'PLAN' THEN amount END) AS DECIMAL(38,6)) AS plan FROM v GROUP BY ALL),
o AS (SELECT channel, metric, month, arg_max_null(value, entered_at) AS value, arg_max_null(attainment, entered_at) AS att
      FROM overrides GROUP BY ALL)
SELECT c.channel, c.month, coalesce(CAST(ov.value AS DECIMAL(38,6)), c.actual) AS actual, c.plan,
  coalesce(oa.att, CASE WHEN c.plan <> 0 THEN CAST(c.actual AS DOUBLE) / CAST(c.plan AS DOUBLE) END) AS attainment,
  ov.value IS NOT NULL OR oa.att IS NOT NULL AS overridden
FROM c
LEFT JOIN o ov ON ov.metric = 'volume' AND ov.value IS NOT NULL AND ov.channel = c.channel AND ov.month = c.month
LEFT JOIN o oa ON oa.metric = 'attainment' AND oa.att IS NOT NULL AND oa.channel = c.channel AND oa.month = c.month
"""


def overrides_sql() -> str:
    from ledgerlake.plans.scenarios import SCENARIO_FACT_SQL

    return OVERRIDES_SQL.format(fact=SCENARIO_FACT_SQL)


def _ptbr_sql(col: str) -> str:
    scaled = f"sign({col}) * floor(abs(CAST({col} AS DOUBLE)) / 100000 + 0.5) / 10 + 0.0"
    return (f"CASE WHEN {col} IS NULL THEN '' ELSE "
            f"translate(format('{{:,.1f}}', CAST({scaled} AS DOUBLE)), ',.', '.,') END AS {col}")


def report_sql() -> str:
    """Reference SQL (DuckDB) of the locale report (rows in any order)."""
    from ledgerlake.plans.variance import PIVOT_MATRIX_SQL

    months = [f"m{m:02d}" for m in range(1, 13)]
    return f"""
SELECT CASE WHEN level = 'total' THEN 'TOTAL' ELSE coalesce(channel, '') END AS channel,
  {", ".join(_ptbr_sql(m) for m in months)}
FROM ({PIVOT_MATRIX_SQL}) WHERE level IN ('total', 'channel')
"""
