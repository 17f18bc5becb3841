"""Activity and load-quality jobs over the wide fact (``ue_daily``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_index, next_month
from ledgerlake.functions.numbers import SUM_TYPE, ratio
from ledgerlake.session import job_dir
from ledgerlake.sources.tables import read_table, schema
from ledgerlake.sources.versions import read_version, write_version


def _active_seller():
    return F.when(F.col("tpv_amount") > 0, F.col("seller_id"))


def seller_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active sellers and volume per active seller, per month, site and BU."""
    fact = read_table(spark, data_dir, "ue_daily")
    g = fact.groupBy("period", "site", "bu").agg(
        F.count_distinct(_active_seller()).alias("sellers"),
        F.sum("tpv_amount").cast(SUM_TYPE).alias("volume"),
    )
    return g.withColumn("per_seller", ratio(F.col("volume"), F.col("sellers")))


def seller_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active sellers per month and site (1% relative error)."""
    fact = read_table(spark, data_dir, "ue_daily")
    return fact.groupBy("period", "site").agg(
        F.approx_count_distinct(_active_seller(), rsd).alias("sellers_approx"))


SUMMARY_SCHEMA = schema("period INT, site STRING, sellers BINARY, rows BIGINT, last_loaded TIMESTAMP")
# Base-2 logarithm of a summary's size: estimates are within about 1 percent.
SUMMARY_SIZE = 14


def renew_seller_summaries(fact: DataFrame, path: str) -> list[int]:
    """Keep one mergeable summary of active sellers for each month and site; returns the months it renewed.

    A month is read again only if its number of rows or its last load time
    changed, which two narrow columns tell.
    """
    spark = fact.sparkSession
    stamp = [F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded")]
    now = fact.groupBy("period", "site").agg(*stamp)
    stored = read_version(spark, path, SUMMARY_SCHEMA).select(*now.columns)
    changed = now.exceptAll(stored).union(stored.exceptAll(now)).select("period").distinct()
    months = sorted(r[0] for r in changed.collect())
    if months:
        sellers = F.hll_sketch_agg(_active_seller(), F.lit(SUMMARY_SIZE)).alias("sellers")
        summaries = fact.where(F.col("period").isin(*months)).groupBy("period", "site").agg(sellers, *stamp)
        write_version(summaries, path, "period", months)
    return months


def seller_counts(summaries: DataFrame) -> DataFrame:
    """Distinct active sellers per site for each quarter and year to date, from the monthly summaries alone."""
    month, year = F.col("period") % 100, F.floor(F.col("period") / 100) * 100
    quarter = summaries.select("site", F.lit("quarter").alias("span"), (year + F.ceil(month / 3) * 3).cast("int").alias("until"), "sellers")
    # A month counts in every later year to date of its year, as far as the site has rows.
    to_date = summaries.select("site", F.explode(F.sequence("period", (year + 12).cast("int"))).alias("until"), "sellers").join(
        summaries.select("site", F.col("period").alias("until")), ["site", "until"], "left_semi")
    spans = quarter.unionByName(to_date.withColumn("span", F.lit("ytd")))
    return spans.groupBy("site", "span", "until").agg(F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("sellers_approx"))


def seller_counts_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active sellers per site for quarters and year to date, from stored monthly summaries."""
    path = job_dir(spark, "seller_summaries", data_dir) + "/months"
    renew_seller_summaries(read_table(spark, data_dir, "ue_daily"), path)
    return seller_counts(read_version(spark, path, SUMMARY_SCHEMA))


def cohorts(fact: DataFrame) -> DataFrame:
    """Sellers by site and first active month: how many, how active later, and their volume."""
    volume = F.coalesce(F.sum("tpv_amount"), F.lit(0)).cast(SUM_TYPE)
    months = fact.where("seller_id is not null").groupBy("site", "seller_id", "period").agg(
        volume.alias("volume"), F.max(F.col("tpv_amount") > 0).alias("active")).where("active")
    started = months.withColumn("cohort", F.min("period").over(Window.partitionBy("site", "seller_id")))
    per = started.groupBy("site", "cohort", "period").agg(F.count(F.lit(1)).alias("active"), F.sum("volume").cast(SUM_TYPE).alias("volume"))
    size = F.max(F.when(F.col("period") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("site", "cohort"))
    return per.select(
        "site", "cohort", "period", (month_index("period") - month_index("cohort")).cast("int").alias("month_no"),
        size.alias("new_sellers"), "active", "volume",
        ratio(F.col("volume"), F.col("active")).alias("avg_volume")).withColumn("retention", ratio(F.col("active"), F.col("new_sellers")))


def new_seller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sellers followed from their first active month: number, volume and how many stay active."""
    return cohorts(read_table(spark, data_dir, "ue_daily"))


LATE_DAY = 6


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month arrived late (on or after the 6th of the next month, UTC)."""
    fact = read_table(spark, data_dir, "ue_daily")
    nm = next_month(F.col("period"))
    cutoff = F.make_timestamp((nm / 100).cast("int"), nm % 100, F.lit(LATE_DAY), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("loaded_at") >= cutoff
    g = fact.groupBy("period", "site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("tpv_amount"))), F.lit(0)).cast(SUM_TYPE).alias("late_volume"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return g.withColumn("restated", F.col("late_rows") > 0)


# Reference SQL (DuckDB) of seller productivity.
SELLER_PRODUCTIVITY_SQL = """
WITH g AS (
  SELECT period, site, bu, count(DISTINCT CASE WHEN tpv_amount > 0 THEN seller_id END) AS sellers,
    CAST(sum(tpv_amount) AS DECIMAL(38,6)) AS volume
  FROM ue_daily GROUP BY ALL)
SELECT *, CASE WHEN sellers <> 0 THEN CAST(volume AS DOUBLE) / sellers END AS per_seller FROM g
"""

# Reference SQL (DuckDB) of the restatement report.
RESTATEMENT_SQL = """
WITH f AS (
  SELECT *, loaded_at >= make_timestamptz(
      CAST(CASE WHEN period % 100 = 12 THEN period // 100 + 1 ELSE period // 100 END AS BIGINT),
      CAST(CASE WHEN period % 100 = 12 THEN 1 ELSE period % 100 + 1 END AS BIGINT), 6, 0, 0, 0, 'UTC') AS late
  FROM ue_daily)
SELECT period, site, count(*) AS rows, count(CASE WHEN late THEN 1 END) AS late_rows,
  CAST(coalesce(sum(CASE WHEN late THEN tpv_amount END), 0) AS DECIMAL(38,6)) AS late_volume,
  max(loaded_at) AS last_loaded, count(CASE WHEN late THEN 1 END) > 0 AS restated
FROM f GROUP BY ALL
"""

# Reference SQL (DuckDB) of the seller cohorts.
COHORTS_SQL = """
WITH m AS (
  SELECT site, seller_id, period, coalesce(sum(tpv_amount), 0) AS volume
  FROM ue_daily WHERE seller_id IS NOT NULL GROUP BY ALL HAVING bool_or(tpv_amount > 0)),
f AS (SELECT site, seller_id, min(period) AS cohort FROM m GROUP BY ALL),
n AS (SELECT site, cohort, count(*) AS new_sellers FROM f GROUP BY ALL),
g AS (SELECT site, cohort, period, count(*) AS active, CAST(sum(volume) AS DECIMAL(38,6)) AS volume
      FROM m JOIN f USING (site, seller_id) GROUP BY ALL)
SELECT site, cohort, period, CAST((period // 100 - cohort // 100) * 12 + period % 100 - cohort % 100 AS INT) AS month_no,
  new_sellers, active, volume, CAST(volume AS DOUBLE) / active AS avg_volume, active / new_sellers AS retention
FROM g JOIN n USING (site, cohort)
"""
