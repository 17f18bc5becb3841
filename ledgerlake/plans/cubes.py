"""Published volume cubes read back, and what changed between two publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.reshape import explode_breakdowns, explode_series
from ledgerlake.plans.scenarios import CUBE_FIRST_MONTH

BREAKDOWNS = ["by_bu", "by_segment", "by_method"]
CUBE_SCHEMA = "scenario string, total array<bigint>, " + ", ".join(f"{b} map<string,array<bigint>>" for b in BREAKDOWNS)


def read_cube(spark: SparkSession, path: str, first_month: int = CUBE_FIRST_MONTH) -> DataFrame:
    """A published cube as monthly figures: scenario, breakdown, key (NULL for the total), month and value."""
    cube = spark.read.schema(CUBE_SCHEMA).json(path)
    total = explode_series(cube, "total", first_month, ["scenario"]).select(
        "scenario", F.lit("total").alias("breakdown"), F.lit(None).cast("string").alias("key"), "month", "value")
    parts = explode_breakdowns(cube, BREAKDOWNS, first_month)
    return total.unionByName(parts.withColumn("breakdown", F.substring("breakdown", 4, 20)))


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that differ between two cubes; a figure that one of them lacks is 0 there."""
    sides = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    value = lambda later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col("value"))), F.lit(0)).cast("bigint")
    both = sides.groupBy("scenario", "breakdown", "key", "month").agg(value(False).alias("before"), value(True).alias("after"))
    return both.where("before != after").withColumn("change", F.col("after") - F.col("before"))


def cube_restatements(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Every monthly figure that changed from the cube published at ``earlier`` to that at ``later``."""
    return restatements(read_cube(spark, earlier), read_cube(spark, later))
