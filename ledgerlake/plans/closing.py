"""Month-end close: one month's results published together or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import SUM_TYPE
from ledgerlake.operators import scenarios as ops
from ledgerlake.plans import detail, pnl
from ledgerlake.session import cut_lineage, job_dir
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import newest_version, publish

CLOSE_MONTH = 202608
SUMMARY = "dataset string, rows long, total decimal(38,6), findings long, published boolean"


def read_closed(spark: SparkSession, path: str, month: int, dataset: str) -> DataFrame:
    """A dataset of a closed month as it was last published."""
    _, months = newest_version(spark, path)
    return spark.read.parquet(f"{path}/rows/run={months[str(month)]['run']}/{dataset}")


def close(spark: SparkSession, path: str, data_dir: str, month: int) -> DataFrame:
    """Build the ledger, detail, margins and scenario fact of ``month`` and publish them in one step.

    Everything is written to a folder of its own first; then one manifest names
    it beside the other closed months, with row counts, totals and findings.
    A stop before that leaves the earlier publication in place, and a rerun
    publishes the same figures. Nothing is published if a dataset has no rows.
    """
    run = uuid.uuid4().hex
    summary = []

    def write(name: str, rows: DataFrame, amount: str) -> DataFrame:
        rows.write.parquet(f"{path}/rows/run={run}/{name}")
        stored = spark.read.parquet(f"{path}/rows/run={run}/{name}")
        summary.append((name, *stored.agg(F.count(F.lit(1)), F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE)).first()))
        return stored

    accounts = read_table(spark, data_dir, "account_map")
    fact = pnl.fact_window(read_table(spark, data_dir, "ue_daily"), *pnl.LEDGER_WINDOW).where(F.col("period") == month)
    ledger = write("ledger", pnl.build_ledger(fact, accounts), "amount")
    cube = read_table(spark, data_dir, "pnl_cube").where(F.col("month") == month)
    details = write("detail", detail.detail(cube, read_table(spark, data_dir, "slug_map"), month), "amount")
    levels = pnl.margin_levels(accounts)
    write("margins", pnl.waterfall(ledger, levels, ["period", "site"]), "level_total")
    lines = cut_lineage(ops.parsed_lines(read_table(spark, data_dir, "tpv_rows")))
    write("scenarios", ops.fact_from_parsed(lines.where(F.col("month") == month), read_table(spark, data_dir, "dimension_map")), "amount")
    findings = {
        "ledger": ledger.where("line_class = 'residual'").count(),
        "detail": details.where("slug_class = 'review'").count(),
        "margins": pnl.reconcile(ledger, accounts, levels).where("not within").count(),
        "scenarios": ops.rejects_from_parsed(lines).count(),
    }
    published = all(rows for _, rows, _ in summary)
    if published:
        number, months = newest_version(spark, path)
        figures = {name: {"rows": rows, "total": str(total), "findings": findings[name]} for name, rows, total in summary}
        publish(spark, path, number + 1, months | {str(month): {"run": run, "datasets": figures}})
    return spark.createDataFrame([(name, rows, total, findings[name], published) for name, rows, total in summary], SUMMARY)


def close_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close 202608: its four datasets with row counts, totals and findings, published together."""
    return close(spark, job_dir(spark, "closed_months", data_dir), data_dir, CLOSE_MONTH)
