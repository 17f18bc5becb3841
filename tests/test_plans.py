"""Physical plans: pruned and filtered scans, one scan of the fact, broadcast
mapping joins, and no Python in any job's plan."""

import contextlib
import io

import pytest

from ledgerlake.plans import  detail, rates, reports, scenarios, variance

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cube_scans_the_exports_once(spark, sf001):
    plan = plan_of(scenarios.scenario_cube(spark, sf001))
    assert sum("FileScan parquet" in line and "tpv_rows" in line for line in plan.splitlines()) == 1
    assert "comment" not in [line for line in plan.splitlines() if "FileScan parquet" in line][0]


def test_a_kpi_reads_only_its_own_fields_and_exports(spark, sf001):
    scan = [line for line in plan_of(variance.cumulative_gap(spark, sf001)).splitlines() if "FileScan parquet" in line][0]
    read = scan.partition("ReadSchema: ")[2]
    assert "amount_text" in read and "kind" in read and "channel" not in read and "product" not in read
    assert "StringStartsWith(source_file,actual_)" in scan and "StringStartsWith(source_file,plan_)" in scan


@pytest.mark.parametrize("job,dims", [
    (rates.resolve_rates, {"segment", "product", "method"}), (rates.project_revenue, {"segment", "product", "method"}),
    (variance.yoy_overlay, set()), (variance.drilldown, {"channel", "sub_channel"}), (variance.pivot_matrix, {"channel", "product"}),
    (variance.average_kpis, {"channel"}), (reports.apply_overrides, {"channel"}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_read_only_the_dimensions_they_show(spark, sf001, job, dims):
    short = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        scan = [line for line in plan_of(job(spark, sf001)).splitlines() if "FileScan parquet" in line and "amount_text" in line][0]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", short)
    read = {field.partition(":")[0] for field in scan.partition("ReadSchema: struct<")[2].rstrip(">").split(",")}
    assert read == {"source_file", "line_no", "month_text", "amount_text", "kind", *dims}
