"""The files jobs write: snapshot manifest, delimited report, JSON records,
partitioned fact and per-scenario documents."""

import glob
import json
import os

from ledgerlake.plans import reports, scenarios
from ledgerlake.session import job_dir
from ledgerlake.sources.versions import newest_version


def test_report_file_is_semicolon_separated_with_header(spark, sf001):
    rep = reports.report_export(spark, sf001)
    files = glob.glob(os.path.join(job_dir(spark, "report_export", sf001), "report", "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0].split(";") == rep.columns
    assert lines[-1].startswith("TOTAL;")
    assert len(lines) == rep.count() + 1


def test_method_records_leave_null_keys_out(spark, odd):
    recs = scenarios.method_fact(spark, odd)
    files = glob.glob(os.path.join(job_dir(spark, "method_fact", odd), "records", "*.json"))
    docs = [json.loads(line) for f in files for line in open(f, encoding="utf-8") if line.strip()]
    assert len(docs) == recs.count()
    nulls = recs.where("product IS NULL").count()
    assert nulls > 0 and sum("product" not in d for d in docs) == nulls


def test_fact_is_stored_by_scenario_with_export_and_report(spark, sf0001):
    built = scenarios.build_scenario_fact(spark, sf0001)
    base = job_dir(spark, "scenario_fact", sf0001)
    _, parts = newest_version(spark, f"{base}/fact")
    assert len(parts) == built.select("scenario").distinct().count() and all(p.startswith("scenario=") for p in parts)
    exported = spark.read.option("sep", "\t").option("header", "true").csv(f"{base}/export_tsv")
    assert exported.count() == built.count()
    assert spark.read.parquet(f"{base}/load_report").count() == built.select("scenario").distinct().count()


def test_nested_documents_one_per_scenario(spark, sf0001):
    cube = scenarios.nested_cube_export(spark, sf0001)
    base = job_dir(spark, "nested_cube", sf0001)
    folders = glob.glob(f"{base}/docs/scenario=*")
    assert len(folders) == cube.count()
    for f in folders:
        lines = [ln for p in glob.glob(f"{f}/*.json") for ln in open(p, encoding="utf-8") if ln.strip()]
        assert len(lines) == 1 and len(json.loads(lines[0])["total"]) == 24
