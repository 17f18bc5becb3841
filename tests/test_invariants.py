"""Laws the jobs must keep: conservation, disjoint quarantine, idempotent
replacement, breakdown totals, splice equality and restartable streams."""

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators.scenarios import LINE_KEY, distinct_lines
from ledgerlake.plans import scenarios
from ledgerlake.session import job_dir
from ledgerlake.sources import versions
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import read_version
from ledgerlake.streaming import scenario_stream, snapshots
from ledgerlake.streaming.merge import merge_into
from ledgerlake.sources.tables import stream_table
from ledgerlake.operators.sheets import latest_snapshots
from tests.compare import bag


def test_rejects_and_fact_partition_the_lines(spark, odd):
    fact = scenarios.fact(spark, odd).select(*LINE_KEY)
    rej = scenarios.scenario_rejects(spark, odd).select(*LINE_KEY)
    lines = distinct_lines(read_table(spark, odd, "tpv_rows")).select(*LINE_KEY)
    assert fact.join(rej, LINE_KEY).count() == 0
    assert fact.count() + rej.count() == lines.count()


def test_upsert_is_idempotent_and_refuses_empty(spark, sf0001):
    first = bag([r.asDict() for r in scenarios.upsert_scenario(spark, sf0001).collect()], scenarios.FACT_COLUMNS)
    second = bag([r.asDict() for r in scenarios.upsert_scenario(spark, sf0001).collect()], scenarios.FACT_COLUMNS)
    assert first == second
    fact = scenarios.fact(spark, sf0001)
    plan_2026 = fact.where((F.col("scenario") == "PLAN") & (F.col("month") >= 202601))
    others = fact.where(F.col("scenario") != "PLAN")
    want = bag([r.asDict() for r in others.unionByName(plan_2026).collect()], scenarios.FACT_COLUMNS)
    assert first == want
    path = job_dir(spark, "upsert_scenario", sf0001) + "/fact"
    with pytest.raises(ValueError, match="empty"):
        scenarios.upsert(path, fact.where(F.lit(False)), "PLAN")
    after = bag([r.asDict() for r in scenarios.read_fact_store(spark, path).collect()], scenarios.FACT_COLUMNS)
    assert after == first


def test_one_way_breakdowns_add_to_total(spark, odd):
    cube = scenarios.scenario_cube(spark, odd)
    rows = scenarios.volume(spark, odd)
    total = {(r.scenario, r.month): r.amount or 0 for r in cube.where("breakdown = 'total'").collect()}
    for dim in ["bu", "segment", "method"]:
        keyed = cube.where(F.col("breakdown") == dim).groupBy("scenario", "month").agg(F.sum("amount").alias("a"))
        nulls = rows.where(F.col(dim).isNull()).groupBy("scenario", "month").agg(F.sum("amount").alias("a"))
        both = {}
        for r in keyed.unionByName(nulls).collect():
            both[(r.scenario, r.month)] = both.get((r.scenario, r.month), 0) + (r.a or 0)
        for k, v in total.items():
            assert both.get(k, 0) == v, (dim, k)


def test_splice_equals_actuals_in_closed_months(spark, sf001):
    spliced = scenarios.splice_forecast(spark, sf001)
    versions = {r.version: r.actual_months for r in read_table(spark, sf001, "versions").collect()}
    actual = {r.month: r.a for r in scenarios.volume(spark, sf001).where(
        (F.col("scenario") == "ACTUAL") & F.col("month").between(202601, 202612)
    ).groupBy("month").agg(F.sum("amount").alias("a")).collect()}
    got = spliced.where("source = 'actual'").groupBy("version", "month").agg(F.sum("amount").alias("a")).collect()
    assert got
    for r in got:
        assert r.month - 202600 <= versions[r.version]
        assert r.a == actual[r.month]


def test_scenario_stream_matches_batch_and_survives_restart(spark, odd):
    want = bag([r.asDict() for r in scenarios.fact(spark, odd).collect()], scenarios.FACT_COLUMNS)
    first = scenario_stream.scenario_fact_stream(spark, odd)
    assert bag([r.asDict() for r in first.collect()], scenarios.FACT_COLUMNS) == want
    # A restart with the same checkpoint and store changes nothing.
    again = scenario_stream.scenario_fact_stream(spark, odd)
    assert bag([r.asDict() for r in again.collect()], scenarios.FACT_COLUMNS) == want


def test_snapshot_stream_keeps_latest_export(spark, odd):
    cols = ["sheet", "snapshot_id", "exported_at", "row_number", "row_json"]
    rows = read_table(spark, odd, "sheet_rows")
    want = bag([r.asDict() for r in latest_snapshots(rows).dropDuplicates(["snapshot_id", "row_number"]).collect()], cols)
    got = snapshots.refresh_snapshots(spark, odd)
    assert bag([r.asDict() for r in got.collect()], cols) == want


def test_replayed_older_export_changes_nothing(spark, odd, tmp_path):
    rows = read_table(spark, odd, "sheet_rows").dropDuplicates(["snapshot_id", "row_number"])
    latest = latest_snapshots(rows)
    older = rows.join(latest.select("snapshot_id").distinct(), "snapshot_id", "left_anti")
    store = str(tmp_path / "store")
    for rows in (latest, older):
        merge_into(rows, store, snapshots.SNAPSHOT_SCHEMA, "sheet", snapshots.keep_latest)
    cols = ["sheet", "snapshot_id", "row_number"]
    got = bag([r.asDict() for r in read_version(spark, store, snapshots.SNAPSHOT_SCHEMA).collect()], cols)
    assert got == bag([r.asDict() for r in latest.collect()], cols)


def test_scenario_stream_with_staged_arrivals_a_stop_and_a_redelivery(spark, odd, tmp_path):
    """Lines land in three files across two runs (a stop in between), then one
    file is delivered again; the final fact and quarantine equal the batch build."""
    rows = read_table(spark, odd, "tpv_rows")
    table = str(tmp_path / "in" / "tpv_rows.parquet")
    part_a = rows.where(F.col("source_file").startswith("actual_"))
    part_b = rows.where(F.col("source_file").startswith("plan_"))
    part_c = rows.where(F.col("source_file").startswith("fcst_"))
    dmap = read_table(spark, odd, "dimension_map")
    store, ckpt = str(tmp_path / "lines"), str(tmp_path / "ckpt")

    def run():
        scenario_stream.ingest_lines(stream_table(spark, str(tmp_path / "in"), "tpv_rows", max_files=1),
                                     dmap, store, ckpt)

    part_c.coalesce(1).write.mode("append").parquet(table)
    run()  # first run sees only the forecasts, then stops
    part_a.coalesce(1).write.mode("append").parquet(table)
    part_b.coalesce(1).write.mode("append").parquet(table)
    part_c.coalesce(1).write.mode("append").parquet(table)  # the forecasts delivered again
    run()
    got = scenario_stream.stored_fact(spark, store)
    want = scenarios.fact(spark, odd)
    assert bag([r.asDict() for r in got.collect()], scenarios.FACT_COLUMNS) == \
        bag([r.asDict() for r in want.collect()], scenarios.FACT_COLUMNS)
    rej = scenario_stream.stored_rejects(spark, store)
    want_rej = scenarios.scenario_rejects(spark, odd)
    cols = want_rej.columns
    assert bag([r.asDict() for r in rej.collect()], cols) == bag([r.asDict() for r in want_rej.collect()], cols)


def test_scenario_stream_recovers_from_a_failure_inside_a_batch(spark, odd, tmp_path, monkeypatch):
    """The first run dies with the rows written and the manifest not; readers see
    no change, and the restart replays the batch and ends where one clean run would."""
    from pyspark.errors import StreamingQueryException

    dmap = read_table(spark, odd, "dimension_map")
    store, ckpt = str(tmp_path / "lines"), str(tmp_path / "ckpt")
    real = versions.publish

    def stop(*args):
        raise RuntimeError("stopped before the manifest was written")  # simulated loss

    monkeypatch.setattr(versions, "publish", stop)
    with pytest.raises(StreamingQueryException):
        scenario_stream.ingest_lines(stream_table(spark, odd, "tpv_rows"), dmap, store, ckpt)
    monkeypatch.setattr(versions, "publish", real)
    assert scenario_stream.stored_fact(spark, store).isEmpty()
    scenario_stream.ingest_lines(stream_table(spark, odd, "tpv_rows"), dmap, store, ckpt)

    got = scenario_stream.stored_fact(spark, store)
    assert bag([r.asDict() for r in got.collect()], scenarios.FACT_COLUMNS) == \
        bag([r.asDict() for r in scenarios.fact(spark, odd).collect()], scenarios.FACT_COLUMNS)
    rej = scenario_stream.stored_rejects(spark, store)
    want = scenarios.scenario_rejects(spark, odd)
    assert bag([r.asDict() for r in rej.collect()], want.columns) == bag([r.asDict() for r in want.collect()], want.columns)
