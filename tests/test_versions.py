"""Stored tables: whole and partial replacement, stops, lines that change their place."""

import pytest
from pyspark.sql import functions as F
from tests.tables import tpv_line, write_tables

from ledgerlake.plans import scenarios
from ledgerlake.sources import versions
from ledgerlake.sources.tables import TPV_ROWS_SCHEMA, read_table, schema
from ledgerlake.sources.versions import read_version, write_version
from ledgerlake.streaming import scenario_stream
from ledgerlake.streaming.merge import merge_into, newest_by_key

SALES = schema("region STRING, amount INT")


def stored(spark, path):
    return sorted((r.region or "", r.amount) for r in read_version(spark, path, SALES).collect())


def test_versions_replace_whole_tables_or_listed_partitions(spark, tmp_path):
    path = str(tmp_path / "sales")
    frame = lambda *rows: spark.createDataFrame(rows, SALES)
    assert stored(spark, path) == []
    write_version(frame(("A/B 3+9", 1), ("C=%", 2), (None, 3)), path, "region")
    assert stored(spark, path) == [("", 3), ("A/B 3+9", 1), ("C=%", 2)]
    earlier = read_version(spark, path, SALES)
    write_version(frame(("C=%", 5)), path, "region", ["A/B 3+9"])  # listed, without rows now
    assert stored(spark, path) == [("", 3), ("C=%", 5)]
    assert earlier.count() == 3  # a reader of the earlier version is not disturbed
    write_version(read_version(spark, path, SALES).where("amount = 3"), path, "region")  # rewritten from itself
    assert stored(spark, path) == [("", 3)]
    write_version(frame(("D", 1)).where("amount > 1"), path, "region")
    assert stored(spark, path) == []


def test_a_stop_before_the_manifest_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "sales")
    write_version(spark.createDataFrame([("A", 1)], SALES), path, "region")

    def stop(*args):
        raise RuntimeError("stopped")  # simulated loss

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError):
            write_version(spark.createDataFrame([("A", 9)], SALES), path, "region")
    assert stored(spark, path) == [("A", 1)]


def test_a_version_is_published_once(spark, tmp_path):
    path = str(tmp_path / "sales")
    write_version(spark.createDataFrame([("A", 1)], SALES), path, "region")
    with pytest.raises(RuntimeError, match="another job"):
        versions.publish(spark, path, 1, {})


def test_a_full_build_drops_scenarios_that_vanished(spark, tmp_path):
    lines = [tpv_line("actual_2026_a.tsv", 1, "202601", "10"), tpv_line("plan_2026_a.tsv", 1, "202601", "20")]
    folder = write_tables(spark, tmp_path / "in", lines)
    assert scenarios.build_scenario_fact(spark, folder).count() == 2
    spark.createDataFrame(lines[:1], TPV_ROWS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/tpv_rows.parquet")
    assert [r.scenario for r in scenarios.build_scenario_fact(spark, folder).collect()] == ["ACTUAL"]


def test_a_line_delivered_again_replaces_its_row(spark, tmp_path):
    """After a synonym changed, and from the quarantine into the fact."""
    lines = [tpv_line("actual_2026_a.tsv", 1, "202601", "10", channel="FIELD"), tpv_line("actual_2026_a.tsv", 2, "Total", "7")]
    folder = write_tables(spark, tmp_path / "in", lines)
    synonyms = read_table(spark, folder, "dimension_map")
    store, table, ckpt = str(tmp_path / "store"), str(tmp_path / "lines"), str(tmp_path / "ckpt")

    def deliver(rows, synonyms):
        spark.createDataFrame(rows, TPV_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(table)
        scenario_stream.ingest_lines(spark.readStream.schema(TPV_ROWS_SCHEMA).parquet(table), synonyms, store, ckpt)
        return (sorted((r.line_no, r.channel) for r in scenario_stream.stored_fact(spark, store).collect()),
                [r.line_no for r in scenario_stream.stored_rejects(spark, store).collect()])

    assert deliver(lines, synonyms) == ([(1, "FIELD SALES")], [2])
    lines[1]["month_text"] = "202602"
    assert deliver(lines, synonyms.withColumn("target_value", F.lit("DIRECT"))) == ([(1, "DIRECT"), (2, None)], [])


def test_null_keys_and_partitions_merge_like_others(spark, tmp_path):
    path = str(tmp_path / "sales")
    for amount in (1, 2):
        merge_into(spark.createDataFrame([(None, amount), ("A", amount)], SALES), path, SALES, "region", newest_by_key(["region"]))
    assert stored(spark, path) == [("", 2), ("A", 2)]


def test_expiry_keeps_the_latest_versions_and_what_they_share(spark, tmp_path):
    path = str(tmp_path / "sales")
    table = lambda *rows: spark.createDataFrame(list(rows), SALES)
    write_version(table(("A", 1), ("B", 2)), path, "region")
    write_version(table(("A", 3)), path, "region", ["A"])
    reader = read_version(spark, path, table(("A", 1)).schema, 2)
    write_version(table(("A", 4)), path, "region", ["A"])
    # A writer that has stored its rows but not yet named them in a manifest.
    unfinished = tmp_path / "sales" / "rows" / "run=4-unfinished" / "region=A"
    unfinished.mkdir(parents=True)
    assert versions.expire_versions(spark, path) == [] == versions.expire_versions(spark, path)
    assert versions.stored_versions(spark, path) == [2, 3] and unfinished.exists()
    assert sorted(map(tuple, reader.collect())) == [("A", 3), ("B", 2)]
    assert sorted(map(tuple, read_version(spark, path, reader.schema).collect())) == [("A", 4), ("B", 2)]
    assert len([f for f in (tmp_path / "sales" / "rows").glob("run=*/region=A")]) == 3


def test_expiry_names_what_another_process_wrote(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "sales")
    for n in range(3):
        write_version(spark.createDataFrame([("A", n)], SALES), path, "region")
    monkeypatch.setattr(versions, "_made_here", set())
    left = versions.expire_versions(spark, path, keep=2)
    assert len(left) == 2 and versions.stored_versions(spark, path) == [1, 2, 3]
