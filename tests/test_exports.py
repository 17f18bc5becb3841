"""Delivered export files, published cubes, control gaps, seller summaries and the month-end close, on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import activity, closing, cubes
from ledgerlake.sources.tables import read_table, scan_offset_header
from ledgerlake.sources.versions import newest_version, read_version


@pytest.fixture
def export(tmp_path):
    """A file with a title, a header, and data lines equal to both; fields with quotes, tabs and blanks."""
    lines = ["Volume plan", "channel\tproduct\t202601\t202.602", "FIELD\t-\t1.234,5\t", "Volume plan",
             '"a ""b""\tc"\t POS \t-2\t0,25', "channel\tproduct\t202601\t202.602", "", "Volume plan"]
    path = tmp_path / "plan.tsv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_title_and_header_are_left_out_once(spark, export):
    rows = sorted(map(tuple, scan_offset_header(spark, export, 2).collect()), key=str)
    title = ("Volume plan", None, None, None)
    assert rows == sorted([title, title, ("FIELD", "-", "1.234,5", None), ('a "b"\tc', " POS ", "-2", "0,25"),
                           ("channel", "product", "202601", "202.602")], key=str)


def test_a_header_past_the_end_is_refused(spark, export):
    with pytest.raises(ValueError, match="fewer than"):
        scan_offset_header(spark, export, 20)


def test_restated_figures_are_listed(spark, tmp_path):
    def publish(name, *cubes_):
        schema = "scenario string, total array<long>, by_bu map<string,array<long>>"
        spark.createDataFrame(list(cubes_), schema).write.partitionBy("scenario").json(str(tmp_path / name))
        return str(tmp_path / name)

    old = publish("old", ("PLAN", [1, 2], {"A": [1, 2]}), ("FCST 6+6", [5], {}))
    new = publish("new", ("PLAN", [1, 3], {"A": [1, 2], "B": [0, 1]}))
    assert sorted(map(tuple, cubes.cube_restatements(spark, old, new).collect())) == [
        ("FCST 6+6", "total", None, 202501, 5, 0, -5), ("PLAN", "bu", "B", 202502, 0, 1, 1), ("PLAN", "total", None, 202502, 2, 3, 1)]
    assert cubes.cube_restatements(spark, new, new).collect() == []


def test_only_restated_months_renew_their_summaries(spark, sf0001, tmp_path):
    path = str(tmp_path / "summaries")
    fact = read_table(spark, sf0001, "ue_daily")
    every = activity.renew_seller_summaries(fact, path)
    assert len(every) > 12 and activity.renew_seller_summaries(fact, path) == []
    late = fact.where("period = 202601").limit(1).withColumn("seller_id", F.lit(-5).cast("long")).withColumn("tpv_amount", F.lit(1).cast("decimal(18,2)"))
    assert activity.renew_seller_summaries(fact.union(late), path) == [202601]
    counts = activity.seller_counts(read_version(spark, path, activity.SUMMARY_SCHEMA)).where("span = 'quarter' and until = 202603")
    exact = fact.union(late).where("period between 202601 and 202603 and tpv_amount > 0").groupBy("site").agg(F.count_distinct("seller_id"))
    exact = dict(map(tuple, exact.collect()))
    assert all(abs(r["sellers_approx"] - exact.get(r["site"], 0)) <= 0.05 * exact.get(r["site"], 0) for r in counts.collect())


def test_a_month_closes_whole_or_not_at_all(spark, sf0001, tmp_path):
    path = str(tmp_path / "closed")
    first = closing.close(spark, path, sf0001, 202607).collect()
    assert [r["dataset"] for r in first] == ["ledger", "detail", "margins", "scenarios"] and all(r["published"] for r in first)
    assert closing.close(spark, path, sf0001, 202607).collect() == first
    before = newest_version(spark, path)
    empty = closing.close(spark, path, sf0001, 203001).collect()
    assert not any(r["published"] for r in empty) and newest_version(spark, path) == before
    assert closing.read_closed(spark, path, 202607, "ledger").count() == first[0]["rows"]
