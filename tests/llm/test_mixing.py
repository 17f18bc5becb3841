"""Source mixing against a plain loop, on documents made up for the test."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, taken string"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(f"w{i} " * (i % 13) + "\t end\n", "ab"[i % 7 > 1]) for i in range(300)]
    texts += [(None, "a"), ("", "b"), (" \x0b ", None), ("one two\x0cthree", None), ("é à", "é")]
    rows = [(i, text, source, "x", "y") for i, (text, source) in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, "lost id", None, None, None)], SCHEMA).repartition(4)


def plain_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        share = {s: (total - sum(full.values())) * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("rows_per_range", [10, 20_000])
@pytest.mark.parametrize("weights", [(5, 2, 1), (1, 9)])
def test_each_source_gives_its_share(docs, weights, rows_per_range):
    rows = mixing.mix(docs, weights, rows_per_range=rows_per_range).collect()
    assert len(rows) == docs.count()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    want = plain_targets(sizes, weights, 3)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    assert {s: taken[s] for s in sizes} == {s: int(want[s] + 0.5) for s in sizes}


def test_reruns_agree_and_seeds_differ(docs):
    mixed = lambda table, seed: Counter(map(tuple, mixing.mix(table, seed=seed).select("doc_id", "taken").collect()))
    assert mixed(docs, 0) == mixed(docs.repartition(7), 0) != mixed(docs, 1)


def test_texts_hold_the_words_taken(docs):
    mixed = mixing.mix(docs)
    rows = mixing.repeat_texts(mixed).collect()
    words = Counter()
    for r in rows:
        words[r["source"]] += len((r["text"]).split())
    assert words == Counter({r["source"]: r["t"] for r in mixed.groupBy("source").agg(F.sum("taken").alias("t")).collect() if r["t"]})
    assert max(r["epoch"] for r in rows) > 1


def test_empty_table_and_bad_weights(spark, docs):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        mixing.mix(docs, [1, 0])
