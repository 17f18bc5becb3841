"""Merkle manifest against a plain tree, on documents made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(values):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """Root of a list of digests, and the (left, right) siblings of each up to it."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])))
        nodes, below = [hashed(*nodes[run.start:run.stop]) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def docs(spark):
    counts = {None: 17, "": 1, "a": 273, "é": 16, "z": 2}
    rows = [(1000 * k + 3 * i, source, None if i % 5 else "en", i, None if i % 7 == 3 else f"Text {i} é", "x", "y")
            for k, (source, n) in enumerate(counts.items()) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("rows_per_range", [40, 50_000])
def test_manifest_matches_a_plain_tree(docs, rows_per_range):
    sources = {}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        sources.setdefault(r["source"], []).append((r["doc_id"], record(r[:5])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([digest for _, digest in sources[s]]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    want = {doc_id: (leaf, trees[s][0], root, path + upper[k]) for k, s in enumerate(names)
            for (doc_id, leaf), path in zip(sources[s], trees[s][1])}
    proven = merkle.prove(docs, keep=["tree"], rows_per_range=rows_per_range).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path")))
    rows = proven.withColumn("proof", merkle.path_digest(F.col("path"))).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(run) for run in r["path"]]) for r in rows} == want
    assert len(rows) == len(want) and {r["folded"] for r in rows} == {root} and {r["tree"] for r in rows} == {"y"}
    assert all(r["proof"] == hashed(*[left + right for left, right in want[r["doc_id"]][3]]) for r in rows)


def test_changed_missing_and_added_records_are_found(docs):
    manifest = merkle.prove(docs)
    now = docs.where("doc_id != 2000").withColumn("text", F.when(F.col("doc_id") == 2003, "other").otherwise(F.col("text")))
    now = now.withColumn("doc_id", F.when(F.col("doc_id") == 2006, -1).otherwise(F.col("doc_id")))
    bad = {r["doc_id"] for r in merkle.verify(now, manifest).where("not verified").collect()}
    assert bad == {2000, 2003, 2006, -1}


def test_repeated_rows_null_ids_and_empty_table(spark, docs):
    odd = docs.limit(20).union(docs.limit(20)).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    rows = merkle.prove(odd).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 43 and {r["folded"] for r in rows} == {rows[0]["root"]}
    assert merkle.prove(spark.createDataFrame([], SCHEMA)).collect() == []
