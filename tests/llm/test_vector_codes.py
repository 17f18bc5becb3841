"""Vector codes against plain search over all entries, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, scaled string, code string"


@pytest.mark.parametrize("seed", range(6))
def test_the_tree_finds_what_plain_search_finds(seed):
    rng = np.random.default_rng(seed)
    # few distinct values, so that many entries are equally near; some entries are equal
    spread = [3, 40, 1 << 20][seed % 3]
    entries = rng.integers(-spread, spread, (256, 5)).astype(float)
    entries[100:130] = entries[7]
    queries = np.concatenate([rng.integers(-spread, spread, (800, 5)), entries[::9]]).astype(float)
    squared = ((queries[:, None] - entries[None]) ** 2).sum(2)
    found, distance = vector_codes.EntryTree(entries).nearest(queries)
    assert (found == squared.argmin(1)).all() and (distance == squared.min(1)).all()


def test_equal_entries_go_to_the_first():
    found, distance = vector_codes.EntryTree(np.ones((200, 3))).nearest(np.zeros((2, 3)))
    assert found.tolist() == [0, 0] and distance.tolist() == [3, 3]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 12).tolist(), None if i % 3 else i % 5, "x", "y") for i in range(700)]
    odd = [None, [], [0.1] * 11 + [None], [0.1] * 11 + [float("nan")], [float("inf")] + [0.1] * 11, [0.5] * 4]
    return spark.createDataFrame([*rows, rows[3], *[(-1, v, 1, "x", "y") for v in odd]], SCHEMA).repartition(4)


def test_codes_match_plain_rounds(vectors):
    coded, codebooks = vector_codes.compress(vectors)
    rows = sorted(vectors.where("vec_id >= 0").collect(), key=lambda r: r["vec_id"])
    whole = np.floor(1024 * np.array([r["embedding"] for r in rows])).astype(int)
    parts = np.split(whole, 4, axis=1)
    books = [part[:256].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(2)
    for _ in range(4):
        for part, book in zip(parts, books):
            entry = nearest(part, book).argmin(1)
            for k in set(entry):
                book[k] = part[entry == k].sum(0) // (entry == k).sum()
    assert all((a == b).all() for a, b in zip(codebooks, books))
    found = [nearest(part, book) for part, book in zip(parts, books)]
    error = sum(d.min(1) for d in found)
    by_label = {label: int(sum(e for e, r in zip(error, rows) if r["label"] == label)) for label in {r["label"] for r in rows}}
    want = sorted((r["vec_id"], "".join(f"{d[i].argmin():02x}" for d in found), int(error[i]), by_label[r["label"]])
                  for i, r in enumerate(rows))
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in coded.collect()) == want
    decoded = vector_codes.decode(want[0][1], codebooks) * 1024
    assert ((decoded - whole[0]) ** 2).sum() == want[0][2]


def test_empty_table_and_large_components(spark, vectors):
    assert vector_codes.compress(vectors.where("vec_id < -5"))[0].collect() == []
    huge = spark.createDataFrame([(1, [1e30, -1e30, 0.0, 0.5], 1, "", "")], SCHEMA)
    assert vector_codes.scaled_vectors(huge).select(F.col("scaled")).first()[0] == [1 << 20, -(1 << 20), 0, 512]
