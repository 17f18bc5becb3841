"""Benchmark decontamination by a prefix-filtered set join.

A window of a benchmark item is a run of its words. A document that contains a
window contains every shingle of it, so it is enough to look up one: the rarest
in the corpus. Documents join the windows on that shingle, candidates that
would run over either end of the text are dropped, and the rest is compared
word by word. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import drop_documents, join_results
from ledgerlake.session import bounded_broadcast, cut_lineage

# What stands between words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Windows broadcast at once; more are joined in further passes over the documents.
WINDOWS_PER_PASS = 100_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Key of the one row that every document joins, so that documents without a hit stay.
_SUMMARY = 0


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case (null: none)."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, GAP), "")


def shingle_keys(tokens: str, size: int) -> Column:
    """Hash of the ``size`` words from each position of an array column (fewer near the end)."""
    parts = ", ".join(f"get({tokens}, i + {k})" for k in range(size))
    return F.expr(f"transform({tokens}, (x, i) -> xxhash64({size}, {parts}))")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``words``, and the ids of the ``items`` that hold them.

    An item of fewer words than ``window`` is one window; one without words has none. A null id counts as an empty one.
    """
    tokens = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
    starts = F.expr(f"sequence(0, greatest(size(w) - {window}, 0))")
    return (tokens.where("size(w) > 0").select("item", "w", F.explode(starts).alias("at"))
            .select("item", F.slice("w", F.col("at") + 1, F.lit(window)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def rarest_keys(windows: DataFrame, tokens: DataFrame, sizes: list[int]) -> DataFrame:
    """Add to every window the key of its rarest shingle in the corpus and the shingle's ``place`` in it."""
    parts = None
    for size in sizes:
        whole = F.slice(shingle_keys("words", size), F.lit(1), F.size("words") - size + 1)
        own = (windows.where(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == size)
               .select("window", "words", F.posexplode(whole).alias("place", "key")))
        parts = own if parts is None else parts.union(own)
    seen = (tokens.select(F.explode_outer(F.concat(*[shingle_keys("w", s) for s in sizes])).alias("key"))
            .join(F.broadcast(parts.select("key").distinct()), "key", "left_semi")
            .groupBy("key").agg(F.count("*").alias("seen")))
    order = Window.partitionBy("window").orderBy(F.coalesce("seen", F.lit(0)), "place")
    return (parts.join(seen, "key", "left").withColumn("nth", F.row_number().over(order))
            .where("nth = 1").select("window", "words", "key", "place"))


def find_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                 windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Which words of each document lie inside a window of an item.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    items (ids with an occurring window, sorted as strings). Rows that repeat
    an id with the same text each get a row. A table without items hits nothing.
    """
    windows = cut_lineage(item_windows(items, window).withColumn("window", F.xxhash64("words")))
    count, lengths = windows.agg(F.count("*"), F.collect_set(F.least(F.size("words"), F.lit(SHINGLE_WORDS)))).first()
    sizes = sorted(lengths) or [SHINGLE_WORDS]
    passes = max(1, -(-count // windows_per_pass))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    tokens = texts.withColumn("w", words(F.col("text"))).drop("text")
    # Exploding with "outer" keeps Spark from testing the array's size first, which would tokenize the text for each word.
    # The last key, which only the summary row has, keeps a row of every document
    keys = F.concat(*[shingle_keys("w", s) for s in sizes], F.array(F.lit(_SUMMARY).cast("long")))
    located = (tokens.select("doc_id", "text_key", F.size("w").alias("n_words"), keys.alias("keys"))
               .select("doc_id", "text_key", "n_words", F.posexplode_outer("keys").alias("pos", "key")))
    summary = docs.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("window"), F.lit(0).alias("length"), F.lit(_SUMMARY).cast("long").alias("key"),
        F.lit(0).alias("place"))
    at = F.expr("pos % greatest(n_words, 1) - place")
    spots = None
    for nth in range(passes):
        part = windows.where(F.pmod("window", F.lit(passes)) == nth)
        wanted = rarest_keys(part, tokens, sizes).select("window", F.size("words").alias("length"), "key", "place")
        wanted = cut_lineage(wanted.union(summary) if nth == 0 else wanted)
        found = (located.join(F.broadcast(wanted), "key").where((at >= 0) & (at + F.col("length") <= F.col("n_words")))
                 .select("doc_id", "text_key", "n_words", "window", at.alias("at"), "length"))
        spots = found if spots is None else spots.union(found)
    spots = cut_lineage(spots)
    hits = _verified(texts, spots.where("window is not null"), windows)
    return (join_results(spots.where("window is null"), hits)
            .select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _verified(texts: DataFrame, spots: DataFrame, windows: DataFrame) -> DataFrame:
    """Hit words and items of the documents where, word by word, a window stands at one of the ``spots``."""
    listed = spots.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("at", "length", "window")).alias("spots"))
    suspects = bounded_broadcast(cut_lineage(spots.select("text_key").distinct()))
    parts = F.transform("spots", lambda s: F.struct(
        s["at"].alias("start"), (s["at"] + s["length"]).alias("end"), s["window"].alias("window"),
        F.slice("w", s["at"] + 1, s["length"]).alias("words")))
    own = texts.join(suspects, "text_key", "left_semi").dropDuplicates(["doc_id", "text_key"])
    found = (join_results(own, listed, "inner").select("doc_id", "text_key", words(F.col("text")).alias("w"), "spots")
             .select("doc_id", "text_key", F.explode_outer(parts).alias("part")).select("doc_id", "text_key", "part.*")
             .join(windows, ["window", "words"]))
    covered = F.expr(
        "aggregate(array_sort(spans), named_struct('upto', 0, 'hit', 0L), (a, s) -> named_struct("
        "'upto', greatest(a.upto, s.end), 'hit', a.hit + greatest(s.end - greatest(a.upto, s.start), 0)), a -> a.hit)")
    return (found.groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("items").alias("items"))
            .select("doc_id", "text_key", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def contaminated(share: float = 0.05) -> Column:
    """Whether at least ``share`` of a document's words, and at least one, are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by any item, with their own columns."""
    return drop_documents(docs, find_windows(docs, items).where(contaminated()))
