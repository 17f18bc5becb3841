"""Mixing sources to target weights, exact to the word.

Every document gets a hash-random key. Within its source the keys are sorted,
range by range, and a running sum of words tells how many come before each
document, so the source's budget cuts the order at one exact place. A budget
above the source's size repeats the source whole before the cut. The keys
depend on the rows alone, so the same documents give the same mix again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

BLANK = r"\x20\x09-\x0D"
# Documents in a range of keys that is sorted by one task, about.
ROWS_PER_RANGE = 20_000
RESULTS = ["size", "source_size", "target", "taken"]


def count_words(text: Column) -> Column:
    """Number of words of a text, split at ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target``, the words to take from each source (source_name, source_size).

    The sources share all words by their weights, which repeat in the order of the names. None gives more than
    ``most_repeats`` times its size; what that leaves over is shared again by the others.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    place = F.row_number().over(Window.orderBy("source_name")) - 1
    weighed = sources.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1).alias("weight"),
                             (F.col("source_size") * most_repeats).cast("double").alias("most"))
    # From the source that fills up first to the one that does last: what is left when those before it are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_name")
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - full_before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.select("*", F.when(F.col("most") > F.col("weight") * level, level).alias("level"))
    share = F.col("weight") * F.max("level").over(Window.partitionBy())
    return leveled.select(*sources.columns, F.least("most", share).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 0,
        rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has doc_id, source and text. Its columns stay, with ``size`` (words), ``source_size``, ``target`` (words
    due from the source) and ``taken`` added; columns of these names are replaced. The words taken from a source are
    its target rounded to a whole number. A null source is a source of its own, last in order; null and blank texts
    have no words and give none. Equal rows share one key and follow each other.
    """
    kept = {f"_{i}": name for i, name in enumerate(docs.columns) if name not in RESULTS}
    step = (1 << 63) // max(1, docs.count() // rows_per_range) + 1
    rows = docs.select(
        *[F.col(f"`{name}`").alias(hidden) for hidden, name in kept.items()],
        # Sorts like the source, with null last, and is never null itself.
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_name"),
        count_words(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1).alias("key"),
    ).withColumn("range", F.expr(f"key div {step}"))
    ranges = cut_lineage(rows.groupBy("source_name", "range").agg(F.sum("size").alias("words")))
    earlier = Window.partitionBy("source_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source_name").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    plan = ranges.select("source_name", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")).join(
        targets, "source_name")
    inside = Window.partitionBy("source_name", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(plan, ["source_name", "range"])
    budget, whole = F.floor(F.col("target") + 0.5), F.nullif("source_size", F.lit(0))
    rest = budget % whole - F.col("start") - F.col("inside")
    taken = F.floor(budget / whole) * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))
    return placed.select(*[F.col(hidden).alias(name) for hidden, name in kept.items()], "size", "source_size", "target",
                         F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def repeat_texts(mixed: DataFrame) -> DataFrame:
    """The documents of a mix as they are trained on: a row for each pass over a document, with its number as ``epoch``.

    The pass in which the source's budget ends holds the first words of the text, all others the whole text.
    """
    passes = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    pieces = F.split("text", f"(?<=[^{BLANK}])(?=[{BLANK}])", words + 1)
    cut = F.array_join(F.slice(pieces, F.lit(1), words), "")
    return passes.withColumn("text", F.when(words == F.col("size"), F.col("text")).otherwise(cut))
