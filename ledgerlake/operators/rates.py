"""Take-rate lookup with an ordered fallback.

Tiers, first hit wins; only positive rates count and NULL product or method
matches nothing:

1. the rate of the same segment, product and method;
2. the rate of the same segment and method with no product;
3. only for rows with no segment: the mean rate over all segments for the same
   product and method, else for the same method with no product;
4. the first segment in a priority order having the same product and method,
   else the same method with no product;
5. rate 0.

Each tier is a pre-aggregated table. Up to a checked number of rates they are
joined by broadcast, inside the fact's scan stage; larger ones are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import BROADCAST_MAX_ROWS

SEGMENT_PRIORITY = ["SMB", "LONG TAIL", "KEY ACCOUNTS", "ENTERPRISE"]


def rate_tiers(rates: DataFrame, priority: list[str] = SEGMENT_PRIORITY) -> dict[str, DataFrame]:
    """Pre-aggregated lookup tables, one per tier and key shape."""
    pos = rates.where(F.col("rate") > 0).dropDuplicates(["segment", "product", "method"]) \
        .withColumn("rate", F.col("rate").cast("double"))
    exact = pos.where(F.col("product").isNotNull())
    wild = pos.where(F.col("product").isNull())
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), F.col("segment"))
    ranked_exact = exact.where(rank > 0).withColumn("_rank", rank)
    ranked_wild = wild.where(rank > 0).withColumn("_rank", rank)
    return {
        "t1": exact.select("segment", "product", "method", F.col("rate").alias("r1")),
        "t2": wild.select("segment", "method", F.col("rate").alias("r2")),
        "t3a": exact.groupBy("product", "method").agg(F.avg("rate").alias("r3a")),
        "t3b": wild.groupBy("method").agg(F.avg("rate").alias("r3b")),
        "t4a": ranked_exact.groupBy("product", "method").agg(F.min_by("rate", "_rank").alias("r4a")),
        "t4b": ranked_wild.groupBy("method").agg(F.min_by("rate", "_rank").alias("r4b")),
    }


def attach_rates(df: DataFrame, rates: DataFrame, priority: list[str] = SEGMENT_PRIORITY,
                 max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``rate`` (double) and ``tier`` (1-5) to every row of ``df``."""
    small = rates.limit(max_broadcast + 1).count() <= max_broadcast
    t = rate_tiers(rates, priority)
    out = df
    for name, keys in [("t1", ["segment", "product", "method"]), ("t2", ["segment", "method"]),
                       ("t3a", ["product", "method"]), ("t3b", ["method"]),
                       ("t4a", ["product", "method"]), ("t4b", ["method"])]:
        tbl = t[name]
        renamed = tbl.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], *[c for c in tbl.columns if c not in keys])
        cond = None
        for k in keys:
            c = F.col(k) == F.col(f"_{name}_{k}")
            cond = c if cond is None else cond & c
        out = out.join(F.broadcast(renamed) if small else renamed, cond, "left").drop(*[f"_{name}_{k}" for k in keys])
    no_seg = F.col("segment").isNull()
    r3 = F.when(no_seg, F.coalesce("r3a", "r3b"))
    r4 = F.coalesce("r4a", "r4b")
    rate = F.coalesce("r1", "r2", r3, r4, F.lit(0.0))
    tier = (
        F.when(F.col("r1").isNotNull(), 1).when(F.col("r2").isNotNull(), 2)
        .when(r3.isNotNull(), 3).when(r4.isNotNull(), 4).otherwise(5)
    )
    return out.withColumn("rate", rate).withColumn("tier", tier.cast("int")).drop(
        "r1", "r2", "r3a", "r3b", "r4a", "r4b")
