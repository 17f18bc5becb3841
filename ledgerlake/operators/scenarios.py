"""Scenario-fact operators: conform delivered lines, replace, relabel, splice, break down.

The scenario fact has one row per delivered export line: its identity
``(source_file, line_no)``, the scenario, a ``YYYYMM`` month, an exact amount
and twelve conformed dimensions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_index
from ledgerlake.functions.numbers import AMOUNT_TYPE, SUM_TYPE, parse_amount
from ledgerlake.functions.text import clean_dim, month_key
from ledgerlake.sources.tables import schema
from ledgerlake.session import BROADCAST_MAX_ROWS, bounded_broadcast, cut_lineage

DIMENSIONS = [
    "kind", "bu", "product", "portfolio", "channel", "sub_channel", "segment", "lifecycle",
    "method", "release_schema", "financing_type", "installments",
]
LINE_KEY = ["source_file", "line_no"]
FACT_COLUMNS = [*LINE_KEY, "scenario", "month", "amount", *DIMENSIONS]
FACT_SCHEMA = schema(
    "source_file STRING, line_no BIGINT, scenario STRING, month INT, amount DECIMAL(28,6), "
    + ", ".join(f"{d} STRING" for d in DIMENSIONS)
)
REJECT_COLUMNS = [*LINE_KEY, "reason", "month_text", "amount_text"]


def scenario_of_file(source_file: Column) -> Column:
    """Scenario named by the export's file name.

    ``actual_*`` is ACTUAL, ``plan_*`` is PLAN and ``fcst_<version>_<part>``
    is ``FCST <version>`` with underscores read as spaces.
    """
    version = F.regexp_extract(source_file, r"^fcst_(.+)_[^_]*$", 1)
    return (
        F.when(source_file.startswith("actual_"), F.lit("ACTUAL"))
        .when(source_file.startswith("plan_"), F.lit("PLAN"))
        .when(version != "", F.concat(F.lit("FCST "), F.translate(version, "_", " ")))
    )


def dialect_of_file(source_file: Column) -> Column:
    """Number dialect of an export: actuals use pt-BR, plans a decimal point,
    forecasts a decimal comma."""
    return (
        F.when(source_file.startswith("actual_"), F.lit("ptbr"))
        .when(source_file.startswith("plan_"), F.lit("plain"))
        .when(source_file.startswith("fcst_"), F.lit("comma"))
    )


def files_of_scenarios(source_file: Column, scenarios: list[str]) -> Column:
    """Whether an export may hold one of ``scenarios``, by the start of its name, which a scan can test.

    Forecast versions are not told apart here: letter case and blanks of their names are free.
    """
    starts = {"fcst_" if name.startswith("FCST ") else f"{name.lower()}_" for name in scenarios}
    return reduce(or_, [source_file.startswith(start) for start in sorted(starts)])


# Export-line fields the jobs use; delivery time, label and comment are left behind.
LINE_FIELDS = [*LINE_KEY, "month_text", "amount_text", *DIMENSIONS, "portfolio_alt"]


def distinct_lines(rows: DataFrame, fields: list[str] = LINE_FIELDS) -> DataFrame:
    """One row per line identity; a line delivered twice is the same line.

    Copies of a line are identical, so a hash-based ``distinct`` over the used
    fields keeps one of each; partial aggregation collapses copies before the
    shuffle, and the long comment text never enters it.
    """
    return rows.select(*fields).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``scenario``, ``month``, ``amount`` and whether the amount failed to parse."""
    amount, bad_amount = parse_amount(F.col("amount_text"), dialect_of_file(F.col("source_file")))
    return lines.select(
        "*",
        scenario_of_file(F.col("source_file")).alias("scenario"),
        month_key("month_text").alias("month"),
        amount.alias("amount"),
        bad_amount.alias("_bad_amount"),
    )


# Synonym tables up to this size are inlined as map literals; larger ones are joined.
INLINE_SYNONYMS_MAX = 5_000


def conform_dimensions(df: DataFrame, dimension_map: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """Trim and upper-case every dimension, blank placeholders to NULL, then
    replace synonyms listed in ``dimension_map`` for the same dimension.

    A small synonym table (checked by one bounded read) becomes one map
    literal per dimension, a hash lookup inside the scan's generated code; a
    larger one is joined per dimension, by broadcast when it is small enough.
    """
    out = df.select(*[clean_dim(c).alias(c) if c in dims else F.col(c) for c in df.columns])
    # Rows equal in (dimension, source_value) are copies, so later ones change nothing.
    head = dimension_map.where(F.col("dimension").isin(*dims)).select("dimension", "source_value", "target_value") \
        .limit(INLINE_SYNONYMS_MAX + 1).collect()
    if len(head) <= INLINE_SYNONYMS_MAX:
        pairs: dict[str, dict[str, str]] = {}
        for d, src, tgt in head:
            pairs.setdefault(d, {})[src] = tgt
        cols = []
        for c in out.columns:
            if c in pairs:
                m = F.create_map(*[F.lit(x) for kv in sorted(pairs[c].items()) for x in kv])
                cols.append(F.coalesce(F.try_element_at(m, F.col(c)), F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        return out.select(*cols)
    synonyms = dimension_map.dropDuplicates(["dimension", "source_value"])
    sizes = {r[0]: r[1] for r in synonyms.groupBy("dimension").count().collect()}
    for d in dims:
        if d not in sizes:
            continue
        m = synonyms.where(F.col("dimension") == d).select(
            F.col("source_value").alias(f"_src_{d}"), F.col("target_value").alias(f"_tgt_{d}"))
        if sizes[d] <= BROADCAST_MAX_ROWS:
            m = F.broadcast(m)
        out = out.join(m, F.col(d) == F.col(f"_src_{d}"), "left").select(
            *[F.coalesce(F.col(f"_tgt_{d}"), F.col(d)).alias(d) if c == d else F.col(c) for c in out.columns]
        )
    return out


def parsed_lines(rows: DataFrame) -> DataFrame:
    """Distinct delivered lines with their parse: the shared input of the fact
    and of the quarantine, so a job that writes both parses the lines once."""
    return parse_lines(distinct_lines(rows))


def fact_from_parsed(parsed: DataFrame, dimension_map: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """Clean monthly scenario fact: parsed lines whose month and amount both parse."""
    good = parsed.where(F.col("month").isNotNull() & ~F.col("_bad_amount"))
    columns = [c for c in FACT_COLUMNS if c in dims or c not in DIMENSIONS]
    conformed = conform_dimensions(good.select(*columns), dimension_map, dims) if dims else good.select(*columns)
    return conformed.select(*[F.col(c).cast(FACT_SCHEMA[c].dataType) for c in columns])


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Quarantine: lines whose month (first) or amount does not parse, with the reason."""
    reason = F.when(F.col("month").isNull(), F.lit("bad_month")).when(F.col("_bad_amount"), F.lit("bad_amount"))
    return parsed.select(*LINE_KEY, reason.alias("reason"), "month_text", "amount_text").where(
        F.col("reason").isNotNull()
    )


def scenario_fact(rows: DataFrame, dimension_map: DataFrame, dims: list[str] = DIMENSIONS,
                  scenarios: list[str] | None = None) -> DataFrame:
    """Clean monthly scenario fact from delivered lines.

    With ``dims`` and ``scenarios`` it has only those dimensions and scenarios,
    and only their columns and exports are read and shuffled.
    """
    if scenarios:
        rows = rows.where(files_of_scenarios(F.col("source_file"), scenarios))
    parsed = parse_lines(distinct_lines(rows, [*LINE_KEY, "month_text", "amount_text", *dims]))
    if scenarios:
        parsed = parsed.where(F.col("scenario").isin(*scenarios))
    return fact_from_parsed(parsed, dimension_map, dims)


def scenario_rejects(rows: DataFrame) -> DataFrame:
    """Quarantine of delivered lines that do not parse, with the reason."""
    return rejects_from_parsed(parsed_lines(rows))


def rename_scenarios(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Relabel scenarios by exact name; rows are neither summed nor removed."""
    expr = F.col("scenario")
    for src, tgt in reversed(list(renames.items())):
        expr = F.when(F.col("scenario") == src, F.lit(tgt)).otherwise(expr)
    return df.withColumn("scenario", expr)


def clear_months(df: DataFrame, scenario: str, months: list[int]) -> DataFrame:
    """Zero the amounts of one scenario in the listed months; no row is removed."""
    hit = (F.col("scenario") == scenario) & F.col("month").isin(*months)
    return df.withColumn("amount", F.when(hit, F.lit(0).cast(AMOUNT_TYPE)).otherwise(F.col("amount")))


def apply_horizons(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep rows of known versions only, each from its own first month on."""
    v = bounded_broadcast(versions.select(F.col("version").alias("_v"), F.col("first_month").alias("_first")))
    return df.join(v, (F.col("scenario") == F.col("_v")) & (F.col("month") >= F.col("_first")), "left_semi")


def splice_forecasts(df: DataFrame, versions: DataFrame, year: int, dims: list[str],
                     remap: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Build every ``N+M`` forecast of ``year``: months 1..N from actuals, the rest
    from the version's own rows; colliding keys add.

    ``remap`` renames dimension values before the sums (for example
    ``{"bu": {"ADQ": "PAYMENTS"}}``), so keys that become equal add up.
    Each version expands to twelve (source scenario, month) pairs, so the fact
    meets them through an equi-join on a small broadcast table.
    """
    for col, mapping in (remap or {}).items():
        m = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
        df = df.withColumn(col, F.coalesce(F.try_element_at(m, F.col(col)), F.col(col)))
    present = df.select(F.col("scenario").alias("version")).distinct()
    spine = (
        versions.where(F.col("actual_months") > 0)
        .join(present, "version", "left_semi")
        .select("version", "actual_months", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
        .select(
            "version",
            (F.lit(year * 100) + F.col("m")).cast("int").alias("_month"),
            F.when(F.col("m") <= F.col("actual_months"), F.lit("ACTUAL")).otherwise(F.col("version")).alias("_src"),
            F.when(F.col("m") <= F.col("actual_months"), F.lit("actual")).otherwise(F.lit("forecast")).alias("source"),
        )
    )
    joined = df.join(
        bounded_broadcast(spine),
        (F.col("scenario") == F.col("_src")) & (F.col("month") == F.col("_month")),
    )
    return joined.groupBy("version", "month", *dims, "source").agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount")
    ).select("version", "month", *dims, "source", "amount")


def complete_series(live: DataFrame, defaults: DataFrame, group: str, series: list[str], min_live: int = 4) -> DataFrame:
    """Fill the gaps of a thin live feed with default series, group by group.

    A series is a combination of ``series`` values within a group; NULL is a
    value like any other. A group with ``min_live`` live series or more keeps
    them and gains the defaults it lacks; one with fewer, or none, has its
    defaults alone, or its live series where there are no defaults for it.
    Both inputs have the same columns; ``from_default`` tells them apart.
    """
    key = [group, *series]
    live_series = cut_lineage(live.select(*key).distinct())
    thin = cut_lineage(live_series.groupBy(group).agg(F.count("*").alias("n")).where(F.col("n") < min_live)
                       .join(defaults, group, "left_semi").select(group))
    kept = live.join(bounded_broadcast(thin), group, "left_anti")
    known = live_series.join(bounded_broadcast(thin), group, "left_anti").select(*[F.col(c).alias(f"_{c}") for c in key])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    missing = defaults.join(bounded_broadcast(known), same, "left_anti")
    return kept.select(*live.columns, F.lit(False).alias("from_default")).union(
        missing.select(*live.columns, F.lit(True).alias("from_default")))


ONE_WAY = ["bu", "segment", "product", "method", "channel", "portfolio"]
TWO_WAY = [("bu", "segment"), ("bu", "method"), ("segment", "method")]


def breakdowns(
    df: DataFrame,
    keys: list[str],
    one_way: list[str] = ONE_WAY,
    two_way: list[tuple[str, str]] = TWO_WAY,
    hidden: dict[str, list[str]] | None = None,
) -> DataFrame:
    """All breakdowns of the amount in one pass: a total, one-way and two-way.

    Each row is expanded into the breakdowns it belongs to (a row whose key is
    NULL, or hidden, joins no breakdown of that key but still the total), then
    one aggregation sums them, with partial sums on every task before the shuffle.
    """
    hidden = hidden or {}

    def ok(c: str) -> Column:
        cond = F.col(c).isNotNull()
        if hidden.get(c):
            cond = cond & ~F.col(c).isin(*hidden[c])
        return cond

    def entry(name: str, k1: Column, k2: Column) -> Column:
        return F.struct(F.lit(name).alias("breakdown"), k1.cast("string").alias("key1"), k2.cast("string").alias("key2"))

    null = F.lit(None).cast("string")
    entries = [F.when(F.lit(True), entry("total", null, null))]
    entries += [F.when(ok(d), entry(d, F.col(d), null)) for d in one_way]
    entries += [F.when(ok(a) & ok(b), entry(f"{a}_{b}", F.col(a), F.col(b))) for a, b in two_way]
    expanded = df.select(*keys, "amount", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("b"))
    return expanded.groupBy(*keys, "b.breakdown", "b.key1", "b.key2").agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount")
    )


def nest_series(
    long: DataFrame, group: list[str], first_month: int, slots: int, value: str = "value"
) -> DataFrame:
    """Pack monthly values into fixed month arrays per group (0 for no data).

    Slot 1 is ``first_month``; months outside the slots are ignored. Each
    group collects at most one entry per month, so at most ``slots`` entries.
    """

    idx = month_index(F.col("month")) - month_index(F.lit(first_month))
    inside = (idx >= 0) & (idx < slots)
    # Months outside the slots are skipped but their group still gets an array.
    entry = F.when(inside, F.struct(idx.cast("int").alias("_slot"), F.col(value).alias("_v")))
    per = long.groupBy(*group).agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
    arr = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0).cast("bigint")),
    )
    return per.select(*group, arr.alias("series"))
