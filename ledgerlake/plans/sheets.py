"""Spreadsheet snapshot loaders (``sheet_rows``).

Each tab export arrives as row objects; these jobs explode them into cells,
bind month headers per block and load the device, headcount, forecast, cost
plan and multi-metric layouts into tidy monthly rows. Cells are materialized
once per job, since labels, headers and values are all read from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import SUM_TYPE, ratio, sheet_value
from ledgerlake.functions.text import clean_dim, month_key, month_number, pt_month_label_key
from ledgerlake.functions.calendar import utc_year
from ledgerlake.operators.reshape import label_scenarios
from ledgerlake.operators.sheets import bind_blocks, header_months, latest_snapshots, month_cells, row_labels
from ledgerlake.session import bounded_broadcast, cut_lineage, job_dir
from ledgerlake.sources.sheets import sheet_cells as explode_cells
from ledgerlake.sources.tables import read_table

CELL_COLUMNS = ["snapshot_id", "sheet", "row_number", "col_idx", "col_pos", "text", "is_number"]


def _distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows once each (rows equal in snapshot and row number are copies)."""
    return read_table(spark, data_dir, "sheet_rows").distinct()


def _rows(spark: SparkSession, data_dir: str, prefixes: list[str]) -> DataFrame:
    rows = _distinct_rows(spark, data_dir)
    cond = None
    for p in prefixes:
        c = F.col("sheet").startswith(p)
        cond = c if cond is None else cond | c
    return rows.where(cond)


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every snapshot, in sheet column order, number or text."""
    return explode_cells(_distinct_rows(spark, data_dir)).select(*CELL_COLUMNS)


DEVICE_SHEETS = ["device_plan", "device_actuals", "stacked_pivots"]


def device_month_values(cells: DataFrame) -> DataFrame:
    """Tidy values by channel and device from pivot sheets whose header says 'Channel'."""
    labels = row_labels(cells, [1, 2])
    bound = bind_blocks(labels, (F.col("c1") == "Channel") & ~F.coalesce(F.col("n1"), F.lit(False)))
    headers = bound.where("_is_header")
    months = header_months(cells, headers, month_key(F.col("text")))
    text1 = ~F.col("n1") & (F.length("c1") > 0)
    text2 = ~F.col("n2") & (F.length("c2") > 0)
    data = bound.where(~F.col("_is_header") & F.col("header_row").isNotNull() & text1 & text2).select(
        "snapshot_id", "sheet", "row_number", "header_row",
        F.trim("c1").alias("channel"), F.col("c2").alias("device"))
    vals = month_cells(data, cells, months)
    value, bad = sheet_value(F.col("text"), F.coalesce(F.col("is_number"), F.lit(False)))
    return vals.select("snapshot_id", "sheet", "row_number", "channel", "device", "month",
                       value.alias("value"), bad.alias("bad"), "col_idx")


VALUE_COLUMNS = ["snapshot_id", "sheet", "row_number", "channel", "device", "month", "value", "bad"]


def sheet_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy monthly values by channel and device from the device and stacked-pivot sheets."""
    cells = cut_lineage(explode_cells(_rows(spark, data_dir, DEVICE_SHEETS)))
    return device_month_values(cells).select(*VALUE_COLUMNS)


def country_of_sheet() -> Column:
    """Country named by a tab: what follows its last underscore."""
    return F.substring_index("sheet", "_", -1)


def sheet_month_values_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy device values of each tab's latest export only; an older export never fills in."""
    cells = cut_lineage(explode_cells(latest_snapshots(_rows(spark, data_dir, DEVICE_SHEETS))))
    return device_month_values(cells).select("snapshot_id", "sheet", country_of_sheet().alias("country"), *VALUE_COLUMNS[2:])


SECTION_CHANNELS = ["FIELD SALES", "TELESALES", "SELF SERVICE", "PARTNERS", "RESELLERS"]


def sections(cells: DataFrame, values: DataFrame) -> DataFrame:
    """Plan and actual sections of stacked pivots, opened by title rows.

    A title row has only a col_1 text cell; later rows inherit the latest
    title's section, and per key the greatest row number wins.
    """
    labels = row_labels(cells, [1])
    title = (F.col("n_cells") == 1) & F.col("c1").isNotNull() & ~F.col("n1")
    section_of = F.when(F.lower("c1").contains("plan"), "plan").when(F.lower("c1").contains("actual"), "actual")
    titles = labels.where(title).select("snapshot_id", F.col("row_number").alias("header_row"),
                                        section_of.alias("section"))
    bound = bind_blocks(labels, title)
    sect = bound.join(bounded_broadcast(titles), ["snapshot_id", "header_row"]).select(
        "snapshot_id", "row_number", "section")
    v = values.withColumn("channel", F.upper(F.trim("channel"))).where(F.col("channel").isin(*SECTION_CHANNELS))
    j = v.join(sect, ["snapshot_id", "row_number"]).where(F.col("section").isNotNull())
    # Read in sheet order, a repeated key overwrites: the latest row wins, and
    # within one row (a header repeating a month) the rightmost column.
    best = j.groupBy("snapshot_id", "section", "channel", "device", "month").agg(
        F.max_by(F.struct("value", "row_number"), F.struct("row_number", "col_idx")).alias("b"))
    return best.select("snapshot_id", "section", "channel", "device", "month", "b.value", "b.row_number")


def sheet_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and actual sections of the stacked-pivot sheets; the last row of a key wins."""
    cells = cut_lineage(explode_cells(_rows(spark, data_dir, ["stacked_pivots"])))
    return sections(cells, device_month_values(cells))


def headcount(cells: DataFrame) -> DataFrame:
    """Monthly headcount by scenario, channel, sub-BU, cargo and role."""
    labels = row_labels(cells, [1, 2, 3, 4, 5])
    bound = bind_blocks(labels, F.upper("c1") == "CENARIO")
    headers = bound.where("_is_header")
    months = header_months(cells, headers, pt_month_label_key(F.col("text")))
    data = bound.where(~F.col("_is_header") & F.col("header_row").isNotNull()).select(
        "snapshot_id", "sheet", "row_number", "header_row",
        F.upper(F.trim("c1")).alias("scenario"), F.upper("c2").alias("channel"),
        F.col("c3").alias("sub_bu"), F.col("c4").alias("cargo"), F.col("c5").alias("role"))
    vals = month_cells(data, cells, months)
    value, _ = sheet_value(F.col("text"), F.coalesce(F.col("is_number"), F.lit(False)))
    return vals.select("sheet", "scenario", "channel", "sub_bu", "cargo", "role", "row_number", "month",
                       value.cast("int").alias("headcount"))


def headcount_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest headcount export per tab; the stored headcount dataset is replaced whole."""
    rows = latest_snapshots(_rows(spark, data_dir, ["headcount"]))
    hc = cut_lineage(headcount(cut_lineage(explode_cells(rows))))
    hc.write.mode("overwrite").parquet(job_dir(spark, "headcount", data_dir) + "/headcount")
    return hc


def headcount_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per country, channel and month under every scenario label of the latest sheets.

    Labels that mean a plan are told from the others, which all are actuals (some
    filled up with a forecast, so labels are not added up). Rows that name
    neither a channel nor a role are left out.
    """
    cells = cut_lineage(explode_cells(latest_snapshots(_rows(spark, data_dir, ["headcount"]))))
    labelled = label_scenarios(headcount(cells), ["scenario"], "channel", "role")
    return labelled.groupBy(
        country_of_sheet().alias("country"), "scenario_kind", "scenario_label", clean_dim("channel").alias("channel"), "month",
    ).agg(F.sum("headcount").alias("headcount"), F.count("headcount").alias("positions"))


RE_FORECAST_HEADER = r"(?i)^\s*forecast\s+([a-z]{3})\s+v([0-9]+)\s*$"


def forecast_versions(cells: DataFrame) -> DataFrame:
    """Versioned forecast rows: the header's first cell names the N+M version."""
    labels = row_labels(cells, [1, 2, 3])
    first_month = month_number(F.lower(F.regexp_extract("c1", RE_FORECAST_HEADER, 1)), english=False)
    is_header = F.col("c1").rlike(RE_FORECAST_HEADER) & first_month.isNotNull()
    bound = bind_blocks(labels, is_header)
    headers = bound.where("_is_header").withColumn("_m", first_month).select(
        "snapshot_id", "row_number",
        F.format_string("Forecast %d+%d v%s", F.col("_m") - 1, F.lit(13) - F.col("_m"),
                        F.regexp_extract("c1", RE_FORECAST_HEADER, 2)).alias("version"))
    months = header_months(cells, headers, month_key(F.col("text")), min_col=4)
    data = bound.where(~F.col("_is_header") & F.col("header_row").isNotNull()).select(
        "snapshot_id", "sheet", "row_number", "header_row", F.col("c2").alias("bu"), F.col("c3").alias("segment"))
    data = data.join(bounded_broadcast(headers.withColumnRenamed("row_number", "header_row")),
                     ["snapshot_id", "header_row"])
    vals = month_cells(data, cells, months)
    value, _ = sheet_value(F.col("text"), F.coalesce(F.col("is_number"), F.lit(False)))
    return vals.select("snapshot_id", "sheet", "version", "row_number", "bu", "segment", "month", value.alias("value"))


def forecast_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned forecast sheets, every row tagged with the N+M version of its header."""
    return forecast_versions(cut_lineage(explode_cells(_rows(spark, data_dir, ["forecast_versioned"]))))


def cost_plan(cells: DataFrame) -> DataFrame:
    """Cost plan rows: month names spelled with spaces, the year of the export."""
    labels = row_labels(cells, [1, 2])
    bound = bind_blocks(labels, F.col("c1") == "Channel")
    headers = bound.where("_is_header")
    year = utc_year(F.col("exported_at"))
    hdr_cells = cells.withColumn("_year", year)
    name = F.lower(F.regexp_replace("text", r"\s", ""))
    months = header_months(hdr_cells, headers, F.col("_year") * 100 + month_number(name), min_col=3)
    data = bound.where(~F.col("_is_header") & F.col("header_row").isNotNull()).select(
        "snapshot_id", "sheet", "row_number", "header_row", F.col("c1").alias("channel"), F.col("c2").alias("account"))
    vals = month_cells(data, cells, months)
    value, _ = sheet_value(F.col("text"), F.coalesce(F.col("is_number"), F.lit(False)))
    return vals.select("snapshot_id", "sheet", "row_number", "channel", "account", "month", value.alias("amount"))


def cost_plan_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost plan sheets: spaced month names, the export's year, costs with their sign."""
    return cost_plan(cut_lineage(explode_cells(_rows(spark, data_dir, ["cost_plan"]))))


# Label rules of the multi-metric sheets: (substring, class), first match wins.
METRIC_RULES = [("tpv", "volume"), ("investment", "investment"), ("headcount", "headcount"), ("new sellers", "new_sellers")]
SCENARIO_RULES = [("plan", "plan"), ("actual", "actual")]


def _classify(col: str, rules: list[tuple[str, str]]):
    out = None
    for needle, label in rules:
        hit = F.lower(F.col(col)).contains(needle)
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out


def classify_rows(cells: DataFrame) -> DataFrame:
    """Metric, scenario and channel of each multi-metric row; unmatched rows reported once."""
    labels = row_labels(cells, [1, 2, 3])
    bound = bind_blocks(labels, F.col("c1") == "Metric")
    headers = bound.where("_is_header")
    months = header_months(cells, headers, pt_month_label_key(F.col("text")))
    rows = bound.where(~F.col("_is_header")).select(
        "snapshot_id", "sheet", "row_number", "header_row",
        _classify("c1", METRIC_RULES).alias("metric"), _classify("c2", SCENARIO_RULES).alias("scenario"),
        F.upper(F.trim("c3")).alias("channel"))
    matched = rows.where(F.col("metric").isNotNull() & F.col("scenario").isNotNull())
    vals = month_cells(matched, cells, months)
    value, _ = sheet_value(F.col("text"), F.coalesce(F.col("is_number"), F.lit(False)))
    good = vals.select("snapshot_id", "sheet", "row_number", "metric", "scenario", "channel", "month", value.alias("value"))
    unmatched = rows.where(F.col("metric").isNull() | F.col("scenario").isNull()).select(
        "snapshot_id", "sheet", "row_number", F.lit(None).cast("string").alias("metric"), "scenario", "channel",
        F.lit(None).cast("int").alias("month"), F.lit(None).cast("decimal(28,6)").alias("value"))
    return good.unionByName(unmatched)


def classify_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-metric sheet rows classed into metric, scenario and channel, unmatched rows reported."""
    return classify_rows(cut_lineage(explode_cells(_rows(spark, data_dir, ["multi_metric"]))))


def cost_per_seller(plan: DataFrame, metrics: DataFrame) -> DataFrame:
    """Planned and actual cost of winning a new seller, per country, channel and month.

    ``plan`` has the cost plan rows, ``metrics`` the classed rows of the
    multi-metric sheets, whose investment is the actual cost.
    """
    key = [country_of_sheet().alias("country"), F.upper(F.trim("channel")).alias("channel"), "month"]
    part = F.when(F.col("metric") == "new_sellers", F.concat(F.col("scenario"), F.lit("_sellers"))).when(
        (F.col("metric") == "investment") & (F.col("scenario") == "actual"), F.lit("actual_cost"))
    rows = plan.select(*key, F.lit("planned_cost").alias("part"), F.col("amount").alias("value")).unionByName(
        metrics.select(*key, part.alias("part"), "value").where("part is not null"))
    total = lambda name: F.sum(F.when(F.col("part") == name, F.col("value"))).cast(SUM_TYPE)
    g = rows.groupBy("country", "channel", "month").agg(
        F.abs(total("planned_cost")).alias("planned_cost"), F.abs(total("actual_cost")).alias("actual_cost"),
        total("plan_sellers").alias("planned_sellers"), total("actual_sellers").alias("actual_sellers"))
    return (g.withColumn("planned_cpa", ratio(F.col("planned_cost"), F.col("planned_sellers")))
            .withColumn("actual_cpa", ratio(F.col("actual_cost"), F.col("actual_sellers")))
            .withColumn("cpa_gap", F.col("actual_cpa") - F.col("planned_cpa")))


def acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of winning a new seller, planned against actual, from the latest cost plan and multi-metric sheets."""
    cells = cut_lineage(explode_cells(latest_snapshots(_rows(spark, data_dir, ["cost_plan", "multi_metric"]))))
    of_sheets = lambda start: cells.where(F.col("sheet").startswith(start))
    return cost_per_seller(cost_plan(of_sheets("cost_plan")), classify_rows(of_sheets("multi_metric")))


def _sheet_cells_sql(prefixes: list[str]) -> str:
    """Reference SQL (DuckDB): cells of the sheets named with ``prefixes``."""
    cond = " OR ".join(f"starts_with(sheet, '{p}')" for p in prefixes)
    return f"""
SELECT snapshot_id, sheet, row_number, CAST(substr(k, 5) AS INT) AS col_idx,
  json_type(row_json, '$."' || k || '"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AS is_number,
  json_extract_string(row_json, '$."' || k || '"') AS text
FROM (SELECT *, unnest(json_keys(row_json)) AS k FROM (SELECT DISTINCT * FROM sheet_rows) WHERE {cond})
WHERE regexp_full_match(k, 'col_[0-9]+')
"""


def _sheet_value_sql(text: str, is_number: str) -> tuple[str, str]:
    t = f"trim({text})"
    ptbr = f"regexp_full_match({t}, '-?([0-9]{{1,3}}([.][0-9]{{3}})+|[0-9]+)(,[0-9]+)?')"
    value = (f"CASE WHEN {is_number} THEN CAST({text} AS DECIMAL(28,6)) WHEN {ptbr} "
             f"THEN CAST(replace(replace({t}, '.', ''), ',', '.') AS DECIMAL(28,6)) END")
    bad = f"coalesce(NOT {is_number} AND {text} IS NOT NULL AND {t} NOT IN ('', '-') AND NOT {ptbr}, false)"
    return value, bad


def _device_values_sql(with_col: bool = False) -> str:
    from ledgerlake.plans.scenarios import month_sql

    value, bad = _sheet_value_sql("c.text", "coalesce(c.is_number, false)")
    return f"""
WITH cells AS ({_sheet_cells_sql(DEVICE_SHEETS)}),
lab AS (SELECT snapshot_id, sheet, row_number,
          max(CASE WHEN col_idx = 1 THEN text END) AS c1, bool_or(col_idx = 1 AND is_number) AS n1,
          max(CASE WHEN col_idx = 2 THEN text END) AS c2, bool_or(col_idx = 2 AND is_number) AS n2
        FROM cells WHERE col_idx IN (1, 2) GROUP BY ALL),
hdr AS (SELECT snapshot_id, row_number FROM lab WHERE c1 = 'Channel' AND NOT n1),
bound AS (SELECT l.*, (SELECT max(h.row_number) FROM hdr h WHERE h.snapshot_id = l.snapshot_id
                       AND h.row_number <= l.row_number) AS header_row FROM lab l),
months AS (SELECT c.snapshot_id, c.row_number AS header_row, c.col_idx, {month_sql("lower(trim(c.text))")} AS month
           FROM cells c JOIN hdr USING (snapshot_id, row_number)),
data AS (SELECT * FROM bound WHERE header_row IS NOT NULL AND header_row <> row_number
           AND NOT n1 AND length(c1) > 0 AND NOT n2 AND length(c2) > 0)
SELECT d.snapshot_id, d.sheet, d.row_number, trim(d.c1) AS channel, d.c2 AS device, m.month,
  {value} AS value, {bad} AS bad{", m.col_idx" if with_col else ""}
FROM data d JOIN months m ON m.snapshot_id = d.snapshot_id AND m.header_row = d.header_row AND m.month IS NOT NULL
LEFT JOIN cells c ON c.snapshot_id = d.snapshot_id AND c.row_number = d.row_number AND c.col_idx = m.col_idx
"""


# Reference SQL (DuckDB) of the tidy device values.
DEVICE_VALUES_SQL = _device_values_sql()


def _bound_sql(prefixes: list[str], header: str, latest: bool = False, n_label: int = 5) -> str:
    """Reference SQL (DuckDB) CTEs ``cells``, ``lab``, ``hdr`` and ``bound`` for one layout."""
    cells = _sheet_cells_sql(prefixes)
    if latest:
        cells = cells.replace(
            "(SELECT DISTINCT * FROM sheet_rows)",
            "(SELECT r.* FROM (SELECT DISTINCT * FROM sheet_rows) r JOIN (SELECT sheet, "
            "arg_max(snapshot_id, (exported_at, snapshot_id)) AS snapshot_id FROM sheet_rows GROUP BY sheet) b "
            "USING (sheet, snapshot_id))")
    labs = ", ".join(
        f"max(CASE WHEN col_idx = {i} THEN text END) AS c{i}, bool_or(col_idx = {i} AND is_number) AS n{i}"
        for i in range(1, n_label + 1))
    return f"""
cells AS ({cells}),
lab AS (SELECT snapshot_id, sheet, row_number, {labs} FROM cells WHERE col_idx <= {n_label} GROUP BY ALL),
hdr AS (SELECT * FROM lab WHERE {header}),
bound AS (SELECT l.*, (SELECT max(h.row_number) FROM hdr h WHERE h.snapshot_id = l.snapshot_id
                       AND h.row_number <= l.row_number) AS header_row FROM lab l)
"""


def _pt_month_sql(expr: str) -> str:
    from ledgerlake.plans.scenarios import _PT_LIST

    return (f"CASE WHEN regexp_full_match({expr}, '[a-z]{{3}}[.]/[0-9]{{2}}') AND list_position({_PT_LIST}, left({expr}, 3)) "
            f"IS NOT NULL THEN (2000 + CAST(right({expr}, 2) AS INT)) * 100 + list_position({_PT_LIST}, left({expr}, 3)) END")


def _values_sql(select: str, data_where: str, month_expr: str, prefixes: list[str], header: str,
                latest: bool = False, min_col: int = 1, extra_join: str = "") -> str:
    value, bad = _sheet_value_sql("c.text", "coalesce(c.is_number, false)")
    return f"""
WITH {_bound_sql(prefixes, header, latest)},
months AS (SELECT c.snapshot_id, c.row_number AS header_row, c.col_idx, {month_expr} AS month
           FROM cells c JOIN hdr USING (snapshot_id, row_number) WHERE c.col_idx >= {min_col}),
data AS (SELECT * FROM bound WHERE header_row IS NOT NULL AND row_number NOT IN
           (SELECT row_number FROM hdr WHERE hdr.snapshot_id = bound.snapshot_id) AND {data_where})
SELECT {select.format(value=value)}
FROM data d {extra_join}
JOIN months m ON m.snapshot_id = d.snapshot_id AND m.header_row = d.header_row AND m.month IS NOT NULL
LEFT JOIN cells c ON c.snapshot_id = d.snapshot_id AND c.row_number = d.row_number AND c.col_idx = m.col_idx
"""


# Reference SQL (DuckDB) of the headcount, versioned forecast and cost plan loaders.
HEADCOUNT_SQL = _values_sql(
    "d.sheet, upper(trim(d.c1)) AS scenario, upper(d.c2) AS channel, d.c3 AS sub_bu, d.c4 AS cargo, d.c5 AS role, "
    "d.row_number, m.month, CAST({value} AS INT) AS headcount",
    "true", _pt_month_sql("lower(trim(c.text))"), ["headcount"], "upper(c1) = 'CENARIO'", latest=True)

_FC = r"(?i)^\s*forecast\s+([a-z]{3})\s+v([0-9]+)\s*$"

# Reference SQL (DuckDB) of the headcount under every scenario label.
HEADCOUNT_BY_SCENARIO_SQL = f"""
WITH h AS (SELECT regexp_extract(sheet, '[^_]*$') AS country, nullif(nullif(trim(scenario), ''), '-') AS scenario_label,
             nullif(nullif(upper(trim(channel)), ''), '-') AS channel, nullif(nullif(trim(role), ''), '-') AS role, month, headcount
           FROM ({HEADCOUNT_SQL}))
SELECT country, CASE WHEN scenario_label IN ('PLANO', 'PLAN', 'META') THEN 'plan' ELSE 'actual' END AS scenario_kind,
  scenario_label, channel, month, CAST(sum(headcount) AS BIGINT) AS headcount, count(headcount) AS positions
FROM h WHERE channel IS NOT NULL OR role IS NOT NULL GROUP BY ALL
"""


def _forecast_sql() -> str:
    from ledgerlake.plans.scenarios import _PT_LIST, month_sql

    m = f"list_position({_PT_LIST}, lower(regexp_extract(c1, '{_FC}', 1)))"
    header = f"regexp_matches(c1, '{_FC}') AND {m} IS NOT NULL"
    ver = (f"'Forecast ' || CAST({m} - 1 AS VARCHAR) || '+' || CAST(13 - {m} AS VARCHAR) || ' v' || "
           f"regexp_extract(c1, '{_FC}', 2)")
    return _values_sql(
        "d.snapshot_id, d.sheet, v.version, d.row_number, d.c2 AS bu, d.c3 AS segment, m.month, {value} AS value",
        "true", month_sql("lower(trim(c.text))"), ["forecast_versioned"], header, min_col=4,
        extra_join=f"JOIN (SELECT snapshot_id, row_number AS header_row, {ver} AS version FROM hdr) v "
                   f"ON v.snapshot_id = d.snapshot_id AND v.header_row = d.header_row")


FORECAST_SHEET_SQL = _forecast_sql()


def _cost_plan_sql() -> str:
    from ledgerlake.plans.scenarios import _EN_LIST, _PT_LIST

    name = "lower(regexp_replace(c.text, '\\s', '', 'g'))"
    num = f"coalesce(list_position({_PT_LIST}, {name}), list_position({_EN_LIST}, {name}))"
    year = "year(timezone('UTC', s.exported_at))"
    return _values_sql(
        "d.snapshot_id, d.sheet, d.row_number, d.c1 AS channel, d.c2 AS account, m.month, {value} AS amount",
        "true", f"(SELECT {year} FROM (SELECT DISTINCT snapshot_id, exported_at FROM sheet_rows) s "
                f"WHERE s.snapshot_id = c.snapshot_id) * 100 + {num}",
        ["cost_plan"], "c1 = 'Channel'", min_col=3)


COST_PLAN_SQL = _cost_plan_sql()


def _classify_sql() -> str:
    def rule(col: str, rules: list[tuple[str, str]]) -> str:
        return "CASE " + " ".join(f"WHEN contains(lower({col}), '{n}') THEN '{lbl}'" for n, lbl in rules) + " END"

    value, _ = _sheet_value_sql("c.text", "coalesce(c.is_number, false)")
    return f"""
WITH {_bound_sql(["multi_metric"], "c1 = 'Metric'")},
months AS (SELECT c.snapshot_id, c.row_number AS header_row, c.col_idx, {_pt_month_sql("lower(trim(c.text))")} AS month
           FROM cells c JOIN hdr USING (snapshot_id, row_number)),
r AS (SELECT snapshot_id, sheet, row_number, header_row, {rule("c1", METRIC_RULES)} AS metric,
        {rule("c2", SCENARIO_RULES)} AS scenario, upper(trim(c3)) AS channel
      FROM bound b WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.snapshot_id = b.snapshot_id AND h.row_number = b.row_number))
SELECT r.snapshot_id, r.sheet, r.row_number, r.metric, r.scenario, r.channel, m.month, {value} AS value
FROM r JOIN months m ON m.snapshot_id = r.snapshot_id AND m.header_row = r.header_row AND m.month IS NOT NULL
LEFT JOIN cells c ON c.snapshot_id = r.snapshot_id AND c.row_number = r.row_number AND c.col_idx = m.col_idx
WHERE r.metric IS NOT NULL AND r.scenario IS NOT NULL
UNION ALL
SELECT snapshot_id, sheet, row_number, NULL, scenario, channel, NULL, NULL FROM r
WHERE metric IS NULL OR scenario IS NULL
"""


# Reference SQL (DuckDB) of the multi-metric classification.
CLASSIFY_SQL = _classify_sql()


def _sections_sql() -> str:
    base = _device_values_sql(with_col=True).replace(_sheet_cells_sql(DEVICE_SHEETS), _sheet_cells_sql(["stacked_pivots"]))
    channels = ", ".join(f"'{c}'" for c in SECTION_CHANNELS)
    return f"""
WITH vals AS ({base}),
cells AS ({_sheet_cells_sql(["stacked_pivots"])}),
rowsz AS (SELECT snapshot_id, row_number, count(*) AS n, max(CASE WHEN col_idx = 1 THEN text END) AS c1,
            bool_or(col_idx = 1 AND is_number) AS n1, bool_or(col_idx = 1) AS has1 FROM cells GROUP BY ALL),
titles AS (SELECT snapshot_id, row_number AS title_row,
             CASE WHEN contains(lower(c1), 'plan') THEN 'plan' WHEN contains(lower(c1), 'actual') THEN 'actual' END AS section
           FROM rowsz WHERE n = 1 AND has1 AND NOT n1 AND c1 IS NOT NULL),
v AS (SELECT vals.*, upper(trim(channel)) AS ch,
        (SELECT t.section FROM titles t WHERE t.snapshot_id = vals.snapshot_id AND t.title_row <= vals.row_number
         ORDER BY t.title_row DESC LIMIT 1) AS section
      FROM vals)
SELECT snapshot_id, section, ch AS channel, device, month, arg_max_null(value, (row_number, col_idx)) AS value,
  max(row_number) AS row_number
FROM v WHERE section IS NOT NULL AND ch IN ({channels}) GROUP BY snapshot_id, section, ch, device, month
"""


# Reference SQL (DuckDB) of the stacked-pivot sections.
SECTIONS_SQL = _sections_sql()


def _latest_sql(rows_sql: str) -> str:
    return f"""SELECT v.*, regexp_extract(v.sheet, '[^_]*$') AS country FROM ({rows_sql}) v
JOIN (SELECT sheet, arg_max(snapshot_id, (exported_at, snapshot_id)) AS snapshot_id FROM sheet_rows GROUP BY sheet) b
  USING (sheet, snapshot_id)"""


# Reference SQL (DuckDB) of the latest device values and of the acquisition cost.
LATEST_VALUES_SQL = _latest_sql(DEVICE_VALUES_SQL)

ACQUISITION_COST_SQL = f"""
WITH p AS (SELECT country, upper(trim(channel)) AS channel, month, sum(amount) AS planned_cost
           FROM ({_latest_sql(COST_PLAN_SQL)}) GROUP BY ALL),
m AS (SELECT country, upper(trim(channel)) AS channel, month,
        sum(value) FILTER (metric = 'investment') AS actual_cost,
        sum(value) FILTER (metric = 'new_sellers' AND scenario = 'plan') AS planned_sellers,
        sum(value) FILTER (metric = 'new_sellers' AND scenario = 'actual') AS actual_sellers
      FROM ({_latest_sql(CLASSIFY_SQL)})
      WHERE metric = 'new_sellers' OR (metric = 'investment' AND scenario = 'actual') GROUP BY ALL),
j AS (SELECT coalesce(p.country, m.country) AS country, coalesce(p.channel, m.channel) AS channel,
        coalesce(p.month, m.month) AS month, CAST(abs(planned_cost) AS DECIMAL(38,6)) AS planned_cost,
        CAST(abs(actual_cost) AS DECIMAL(38,6)) AS actual_cost, CAST(planned_sellers AS DECIMAL(38,6)) AS planned_sellers,
        CAST(actual_sellers AS DECIMAL(38,6)) AS actual_sellers
      FROM p FULL JOIN m ON p.country = m.country AND p.channel IS NOT DISTINCT FROM m.channel AND p.month = m.month),
c AS (SELECT *, CAST(planned_cost AS DOUBLE) / nullif(CAST(planned_sellers AS DOUBLE), 0) AS planned_cpa,
        CAST(actual_cost AS DOUBLE) / nullif(CAST(actual_sellers AS DOUBLE), 0) AS actual_cpa FROM j)
SELECT *, actual_cpa - planned_cpa AS cpa_gap FROM c
"""
