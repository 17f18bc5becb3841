"""Column expressions shared by the jobs (all built from Spark built-ins)."""

from ledgerlake.functions.calendar import (
    month_first_day,
    month_index,
    month_label_name,
    month_label_num,
    next_month,
    quarter_label,
    utc_year,
)
from ledgerlake.functions.numbers import (
    AMOUNT_TYPE,
    SUM_TYPE,
    half_up_whole_percent,
    parse_amount,
    parse_ptbr,
    ratio,
    sheet_value,
)
from ledgerlake.functions.text import clean_dim, month_key

__all__ = [
    "AMOUNT_TYPE",
    "SUM_TYPE",
    "clean_dim",
    "half_up_whole_percent",
    "month_first_day",
    "month_index",
    "month_key",
    "month_label_name",
    "month_label_num",
    "next_month",
    "parse_amount",
    "parse_ptbr",
    "quarter_label",
    "ratio",
    "sheet_value",
    "utc_year",
]
