"""Month-key arithmetic and calendar labels (``YYYYMM`` integer keys)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_first_day(month: Column | str) -> Column:
    m = _c(month)
    return F.make_date((m / 100).cast("int"), m % 100, F.lit(1))


def month_index(month: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    m = _c(month)
    return (m / 100).cast("int") * 12 + (m % 100) - 1


def next_month(month: Column | str) -> Column:
    m = _c(month)
    return F.when(m % 100 == 12, m + 89).otherwise(m + 1)


def add_months_key(month: Column | str, n: int) -> Column:
    idx = month_index(month) + n
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def quarter_label(month: Column | str) -> Column:
    m = _c(month)
    return F.concat(F.lit("Q"), (((m % 100) - 1) / 3).cast("int") + 1)


def month_label_num(month: Column | str) -> Column:
    """``MM/YY``, e.g. 202602 gives ``02/26``."""
    return F.date_format(month_first_day(month), "MM/yy")


def month_label_name(month: Column | str) -> Column:
    """English month abbreviation and two-digit year, e.g. 202602 gives ``Feb/26``."""
    return F.date_format(month_first_day(month), "MMM/yy")


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(_c(ts), F.current_timezone()))
