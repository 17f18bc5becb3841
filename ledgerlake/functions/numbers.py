"""Exact amount parsing, guarded ratios and rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Stored amounts and summed amounts.
AMOUNT_TYPE = DecimalType(28, 6)
SUM_TYPE = DecimalType(38, 6)

# Number layouts per dialect.
RE_PTBR = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$"  # 1.234.567,89
RE_PLAIN = r"^-?[0-9]+(\.[0-9]+)?$"  # 1234567.89
RE_COMMA = r"^-?[0-9]+(,[0-9]+)?$"  # 1234567,89

DIALECTS = ("ptbr", "plain", "comma")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_and_value(t: Column, dialect: str) -> tuple[Column, Column]:
    if dialect == "ptbr":
        return t.rlike(RE_PTBR), F.translate(F.translate(t, ".", ""), ",", ".").try_cast(AMOUNT_TYPE)
    if dialect == "plain":
        return t.rlike(RE_PLAIN), t.try_cast(AMOUNT_TYPE)
    if dialect == "comma":
        return t.rlike(RE_COMMA), F.translate(t, ",", ".").try_cast(AMOUNT_TYPE)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def parse_amount(text: Column | str, dialect: Column | str) -> tuple[Column, Column]:
    """Parse amount text in a dialect; returns ``(value, is_bad)``.

    ``dialect`` is a literal dialect name or a column holding one per row.
    ``''``, ``'-'`` and NULL are a missing amount (NULL, not bad); any other text
    that does not match the dialect exactly is bad and gives NULL.
    """
    t = _c(text)
    blank = t.isNull() | t.isin("", "-")
    if isinstance(dialect, str) and dialect in DIALECTS:
        ok, val = _valid_and_value(t, dialect)
    else:
        d = _c(dialect)
        ok = F.lit(False)
        val = F.lit(None).cast(AMOUNT_TYPE)
        for name in reversed(DIALECTS):
            o, v = _valid_and_value(t, name)
            ok = F.when(d == name, o).otherwise(ok)
            val = F.when(d == name, v).otherwise(val)
    good = ok & val.isNotNull()
    value = F.when(~blank & good, val)
    bad = ~blank & ~F.coalesce(good, F.lit(False))
    return value, bad


def parse_ptbr(text: Column | str) -> Column:
    """Text in pt-BR number form to an exact amount, NULL when it is not one."""
    value, _ = parse_amount(text, "ptbr")
    return value


def sheet_value(text: Column | str, is_number: Column | str) -> tuple[Column, Column]:
    """Value of a sheet cell; returns ``(value, is_bad)``.

    Numbers are taken as written; text is read in pt-BR form; empty text and
    ``'-'`` are missing; any other text is bad.
    """
    t = _c(text)
    num = _c(is_number)
    txt_val, txt_bad = parse_amount(F.trim(t), "ptbr")
    value = F.when(num, t.try_cast(AMOUNT_TYPE)).otherwise(txt_val)
    bad = F.when(num, t.try_cast(AMOUNT_TYPE).isNull() & t.isNotNull()).otherwise(txt_bad)
    return value, F.coalesce(bad, F.lit(False))


def ratio(num: Column, den: Column, nonpositive_zero: bool = False) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL.

    With ``nonpositive_zero`` a base at or below 0 gives 0 instead.
    """
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if nonpositive_zero:
        return F.when(den > 0, q).otherwise(F.lit(0.0))
    return F.when(den != 0, q)


def half_up_whole_percent(part: Column, total: Column) -> Column:
    """``floor(100 * part / total + 0.5)`` as an int; NULL when total is 0."""
    return F.when(total != 0, F.floor(F.lit(100) * part / total + F.lit(0.5)).cast("int"))


def compact_ptbr(value: Column, decimals: int = 1) -> Column:
    """A value scaled to K, M, B or T with pt-BR separators, e.g. ``1,5 M``; NULL gives ''."""
    a = F.abs(value)
    unit, div = (
        F.when(a >= 1e12, F.lit(" T")).when(a >= 1e9, F.lit(" B")).when(a >= 1e6, F.lit(" M"))
        .when(a >= 1e3, F.lit(" K")).otherwise(F.lit("")),
        F.when(a >= 1e12, F.lit(1e12)).when(a >= 1e9, F.lit(1e9)).when(a >= 1e6, F.lit(1e6))
        .when(a >= 1e3, F.lit(1e3)).otherwise(F.lit(1.0)),
    )
    scaled = F.round(value.cast("double") / div, decimals)
    text = F.translate(F.format_number(scaled, decimals), ",.", ".,")
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(text, unit))
