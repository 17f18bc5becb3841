"""Text cleaning and month-label parsing."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter month abbreviations, January to December.
PT_MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]
EN_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _month_map(names: list[str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(n), F.lit(i + 1)) for i, n in enumerate(names)))


def month_number(abbrev: Column, portuguese: bool = True, english: bool = True) -> Column:
    """Month number 1-12 of a lower-case three-letter abbreviation, else NULL."""
    out = None
    if portuguese:
        out = F.try_element_at(_month_map(PT_MONTHS), abbrev)
    if english:
        en = F.try_element_at(_month_map(EN_MONTHS), abbrev)
        out = en if out is None else F.coalesce(out, en)
    return out


def clean_dim(c: Column | str) -> Column:
    """Trim, upper-case and turn the placeholders ``''`` and ``'-'`` into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.upper(F.trim(c))
    return F.when(~v.isin("", "-"), v)


_PT = "|".join(PT_MONTHS)
_EN = "|".join(EN_MONTHS)
_MM = "(0[1-9]|1[0-2])"

# Month-label layouts found in exports and sheets.
RE_YYYYMM = rf"^(20[0-9]{{2}}){_MM}$"
RE_DOTTED = rf"^(20[0-9])\.([0-9]){_MM}$"
RE_PT_SLASH = rf"^({_PT})\./([0-9]{{2}})$"
RE_EN_SPACE = rf"^({_EN}) ([0-9]{{2}})$"
RE_YEAR_DASH = rf"^(20[0-9]{{2}})-({_EN})$"


def month_key(text: Column | str) -> Column:
    """Parse a month label to a ``YYYYMM`` integer, NULL when it is no month.

    Accepts ``202601``, ``202.601``, ``jan./26``, ``Jan 26`` and ``2026-Jan``
    after trimming, ignoring case; two-digit years are 20yy.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.lower(F.trim(text))

    def g(rx: str, i: int) -> Column:
        return F.regexp_extract(t, rx, i)

    return (
        F.when(t.rlike(RE_YYYYMM), t.cast("int"))
        .when(t.rlike(RE_DOTTED), F.concat(g(RE_DOTTED, 1), g(RE_DOTTED, 2), g(RE_DOTTED, 3)).cast("int"))
        .when(
            t.rlike(RE_PT_SLASH),
            (F.lit(2000) + g(RE_PT_SLASH, 2).cast("int")) * 100
            + month_number(g(RE_PT_SLASH, 1), english=False),
        )
        .when(
            t.rlike(RE_EN_SPACE),
            (F.lit(2000) + g(RE_EN_SPACE, 2).cast("int")) * 100
            + month_number(g(RE_EN_SPACE, 1), portuguese=False),
        )
        .when(
            t.rlike(RE_YEAR_DASH),
            g(RE_YEAR_DASH, 1).cast("int") * 100 + month_number(g(RE_YEAR_DASH, 2), portuguese=False),
        )
    )


def pt_month_label_key(text: Column) -> Column:
    """Parse only the Portuguese ``mmm./yy`` layout (used by some sheet headers)."""
    t = F.lower(F.trim(text))
    return F.when(
        t.rlike(RE_PT_SLASH),
        (F.lit(2000) + F.regexp_extract(t, RE_PT_SLASH, 2).cast("int")) * 100
        + month_number(F.regexp_extract(t, RE_PT_SLASH, 1), english=False),
    )
