"""Property tests: amounts written in a dialect parse back exactly, and every
month label layout parses to its key. Each property runs one Spark job over a
batch of generated examples."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import parse_amount
from ledgerlake.functions.text import EN_MONTHS, PT_MONTHS, month_key

amounts = st.decimals(min_value=Decimal("-99999999999.99"), max_value=Decimal("99999999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


def render(v: Decimal, dialect: str) -> str:
    sign = "-" if v < 0 else ""
    whole, frac = f"{abs(v):.2f}".split(".")
    if dialect == "ptbr":
        groups = []
        while len(whole) > 3:
            groups.insert(0, whole[-3:])
            whole = whole[:-3]
        return sign + ".".join([whole, *groups]) + "," + frac
    if dialect == "plain":
        return f"{sign}{whole}.{frac}"
    return f"{sign}{whole},{frac}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, st.sampled_from(["ptbr", "plain", "comma"])), min_size=1, max_size=300))
def test_amounts_round_trip(spark, cases):
    rows = [(render(v, d), d, v) for v, d in cases]
    df = spark.createDataFrame(rows, "t string, d string, v decimal(28,6)")
    value, bad = parse_amount(F.col("t"), F.col("d"))
    wrong = df.where(~value.eqNullSafe(F.col("v")) | bad).limit(3).collect()
    assert not wrong


def labels(y: int, m: int) -> list[str]:
    yy = f"{y % 100:02d}"
    return [f"{y}{m:02d}", f"{str(y)[:3]}.{str(y)[3]}{m:02d}", f"{PT_MONTHS[m - 1]}./{yy}",
            f"{EN_MONTHS[m - 1].title()} {yy}", f"{y}-{EN_MONTHS[m - 1].title()}"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(2000, 2099), st.integers(1, 12), st.booleans()), min_size=1, max_size=100))
def test_month_labels_parse(spark, cases):
    rows = []
    for y, m, upper in cases:
        for label in labels(y, m):
            rows.append(((label.upper() if upper else label), y * 100 + m))
    df = spark.createDataFrame(rows, "t string, k int")
    wrong = df.where(~month_key("t").eqNullSafe(F.col("k"))).limit(3).collect()
    assert not wrong
