"""Secret scanning: known credential forms, and values that are too hard to guess.

Three patterns find assigned credentials, access key ids and long hex strings.
Beside them, every value in a credential context is given a guess cost: the
cheapest way to write it as common words, dates, repeats, keyboard walks,
sequences and random characters. Costly values are secrets; placeholders such
as ``changeme2024`` are not. Values of letters only may be ordinary prose, in
any script; the words that are common in the corpus itself tell.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf, log10

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.memory import release_memory
from ledgerlake.session import cut_lineage

KINDS = ("assign", "access", "hex", "guess")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Wider contexts, whose values count only when they are hard to guess.
_NAMES = (r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth)"""
          r"""["']?\s{0,8}[:=]\s{0,8}["']?""")
CONTEXT = re.compile(_NAMES, re.I | re.A)
VALUE = re.compile(r"""[^\s"']{6,}""")
# Where the next field of a query string or a list of settings starts.
NEXT_FIELD = re.compile(r"[&;,][A-Za-z][\w.-]*=", re.A)
LINK = re.compile(r"[a-z][a-z0-9+.-]*://", re.I | re.A)

# Powers of ten of guesses from which a value counts as secret.
MIN_COST = 9.0
# Longest part of a value that is matched as one word, walk or date.
LONGEST = 24

# Words that people use in passwords and placeholders, most common first.
COMMON_WORDS = (
    "password pass admin user root test guest login welcome hello changeme change me default example sample secret "
    "token key your my the api here none null value letmein qwerty monkey dragon master shadow sunshine princess "
    "football baseball summer winter spring autumn love baby angel super star hunter ninja demo dev prod staging "
    "local server system public private temp placeholder insert replace redacted hidden foo bar abc access auth "
    "company office home computer internet google apple orange banana house money magic freedom whatever trust no"
).split()
_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
# Words of the corpus that are known to the scan.
CORPUS_WORDS = 50_000
_LEET = str.maketrans("@4310$57!", "aaeiossti")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "0123456789")
_WALKS = _ROWS + tuple(row[::-1] for row in _ROWS)
# The same characters many times over, which are as easy to guess as twice.
_RUN = re.compile(r"(.{1,24}?)\1{7,}", re.S)
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def part_cost(part: str, ranks: dict[str, int] = _RANKS) -> float | None:
    """Guesses, as a power of ten, for a part that follows a pattern; None if it follows none. ``ranks`` has the known words."""
    lower = part.lower()
    costs = []
    rank = ranks.get(lower) or ranks.get(lower.translate(_LEET), 0) * 4
    if rank:
        costs.append(log10(rank + 1) + (0.3 if part != lower else 0))
    if len(part) > 2:
        if len(set(part)) == 1:
            costs.append(log10(12 * len(part)))
        if any(lower in walk for walk in _WALKS):
            costs.append(log10(40 * len(part)))
        if _DATE.fullmatch(part):
            costs.append(log10(120) if len(part) == 4 else log10(120 * 365))
    return min(costs, default=None)


def common_words(docs: DataFrame, n: int = CORPUS_WORDS) -> list[str]:
    """The words in most documents of ``docs``, most common first, as they occur outside of credential contexts.

    A word has 2 to 24 letters of any script, in lower case. There are at most ``n``: of words in equally many documents
    all or none are taken, so only the words taken ever reach the driver.
    """
    prose = F.regexp_replace(F.lower("text"), "(?i)" + _NAMES + VALUE.pattern, " ")
    words = docs.select(F.explode(F.array_distinct(F.split(prose, r"[^\p{L}]+"))).alias("word"))
    seen = cut_lineage(words.where(F.length("word").between(2, LONGEST)).groupBy("word").count())
    levels = seen.groupBy("count").agg(F.count("*").alias("words"))
    levels = levels.select("count", F.sum("words").over(Window.orderBy(F.desc("count"))).alias("so_far"))
    least = levels.where(F.col("so_far") <= n).agg(F.min("count")).first()[0]
    taken = seen.where(F.col("count") >= least).collect() if least else []
    return [r["word"] for r in sorted(taken, key=lambda r: (-r["count"], r["word"]))]


def ranks_of(words: Sequence[str]) -> dict[str, int]:
    """Ranks of common words, those that people use in passwords first."""
    return {word: rank for rank, word in enumerate(words, 1)} | _RANKS


def guess_cost(value: str, known: dict[str, int] = _RANKS, enough: float = inf) -> float:
    """Guesses needed for ``value``, as a power of ten: the cheapest split into patterned parts and random characters.

    Every part adds the choice of its kind; a repeat of the part before it costs next to nothing.
    Values of letters only are split with all ``known`` words, since ordinary words stand in the same places.
    The search ends once the whole value is sure to cost ``enough``; the result is then a cost on the way.
    """
    value = _RUN.sub(r"\1\1", value)
    ranks = known if value.isalpha() else _RANKS
    alphabet = sum(size for size, seen in (
        (26, re.search("[a-z]", value)), (26, re.search("[A-Z]", value)), (10, re.search("[0-9]", value)),
        (33, re.search("[^A-Za-z0-9]", value))) if seen)
    single = log10(max(alphabet, 2))
    best, costly = [0.0], 0
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + single
        for start in range(max(0, end - LONGEST), end):
            size = end - start
            if best[start] + 0.5 >= cost:
                continue
            known_part = part_cost(value[start:end], ranks) if size > 1 else None
            if known_part is not None:
                cost = min(cost, best[start] + known_part + 0.5)
            if start >= size and value[start - size:start] == value[start:end]:
                cost = min(cost, best[start] + 0.5)
        best.append(cost)
        # No part reaches back further than the longest one, so what follows cannot be cheaper again.
        costly = costly + 1 if cost >= enough else 0
        if costly >= LONGEST:
            break
    return best[-1]


def find_spans(text: str | None, known: dict[str, int] = _RANKS, min_cost: float = MIN_COST) -> list[tuple[str, int, int]]:
    """Secrets of a text as (kind, start, end) in code points, by start and then kind.

    The spans may overlap each other. A ``guess`` span is a value up to the next space, quote or further ``name=``
    field; it is left out where one of the three patterns covers all of it. Links are no values, but the fields in them are.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    covered = sorted(s[1:] for s in found)
    starts, reach = [s for s, _ in covered], list(accumulate((e for _, e in covered), max))
    after = 0
    for m in CONTEXT.finditer(text):
        if m.end() < after or not (value := VALUE.match(text, m.end())) or LINK.match(value[0]):
            continue
        start, end = value.span()
        field = NEXT_FIELD.search(text, start, end)
        end = start + len(text[start:field.start() if field else end].rstrip(".,;:!?)]}>"))
        before = bisect_right(starts, start)
        if end - start < 6 or (before and end <= reach[before - 1]):
            continue
        if guess_cost(text[start:end], known, min_cost) >= min_cost:
            found.append(("guess", start, end))
            after = end
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, words: Sequence[str] = (), min_cost: float = MIN_COST) -> Column:
    """Array column of the secrets in a text column (null: none); ``words`` are common in ordinary text."""
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = ranks_of(words)
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t, known, min_cost)] for t in texts],
                            dtype=object)

    return F.pandas_udf(scan, SPANS).asNondeterministic()(text)


def mask(text: str | None, known: dict[str, int] = _RANKS, filler: str = "[SECRET]") -> str | None:
    """The text with each run of secret characters replaced by ``filler``."""
    spans = find_spans(text, known)
    if not spans:
        return text
    parts, upto = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= upto:
            parts += [text[upto:start], filler]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def redact(docs: DataFrame) -> DataFrame:
    """All documents with secrets masked in ``text``, and ``n_chars``, where present, counted anew for changed texts."""
    words = common_words(docs)

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        known = ranks_of(words)
        for texts in batches:
            yield pd.Series([mask(t, known) for t in texts], dtype=object)
        release_memory()

    masked = docs.select(F.struct(*docs.columns).alias("doc"),
                         F.pandas_udf(clean, "string").asNondeterministic()(F.col("text")).alias("masked"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("masked")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("masked").eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")).otherwise(
            F.length("masked")).cast(docs.schema["n_chars"].dataType)
    return masked.select(*[column.alias(name) for name, column in columns.items()])
