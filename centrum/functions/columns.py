"""Column expressions shared by every job: usable numbers, labels, distances.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and range predicates reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# The two label values the clustering tasks know, in their stored spelling.
FATAL = "Fatal"
OK = "Ok"

# White space trimmed from labels and CSV fields: space, tab, carriage return, newline.
WHITESPACE = " \t\r\n"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """True when the value is a finite number: not null, not NaN, not infinite.

    Spark orders NaN above every number, so ``x < inf`` is false for NaN, and
    the two comparisons can be pushed to the Parquet reader.
    """
    x = col_(c)
    return x.isNotNull() & (x > F.lit(-INF)) & (x < F.lit(INF))


def all_finite(cols) -> Column:
    return reduce(lambda p, q: p & q, [finite(c) for c in cols])


def trim_ws(c: str | Column) -> Column:
    """Trim spaces, tabs and line ends from both sides of a string."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def clean_label(c: str | Column = "label") -> Column:
    """Trimmed label; null when it is null or empty after trimming."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def known_label(c: str | Column = "label") -> Column:
    """True when the trimmed label is exactly ``Fatal`` or ``Ok`` (case matters)."""
    return trim_ws(c).isin(FATAL, OK)


def fatal_flag(c: str | Column = "label", positive: str = FATAL) -> Column:
    """1.0 when the trimmed label equals ``positive``, else 0.0."""
    return F.when(trim_ws(c) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def canonical_label(c: str | Column) -> Column:
    """'Fatal' or 'Ok' for any case and padding of those words, else null."""
    t = F.lower(trim_ws(c))
    return F.when(t == "fatal", F.lit(FATAL)).when(t == "ok", F.lit(OK))


def sq_dist(xs, cs) -> Column:
    """Squared Euclidean distance written as a left-to-right sum of products."""
    terms = [(col_(x) - col_(c)) * (col_(x) - col_(c)) for x, c in zip(xs, cs)]
    return reduce(lambda p, q: p + q, terms)


def array_sq_dist(x: Column, c: Column) -> Column:
    """Squared Euclidean distance between two equal-length double arrays.

    The terms are added left to right starting from 0.0, which is exact for
    the first term, so the value equals ``sq_dist`` on the same coordinates.
    """
    return F.aggregate(F.zip_with(x, c, lambda p, q: (p - q) * (p - q)),
                       F.lit(0.0), lambda acc, v: acc + v)


def fixed_point(x: str | Column, scale: float = 1e6) -> Column:
    """``floor(x * scale + 0.5)`` as an exact decimal, for order-free sums."""
    return F.floor(col_(x) * F.lit(scale) + F.lit(0.5)).cast("decimal(38,0)")


def utc_day(ts: str | Column = "ts") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(micros_per_day)).cast("int"))


def month_number(ts: str) -> Column:
    """Months since year 0 of a timestamp's UTC month."""
    return F.year(utc_day(ts)) * 12 + F.month(utc_day(ts)) - 1


def month_start(month: str) -> Column:
    """The first day of a month given by ``month_number``."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero (integer arithmetic on microseconds)."""
    micros = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    # The remainder takes the sign of the dividend, so this rounds toward zero.
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")
