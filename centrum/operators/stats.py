"""Profiling operators: per-column statistics, ``describe`` and row previews.

Every statistic of every column comes from one aggregation pass with partial
(map-side) aggregation, and the one-row result is reshaped with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.columns import finite

STATS = ("count", "min", "max", "mean", "stddev")
DESCRIBE_ORDER = ("count", "mean", "stddev", "min", "max")


def _stack(pairs, width: int, names) -> str:
    body = ", ".join(pairs)
    return f"stack({len(pairs) // width}, {body}) as ({', '.join(names)})"


def column_stats(df: DataFrame, cols, only_finite: bool = True) -> DataFrame:
    """One row per column: count, min, max, mean and sample standard deviation.

    Each column is profiled on its own usable values (finite numbers when
    ``only_finite``), independently of the other columns of the row.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(finite(c), F.col(c)) if only_finite else F.col(c)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.avg(v).alias(f"mu{i}"), F.stddev_samp(v).alias(f"sd{i}")]
    one = df.agg(*aggs)
    parts = []
    for i, c in enumerate(cols):
        parts += [f"'{c}'", f"n{i}", f"lo{i}", f"hi{i}", f"mu{i}", f"sd{i}"]
    return one.selectExpr(_stack(parts, 6, ["column", *STATS]))


def describe(df: DataFrame, cols) -> DataFrame:
    """Typed ``describe``: rows count, mean, stddev, min, max with one double column per input."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).cast("double").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).cast("double").alias(f"{c}__min"),
                 F.max(x).cast("double").alias(f"{c}__max")]
    one = df.agg(*aggs)
    parts = []
    for s in DESCRIBE_ORDER:
        parts += [f"'{s}'"] + [f"`{c}__{s}`" for c in cols]
    return one.selectExpr(_stack(parts, 1 + len(cols), ["summary", *cols]))


def preview(df: DataFrame, order_by, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-n, planned as one sorted limit)."""
    return df.orderBy(*([order_by] if isinstance(order_by, str) else order_by)).limit(n)
