"""Cleaning operators: re-delivery removal, usable points, quarantine rules.

Re-delivered readings are exact copies sharing a ``reading_id``. Removing them
is one hash aggregation on ``reading_id`` with a map-side pre-aggregation, so a
hot source or a burst of copies never lands in one task. Row filters run before
that shuffle so fewer rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.columns import (FATAL, all_finite, clean_label, fatal_flag, finite,
                                       known_label, trim_ws)

FEATURES = ("a", "b", "c")


def once_per_reading(df: DataFrame) -> DataFrame:
    """One row per reading: rows sharing a ``reading_id`` are exact copies.

    Because copies are equal in every column, removing duplicate rows is the
    same as keeping one row per ``reading_id``, and it runs as a hash
    aggregation with map-side combining (no sort), however many copies a
    reading has.
    """
    return df.distinct()


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def coerce_double(df: DataFrame, cols) -> DataFrame:
    """Replace columns by their double value; text that is not a number becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def project_cast(df: DataFrame, specs: dict[str, str | Column], keep=()) -> DataFrame:
    """Select the columns ``keep`` as they are and ``{output name: input column}`` cast to double (bad text becomes null)."""
    return df.select(*keep, *[(F.col(v) if isinstance(v, str) else v).try_cast("double").alias(k)
                       for k, v in specs.items()])


def drop_missing(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (all columns by default).

    Infinity is kept, as in Spark's ``na.drop``; use ``usable`` to drop it too.
    """
    cols = list(cols or df.columns)
    cond = None
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    for c in cols:
        term = F.col(c).isNotNull()
        if c in numeric:
            term = term & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def usable(df: DataFrame, features, label: str | None = None) -> DataFrame:
    """Rows whose ``features`` are finite numbers (and label non-empty when given)."""
    cond = all_finite(features)
    if label is not None:
        cond = cond & clean_label(label).isNotNull()
    return df.where(cond)


def usable_points(measurements: DataFrame, features=("a", "b"), with_label: bool = False,
                  extra=()) -> DataFrame:
    """Readings once per ``reading_id`` with finite ``features``.

    With ``with_label`` the trimmed label must be non-empty and ``f`` is the
    Fatal indicator (1.0 for exactly ``Fatal``, else 0.0).
    """
    cols = ["reading_id", *extra, *features] + (["label"] if with_label else [])
    df = usable(measurements.select(*dict.fromkeys(cols)), features,
                "label" if with_label else None)
    df = once_per_reading(df)
    if with_label:
        df = df.withColumn("f", fatal_flag("label", FATAL))
    return df


def clean_points(measurements: DataFrame) -> DataFrame:
    """The clean labelled points: one row per reading with finite a, b, c and a known label."""
    df = measurements.select("reading_id", "source_id", "ts", "a", "b", "c", "label")
    df = df.where(all_finite(FEATURES) & known_label("label"))
    df = once_per_reading(df)
    return df.withColumn("label", trim_ws("label"))


def dedupe_measurements(measurements: DataFrame) -> DataFrame:
    """The feed with re-delivered copies removed; every column carried over as is."""
    return once_per_reading(measurements)


def quarantine_reason(known_source: Column) -> Column:
    """The first rule a reading breaks, or null when it passes all of them."""
    a, b, c = (F.col(x) for x in FEATURES)
    missing = a.isNull() | b.isNull() | c.isNull()
    nan = F.isnan(a) | F.isnan(b) | F.isnan(c)
    infinite = ~(finite(a) & finite(b) & finite(c))
    return (F.when(missing, "missing_feature")
            .when(nan, "nan_feature")
            .when(infinite, "infinite_feature")
            .when(~known_label("label") | F.col("label").isNull(), "bad_label")
            .when(~known_source, "unknown_source"))
