"""Feature preparation: min-max scaling and its inverse, label indexing, assembly.

Scaling bounds are learned with one global aggregate (a single row reaches the
driver) and applied as column arithmetic, so scaling never shuffles the points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from centrum.functions.columns import clean_label, col_


@dataclass(frozen=True)
class Bounds:
    """Observed minimum and maximum of one column."""
    lo: float | None
    hi: float | None


def learn_bounds(df: DataFrame, cols) -> dict[str, Bounds]:
    """Min and max of every column in one pass."""
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: Bounds(row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def scale(x: str | Column, b: Bounds, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Map ``x`` linearly from [b.lo, b.hi] onto [lo, hi]; a constant maps to the midpoint."""
    x = col_(x)
    if b.lo is None or b.hi is None or b.hi == b.lo:
        return F.lit((lo + hi) / 2.0) + x * F.lit(0.0)
    return (x - F.lit(b.lo)) / F.lit(b.hi - b.lo) * F.lit(hi - lo) + F.lit(lo)


def unscale(s: str | Column, b: Bounds, lo: float = -1.0, hi: float = 1.0) -> Column:
    """The true inverse of ``scale``: a scaled value back in original units."""
    s = col_(s)
    if b.lo is None or b.hi is None or b.hi == b.lo:
        return F.lit(b.lo).cast("double") + s * F.lit(0.0)
    return (s - F.lit(lo)) / F.lit(hi - lo) * F.lit(b.hi - b.lo) + F.lit(b.lo)


def unscale_value(s: float, b: Bounds, lo: float = -1.0, hi: float = 1.0) -> float:
    if b.hi == b.lo:
        return b.lo
    return (s - lo) / (hi - lo) * (b.hi - b.lo) + b.lo


def stretch(df: DataFrame, col: str, out_lo: float, out_hi: float) -> DataFrame:
    """Fit a min-max scaler on ``df`` itself and map ``col`` onto [out_lo, out_hi].

    Applied to a centre table this pins the lowest centre to ``out_lo`` and the
    highest to ``out_hi`` whatever the data, which is not an inverse of scaling.
    """
    b = learn_bounds(df, [col])[col]
    return df.withColumn(col, scale(col, b, out_lo, out_hi))


def index_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Number distinct trimmed labels 0, 1, ... by descending count, ties by label text.

    Only the per-label counts (one row per distinct label) are ranked, so the
    window sorts a handful of rows, never the points.
    """
    counts = (df.select(clean_label(label).alias("label")).where(F.col("label").isNotNull())
              .groupBy("label").agg(F.count(F.lit(1)).alias("count")))
    w = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("double"))


def scalar_to_vector(df: DataFrame, col: str, out: str | None = None, as_vector: bool = False) -> DataFrame:
    """Wrap a double column as a length-1 array (or ML vector), the one-column case of ``assemble``."""
    return assemble(df, [col], out or f"{col}_vec", as_vector)


def feature_pipeline(df: DataFrame, inputs, scaled=(), label: str | None = None, out: str = "features"):
    """Fit and apply an MLlib pipeline: optional label indexer, per-column min-max scalers, assembler.

    ``scaled`` columns are scaled onto [-1, 1]; a ``label`` column is indexed by
    descending frequency into ``<label>_idx`` and appended to the features.
    Returns ``(model, transformed)``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler

    stages, cols = [], []
    for c in inputs:
        if c in scaled:
            stages.append(VectorAssembler(inputCols=[c], outputCol=f"_{c}_v"))
            stages.append(MinMaxScaler(inputCol=f"_{c}_v", outputCol=f"_{c}_s", min=-1.0, max=1.0))
            cols.append(f"_{c}_s")
        else:
            cols.append(c)
    if label is not None:
        stages.append(StringIndexer(inputCol=label, outputCol=f"{label}_idx", stringOrderType="frequencyDesc"))
        cols.append(f"{label}_idx")
    stages.append(VectorAssembler(inputCols=cols, outputCol=out))
    model = Pipeline(stages=stages).fit(df)
    return model, model.transform(df)


def assemble(df: DataFrame, cols, out: str = "features", as_vector: bool = False) -> DataFrame:
    """Concatenate scalar columns, in order, into one array (or ML vector) column."""
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return df.withColumn(out, array_to_vector(arr) if as_vector else arr)


def vector_column_to_array(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))
