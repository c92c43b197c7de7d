"""Readers for the measurement tables, one Parquet dataset per table name.

Every reader selects only the columns a job names, so the scan's read schema
stays narrow and filters written on top reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASUREMENTS = "measurements"
POINT_FILES = "point_files"
POINT_LINES = "point_lines"
SOURCES = "sources"
FIT_REQUESTS = "fit_requests"
MODEL_CENTRES = "model_centres"
LABEL_CORRECTIONS = "label_corrections"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` under ``root``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
