"""Label corrections: current labels, conflicts and their effect on Fatal shares.

A correction is valid when its label, trimmed and case-folded, is ``fatal`` or
``ok``. The latest valid correction of a reading wins (ties to the higher
``correction_id``), chosen with one ``max(struct(...))`` aggregation, so
duplicate correction rows count once and no reading's corrections are sorted.
Corrections and readings are both aggregated by ``reading_id``, so their join
reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import FATAL, OK, canonical_label, clean_label
from centrum.operators.clean import once_per_reading
from centrum.session import output_path, write_table
from centrum.sources.tables import LABEL_CORRECTIONS, MEASUREMENTS, read_table


def valid_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections whose label means Fatal or Ok, with that canonical label."""
    return (corrections.select("correction_id", "reading_id", "corrected_at",
                               canonical_label("label").alias("label"))
            .where(F.col("label").isNotNull()))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per reading, the label of its latest valid correction."""
    best = valid_corrections(corrections).groupBy("reading_id").agg(
        F.max(F.struct("corrected_at", "correction_id", "label")).alias("_b"))
    return best.select("reading_id", F.col("_b.label").alias("corrected"))


def current_labels(measurements: DataFrame, corrections: DataFrame) -> DataFrame:
    """``(reading_id, source_id, original, label, origin)`` for every distinct reading."""
    readings = once_per_reading(measurements.select("reading_id", "source_id", "label"))
    joined = readings.join(latest_corrections(corrections), "reading_id", "left")
    original = clean_label("label")
    return joined.select(
        "reading_id", "source_id", original.alias("original"),
        F.coalesce("corrected", original).alias("label"),
        F.when(F.col("corrected").isNotNull(), "correction").otherwise("original").alias("origin"))


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, MEASUREMENTS, ["reading_id", "source_id", "label"]),
            read_table(spark, root, LABEL_CORRECTIONS))


def merge_current_labels(current: DataFrame, table_path: str) -> DataFrame:
    """Replace the current-label table at ``table_path`` by ``current``, keyed by reading_id.

    The table is always rebuilt from the full feed and all corrections, so a
    rerun writes the same rows: the merge is idempotent.
    """
    return write_table(current.select("reading_id", "label", "origin"), table_path)


def apply_label_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Write every reading's current label: its latest valid correction, else its original label."""
    m, c = _tables(spark, root)
    return merge_current_labels(current_labels(m, c), output_path(spark, "apply_label_corrections"))


def conflicting_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose valid corrections at their latest instant disagree."""
    valid = valid_corrections(read_table(spark, root, LABEL_CORRECTIONS))
    latest = valid.groupBy("reading_id").agg(F.max("corrected_at").alias("corrected_at"))
    at_latest = valid.join(latest, ["reading_id", "corrected_at"])
    per = at_latest.groupBy("reading_id", "corrected_at").agg(
        F.count_distinct("label").alias("labels"), F.count_distinct("correction_id").alias("corrections"))
    return per.where(F.col("labels") > 1)


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per source: readings, labels changed by corrections, and the Fatal share before and after."""
    m, c = _tables(spark, root)
    cur = current_labels(m, c)
    known_before = F.col("original").isin(FATAL, OK)
    known_after = F.col("label").isin(FATAL, OK)
    per = cur.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum((~F.col("label").eqNullSafe(F.col("original"))).cast("long")).alias("changed"),
        F.sum(known_before.cast("long")).alias("_kb"),
        F.sum((F.col("original") == FATAL).cast("long")).alias("_fb"),
        F.sum(known_after.cast("long")).alias("_ka"),
        F.sum((F.col("label") == FATAL).cast("long")).alias("_fa"))
    return per.select("source_id", "readings", "changed",
                      F.when(F.col("_kb") > 0, F.col("_fb") / F.col("_kb")).alias("share_before"),
                      F.when(F.col("_ka") > 0, F.col("_fa") / F.col("_ka")).alias("share_after"))
