"""Profiles and reports over the measurement feed and the source register.

Every report is a declarative aggregation: filters and column choices reach the
Parquet scan, copies are removed by one hash aggregation on ``reading_id``
(partial aggregation first), and the source register, which does not grow
with the feed, is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import (FATAL, all_finite, finite, known_label, trim_ws, utc_day,
                                       whole_seconds_between)
from centrum.operators.clean import (clean_points as clean_points_of, dedupe_measurements as dedupe_of,
                                     once_per_reading, quarantine_reason, usable_points)
from centrum.operators.features import index_labels, learn_bounds, scale
from centrum.operators.stats import column_stats as column_stats_of, describe, preview
from centrum.plans.models import small_side
from centrum.session import output_path, write_table
from centrum.sources.tables import MEASUREMENTS, SOURCES, read_table

MICROS_PER_DAY = 86_400_000_000
QUANTILE_PROBS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Relative accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _m(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, MEASUREMENTS, columns)


def _save(spark: SparkSession, name: str, df: DataFrame, partition_by=None) -> DataFrame:
    return write_table(df, output_path(spark, name), partition_by)


# ---------------------------------------------------------------- cleaning jobs

def dedupe_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed with re-delivered copies removed, every column unchanged."""
    return _save(spark, "dedupe_measurements", dedupe_of(_m(spark, root)))


def clean_points(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean labelled points every clustering job reads."""
    return _save(spark, "clean_points", clean_points_of(_m(spark, root)))


def quarantine_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Split the feed into clean readings and a quarantine of failing readings with their first broken rule.

    Writes both tables and returns the quarantine.
    """
    sources = small_side(read_table(spark, root, SOURCES, ["source_id"]).distinct()
                         .withColumn("_known", F.lit(True)))
    cols = ["reading_id", "source_id", "ts", "a", "b", "c", "label"]
    m = once_per_reading(_m(spark, root, cols)).join(sources, "source_id", "left")
    checked = m.withColumn("reason", quarantine_reason(F.col("_known").isNotNull()))
    out = output_path(spark, "quarantine_measurements")
    write_table(checked.where(F.col("reason").isNull())
                .select("reading_id", "source_id", "ts", "a", "b", "c", trim_ws("label").alias("label")),
                f"{out}/clean")
    return write_table(checked.where(F.col("reason").isNotNull()).select("reading_id", "reason"),
                       f"{out}/quarantine")


# ---------------------------------------------------------------- profiles

def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and sample stddev of each feature's own usable values."""
    rows = once_per_reading(_m(spark, root, ["reading_id", "a", "b", "c"]))
    return column_stats_of(rows, ["a", "b", "c"])


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed describe (count, mean, stddev, min, max) of the rows with finite a, b and c."""
    return describe(usable_points(_m(spark, root), ("a", "b", "c")), ["a", "b", "c"])


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` usable (a, b) points by reading_id."""
    return preview(usable_points(_m(spark, root), ("a", "b")), "reading_id", n)


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Label values numbered by descending frequency, the order used to encode labels."""
    rows = once_per_reading(_m(spark, root, ["reading_id", "label"]))
    return index_labels(rows).select("label", "count", "idx")


def minmax_scale_c(spark: SparkSession, root: str) -> DataFrame:
    """c of every usable point mapped onto [-1, 1] with the observed bounds."""
    points = usable_points(_m(spark, root), ("a", "b", "c"))
    b = learn_bounds(points, ["c"])["c"]
    return points.select("reading_id", "c", scale("c", b).alias("c_scaled"))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Write the assembled feature table: (a, b, scaled c, Fatal indicator) per clean point."""
    points = clean_points_of(_m(spark, root))
    b = learn_bounds(points, ["c"])["c"]
    f = F.when(F.col("label") == FATAL, F.lit(1.0)).otherwise(F.lit(0.0))
    table = points.select("reading_id", "source_id", F.array("a", "b", scale("c", b), f).alias("features"))
    return _save(spark, "feature_vectors", table)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of a, b and c from mergeable sketches, in one pass."""
    rows = once_per_reading(_m(spark, root, ["reading_id", "a", "b", "c"]))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    aggs = [F.percentile_approx(F.when(finite(c), F.col(c)), probs, QUANTILE_ACCURACY).alias(c)
            for c in ("a", "b", "c")]
    one = rows.agg(*aggs)
    parts = []
    for c in ("a", "b", "c"):
        for i, p in enumerate(QUANTILE_PROBS):
            parts.append(F.struct(F.lit(c).alias("column"), F.lit(p).alias("p"),
                                  F.col(c)[i].alias("value")))
    return one.select(F.explode(F.array(*parts)).alias("q")).select("q.*").where(F.col("value").isNotNull())


def approx_median_c_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: exact count of usable c values and their approximate median."""
    rows = usable_points(_m(spark, root), ("c",), extra=("source_id",))
    return rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("c", 0.5, QUANTILE_ACCURACY).alias("median"))


def approx_distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per source, an HyperLogLog estimate of distinct reading ids, with no shuffle of the ids."""
    return (_m(spark, root, ["source_id", "reading_id"]).groupBy("source_id")
            .agg(F.approx_count_distinct("reading_id", 0.01).alias("readings")))


def approx_top_sources(spark: SparkSession, root: str, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """The heaviest sources by row count from a frequent-items sketch (a top-n report)."""
    top = _m(spark, root, ["source_id"]).agg(
        F.expr(f"approx_top_k(source_id, {n}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("long").alias("source_id"), F.col("t.count").cast("long").alias("rows"))


# ---------------------------------------------------------------- daily and per-source reports

def daily_fatal_share(spark: SparkSession, root: str) -> DataFrame:
    """Per source and UTC day: labelled readings, Fatal readings and their share."""
    rows = once_per_reading(_m(spark, root, ["reading_id", "source_id", "ts", "label"])
                            .where(known_label("label")))
    return (rows.groupBy("source_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("labelled"),
                 F.sum((trim_ws("label") == FATAL).cast("long")).alias("fatal"))
            .withColumn("share", F.col("fatal") / F.col("labelled")))


def fatal_share_by_kind_site(spark: SparkSession, root: str) -> DataFrame:
    """Fatal share by machine kind and site with per-kind subtotals and a grand total."""
    sources = small_side(read_table(spark, root, SOURCES, ["source_id", "kind", "site"]))
    rows = (once_per_reading(_m(spark, root, ["reading_id", "source_id", "label"]).where(known_label("label")))
            .join(sources, "source_id"))
    agg = rows.rollup("kind", "site").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("labelled"),
        F.sum((trim_ws("label") == FATAL).cast("long")).alias("fatal"))
    level = F.when(F.col("_gid") == 0, "site").when(F.col("_gid") == 1, "kind").otherwise("all")
    return agg.select(level.alias("level"), "kind", "site", "labelled", "fatal",
                      (F.col("fatal") / F.col("labelled")).alias("share"))


def out_of_service_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per source: readings from unregistered sources, before installation or after retirement."""
    sources = small_side(read_table(spark, root, SOURCES, ["source_id", "installed_at", "retired_at"])
                         .withColumn("_known", F.lit(True)))
    rows = once_per_reading(_m(spark, root, ["reading_id", "source_id", "ts"])).join(sources, "source_id", "left")
    unknown = F.col("_known").isNull()
    before = ~unknown & (F.col("ts") < F.col("installed_at"))
    after = ~unknown & ~before & F.col("retired_at").isNotNull() & (F.col("ts") >= F.col("retired_at"))
    agg = rows.groupBy("source_id").agg(F.sum(unknown.cast("long")).alias("unknown"),
                                        F.sum(before.cast("long")).alias("before"),
                                        F.sum(after.cast("long")).alias("after"))
    return agg.where((F.col("unknown") + F.col("before") + F.col("after")) > 0)


def late_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of measurement: readings, those ingested over 24 hours late, and the largest delay."""
    rows = once_per_reading(_m(spark, root, ["reading_id", "ts", "ingested_at"]))
    delay = F.unix_micros("ingested_at") - F.unix_micros("ts")
    return rows.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum((delay > F.lit(MICROS_PER_DAY)).cast("long")).alias("late"),
        F.max(whole_seconds_between("ts", "ingested_at")).alias("max_delay_s"))


def delivery_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, distinct readings, extra copies and readings delivered more than once."""
    per = (_m(spark, root, ["source_id", "reading_id"]).groupBy("source_id", "reading_id")
           .agg(F.count(F.lit(1)).alias("_n")))
    return per.groupBy("source_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("readings"),
        (F.sum("_n") - F.count(F.lit(1))).alias("extra"),
        F.sum((F.col("_n") > 1).cast("long")).alias("repeated"))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every registered source with reading counts, clean points, Fatal share and mean features."""
    rows = once_per_reading(_m(spark, root, ["reading_id", "source_id", "a", "b", "c", "label"]))
    ok = all_finite(("a", "b", "c")) & known_label("label")
    per = rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(ok.cast("long")).alias("points"),
        F.sum((ok & (trim_ws("label") == FATAL)).cast("long")).alias("_fatal"),
        F.avg(F.when(ok, F.col("a"))).alias("mean_a"), F.avg(F.when(ok, F.col("b"))).alias("mean_b"),
        F.avg(F.when(ok, F.col("c"))).alias("mean_c"))
    sources = read_table(spark, root, SOURCES, ["source_id", "code", "site", "kind"])
    out = sources.join(per, "source_id", "left")
    return out.select("source_id", "code", "site", "kind",
                      F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                      F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                      F.when(F.col("points") > 0, F.col("_fatal") / F.col("points")).alias("fatal_share"),
                      "mean_a", "mean_b", "mean_c")

