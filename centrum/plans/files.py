"""Jobs over landed CSV point files: ingest, report, de-duplicate re-sends, cluster.

The four clustering analyses also run from the files, as the original tasks
read their points from CSV: accepted rows of two- or three-column files,
without files that merely repeat an earlier file's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from centrum.functions.columns import FATAL, fatal_flag
from centrum.operators.stats import column_stats, describe
from centrum.plans.models import small_side
from centrum.plans.tasks import cluster_points, cluster_scaled, elbow_curve_of, label_hotspots
from centrum.session import output_path, persisted, write_table
from centrum.sources.csv_text import (accepted_points, classify, content_fingerprints, headers,
                                      inferred_types, quarantined, typed_rows, unloadable)
from centrum.sources.tables import POINT_FILES, POINT_LINES, read_table


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, POINT_FILES), read_table(spark, root, POINT_LINES)


def classified_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every file, classified against its file's header."""
    return classify(lines, small_side(headers(lines, files)))


def resent(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, original_id)`` for files whose content repeats an earlier file's.

    Files are grouped by line count and two 64-bit content hashes; each file is
    matched with the earliest file of its group (by landed_at, then file_id),
    and the match is confirmed line by line, so hash collisions cannot pass.
    """
    prints = content_fingerprints(lines).join(files.select("file_id", "landed_at"), "file_id")
    first = prints.groupBy("n", "h1", "h2").agg(F.min(F.struct("landed_at", "file_id")).alias("_o"))
    cand = (prints.join(first, ["n", "h1", "h2"])
            .select("file_id", F.col("_o.file_id").alias("original_id"), "n")
            .where(F.col("file_id") != F.col("original_id")))
    cand = small_side(cand)
    mine = lines.join(cand, "file_id").select("file_id", "original_id", "n", "line_no", "line")
    originals = cand.select(F.col("original_id").alias("file_id")).distinct()
    theirs = (lines.join(originals, "file_id", "left_semi")
              .select(F.col("file_id").alias("original_id"), "line_no", F.col("line").alias("_ol")))
    same = (mine.join(theirs, ["original_id", "line_no"])
            .where(F.col("line") == F.col("_ol"))
            .groupBy("file_id", "original_id", "n").agg(F.count(F.lit(1)).alias("_m")))
    return same.where(F.col("_m") == F.col("n")).select("file_id", "original_id")


def file_points(files: DataFrame, lines: DataFrame, dims: int | None = None,
                skip_resent: bool = True) -> DataFrame:
    """Accepted points of files of width ``dims``, without re-sent files when asked."""
    pts = accepted_points(classified_lines(files, lines)).join(files.select("file_id", "dims"), "file_id")
    if dims is not None:
        pts = pts.where(F.col("dims") == dims)
    if skip_resent:
        pts = pts.join(resent(files, lines).select("file_id"), "file_id", "left_anti")
    return pts


# ---------------------------------------------------------------- ingestion jobs

def ingest_files(files: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Write the typed points and the quarantine of rejected lines under ``out``."""
    classified = classified_lines(files, lines)
    write_table(quarantined(classified), f"{out}/quarantine")
    return write_table(accepted_points(classified), f"{out}/points")


def ingest_point_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file into the typed points table, quarantining invalid lines."""
    files, lines = _tables(spark, root)
    return ingest_files(files, lines, output_path(spark, "ingest_point_files"))


def file_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: all lines, accepted, skipped and rejected lines, and whether its header is right."""
    files, lines = _tables(spark, root)
    classified = classified_lines(files, lines)
    per = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum((F.col("class") == "accepted").cast("long")).alias("_acc"),
        F.sum((F.col("class") == "skipped").cast("long")).alias("_skip"),
        F.sum((F.col("class") == "rejected").cast("long")).alias("_rej"),
        F.max(F.when(F.col("class") == "header", F.regexp_replace("text", " ", ""))).alias("_h"))
    expected = F.when(F.col("dims") == 2, F.lit("a,b,LABEL")).otherwise(F.lit("a,b,c,LABEL"))
    all_lines = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_all"))
    out = files.select("file_id", "dims").join(per, "file_id", "left").join(all_lines, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id", "dims", F.coalesce("_all", zero).alias("lines"), F.coalesce("_acc", zero).alias("accepted"),
        F.coalesce("_skip", zero).alias("skipped"), F.coalesce("_rej", zero).alias("rejected"),
        F.when(F.col("_all").isNotNull(), F.coalesce(F.col("_h") == expected, F.lit(False))).alias("header_ok"))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose content repeats an earlier file, with the earliest such file."""
    files, lines = _tables(spark, root)
    return resent(files, lines)


def infer_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column types of each landed file inferred from its header and values."""
    _, lines = _tables(spark, root)
    return inferred_types(lines)


def load_inferred_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every file whose features are numeric by inference; the others are reported with the columns at fault."""
    files, lines = _tables(spark, root)
    out = output_path(spark, "load_inferred_files")
    bad = write_table(unloadable(files, inferred_types(lines)), f"{out}/not_loaded")
    header_rows = headers(lines, files).join(bad, "file_id", "left_anti")
    return write_table(typed_rows(lines, small_side(header_rows)), f"{out}/rows")


def label_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows per file and trimmed label, with the label's share of the file."""
    files, lines = _tables(spark, root)
    pts = accepted_points(classified_lines(files, lines))
    per = pts.groupBy("file_id", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("file_id"))
    return per.select("file_id", "label", "rows", (F.col("rows") / total).alias("share"))


def csv_points_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and stddev of a, b (and c for three-column files) per file width."""
    files, lines = _tables(spark, root)
    pts = file_points(files, lines, skip_resent=False)
    parts = []
    for dims, cols in ((2, ["a", "b"]), (3, ["a", "b", "c"])):
        stats = column_stats(pts.where(F.col("dims") == dims), cols, only_finite=False)
        parts.append(stats.where(F.col("count") > 0).select(F.lit(dims).alias("dims"), "*"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- the four analyses from files

def _save(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, output_path(spark, name))


def csv_plain_centres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k=5 centres of (a, b) from two-column files; profiles a and b and writes the centres."""
    files, lines = _tables(spark, root)
    pts = file_points(files, lines, 2).select("a", "b")
    with persisted(pts, balance=True) as pts:
        _save(spark, "csv_plain_centres_profile", column_stats(pts, ["a", "b"]))
        return _save(spark, "csv_plain_centres", cluster_points(pts, ("a", "b"), k))


def csv_scaled_centres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k=5 centres of (a, b, scaled c) from three-column files, c in original units; written."""
    files, lines = _tables(spark, root)
    pts = file_points(files, lines, 3).select("a", "b", "c")
    with persisted(pts, balance=True) as pts:
        _save(spark, "csv_scaled_centres_describe", describe(pts, ["a", "b", "c"]))
        return _save(spark, "csv_scaled_centres", cluster_scaled(pts, k))


def csv_fatal_hotspots(spark: SparkSession, root: str, k: int = 5, threshold: float = 0.43) -> DataFrame:
    """Hotspot centres of (a, b, Fatal indicator) from three-column files; written."""
    files, lines = _tables(spark, root)
    pts = file_points(files, lines, 3).select("a", "b", fatal_flag("label", FATAL).alias("f"))
    with persisted(pts, balance=True) as pts:
        return _save(spark, "csv_fatal_hotspots", label_hotspots(pts, k, threshold))


def csv_elbow_curve(spark: SparkSession, root: str, low: int = 2, high: int = 10) -> DataFrame:
    """Cost of k-means on (a, b, Fatal indicator) of two-column files for k in [low, high]; written."""
    files, lines = _tables(spark, root)
    pts = file_points(files, lines, 2).select("a", "b", fatal_flag("label", FATAL).alias("f"))
    return _save(spark, "csv_elbow_curve", elbow_curve_of(pts, ("a", "b", "f"), low, high))
