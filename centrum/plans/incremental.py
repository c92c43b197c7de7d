"""Restartable jobs: day-partitioned points, incremental merges and file loads.

Progress is recorded in small Parquet logs next to the tables, and every step
is written so that a rerun after a stop neither loses nor repeats rows:

* the day-partitioned points table is merged by ``reading_id`` with an anti
  join against the days a run touches (partition pruning keeps that read to
  those days), so rows already present are never appended twice;
* file loads write each run into its own batch folder, overwritten on rerun,
  and only batches recorded in the load log count as loaded;
* the four analyses mark each finished result table, and a resumed run skips
  the finished ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import utc_day
from centrum.operators.clean import clean_points, usable_points
from centrum.plans.files import classified_lines
from centrum.plans.tasks import cluster_points, cluster_scaled, elbow_curve_of, label_hotspots
from centrum.session import cut_lineage, output_path, path_exists, persisted, write_table
from centrum.sources.csv_text import accepted_points, quarantined
from centrum.sources.tables import MEASUREMENTS, POINT_FILES, POINT_LINES, read_table

TABLE_COLUMNS = ["reading_id", "source_id", "ts", "a", "b", "c", "label", "day"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _append_log(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def day_points(measurements: DataFrame) -> DataFrame:
    """Clean points with their UTC measurement day."""
    return clean_points(measurements).withColumn("day", utc_day("ts"))


def write_day_partitions(points: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``points`` partitioned by ``day``; an overwrite replaces only the days present.

    Rows are rebalanced by day first, so each day gets few, well-sized files
    and a very busy day is split across several tasks.
    """
    (points.hint("rebalance", "day").write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def partitioned_points_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean points partitioned by measurement day and read the table back."""
    path = output_path(spark, "partitioned_points_table")
    write_day_partitions(day_points(read_table(spark, root, MEASUREMENTS)), path)
    return spark.read.parquet(path).select(*TABLE_COLUMNS)


def merge_run(spark: SparkSession, measurements: DataFrame, state_dir: str, upper) -> int:
    """Merge readings ingested after the last recorded cut-off and up to ``upper``.

    Returns the number of rows added. The cut-off is recorded only after the
    rows are in the table, and rows already present are never added again, so
    a run stopped at any point can simply be run again.
    """
    table, log = f"{state_dir}/table", f"{state_dir}/cutoffs"
    done = _read_or_none(spark, log)
    last = done.agg(F.max("cutoff")).first()[0] if done is not None else None
    new = measurements.where(F.col("ingested_at") <= F.lit(upper))
    if last is not None:
        new = new.where(F.col("ingested_at") > F.lit(last))
    fresh = cut_lineage(day_points(new))
    existing = _read_or_none(spark, table)
    if existing is not None:
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        if days:
            present = existing.where(F.col("day").isin(days)).select("reading_id")
            fresh = fresh.join(present, "reading_id", "left_anti")
    fresh = cut_lineage(fresh)
    added = fresh.count()
    if added:
        write_day_partitions(fresh.select(*TABLE_COLUMNS), table, mode="append")
    _append_log(spark, log, [(upper,)], "cutoff timestamp")
    return added


def arrival_cutoffs(measurements: DataFrame, runs: int) -> list:
    """``runs`` ingestion cut-offs at even quantiles of ``ingested_at``, the last one the maximum."""
    probs = [i / runs for i in range(1, runs)]
    micros = F.unix_micros("ingested_at")
    row = measurements.agg(F.percentile_approx(micros, probs, 10_000).alias("q"),
                           F.max("ingested_at").alias("hi")).first()
    qs = sorted(set(row["q"] or []))
    spark = measurements.sparkSession
    cuts = [spark.range(1).select(F.timestamp_micros(F.lit(q)).alias("t")).first()["t"] for q in qs]
    return cuts + [row["hi"]]


def merge_new_readings(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Merge the feed into the day-partitioned table over several arrival windows, with one rerun.

    The last window is merged twice to show that a rerun adds nothing.
    """
    m = read_table(spark, root, MEASUREMENTS)
    state = output_path(spark, "merge_new_readings")
    cuts = arrival_cutoffs(m, runs)
    for upper in cuts:
        merge_run(spark, m, state, upper)
    merge_run(spark, m, state, cuts[-1])
    return spark.read.parquet(f"{state}/table").select(*TABLE_COLUMNS)


def ingest_run(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str, visible_until) -> int:
    """Load the files landed up to ``visible_until`` that no committed batch holds yet.

    The batch writes its points and quarantine into its own folders, which a
    rerun of the same batch overwrites; the batch counts only once its file
    list is appended to the load log. Returns the number of files loaded.
    """
    log = f"{state_dir}/loaded"
    loaded = _read_or_none(spark, log)
    batch = 0 if loaded is None else (loaded.agg(F.max("batch")).first()[0] + 1)
    todo = files.where(F.col("landed_at") <= F.lit(visible_until))
    if loaded is not None:
        todo = todo.join(loaded.select("file_id"), "file_id", "left_anti")
    todo = cut_lineage(todo)
    n = todo.count()
    if n == 0:
        return 0
    mine = lines.join(todo.select("file_id"), "file_id", "left_semi")
    classified = cut_lineage(classified_lines(todo, mine))
    write_table(accepted_points(classified), f"{state_dir}/points/batch={batch}")
    write_table(quarantined(classified), f"{state_dir}/quarantine/batch={batch}")
    todo.select("file_id", F.lit(batch).alias("batch")).write.mode("append").parquet(log)
    return n


def loaded_points(spark: SparkSession, state_dir: str) -> DataFrame:
    """The typed points of committed batches only."""
    committed = spark.read.parquet(f"{state_dir}/loaded").select("batch").distinct()
    pts = spark.read.parquet(f"{state_dir}/points")
    return (pts.join(committed, "batch", "left_semi")
            .select("file_id", "line_no", "a", "b", "c", "label"))


def incremental_file_ingest(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Load the landed files run after run as they become visible, then read the loaded table."""
    files, lines = read_table(spark, root, POINT_FILES), read_table(spark, root, POINT_LINES)
    state = output_path(spark, "incremental_file_ingest")
    micros = F.unix_micros("landed_at")
    row = files.agg(F.percentile_approx(micros, [i / runs for i in range(1, runs)], 10_000).alias("q"),
                    F.max("landed_at").alias("hi")).first()
    cuts = [spark.range(1).select(F.timestamp_micros(F.lit(q)).alias("t")).first()["t"]
            for q in sorted(set(row["q"] or []))] + [row["hi"]]
    for upper in cuts:
        ingest_run(spark, files, lines, state, upper)
    return loaded_points(spark, state)


# ---------------------------------------------------------------- the four analyses as one resumable run

def run_tasks(spark: SparkSession, measurements: DataFrame, run_dir: str, k: int = 5) -> DataFrame:
    """Run plain centres, scaled centres, Fatal hotspots and the elbow curve into ``run_dir``.

    A task whose result table is already complete (Spark's success marker is
    present) is skipped, so a stopped run resumes with the unfinished tasks.
    Returns ``(task, rows, resumed, path)``.
    """
    ab = usable_points(measurements, ("a", "b"))
    abc = usable_points(measurements, ("a", "b", "c"))
    abf = usable_points(measurements, ("a", "b"), with_label=True)
    jobs = {
        "plain_centres": lambda: cluster_points(ab, ("a", "b"), k),
        "scaled_centres": lambda: cluster_scaled(abc, k),
        "fatal_hotspots": lambda: label_hotspots(abf, k),
        "elbow_curve": lambda: elbow_curve_of(abf, ("a", "b", "f")),
    }
    def run(name):
        path = f"{run_dir}/{name}"
        resumed = path_exists(spark, f"{path}/_SUCCESS")
        if not resumed:
            with persisted(jobs[name]()) as result:
                result.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), resumed, path

    # The four analyses are independent: run the unfinished ones side by side.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        out = list(pool.map(run, jobs))
    return spark.createDataFrame(out, "task string, rows long, resumed boolean, path string")


def run_all_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Run the four analyses once into a fresh run folder and report each result table."""
    return run_tasks(spark, read_table(spark, root, MEASUREMENTS), output_path(spark, "run_all_tasks"))

