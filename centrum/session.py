"""Session helpers: where jobs write, and how iterative work holds its inputs.

Jobs never pick a machine-local folder on a cluster. Output and lineage cuts go
under the shared folder named by ``spark.checkpoint.dir``; only a local-mode
session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import contextlib
import sys
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new temporary folder is created and set.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="centrum-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/centrum/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over as many partitions as the session's parallelism.

    Iterative jobs pass over their input many times; after a selective filter
    or a copy-removing aggregation the input can sit in a few partitions, and
    every round would then use a few cores. One shuffle of the narrow input
    balances it once for all rounds.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n)


@contextlib.contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK, balance: bool = False):
    """Persist ``df`` (balanced over all cores with ``balance``) and always release it afterwards.

    Use the yielded DataFrame. Lost cached blocks are recomputed from lineage,
    so an executor loss slows the job down but does not fail it.
    """
    held = spread(df) if balance else df
    held.persist(level)
    try:
        yield held
    finally:
        held.unpersist()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    The known schema is used for reading: an empty result keeps its columns, and
    partition columns keep their types instead of those guessed from folder names.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value() -> None:
    """Send this package's Python functions to executors inside the task closures.

    Python work on executors (the ``mapInPandas`` steps) then runs without the
    package being installed on every worker.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["centrum"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
