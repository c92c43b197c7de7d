"""Token counts of the documents in flat token files that have no index.

A flat file is nothing but token ids, each document closed by a separator id
that no text contains. Files are cut into blocks that tasks search on their own;
a document that crosses blocks is put together with a prefix scan over the
blocks' last separators, so no task needs the block before it.

Defined cases: tokens after the last separator form a document with ``closed``
false; two separators in a row enclose a document without tokens of its own;
an empty file, or an empty table of files, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids searched at a time: a task holds one block.
BLOCK_IDS = 4_000_000


def count_tokens(files: DataFrame, separator: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document of ``files`` (file: its full path, n_bytes: its size).

    Returns file, document (its place in the file from 0), start (ids before it),
    n_tokens (with its separator) and closed.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for file, first in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(block_ids * id_bytes, first * id_bytes), dtype=f"<u{id_bytes}")
                ends = first + np.flatnonzero(ids == separator) + 1
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "first": [first], "until": [first + len(ids)],
                    "ends": pa.array([ends.tolist()], pa.list_(pa.int64()))})

    block_bytes = block_ids * id_bytes
    blocks = (files.where(F.col("n_bytes") >= id_bytes)
              .select("file", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                   F.floor((F.col("n_bytes") - id_bytes) / block_bytes))).alias("block"))
              .select("file", (F.col("block") * block_ids).alias("first"))
              .repartition("file", "first"))
    found = blocks.mapInArrow(search, "file string, first bigint, until bigint, ends array<bigint>")
    order = Window.partitionBy("file").orderBy("first")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "file", "until", "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(0)).alias("open_from"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("closed_before"),
        F.lead("until").over(order).isNull().alias("is_last"))
    # the tail of a file that no separator closes is a document too
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("open_from"))
    tail = F.when(F.col("is_last") & (F.col("until") > last_end), F.array("until")).otherwise(
        F.array().cast("array<bigint>"))
    bounds = F.concat(F.array("open_from"), "ends", tail)
    return (scanned.select("file", "closed_before", bounds.alias("bounds"), F.size("ends").alias("n_closed"))
            .select("file", "closed_before", "bounds", "n_closed",
                    F.posexplode(F.slice("bounds", F.lit(2), F.greatest(F.size("bounds") - 1, F.lit(0)))))
            .select("file", (F.col("closed_before") + F.col("pos")).alias("document"),
                    F.col("bounds")[F.col("pos")].alias("start"),
                    (F.col("col") - F.col("bounds")[F.col("pos")]).alias("n_tokens"),
                    (F.col("pos") < F.col("n_closed")).alias("closed")))
