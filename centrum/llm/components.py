"""Connected components of links that are far too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.session import output_path, write_table


def smallest_reachable(links: DataFrame, name: str = "components") -> DataFrame:
    """For every end of ``links`` (a, b: bigint), the smallest id reachable from it: id, component_id.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest neighbour, then its smaller neighbours. Both only
    need each node's minimum, so no node's neighbours are gathered, and the number
    of links never grows. Every step is written to the shared folder, which cuts
    the lineage.
    """
    spark, path = links.sparkSession, output_path(links.sparkSession, name)
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    current = write_table(links.where("a <> b").select(larger, smaller).distinct(), f"{path}/0")
    before, step = None, 0
    while True:
        # large step: all neighbours of a node, itself included, give its minimum; larger ones move to it
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        # small step: a node's smaller neighbours, and the node, move to the smallest of them
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        moved = large.join(lowest, "u")
        small = (moved.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(lowest.select("u", F.col("low").alias("v"))).distinct())
        step += 1
        current = write_table(small, f"{path}/{step}")
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    return current.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        current.select("v", "v").distinct())
