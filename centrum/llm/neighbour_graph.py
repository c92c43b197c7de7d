"""Near-duplicate vectors from a neighbour graph refined by NN-descent.

Vectors are compared within their label. Each starts with the nearest of the few
vectors that random projections put beside it. Then, round by round, vectors
that share a neighbour are compared and every list keeps the best: neighbours of
neighbours are likely neighbours. Lists that are full of links are saturated and
hide further ones, so links are followed to clusters, and a vector's list grows to
its whole cluster and the best neighbours outside it. This repeats until no list
is full of links to other clusters. Clusters are compared exactly in blocks.

An audit compares vectors of every label with all others, until enough of them have
links or the whole label is compared. While the search misses too many of these
links, projections and rounds are added; labels where it still does are compared
exactly in tiles. The links the audit finds are kept.

Equal vectors are one vector with a count. Cosines of reported links are computed
in double precision.

Defined cases: vectors that are null, empty, zero or hold a null or non-finite
component, and vectors without a label or id, are linked with nothing; vectors of
different length are not compared; repeated ids with equal vectors count as
separate vectors with one id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from centrum.llm.components import smallest_reachable
from centrum.llm.worker import runs
from centrum.session import output_path, write_table

#: Length of neighbour lists, vectors compared at once, projections and rounds per pass.
NEIGHBOURS = 10
BLOCK = 64
PROJECTIONS = 12
ROUNDS = 2
#: Vectors in a tile of a cluster.
TILE = 2_048
#: Vectors the audit takes first, and the most it takes at once.
AUDITED = 256
MOST_AUDITED = 8_192
#: Vectors with links the audit wants of every label, the recall it asks for, and the passes before tiles decide.
LINKED = 50
RECALL = 0.98
PASSES = 3


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """id, space (label and length) and unit vector (doubles as bytes) of every comparable vector."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(*(batch[c] for c in ("vec_id", "label", "embedding"))):
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(values).max(initial=0)
                if np.isfinite(largest) and largest > 0:
                    values = values / largest
                    rows.append((vec_id.as_py(), f"{label}:{len(values)}", (values / np.linalg.norm(values)).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.binary()))], names=["id", "space", "unit"])

    known = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return known.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding").mapInArrow(
        scale, "id bigint, space string, unit binary")


def matrix(column: pa.ChunkedArray, kind: str = "f8") -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), kind) for v in column]).astype(np.float64)


def connecting(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of places, as few as possible, that connect whatever ``linked`` connects."""
    joined, label = [], np.arange(len(linked))
    for at in np.flatnonzero(linked.any(axis=1)):
        others = np.flatnonzero(linked[at] & (label != label[at]))
        if len(others):
            others = others[np.unique(label[others], return_index=True)[1]]
            joined += [(at, other) for other in others]
            label[np.isin(label, label[others])] = label[at]
    return joined


def best(rows: pa.RecordBatch | pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(id, near, cosine, joins) of the nearest vectors of other clusters among the given ones, for each of them.

    A list holds ``NEIGHBOURS``; pairs with ``joins`` connect all that are linked, listed or not.
    """
    if rows.num_rows > 1:
        ids, clusters, units = rows["id"].to_numpy(), rows["cluster"].to_numpy(), matrix(rows["rough"], "f4")
        cosine = units @ units.T
        cosine[clusters[:, None] == clusters] = -2
        keep = min(NEIGHBOURS, len(ids) - 1)
        near = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
        at, place = np.nonzero(np.take_along_axis(cosine, near, axis=1) > -2)
        other = near[at, place]
        yield ids[at], ids[other], cosine[at, other], np.zeros(len(at), dtype=bool)
        at, other = np.asarray(connecting(cosine >= threshold), dtype=np.int64).reshape(-1, 2).T
        yield ids[at], ids[other], cosine[at, other], np.ones(len(at), dtype=bool)


def as_links(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                         names=["id", "near", "cosine", "joins"])


LINKS = "id bigint, near bigint, cosine double, joins boolean"


def projected(units: DataFrame, first: int, threshold: float) -> DataFrame:
    """Neighbours among the vectors that lie side by side on random projections."""
    sizes = units.groupBy("space").count()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = np.clip(np.ceil(np.log2(batch["count"].to_numpy() / (BLOCK / 4))), 0, 40).astype(np.int64)
            lengths = np.asarray([len(u.as_buffer()) for u in batch["unit"]])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                part = batch.take(pa.array(at))
                units_here = matrix(part["unit"])
                for turn in range(first, first + PROJECTIONS):
                    planes = np.random.default_rng([turn, int(length)]).normal(size=(length // 8, 41))
                    side = units_here @ planes
                    used = np.arange(40) < bits[at][:, None]
                    code = ((side[:, :40] > 0) & used) @ (1 << np.arange(40))
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], part["cluster"], part["space"], pa.array(np.full(len(at), turn)), pa.array(code), pa.array(side[:, 40]),
                         pa.array([u.astype("f4").tobytes() for u in units_here], pa.binary())],
                        names=["id", "cluster", "space", "turn", "code", "side", "rough"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, spots = [], batch["spot"].to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(spots[1:] != spots[:-1]) + 1, [len(spots)]])
            for begin, end in zip(edges[:-1], edges[1:]):
                for at in range(begin, end, BLOCK):
                    found += best(batch.slice(at, min(BLOCK, end - at)), threshold)
            yield from as_links(found)

    placed = units.join(sizes, "space").mapInArrow(
        project, "id bigint, cluster bigint, space string, turn bigint, code bigint, side double, rough binary")
    # the side varies within a spot, so a spot that holds a third of all vectors is dealt to many tasks
    spot = F.xxhash64("space", "turn", "code").alias("spot")
    return (placed.select("id", "cluster", "side", "rough", spot).repartitionByRange("spot", "side")
            .sortWithinPartitions("spot", "side", "id").select("id", "cluster", "spot", "rough").mapInArrow(compare, LINKS))


def nearest(links: DataFrame) -> DataFrame:
    """Every vector's list: the best ``NEIGHBOURS`` of all neighbours found, and every pair that joins."""
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "near")
    return (links.groupBy("id", "near").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
            .withColumn("place", F.row_number().over(order)).where((F.col("place") <= NEIGHBOURS) | F.col("joins")))


def refined(graph: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """Neighbours found by comparing the vectors that share a neighbour."""
    graph = graph.where(F.col("place") <= NEIGHBOURS)
    around = graph.select(F.col("near").alias("centre"), "id").union(graph.select(F.col("id").alias("centre"), "near"))
    around = around.union(graph.select("id", "id")).distinct()
    # a vector that very many have as neighbour is the centre of several groups
    crowds = around.groupBy("centre").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("groups"))
    group = F.xxhash64("centre", F.pmod(F.xxhash64("id", "centre"), F.col("groups"))).alias("spot")

    def roughen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rough = [np.frombuffer(u.as_buffer()).astype("f4").tobytes() for u in batch["unit"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], pa.array(rough, pa.binary())],
                                             names=["id", "cluster", "rough"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list = []
        for rows in runs(batches, "spot"):
            found += best(rows, threshold)
            if len(found) >= 500:
                yield from as_links(found)
                found = []
        yield from as_links(found)

    rough = units.select("id", "cluster", "unit").mapInArrow(roughen, "id bigint, cluster bigint, rough binary")
    return (around.join(crowds, "centre").select("id", group).join(rough, "id")
            .repartition("spot").sortWithinPartitions("spot").mapInArrow(compare, LINKS))


def links_of(chosen: list[Row], units: DataFrame, threshold: float) -> DataFrame:
    """All links (a, b, space) of the chosen vectors, found by comparing them with every vector."""
    rows_of: dict[str, list[Row]] = {}
    for row in chosen:
        rows_of.setdefault(row.space, []).append(row)
    asked = {space: (np.asarray([r.id for r in rows]), np.stack([np.frombuffer(r.unit) for r in rows]))
             for space, rows in rows_of.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                rows = batch.slice(at, TILE)
                spaces = np.asarray(rows["space"].to_pylist(), dtype=object)
                for space in set(spaces) & set(asked):
                    part = rows.take(pa.array(np.flatnonzero(spaces == space)))
                    ids, vectors = asked[space]
                    hit, query = np.nonzero(matrix(part["unit"]) @ vectors.T >= threshold)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[query]), part["id"].take(pa.array(hit)), part["space"].take(pa.array(hit))],
                        names=["a", "b", "space"])

    return units.mapInArrow(search, "a bigint, b bigint, space string").where("a <> b")


def audit(units: DataFrame, threshold: float, path: str) -> tuple[DataFrame, set[str]]:
    """Links (a, b, space) of audited vectors, and the spaces whose vectors were all audited.

    More vectors are taken from every space until ``LINKED`` of them have links.
    """
    short = {r.space: 0 for r in units.select("space").distinct().collect()}
    slices = max(1, units.count() // AUDITED)
    piece = F.pmod(F.xxhash64("id"), F.lit(slices))
    found, first, size = None, 0, 1
    while first < slices and (short or found is None):
        chosen = units.where(piece.between(first, first + size - 1) & F.col("space").isin(list(short))).collect()
        part = write_table(links_of(chosen, units, threshold), f"{path}/audited-{first}")
        for row in part.groupBy("space").agg(F.count_distinct("a").alias("n")).collect():
            short[row.space] += row.n
        first, size = first + size, min(2 * size, MOST_AUDITED // AUDITED)
        if first < slices:
            short = {space: n for space, n in short.items() if n < LINKED}
        found = found.union(part) if found else part
    return found, set(short)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding, label)."""
    path = output_path(vectors.sparkSession, "neighbour_graph")
    every = write_table(unit_vectors(vectors), f"{path}/every")
    equal = ["space", "unit"]
    units = write_table(every.groupBy(*equal).agg(F.min("id").alias("id"), F.count("*").alias("times")), f"{path}/units")

    audited, whole = audit(units, threshold, path)
    # a little below the threshold, as the search works in single precision; the tiles decide exactly
    rough = threshold - 1e-5
    placed, earlier, alone = units.withColumn("cluster", F.col("id")), None, None
    for turn in itertools.count():
        graph = write_table(nearest(projected(placed, turn * PROJECTIONS, rough)), f"{path}/graph-{turn}-0")
        for step in range(1, ROUNDS + 1):
            known = graph.union(earlier) if earlier else graph
            graph = write_table(nearest(refined(known, placed, rough).union(graph.drop("place"))), f"{path}/graph-{turn}-{step}")
        near = graph.where("joins").select(F.col("id").alias("a"), F.col("near").alias("b"))
        near = near.union(alone) if alone else near
        alone = write_table(smallest_reachable(near, "vector_clusters"), f"{path}/clusters-{turn}")
        own = [alone.select(F.col("id").alias(e), F.col("component_id").alias(f"{e}_cluster")) for e in ("a", "b")]
        held = audited.join(own[0], "a", "left").join(own[1], "b", "left").groupBy("space").agg(
            F.avg((F.coalesce("a_cluster", "a") == F.coalesce("b_cluster", "b")).cast("int")).alias("recall"))
        poor = [r.space for r in held.where(F.col("recall") < RECALL).collect() if r.space not in whole]
        # a full list has joined its vector to others, so there are fewer clusters after each pass that found one
        full = graph.where((F.col("place") == NEIGHBOURS) & (F.col("cosine") >= rough)).limit(1).count()
        if not full and (not poor or turn + 1 >= PASSES):
            break
        earlier = graph.union(earlier) if earlier else graph
        placed = write_table(units.join(alone, "id", "left").select(
            *units.columns, F.coalesce("component_id", "id").alias("cluster")), f"{path}/placed-{turn}")
    clusters = smallest_reachable(audited.select("a", "b").union(alone), "vector_clusters")
    if poor:  # each of these spaces is one cluster, so all its vectors are compared
        rest = units.where(F.col("space").isin(poor))
        rest = rest.join(rest.groupBy("space").agg(F.min("id").alias("component_id")), "space").select("id", "component_id")
        clusters = clusters.join(rest, "id", "left_anti").union(rest)
    clusters = write_table(clusters, f"{path}/clusters")
    counted = write_table(compare_clusters(units, clusters, threshold), f"{path}/compared")
    components = smallest_reachable(counted.where("b is not null").select("a", "b"), "vector_components")
    linked = counted.where("n is not null").groupBy("a").agg(F.sum("n").alias("n"))
    classes = (units.join(linked, units.id == linked.a, "left").join(components.withColumnRenamed("id", "c"), units.id == F.col("c"), "left")
               .select(*equal, F.coalesce("n", F.col("times") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    known = every.join(classes, equal).select(F.col("id").alias("vec_id"), "n_links", "component_id").distinct()
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding").select("vec_id")
            .join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def compare_clusters(units: DataFrame, clusters: DataFrame, threshold: float) -> DataFrame:
    """Exact links inside clusters (id, component_id).

    Rows with ``n`` count links of ``a`` within one pair of tiles; rows with ``b``
    are links that connect the linked vectors of the pair.
    """
    members = clusters.select("id", F.col("component_id").alias("cluster"))
    tiles = members.groupBy("cluster").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high")))
    placed = (members.join(tiles, "cluster").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
              .select("id", "cluster", "tile", F.explode(meets).alias("with"))
              .select("id", "tile", (F.col("with.low") == F.col("with.high")).alias("same"),
                      F.xxhash64("cluster", "with.low", "with.high").alias("block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "block"):
            ids, times, tile = (rows[c].to_numpy() for c in ("id", "times", "tile"))
            linked = matrix(rows["unit"]) @ matrix(rows["unit"]).T >= threshold
            if rows["same"][0].as_py():
                np.fill_diagonal(linked, True)
                counts = linked @ times - 1
            else:
                linked &= tile[:, None] != tile
                counts = linked @ times
            joined = connecting(linked)
            a = pa.array([*ids.tolist(), *(int(ids[at]) for at, _ in joined)], pa.int64())
            b = pa.array([None] * len(ids) + [int(ids[other]) for _, other in joined], pa.int64())
            n = pa.array([*counts.tolist(), *[None] * len(joined)], pa.int64())
            yield pa.RecordBatch.from_arrays([a, b, n], names=["a", "b", "n"])

    return (placed.join(units.select("id", "times", "unit"), "id").repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a bigint, b bigint, n bigint"))
