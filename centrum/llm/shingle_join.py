"""Near copies among documents: a similarity join on the Jaccard overlap of word shingles.

The join is exact. With similarity ``t`` two linked sets differ in at most
``(1 - t) / t`` times the smaller size. Each set's shingles are dealt by hash into
a few more groups than that, so linked sets agree in whole groups; documents that
share a group's content within one band of sizes meet in a cluster. A cluster is
cut into bands of sizes and these into tiles of bounded size, and pairs of tiles of
a band are compared as blocks, in two passes:

* a hashed bitmap per set holds the parity of its shingles at every place, so
  the bits in which two bitmaps differ bound their difference from below and
  their overlap from above. The first pass compares bitmaps alone, which are a
  small part of the texts' size, and splits each cluster into what may be linked;
* the second pass sends the texts of these smaller clusters and compares pairs
  that the bitmaps let through exactly, as sorted arrays;
* pairs already connected through others are not compared again.

Equal sets are compared once, as one. Only the component of each document is
returned, never the pairs of a group.

Defined cases: letters A-Z are lower-cased; a text with fewer words than a
shingle is one shingle; null and wordless texts have the empty set and are linked
with nothing; rows with a null id are never linked; repeated ids are one document
if their texts are equal, and are linked by their id otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.components import smallest_reachable
from centrum.llm.worker import kept_in_process, runs
from centrum.session import output_path, write_table

#: Shingles and sets in a tile: what a task holds of a cluster at a time is two tiles.
TILE_SHINGLES = 1_500_000
TILE_SETS = 8_192
#: Most 64-bit words in a set's bitmap; bounds memory, not results.
BITMAP_WORDS = 1_024
#: Shingles, and texts, whose keys a task packs at a time.
PACKED_SHINGLES = 1_000_000
PACKED_TEXTS = 5_000
#: Keys that a task compares at a time.
BUCKET_KEYS = 1_000_000
#: Largest size over smallest size within a band, not counting the documents that visit it.
BAND = 1.2
#: Words remembered by a worker before it starts afresh.
REMEMBERED = 300_000

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(hashes) > REMEMBERED:
        hashes.clear()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(codes))
    found = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        found = mixed(found + codes[at:len(codes) - width + 1 + at])
    return np.unique(found)


def fingerprint(found: np.ndarray) -> int:
    """One number for the whole set."""
    return int(mixed(found).sum(dtype=np.uint64).astype(np.int64))


def bands(size: int, similarity: float) -> list[int]:
    """The band of a set's size, and the next one if larger linked sets may lie there."""
    own = int(np.log(size) / np.log(BAND))
    reach = int(np.log(size / similarity + 1) / np.log(BAND))
    return list(range(own, reach + 1))


def group_keys(found: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of the contents of a set's groups, in each of its bands.

    Linked sets of a band differ in at most ``most`` shingles, so of ``most + 1 +
    spare`` groups at least ``1 + spare`` agree. Empty groups give no key: if all
    groups in which two linked sets agree are empty, both have more than ``spare``
    of them, and such sets are dealt again, by another hash, until they have not.
    """
    keys = []
    for band in bands(len(found), similarity):
        most = int(BAND ** (band + 1) * (1 - similarity) / similarity + 1e-9)
        spare = 1 + most // 8
        count = most + 1 + spare
        deal, empty = band << 20, count
        while empty > spare:
            dealt = mixed(mixed(found + np.uint64(deal)))
            group = ((dealt >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
            sums = np.zeros(count, np.uint64)
            np.add.at(sums, group, dealt)
            place = np.flatnonzero(np.bincount(group, minlength=count))
            keys.append(mixed(mixed(sums[place] + place.astype(np.uint64)) + np.uint64(deal)))
            empty, deal = count - len(place), deal + 1
    return np.concatenate(keys).view(np.int64)


def bitmap(found: np.ndarray) -> bytes:
    """The parity of a set's shingles at hashed places, one to two for each shingle."""
    places = 64 * min(BITMAP_WORDS, 1 << max(0, len(found).bit_length() - 6))
    parity = np.bincount((found % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def same_length(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps folded to the length of the shortest; a fold of parities is the parity at fewer places."""
    words = min(map(len, bitmaps)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, words), axis=0) for b in bitmaps])


def linked_pairs(sizes: np.ndarray, bitmaps: list[bytes], tile: np.ndarray, similarity: float,
                 sets: list[np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of linked sets that connect what was not connected before, within one tile or between two.

    Without ``sets``, pairs that may be linked as far as their bitmaps tell.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, tile, marks = sizes[order], tile[order], same_length(bitmaps)[order]
    two_tiles = tile.min() != tile.max()
    percent = round(similarity * 1_000_000)
    label = np.arange(len(sizes))
    for at in range(len(sizes)):
        until = np.searchsorted(sizes, int(sizes[at] / similarity + 1e-9), side="right")
        if until <= at + 1:
            continue
        near = np.arange(at + 1, until)
        near = near[label[near] != label[at]]
        if two_tiles:
            near = near[tile[near] != tile[at]]
        if not len(near):
            continue
        apart = np.bitwise_count(marks[near] ^ marks[at]).sum(axis=1, dtype=np.int64)
        most = (sizes[at] + sizes[near] - apart) // 2  # overlap, from above
        near = near[1_000_000 * most >= percent * (sizes[at] + sizes[near] - most)]
        for other in near:
            if label[other] == label[at]:
                continue
            if sets is not None:
                both = len(np.intersect1d(sets[order[at]], sets[order[other]], assume_unique=True))
                if 1_000_000 * both < percent * (sizes[at] + sizes[other] - both):
                    continue
            label[label == label[other]] = label[at]
            yield int(order[at]), int(order[other])


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row of ``docs``."""
    spark, path = docs.sparkSession, output_path(docs.sparkSession, "shingle_join")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept_in_process("word_hashes", WordHashes)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            sets = [shingles(text.as_py(), width, hashes) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([fingerprint(s) for s in sets], pa.int64()),
                pa.array([bitmap(s) if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "print", "bitmap"])

    described = write_table(texts.mapInArrow(describe, "doc_id bigint, n_shingles bigint, print bigint, bitmap binary"),
                            f"{path}/described")
    some = described.where("n_shingles > 0 and doc_id is not null")
    # equal sets are one from here on
    least = some.groupBy("n_shingles", "print").agg(F.min(F.struct("doc_id", "bitmap")).alias("least"))
    classes = write_table(least.select("n_shingles", "print", F.col("least.doc_id").alias("first"), "least.bitmap"),
                          f"{path}/classes")
    keys = classes.agg(F.sum("n_shingles")).first()[0] or 0
    keys *= 3 * (1 - similarity) / similarity  # about as many as all sets have in their bands
    meetings = meeting_sets(texts.where("doc_id is not null"), width, similarity, 1 + int(keys / BUCKET_KEYS))
    coarse = smallest_reachable(meetings, "shingle_clusters").withColumnRenamed("id", "print")
    near = compare_bitmaps(classes.join(coarse, "print").select(
        F.col("print").alias("id"), F.col("component_id").alias("cluster"), F.col("n_shingles").alias("n"), "bitmap"), similarity)
    fine = smallest_reachable(near, "shingle_clusters").withColumnRenamed("id", "print")
    links = compare_texts(texts, write_table(classes.join(fine, "print").select(
        F.col("first").alias("id"), F.col("component_id").alias("cluster"), F.col("n_shingles").alias("n")),
        f"{path}/clusters"), width, similarity)
    equal = (some.select("doc_id", "n_shingles", "print").distinct()
             .join(classes.drop("bitmap"), ["n_shingles", "print"])
             .where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    components = smallest_reachable(links.union(equal), "shingle_components")
    return (described.select("doc_id", "n_shingles")
            .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def hang_on_smallest(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the smallest set that has each, and links (a, b) from it to the others."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    smallest = np.minimum.reduceat(prints, starts)
    above = np.repeat(smallest, np.diff(np.append(starts, len(keys))))
    links = np.unique(np.stack([above, prints], axis=1)[above != prints], axis=0)
    return keys[starts], smallest, links


def meeting_sets(texts: DataFrame, width: int, similarity: float, buckets: int) -> DataFrame:
    """Links (a, b) between fingerprints that connect all sets with a common key.

    Sets with a common key hang on the smallest of them, first within each task's
    batches, then among what is left: no pairs, and a key that very many sets have
    is sent once per batch. Keys travel in packed buckets, eight bytes each.
    """
    def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
        """The keys of a bounded number of texts by their sets' fingerprints."""
        hashes = kept_in_process("word_hashes", WordHashes)
        for batch in batches:
            found, size = {}, 0
            for text in batch["text"]:
                own = shingles(text.as_py(), width, hashes)
                # smaller sets are linked only with equal ones
                if len(own) * (1 - similarity) / similarity >= 1 - 1e-9 and fingerprint(own) not in found:
                    found[fingerprint(own)] = group_keys(own, similarity).view(np.uint64)
                    size += len(own)
                if size >= PACKED_SHINGLES or len(found) >= PACKED_TEXTS:
                    yield found
                    found, size = {}, 0
            if found:
                yield found

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in packed_texts(batches):
            owners = np.repeat(np.fromiter(found, np.int64, len(found)), [len(k) for k in found.values()])
            keys, smallest, links = hang_on_smallest(np.concatenate(list(found.values())), owners)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for at in np.flatnonzero(np.diff(edges)):
                part = order[edges[at]:edges[at + 1]]
                sets, place = np.unique(smallest[part], return_inverse=True)
                short = np.ascontiguousarray((keys[part] >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6])
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([at], pa.int32()), "keys": [short.tobytes()], "sets": [sets.tobytes()],
                    "place": [place.astype(np.uint16).tobytes()], "links": [links.tobytes()]})
                links = links[:0]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "bucket"):
            keys, prints, links = [], [], []
            for row in rows.select(["keys", "sets", "place", "links"]).to_pylist():
                short = np.frombuffer(row["keys"], np.uint8).reshape(-1, 6)
                keys.append(np.pad(short, ((0, 0), (0, 2))).view(np.uint64).ravel())
                prints.append(np.frombuffer(row["sets"], np.int64)[np.frombuffer(row["place"], np.uint16)])
                links.append(np.frombuffer(row["links"], np.int64).reshape(-1, 2))
            links.append(hang_on_smallest(np.concatenate(keys), np.concatenate(prints))[2])
            found = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    packed = texts.select("text").mapInArrow(pack, "bucket int, keys binary, sets binary, place binary, links binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "a bigint, b bigint").distinct()


def in_blocks(members: DataFrame, similarity: float) -> DataFrame:
    """The sets of each cluster (id, cluster, n: their sizes) with the blocks in which they are compared."""
    # a band holds the sizes from one power of two to the next, and larger sets that may be linked with those
    lowest, own = [F.length(F.bin(n)) - 1 for n in (F.ceil(F.col("n") * similarity - 1e-6), F.col("n"))]
    members = members.withColumn("band", F.explode(F.sequence(lowest, own)))
    tiles = members.groupBy("cluster", "band").agg(
        F.greatest(F.ceil(F.sum("n") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_SETS)).cast("int").alias("tiles"),
        F.count("*").alias("sets")).where("sets > 1")
    # a tile meets every tile of its band, itself included, in one block each
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high")))
    return (members.join(tiles, ["cluster", "band"])
            .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
            .withColumn("with", F.explode(meets))
            .withColumn("block", F.xxhash64("cluster", "band", "with.low", "with.high"))
            .drop("cluster", "band", "tiles", "sets", "with"))


def as_links(ids: np.ndarray, pairs: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    ends = ids[np.asarray(list(pairs), np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def compare_bitmaps(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all sets of each cluster (id, cluster, n, bitmap) that may be linked."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "block"):
            yield as_links(rows["id"].to_numpy(), linked_pairs(
                rows["n"].to_numpy(), rows["bitmap"].to_pylist(), rows["tile"].to_numpy(), similarity))

    return (in_blocks(members, similarity).repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a bigint, b bigint"))


def compare_texts(texts: DataFrame, members: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect the linked documents of each cluster (id, cluster, n)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept_in_process("word_hashes", WordHashes)
        for rows in runs(batches, "block"):
            sets = [shingles(text.as_py(), width, hashes) for text in rows["text"]]
            sizes = np.asarray([len(s) for s in sets])
            yield as_links(rows["doc_id"].to_numpy(), linked_pairs(
                sizes, [bitmap(s) if len(s) else bytes(8) for s in sets], rows["tile"].to_numpy(), similarity, sets))

    placed = in_blocks(members, similarity).select(F.col("id").alias("doc_id"), "tile", "block")
    return (texts.join(placed, "doc_id").repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a bigint, b bigint"))
