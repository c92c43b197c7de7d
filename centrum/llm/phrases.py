"""Phrases whose words keep together, from a weighted de Bruijn graph over all texts.

Texts are cut into pieces at punctuation. An edge of the graph is a run of ``longest``
words, its weight the run's occurrences, and it leads from the node of its first words
to the node of its last ones. Only edges are counted in the texts. At a piece's end the
missing words of an edge are filled with an end mark, which corrects what flows out of a
node there, so a shorter phrase occurs as often as the edges weigh that leave its node.

A phrase of which most occurrences pass along one edge is a stretch without real
branches; it is compacted into the longer phrase. Of each remaining phrase the weakest
cut tells how much more often its parts meet than they appear.

Tasks count the edges of a few million words at a time with NumPy and send those with
the same first word as one row, where they are added up and give the flow out of their
nodes. A bounded sample tells which words are common: these are sent as short codes, and
the edges of the most frequent ones are sliced by their later words, so that no task
gets all of them. Neither changes a result.

Defined cases: A-Z are lower-cased; a null text has no words; a null language is
``und``; repeated rows count each time; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.llm.worker import ship_by_value
from centrum.session import output_path, write_table

ship_by_value()

MARKS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"  # in no UTF-8 text
UNKNOWN = "und"
#: Words, and different words, that a task holds before it counts their edges, and edges that it adds up at a time.
WORDS_AT_ONCE = 2_000_000
VOCABULARY_AT_ONCE = 250_000
EDGES_AT_ONCE = 1_000_000
#: Characters looked at to find common words; no slice of edges should hold more than an ``OFTEN``-th of all.
SAMPLE_CHARS = 12_000_000
OFTEN = 20_000
#: Occurrences in the sample that make a word common: a sample has at most half as many words as characters.
COMMON = 100
RARE = 65_535  # the code of words that are not common; there are fewer common ones

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(*words: np.ndarray) -> np.ndarray:
    """One hash for a run of word hashes."""
    found = np.zeros(len(words[0]), np.uint64)
    for word in words:
        found = (found ^ word) * MIX
        found ^= found >> np.uint64(29)
    return found


class Words:
    """Words of many texts as numbers, 0 being the end of a piece."""

    def __init__(self):
        self.languages: dict[str, dict[bytes, int]] = {}
        self.names: list[tuple[str, bytes]] = [("", END)]
        self.texts: list[np.ndarray] = []
        self.length = 0
        self.marks = bytes.maketrans(MARKS, END * len(MARKS))

    def add(self, language: str, text: bytes) -> None:
        numbers = self.languages.setdefault(language, {END: 0})
        words = text.lower().translate(self.marks).replace(END, b" \xff ").split()
        words.append(END)
        try:
            found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        except KeyError:
            for word in words:
                if word not in numbers:
                    numbers[word] = len(self.names)
                    self.names.append((language, word))
            found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        self.texts.append(found)
        self.length += len(found)

    def full(self) -> bool:
        return self.length >= WORDS_AT_ONCE or len(self.names) >= VOCABULARY_AT_ONCE

    def hashes(self) -> np.ndarray:
        """A hash per number; equal words of two languages are two words."""
        import xxhash

        seeds = {language: xxhash.xxh3_64_intdigest(language.encode()) for language in self.languages}
        found = [xxhash.xxh3_64_intdigest(word, seed=seeds[language]) for language, word in self.names[1:]]
        return np.asarray([0, *found], np.uint64)

    def edges(self, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """The different runs of ``longest`` words [runs, longest] in their order, and how often each occurs."""
        flat = np.concatenate([*self.texts, np.zeros(longest, np.int32)])
        starts = np.flatnonzero(flat)
        runs = np.stack([flat[starts + at] for at in range(longest)], axis=1)
        for at in range(1, longest):
            runs[runs[:, at - 1] == 0, at] = 0  # nothing follows the end of a piece
        size, key, reach = len(self.names), runs[:, 0].astype(np.int64), len(self.names)
        for at in range(1, longest):
            if reach * size >= 2**63:  # too many combinations for one number: number those that occur
                different, key = np.unique(key, return_inverse=True)
                reach = len(different)
            key, reach = key * size + runs[:, at], reach * size
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        return runs[first], count


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a task's texts (lang, text as binary), a bounded number at a time."""
    held = Words()
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held.add(language, text.as_py())
            if held.full():
                yield held
                held = Words()
    if held.length:
        yield held


@dataclass
class Common:
    """Common words, and word pairs that start many edges, by their hashes in order; and in how many slices they lie."""
    words: np.ndarray
    word_slices: np.ndarray
    pairs: np.ndarray
    pair_slices: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, RARE).astype(np.uint16)

    def places(self, hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Where the edges of the ``runs`` lie; below 0 if those of a word pair lie in several places."""
        slices = np.append(self.word_slices, 1)[np.minimum(self.codes(hashes), len(self.words))]
        first, second = hashes[runs[:, 0]], hashes[runs[:, 1]]
        place = mixed(first, mixed(second) % slices[runs[:, 0]].astype(np.uint64))
        often = np.flatnonzero(slices[runs[:, 0]] > 1)
        pair = mixed(first[often], second[often])
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        split = np.flatnonzero(self.pairs[at] == pair) if len(self.pairs) else often[:0]
        often, at = often[split], at[split]
        later = mixed(*hashes[runs[often, 2:].T]) if runs.shape[1] > 2 else np.zeros(len(often), np.uint64)
        sliced = mixed(place[often], pair[split], later % self.pair_slices[at].astype(np.uint64))
        place = (place >> np.uint64(33)).astype(np.int32)
        place[often] = -1 - (sliced >> np.uint64(33)).astype(np.int32)
        return place


def common_words(texts: DataFrame) -> Common:
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = min(1.0, SAMPLE_CHARS / max(1, chars))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in word_batches(batches):
            hashes, (runs, n) = words.hashes(), words.edges(2)
            starts = np.concatenate([hashes[runs[:, 0]], mixed(*hashes[runs.T])])
            yield pa.RecordBatch.from_arrays([pa.array(starts.view(np.int64)), pa.array(np.repeat([1, 2], len(n))),
                                              pa.array(np.tile(n, 2))], names=["start", "words", "n"])

    starts = (sample.mapInArrow(count, "start bigint, words bigint, n bigint").groupBy("start", "words")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON).toArrow().sort_by("n"))
    start, words, n = [starts[c].to_numpy() for c in ("start", "words", "n")]
    total = max(1, n[words == 1].sum())
    found = []
    for size, most in ((1, RARE - 1), (2, OFTEN)):
        own = np.flatnonzero((words == size) & ((size == 1) | (n * OFTEN > total)))[-most:]
        hashes = np.append(start[own].view(np.uint64), [np.uint64(0)] if size == 1 else np.zeros(0, np.uint64))
        slices = np.append(-(-n[own] * OFTEN // total), [1] if size == 1 else np.zeros(0, np.int64))
        order = np.argsort(hashes)
        found += [hashes[order], slices[order].astype(np.int64)]
    return Common(*found)


def binaries(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` from each edge to the next."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def count_runs(texts: DataFrame, longest: int, at_least: int) -> DataFrame:
    """Occurrences of every word and of every run of 2 to ``longest`` words that has ``at_least`` of them.

    Rows of words (their hashes), n and name (of single words: the language, a newline, the word); the n of
    equal words add up.
    """
    common = common_words(texts)
    names = ["place", "first", "codes", "rare", "n", "name"]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in word_batches(batches):
            hashes, (runs, n) = words.hashes(), words.edges(longest)
            place = common.places(hashes, runs)
            order = np.lexsort((place, runs[:, 0]))
            runs, n, place = runs[order], n[order], place[order]
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(runs[:, 0]) != 0) | (np.diff(place) != 0)]))
            until = np.append(starts, len(runs))
            codes = common.codes(hashes)[runs[:, 1:]].ravel()
            rare = codes == RARE
            before = np.concatenate([[0], np.cumsum(rare)])[until * (longest - 1)]
            yield pa.RecordBatch.from_arrays([
                pa.array(place[starts]), pa.array(hashes[runs[starts, 0]].view(np.int64)),
                binaries(codes, until * (longest - 1)), binaries(hashes[runs[:, 1:].ravel()[rare]], before),
                binaries(n.astype(np.uint32), until), pa.nulls(len(starts), pa.binary())], names=names)
            spelled = [language.encode() + b"\n" + word for language, word in words.names[1:]]
            empty = pa.array([b""] * len(spelled), pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array((hashes[1:] >> np.uint64(33)).astype(np.int32)), pa.array(hashes[1:].view(np.int64)),
                empty, empty, empty, pa.array(spelled, pa.binary())], names=names)

    def unpacked(batch: pa.RecordBatch) -> np.ndarray:
        """A row for every edge: first word, place, later words, n."""
        codes, rare, n = [np.frombuffer(b"".join(batch[c].to_pylist()), kind)
                          for c, kind in (("codes", np.uint16), ("rare", np.int64), ("n", np.uint32))]
        sizes = np.diff(np.frombuffer(batch["n"].buffers()[1], np.int32)[batch["n"].offset:][:len(batch) + 1]) // 4
        later = np.append(common.words, np.uint64(0)).view(np.int64)[np.minimum(codes, len(common.words))]
        later[codes == RARE] = rare
        return np.column_stack([np.repeat(batch["first"].to_numpy(), sizes), np.repeat(batch["place"].to_numpy(), sizes),
                                later.reshape(-1, longest - 1), n.astype(np.int64)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges, and the flow out of their nodes, slice by slice; a slice that is too large is given out in parts."""
        held, cut = np.zeros((0, longest + 2), np.int64), None
        for batch in batches:
            named = batch.filter(batch["name"].is_valid())
            word, first = np.unique(named["first"].to_numpy(), return_index=True)
            yield result(word[:, None], np.zeros(len(word), np.int64), named["name"].take(pa.array(first)))
            held = np.concatenate([held, unpacked(batch)])
            if len(held) >= EDGES_AT_ONCE:
                last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
                whole = last[-1] + 1 if len(last) else len(held)
                before, cut = cut, tuple(held[-1, :2]) if not len(last) else cut
                yield from summed(held[:whole], {before, cut})
                held = held[whole:]
        yield from summed(held, {cut})

    def summed(rows: np.ndarray, cut: set) -> Iterator[pa.RecordBatch]:
        rows = rows[np.lexsort((*rows[:, longest:1:-1].T, rows[:, 0]))]
        partly = rows[:, 1] < 0
        for slice_ in cut - {None}:
            partly |= (rows[:, :2] == slice_).all(axis=1)
        runs, n = np.delete(rows[:, :-1], 1, axis=1), rows[:, -1]
        change = np.zeros(max(0, len(rows) - 1), bool)
        ends = []
        for at in range(longest if len(rows) else 0):
            change = change | (runs[1:, at] != runs[:-1, at])
            ends.append(np.flatnonzero(np.concatenate([[True], change])))
        for length, first in enumerate(ends, 1):
            total = np.add.reduceat(n, first)
            wanted = (runs[first, length - 1] != 0) & (
                (total >= at_least) | np.logical_or.reduceat(partly, first) | (length == 1))
            yield result(runs[first[wanted], :length], total[wanted], pa.nulls(int(wanted.sum()), pa.binary()))

    def result(runs: np.ndarray, total: np.ndarray, name: pa.Array) -> pa.RecordBatch:
        until = pa.array(np.arange(len(runs) + 1, dtype=np.int32) * runs.shape[1])
        words = pa.ListArray.from_arrays(until, pa.array(runs.ravel()))
        return pa.RecordBatch.from_arrays([words, pa.array(total), name], names=["words", "n", "name"])

    return (texts.mapInArrow(edges, "place int, first bigint, codes binary, rare binary, n binary, name binary")
            .repartition("place").sortWithinPartitions("first", "place")
            .mapInArrow(add_up, "words array<bigint>, n bigint, name binary"))


def strongest_phrases(docs: DataFrame, longest: int = 3, at_least: int = 10, compact: int = 50,
                      top: int | None = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words in the texts of ``docs`` (lang, text) that keep together best.

    A phrase has ``at_least`` occurrences, and is left out if a longer one around it has ``compact`` percent of
    them. Returns lang, rank, phrase, a (its occurrences), l and r (those of the parts at its weakest cut), n (words
    of the language) and score (a * a / (l * r) in millionths, rounded down), the first ``top`` of each language.
    """
    path = output_path(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    runs = write_table(count_runs(texts, longest, at_least), f"{path}/runs")
    name = F.col("name").cast("string")
    word = F.substring_index(name, "\n", -1)
    names = (runs.where("name is not null").select(F.col("words")[0].alias("code"), word.alias("word"), name.substr(
        F.lit(1), F.length(name) - F.length(word) - 1).alias("lang")).distinct())
    counts = write_table(runs.groupBy("words").agg(F.sum("n").alias("n")), f"{path}/counts")
    totals = (counts.where("size(words) = 1").select(F.col("words")[0].alias("code"), "n").join(names, "code")
              .groupBy("lang").agg(F.sum("n").alias("n")))
    counts = counts.where(F.col("n") >= at_least)
    phrases = counts.where("size(words) > 1").withColumnRenamed("n", "a")

    # a phrase that mostly passes along one edge belongs to the longer phrase
    size = F.size("words")
    around = (phrases.where(size > 2).select("a", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
        .groupBy("words").agg(F.max("a").alias("around")))
    phrases = (phrases.join(around, "words", "left")
               .where(F.col("around").isNull() | (100 * F.col("around") < compact * F.col("a"))).drop("around"))

    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"),
                       F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    cuts = (cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    for at in range(longest):
        spelled = names.select(F.col("code").alias(f"code{at}"), F.col("word").alias(f"word{at}"),
                               *([F.col("lang")] if at == 0 else []))
        scored = scored.withColumn(f"code{at}", F.get("words", F.lit(at))).join(
            spelled, f"code{at}", "inner" if at == 0 else "left")
    phrase = F.concat_ws(" ", *[f"word{at}" for at in range(longest)])
    found = scored.select("lang", phrase.alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    if top is not None:
        # the best of each part first, so that no task orders all phrases of a language
        part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        best = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
        found = found.withColumn("best", best).where(F.col("best") <= top).drop("best")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    found = found if top is None else found.where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
