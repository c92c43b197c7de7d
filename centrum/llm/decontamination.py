"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Texts are normalised to words: runs of digits, ASCII letters in lower case and
characters beyond ASCII. Every ``width`` consecutive words of a benchmark item
(all of them, if it has fewer and short items count) form a window. The automaton's alphabet is word
numbers, so a document is scanned once, word by word, whatever the number of
windows; the words inside any occurrence are marked and map back to places in
the original text.

Defined cases: null and wordless texts have no words and no hits; a wordless
item has no window; items with equal windows are all reported; an empty
benchmark or table gives no hits or no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from centrum.llm.worker import kept_in_process

#: Bytes to spaces for whatever separates words, upper-case ASCII letters to lower case.
NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Every worker holds the items' automaton, about 120 times their text, so that must stay under this size.
MOST_BENCHMARK_BYTES = 4 << 20

#: What is found in each text.
FOUND = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("passages", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(NORMALISE).split()


class WordNumbers(dict):
    """Numbers of the benchmark's words; every other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Windows:
    """The automaton over all items' windows."""

    def __init__(self, items: list[tuple[str, str]], width: int, short_items: bool = True):
        import ahocorasick

        self.numbers, self.names = WordNumbers(), [name for name, _ in items]
        owners: dict[tuple[int, ...], set[int]] = {}
        for at, (_, text) in enumerate(items):
            known = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            for begin in range(max(int(short_items), len(known) - width + 1) if known else 0):
                owners.setdefault(known[begin:begin + width], set()).add(at)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items_of_it in owners.items():
            self.automaton.add_word(window, (len(window), items_of_it))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, merged [begin, end) word ranges inside windows, and the items found."""
        numbers = tuple(map(self.numbers.__getitem__, words_of(text)))
        ranges: list[tuple[int, int]] = []
        found: set[int] = set()
        if not self.empty and any(numbers):
            hits = [(end + 1 - size, end + 1, items) for end, (size, items) in self.automaton.iter(numbers)]
            for begin, end, items in sorted(hits, key=lambda h: h[:2]):
                found |= items
                if ranges and begin <= ranges[-1][1]:
                    ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
                else:
                    ranges.append((begin, end))
        return len(numbers), ranges, sorted({self.names[i] for i in found})


def places(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as [begin, end) code points of the original text."""
    if not ranges:
        return []
    flat = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(NORMALISE), dtype=np.uint8)
    inside = np.concatenate([[False], flat != 32, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    # a code point begins at every byte that doesn't continue one
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80)])
    return [{"begin": int(points[turns[a, 0]]), "end": int(points[turns[b - 1, 1]])} for a, b in ranges]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                        keep: tuple[str, ...] = ("doc_id",), short_items: bool = True) -> DataFrame:
    """Benchmark passages in the texts of ``docs``; ``benchmark`` has item_id and text.

    Returns the columns ``keep`` with n_words, n_hit (words inside a passage), items
    (their ids as sorted strings) and passages (code-point places in the original
    text). Columns of ``docs`` with these names give way. Without ``short_items``, items
    of fewer than ``width`` words are not searched.
    """
    keep = tuple(name for name in keep if name not in FOUND.names)
    kept = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("name"),
                                                         F.coalesce("text", F.lit("")).alias("text"))
    size = kept.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into runs of {MOST_BENCHMARK_BYTES}")
    items = [(r.name, r.text) for r in kept.select(F.col("name"), F.col("text")).collect()] if size else []
    held = docs.sparkSession.sparkContext.broadcast(items)
    key = f"windows:{uuid.uuid4().hex}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = kept_in_process(key, lambda: Windows(held.value, width, short_items))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                n_words, ranges, names = windows.scan(text)
                rows.append((n_words, sum(b - a for a, b in ranges), names, places(text, ranges)))
            if rows:
                found = [pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types)]
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), *found], names=[*keep, *FOUND.names])

    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(
        scan, T.StructType([docs.schema[name] for name in keep] + from_arrow_schema(FOUND).fields))
