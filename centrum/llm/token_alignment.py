"""How the tokens of two vocabularies line up over the same texts.

Both vocabularies cut a text's bytes into tokens. Where a token of each ends at the same
byte, both start anew, so these common ends slice the two token lists into groups. They
are found by a galloping intersection: every end of the shorter list looks for itself in
the longer one, in steps that double until they pass it, then by halving the last step.
How far the places of successive common ends lie apart tells how many tokens of each
vocabulary a group holds.

Neither vocabulary has tokens that go on past a word into the next space, so a text is
aligned stretch by stretch. Workers remember the stretches they have met, as most of a
text consists of those.

Tokens that end together are linked. How often a pair of ids is linked in all texts tells
which id of one vocabulary stands for an id of the other. One of two linked tokens ends
with all bytes of the other, so the different pairs are bounded by the vocabularies
(about twenty for each id), and their counts can be sent to all tasks.

Defined cases: null and empty texts, and texts that a vocabulary does not give back byte
for byte after a leading space, have no tokens; special tokens written out in a text are
plain text; repeated rows count each time; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm.worker import kept_in_process

#: Stretches, and their longest, that a worker remembers besides those before them; bounds memory, not results.
REMEMBERED = 100_000
LONGEST_REMEMBERED = 100
#: Bytes of text aligned, and of alignments returned, at a time.
BYTES_AT_ONCE = 1_000_000


def gallop(wanted: np.ndarray, sought_in: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The place of every wanted number in its ascending part [start, stop) of ``sought_in``, or -1.

    All numbers take each step together.
    """
    low, step = start.copy(), 1
    last = len(sought_in) - 1
    high = np.minimum(low, stop)
    going = np.flatnonzero((high < stop) & (sought_in[np.minimum(high, last)] < wanted))
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, stop[going])
        going = going[(high[going] < stop[going]) & (sought_in[np.minimum(high[going], last)] < wanted[going])]
        step *= 2
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        below = sought_in[middle] < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    found = (low < stop) & (sought_in[np.minimum(low, last)] == wanted)
    return np.where(found, low, -1)


def common_ends(ends_a: np.ndarray, sizes_a: np.ndarray, ends_b: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ends_a`` and ``ends_b`` of the ends that both have.

    Both hold the ends of many stretches, one after another; the sizes say how many each stretch has.
    """
    if not len(ends_a) or not len(ends_b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = []
    shorter = sizes_a <= sizes_b
    for wanted, sizes, other, other_sizes, drives in ((ends_a, sizes_a, ends_b, sizes_b, shorter),
                                                      (ends_b, sizes_b, ends_a, sizes_a, ~shorter)):
        own = np.flatnonzero(np.repeat(drives, sizes))
        stop = np.repeat(np.cumsum(other_sizes), sizes)[own]
        start = stop - np.repeat(other_sizes, sizes)[own]
        there = gallop(wanted[own], other, start, stop)
        places.append((own[there >= 0], there[there >= 0]))
    (a, b), (other_b, other_a) = places
    a, b = np.concatenate([a, other_a]), np.concatenate([b, other_b])
    order = np.argsort(a, kind="stable")
    return a[order], b[order]


class ByteVocabulary:
    """A byte-level vocabulary of the tokenizers library."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        # every byte is written as one letter: itself if it can be seen in Latin-1, else one from U+0100 on
        seen = [byte for byte in range(256) if chr(byte).isprintable() and byte not in (0x20, 0xAD)]
        hidden = [byte for byte in range(256) if byte not in seen]
        letters = {chr(byte): byte for byte in seen} | {chr(0x100 + at): byte for at, byte in enumerate(hidden)}
        ids = self.tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, at in ids.items():
            self.tokens[at] = bytes(letters.get(c, 0) for c in token)

    def encode(self, stretches: list[str]) -> list[list[int]]:
        """The ids of each stretch after a space."""
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)]


class PieceVocabulary:
    """A vocabulary of the sentencepiece library, which puts a space before every text."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = []
        for at in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(at)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return self.processor.encode(stretches, num_threads=1)


class Aligned(NamedTuple):
    """A text's groups written out, its links as numbers, and its tokens in each vocabulary."""
    groups: str
    links: bytes
    n_a: int
    n_b: int


class Aligner:
    """Aligns texts, remembering the stretches between single spaces. None stands for what does not come back."""

    def __init__(self, a: str, b: bytes):
        self.vocabularies = ByteVocabulary(a), PieceVocabulary(b)
        self.tokens = [v.tokens for v in self.vocabularies]
        self.sizes = [np.asarray(list(map(len, tokens)), np.int64) for tokens in self.tokens]
        self.link_type = "<u4" if len(self.tokens[0]) * len(self.tokens[1]) <= 2**32 else "<u8"
        # ids of both vocabularies as text, with what can follow them
        self.written = [f"{at}{mark}" for tokens, marks in zip(self.tokens, (",|", ",;\n")) for mark in marks
                        for at in range(len(tokens))]
        self.known: dict[str, tuple | None] = {}
        self.known_before: dict[str, tuple | None] = {}
        # punctuation after a word can stand alone if no token holds both
        self.word_and_marks = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)").fullmatch
        both = re.compile(b"(?:[A-Za-z]|\xc3[\x80-\xbf])[.,;:!?]")
        self.marks_apart = not any(both.search(t) for tokens in self.tokens for t in tokens)
        self.between = re.compile(r"(?<=\S) (?=\S)").split
        self.other_space = re.compile(r"[^\S \n]").search

    def align_stretches(self, stretches: list[str]) -> list[tuple | None]:
        """The fields of ``Aligned`` for every stretch on its own, each after a space."""
        if not stretches:
            return []
        encoded = [v.encode(stretches) for v in self.vocabularies]
        counts = [np.fromiter(map(len, lists), np.int64, len(lists)) for lists in encoded]
        ids = [np.fromiter(chain.from_iterable(lists), np.int64, int(n.sum())) for lists, n in zip(encoded, counts)]
        texts = [(" " + s).encode() for s in stretches]
        until = np.cumsum(list(map(len, texts)))
        ends = [np.cumsum(sizes[of]) for sizes, of in zip(self.sizes, ids)]
        if any(b"".join(map(t.__getitem__, of.tolist())) != b"".join(texts) or (e[np.cumsum(n) - 1] != until).any()
               for t, of, e, n in zip(self.tokens, ids, ends, counts)):
            if len(stretches) == 1:
                return [None]
            half = len(stretches) // 2
            return self.align_stretches(stretches[:half]) + self.align_stretches(stretches[half:])
        at_a, at_b = common_ends(ends[0], counts[0], ends[1], counts[1])
        links = (ids[0][at_a] * len(self.tokens[1]) + ids[1][at_b]).astype(self.link_type)
        last = np.isin(ends[0][at_a], until, assume_unique=True)  # a stretch ends here
        edges = np.concatenate([[0], np.flatnonzero(last) + 1]) * links.itemsize

        # the distance between common ends is the number of a group's tokens, which are written out in order
        size_a, size_b = map(len, self.tokens)
        a, b = ids[0].copy(), ids[1] + 2 * size_a
        a[at_a] += size_a
        b[at_b] += np.where(last, 2, 1) * size_b
        group = [np.repeat(2 * np.arange(len(at)) + which, np.diff(at, prepend=-1)) for which, at in enumerate((at_a, at_b))]
        order = np.argsort(np.concatenate(group), kind="stable")
        groups = "".join(map(self.written.__getitem__, np.concatenate([a, b])[order].tolist())).split("\n")
        packed, edges = links.tobytes(), edges.tolist()
        return list(zip(groups, map(packed.__getitem__, map(slice, edges, edges[1:])), *[n.tolist() for n in counts]))

    def learn(self, stretches: set[str]) -> None:
        """Align stretches that were not met before; words that differ in their punctuation only are aligned once."""
        for stretch in stretches & self.known_before.keys():
            self.known[stretch] = self.known_before[stretch]
        stretches = stretches - self.known.keys()
        split = {s: m.groups() for s in stretches if (m := self.word_and_marks(s))} if self.marks_apart else {}
        # punctuation is aligned after a letter, whose own part is taken off again
        parts = {w for w, _ in split.values()} | {f"x{marks}" for _, marks in split.values()} | {"x"}
        new = [s for s in (stretches - split.keys()) | parts if s not in self.known]
        self.known.update(zip(new, self.align_stretches(new)))
        for stretch, (word, marks) in split.items():
            (groups, links, n_a, n_b), (more_groups, more_links, more_a, more_b) = self.known[word], self.known[f"x{marks}"]
            letter_groups, letter_links, letter_a, letter_b = self.known["x"]
            self.known[stretch] = (groups + more_groups[len(letter_groups):], links + more_links[len(letter_links):],
                                   n_a + more_a - letter_a, n_b + more_b - letter_b)

    def align(self, texts: list[str]) -> list[Aligned | None]:
        """The alignment of every text; None for those without tokens."""
        if len(self.known) > REMEMBERED:
            self.known, self.known_before = {}, self.known
        parts = [self.cut(text) for text in texts]
        new = set().union(*parts) - self.known.keys()
        if new:
            self.learn(new)
        aligned = []
        for text, stretches in zip(texts, parts):
            found = list(map(self.known.__getitem__, stretches))
            if not text or None in found:
                aligned.append(None)
                continue
            groups, links, n_a, n_b = zip(*found)
            aligned.append(Aligned(";".join(groups), b"".join(links), sum(n_a), sum(n_b)))
        for stretch in new:
            if len(stretch) > LONGEST_REMEMBERED:
                del self.known[stretch]
        return aligned

    def cut(self, text: str) -> list[str]:
        """Stretches between single spaces that have no white space beside them."""
        parts = text.split(" ")
        if "" in parts or "\n " in text or " \n" in text or self.other_space(text):
            return self.between(text)
        return parts


def align_tokens(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """Align the texts of ``docs`` (doc_id, text) in a byte-level vocabulary ``a`` and a piece vocabulary ``b``.

    Takes the contents of the vocabulary files. Returns doc_id, n_a, n_b (tokens), n_groups, groups (ids as
    ``a1,a2|b1;a3|b2,b3``) and links (for every group its last ids as one number, id in a * size of b + id in b,
    as little-endian integers).
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_process(f"aligner:{hash((a, b))}", lambda: Aligner(a, b))
        width = np.dtype(aligner.link_type).itemsize
        none = Aligned("", b"", 0, 0)
        for batch in batches:
            sizes = np.cumsum([t.as_buffer().size for t in batch["text"]])
            edges = [0, *np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1, batch.num_rows]
            for begin, end in zip(edges, edges[1:]):
                part = batch.slice(begin, end - begin)
                found = [x or none for x in aligner.align(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], *[pa.array(c, pa.int64()) for c in zip(*[
                        (x.n_a, x.n_b, len(x.links) // width) for x in found])],
                    pa.array([x.groups for x in found], pa.string()),
                    pa.array([x.links for x in found], pa.binary())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary")


def count_links(aligned: DataFrame, link_type: str) -> DataFrame:
    """How often each pair of ids is linked in all texts: link, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), link_type), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link.astype(np.int64)), pa.array(n)], names=["link", "n"])

    return aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, a: str, b: bytes) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its links.

    n_best counts the links that no other link of their id in ``b`` outnumbers in all texts; count_sum adds up how
    often each link occurs in all texts. ``aligned`` is read twice, so write it first.
    """
    aligner = Aligner(a, b)
    link_type, size = aligner.link_type, len(aligner.tokens[1])
    counts = count_links(aligned, link_type).toArrow().sort_by("link")
    known, n = counts["link"].to_numpy().astype(link_type), counts["n"].to_numpy()
    most = np.zeros(size, np.int64)
    np.maximum.at(most, known % size, n)
    shared = aligned.sparkSession.sparkContext.broadcast((known, n, n == most[known % size]))
    others = [c for c in aligned.columns if c != "links"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            found = [np.searchsorted(known, np.frombuffer(links, link_type)) for links in batch["links"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in others), pa.array([int(best[at].sum()) for at in found], pa.int64()),
                pa.array([int(n[at].sum()) for at in found], pa.int64())], names=[*others, "n_best", "count_sum"])

    schema = T.StructType([aligned.schema[c] for c in others]
                          + [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.mapInArrow(weigh, schema)
