"""Packing of tokenised examples into training sequences under several limits at once.

A sequence may hold only so many tokens, so many examples (segments) and so many
tokens that bear loss. Each task keeps a window of waiting examples and fills one
sequence after another: of the examples that fit, it takes the one whose needs
point most in the direction of what the sequence has left (the largest dot
product of needs and free shares). When none fits and cutting is allowed, the
example with most tokens is cut to fill the sequence exactly.

What is left when a task's examples run out forms sequences whose lengths are
powers of two, which need no padding, so padding does not grow with the number
of tasks.

Defined cases: a null text counts as empty and consists of its end id; examples
longer than a sequence are always cut; repeated rows are packed each on its own;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.encoding import encoder

#: Waiting examples and tokens a task looks at together; bounds its memory, drops nothing.
WINDOW_EXAMPLES = 2_048
WINDOW_TOKENS = 4_000_000


@dataclass
class Example:
    doc_id: int | None
    ids: np.ndarray
    loss: np.ndarray | None = None  # cumulative loss-bearing tokens; None: every token bears loss
    start: int = 0

    def bearing(self, begin: int, end: int) -> int:
        if self.loss is None:
            return end - begin
        return int(self.loss[end] - self.loss[begin])


@dataclass
class Piece:
    example: Example
    start: int
    length: int
    sequence: int = 0
    offset: int = 0


class Packer:
    """Fills sequences one at a time from the examples given to it."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, cut: bool):
        if min(tokens, segments, loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.asarray([tokens, segments, loss_tokens], dtype=np.float64)
        self.tokens, self.cut, self.sequence = tokens, cut, 0

    def _fitting(self, example: Example, free: np.ndarray) -> int:
        """How many of the example's next tokens fit into ``free``."""
        room = min(len(example.ids) - example.start, int(free[0]))
        if example.loss is None:
            return min(room, int(free[2]))
        reach = example.loss[example.start:example.start + room + 1] - example.loss[example.start]
        return int(np.searchsorted(reach, free[2], side="right")) - 1

    def _needs(self, example: Example) -> tuple[int, int, int]:
        return len(example.ids) - example.start, 1, example.bearing(example.start, len(example.ids))

    def pack(self, waiting: list[Example], all_of_them: bool) -> Iterator[list[Piece]]:
        """Full sequences; stops when ``waiting`` may be too small to fill one well, unless ``all_of_them``."""
        needs = np.asarray([self._needs(e) for e in waiting], dtype=np.float64).reshape(-1, 3)
        live = np.ones(len(waiting), dtype=bool)
        while live.any() and (all_of_them or needs[live, 0].sum() >= self.tokens * 64 or live.sum() >= WINDOW_EXAMPLES // 2):
            free, pieces = self.limits.copy(), []
            while free.min() >= 1 and live.any():
                fits = live & (needs <= free).all(axis=1)
                if fits.any():
                    score = np.where(fits, (needs / self.limits) @ (free / self.limits), -1)
                    best = int(score.argmax())
                    taken = int(needs[best, 0])
                else:
                    best = int(np.where(live, needs[:, 0], -1).argmax())
                    too_long = (needs[best] > self.limits).any()
                    if not (self.cut or too_long and not pieces):
                        break
                    taken = self._fitting(waiting[best], free)
                    if taken < 1:
                        break
                example = waiting[best]
                pieces.append(Piece(example, example.start, taken))
                free -= (taken, 1, example.bearing(example.start, example.start + taken))
                example.start += taken
                needs[best] = self._needs(example)
                live[best] = needs[best, 0] > 0
            if not pieces:
                raise ValueError("an example's next token alone exceeds the limits")
            yield pieces
        waiting[:] = [e for e, more in zip(waiting, live) if more]

    def numbered(self, pieces: list[Piece]) -> list[Piece]:
        """Place the pieces of one sequence; an unfilled one is cut into powers of two if cutting is allowed."""
        total = sum(p.length for p in pieces)
        lengths = [total]
        if self.cut and total < self.tokens:
            lengths = [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]
        placed, room, offset = [], lengths.pop(0), 0
        for piece in pieces:
            start, left = piece.start, piece.length
            while left:
                if not room:
                    room, offset = lengths.pop(0), 0
                    self.sequence += 1
                taken = min(left, room)
                placed.append(Piece(piece.example, start, taken, self.sequence, offset))
                start, left, room, offset = start + taken, left - taken, room - taken, offset + taken
        self.sequence += 1
        return placed


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, tokens: int = 4096, segments: int = 256,
                   loss_tokens: int | None = None, cut: bool = True) -> DataFrame:
    """Pack the encoded texts of ``docs`` (doc_id, text), every token bearing loss.

    One row per piece: doc_id, start, length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset. Documents are packed by the tasks that read
    them: nothing is shuffled. ``sequence_id`` starts with the task's number.
    """
    from pyspark import TaskContext

    end = np.asarray([end_id], dtype="<u4").tobytes()
    limit = loss_tokens or tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary).encode, Packer(tokens, segments, limit, cut)
        base = TaskContext.get().partitionId() << 36
        waiting: list[Example] = []
        held = 0

        def rows(all_of_them: bool) -> Iterator[pa.RecordBatch]:
            placed: list[Piece] = []
            for pieces in packer.pack(waiting, all_of_them):
                placed += packer.numbered(pieces)
                if len(placed) >= 4_000:
                    yield as_batch(placed, base)
                    placed = []
            if placed:
                yield as_batch(placed, base)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                waiting.append(Example(doc_id, np.frombuffer(encode(text.as_py()) + end, dtype="<u4")))
                held += len(waiting[-1].ids)
                if len(waiting) >= WINDOW_EXAMPLES or held >= WINDOW_TOKENS:
                    yield from rows(False)
                    held = sum(len(e.ids) - e.start for e in waiting)
        yield from rows(True)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint")


def as_batch(pieces: list[Piece], base: int) -> pa.RecordBatch:
    whole = [pa.array(c, pa.int64()) for c in zip(*[
        (p.example.doc_id, p.start, p.length, len(p.example.ids), base + p.sequence, p.offset) for p in pieces])]
    ids = pa.array([p.example.ids[p.start:p.start + p.length].tobytes() for p in pieces], pa.binary())
    return pa.RecordBatch.from_arrays([*whole[:3], ids, *whole[3:]], names=[
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
