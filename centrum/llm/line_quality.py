"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its characters and words and
those of the lines before and after it; the chain also learns how often the
label changes from line to line. Forward-backward gives each line's probability
of being good, and the average weighted by line length, calibrated on the
training documents, is the document's score.

Training lines take the label of their document. At most ``SAMPLE_DOCS``
labelled documents are used, chosen by a hash of their id.

Defined cases: null text counts as empty; an empty text is one empty line; a
training set with one label only gives every document a score on its side;
without any labelled document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm.worker import kept_in_process

SAMPLE_DOCS = 6_000
#: Lines times documents handled at once in forward-backward.
CELLS = 400_000

CLASSES = ("letter", "upper", "digit", "space", "mark", "stop")


def character_classes() -> np.ndarray:
    """Per code point of the first plane, a bit for each of ``CLASSES``: marks are neither letters nor prose punctuation."""
    table = np.zeros(0x10000, dtype=np.uint8)
    for code in range(0x10000):
        char = chr(code)
        bits = (char.isalpha(), char.isupper(), char.isdigit(), char.isspace(),
                not (char.isalnum() or char.isspace() or char in ".,;:'\"()-?"), char in ".?!:;\"")
        table[code] = sum(1 << at for at, bit in enumerate(bits) if bit)
    return table


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per line, and the lines' lengths."""
    lines = text.split("\n")
    table = kept_in_process("character_classes", character_classes)
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    classes = table[np.minimum(codes, 0xFFFF)]
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    counts = np.stack([np.add.reduceat((classes >> at) & 1, starts, dtype=np.int64) for at in range(len(CLASSES))], axis=1)
    length = (ends - starts).astype(np.float64)
    letter, upper, digit, space, mark, _ = counts.T
    words = [line.split() for line in lines]
    n_words = np.asarray([len(w) for w in words], dtype=np.float64)
    distinct = np.asarray([len(set(w)) for w in words], dtype=np.float64)
    again = np.asarray([sum(map(str.__eq__, w, w[1:])) for w in words], dtype=np.float64)
    seen: dict[str, int] = {}
    for line in lines:
        seen[line] = seen.get(line, 0) + 1
    some, filled = np.maximum(n_words, 1), np.maximum(length, 1)
    own = np.stack([
        np.log1p(length) / 10, upper / np.maximum(letter, 1), digit / filled, mark / filled * 4,
        np.minimum(1, mark / some), letter / filled, distinct / some, again / some, np.minimum(letter / some, 20) / 10,
        np.asarray([bool(line) and bool(classes[e - 1] >> 5 & 1) for line, e in zip(lines, ends)], dtype=np.float64),
        np.asarray([seen[line] > 1 for line in lines], dtype=np.float64), (length == 0).astype(np.float64)], axis=1)
    edge = np.zeros((1, own.shape[1]))
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    return np.concatenate([np.ones((len(lines), 1)), own, before, after], axis=1), np.maximum(length, 1)


def chains(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of documents with similar line counts, so that padding stays small."""
    order = np.argsort(lengths, kind="stable")
    begin = 0
    while begin < len(order):
        end = begin + 1
        while end < len(order) and (end + 1 - begin) * lengths[order[end]] <= CELLS:
            end += 1
        yield order[begin:end]
        begin = end


def forward_backward(good: np.ndarray, change: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of documents padded to one length: P(good) per line, and the expected label changes.

    ``good`` [documents, lines] is each line's score for good over bad; ``change``
    [2, 2] scores a label after a label.
    """
    docs, width = good.shape
    emit = np.stack([np.zeros_like(good), good], axis=2)
    ahead, back = np.zeros((docs, width, 2)), np.zeros((docs, width, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, width):
        ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + change[0], ahead[:, t - 1, 1:] + change[1]) + emit[:, t]
    for t in range(width - 2, -1, -1):
        step = emit[:, t + 1] + back[:, t + 1]
        moved = np.logaddexp(change[:, 0] + step[:, :1], change[:, 1] + step[:, 1:])
        back[:, t] = np.where((t + 1 < lengths)[:, None], moved, 0)
    total = ahead + back
    norm = np.logaddexp(total[:, :, 0], total[:, :, 1])
    chance = np.exp(total[:, :, 1] - norm)
    pairs = np.zeros((2, 2))
    for t in range(1, width):
        live = t < lengths
        joint = (ahead[live, t - 1, :, None] + change + (emit[live, t] + back[live, t])[:, None, :]
                 - norm[live, t, None, None])
        pairs += np.exp(joint).sum(axis=0)
    return chance, pairs


@dataclass
class LineModel:
    weights: np.ndarray
    change: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted share of good lines of each document."""
        out, lengths = np.zeros(len(docs)), np.asarray([len(d[1]) for d in docs])
        for group in chains(lengths):
            good = np.zeros((len(group), lengths[group].max()))
            for row, at in enumerate(group):
                good[row, :lengths[at]] = docs[at][0] @ self.weights
            chance, _ = forward_backward(good, self.change, lengths[group])
            for row, at in enumerate(group):
                out[at] = np.average(chance[row, :lengths[at]], weights=docs[at][1])
        return out

    def score(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-(slope * (self.raw(docs) - 0.5) + shift)))


def train(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximum likelihood by gradient steps, then a logistic calibration of the document scores."""
    lengths = np.asarray([len(d[1]) for d in docs])
    total, pairs_total = lengths.sum(), max(1, (lengths - 1).sum())
    flat, owner = np.concatenate([d[0] for d in docs]), np.repeat(np.arange(len(docs)), lengths)
    first = np.cumsum(lengths) - lengths
    truth = labels[owner].astype(np.float64)
    seen_pairs = np.diag([((lengths - 1) * (labels == k)).sum() for k in (0, 1)]).astype(np.float64)
    groups = list(chains(lengths))
    state = np.zeros(flat.shape[1] + 4)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, change = state[:-4], state[-4:].reshape(2, 2)
        good, chance, expected = flat @ weights, np.zeros(total), np.zeros((2, 2))
        for group in groups:
            width = lengths[group].max()
            within = np.arange(width) < lengths[group][:, None]
            at = np.where(within, first[group][:, None] + np.arange(width), 0)
            found, pairs = forward_backward(np.where(within, good[at], 0), change, lengths[group])
            chance[at[within]] = found[within]
            expected += pairs
        slope = np.concatenate([flat.T @ (truth - chance) / total, ((seen_pairs - expected) / pairs_total).ravel()])
        slope -= 1e-4 * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = LineModel(state[:-4], state[-4:].reshape(2, 2))
    model.scale = calibrate(model.raw(docs), labels)
    return model


def calibrate(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from raw scores to labels."""
    x, slope, shift = raw - 0.5, 4.0, 0.0
    for _ in range(500):
        miss = labels - 1 / (1 + np.exp(-(slope * x + shift)))
        slope, shift = max(0.1, slope + 4 * ((miss * x).mean() - 1e-3 * slope)), shift + 2 * (miss.mean() - 1e-3 * shift)
    return float(slope), float(shift)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, sample_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["quality"], pa.array([f.astype("<f4").tobytes() for f, _ in rows], pa.binary()),
                pa.array([n.astype("<f8").tobytes() for _, n in rows], pa.binary())], names=["quality", "lines", "sizes"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
            .mapInArrow(features, "quality int, lines binary, sizes binary").toArrow())
    if not rows.num_rows:
        return LineModel(np.zeros(line_features("")[0].shape[1]), np.zeros((2, 2)))
    sizes = [np.frombuffer(s, "<f8") for s in rows["sizes"].to_pylist()]
    lines = [np.frombuffer(f, "<f4").reshape(len(s), -1).astype(np.float64)
             for f, s in zip(rows["lines"].to_pylist(), sizes)]
    return train(list(zip(lines, sizes)), rows["quality"].to_numpy())


def score(docs: DataFrame, model: LineModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its ``score`` (0 to 1, higher is better).

    A column of ``docs`` that is called ``score`` already gives way.
    """
    keep = tuple(name for name in keep if name != "score")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                found = model.score([line_features(text.as_py() or "") for text in part["text"]])
                yield pa.RecordBatch.from_arrays([*(part[name] for name in keep), pa.array(found, pa.float64())],
                                                 names=[*keep, "score"])

    rows = docs.select(*dict.fromkeys((*keep, "text")))
    return rows.mapInArrow(apply, T.StructType([docs.schema[name] for name in keep] + [T.StructField("score", T.DoubleType())]))
