"""Language of a text from a bit-sliced Bloom filter over character n-grams.

The filter is one array of bit masks, a bit per language. An n-gram is looked up
at a few hashed places; the AND of the masks there names all languages that
contain it at once. A text's count for a language is the number of its n-grams
whose mask has the language's bit, corrected for the share of bits that are set
by chance. The highest corrected count decides.

Fitting counts n-grams of a bounded sample: at most ``SAMPLE_CHARS`` characters
per language, chosen by a hash of the document id. An n-gram belongs to a
language if it is there at least half as frequent as where it is most frequent,
which keeps stray passages in other languages out.

Defined cases: text that is null or has no letter gets ``und`` and score 0; a
letter text without any known n-gram gets the language with most training text
and score 0; ties go to that order too; long texts are counted whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.worker import kept_in_process

SAMPLE_CHARS = 3_000_000
GRAM_SIZES = (2, 3, 4)
PLACES = 3
SLOTS = 1 << 22
#: N-grams seen less often than this in a language's sample are left out.
LEAST_COUNT = 3
UNKNOWN = "und"


def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(text: str) -> np.ndarray:
    """Hashes of all n-grams of the text's letters, words being divided by one space."""
    is_letter = kept_in_process("letters", letters)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = is_letter[codes]
    if not letter.any():
        return np.zeros(0, np.uint64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    keep = letter | np.concatenate([[False], letter[:-1]])
    codes = np.concatenate([[32], codes[keep], [32]]).astype(np.uint64)
    found = []
    for size in GRAM_SIZES:
        if len(codes) >= size:
            mixed = np.full(len(codes) - size + 1, size, dtype=np.uint64)
            for at in range(size):
                mixed = (mixed ^ codes[at:len(codes) - size + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            found.append(mixed)
    return np.concatenate(found)


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], gram: np.ndarray, language: np.ndarray) -> LanguageFilter:
        """One row of masks for every 64 languages."""
        masks = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
        for place in places(gram):
            np.bitwise_or.at(masks, (language // 64, place), np.uint64(1) << (language % 64).astype(np.uint64))
        filled = np.asarray([((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, masks, filled**PLACES)

    def decide(self, text: str | None) -> tuple[str, float]:
        gram = grams(text) if text else np.zeros(0, np.uint64)
        if not len(gram) or not self.languages:
            return UNKNOWN, 0.0
        at = places(gram)
        masks = [np.bitwise_and.reduce([row[place] for place in at]) for row in self.masks]
        counts = np.asarray([np.count_nonzero(masks[i // 64] & (np.uint64(1) << np.uint64(i % 64)))
                             for i in range(len(self.languages))])
        real = np.clip((counts - len(gram) * self.by_chance) / (1 - self.by_chance), 0, None)
        best = int(real.argmax())
        return self.languages[best], float(min(1.0, real[best] / len(gram)))


def places(gram: np.ndarray) -> list[np.ndarray]:
    step = (gram >> np.uint64(32)) | np.uint64(1)
    return [((gram + np.uint64(i) * step) % np.uint64(SLOTS)).astype(np.int64) for i in range(PLACES)]


def fit(docs: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageFilter:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or language are left out.

    Without any such row, no text gets a language.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).orderBy(F.desc("chars"), "lang")
    sizes = [(r.lang, r.chars) for r in sizes.collect() if r.chars]
    if not sizes:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    share = F.create_map(*[F.lit(x) for lang, chars in sizes for x in (lang, min(1.0, sample_chars / chars))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    order = {lang: at for at, (lang, _) in enumerate(sizes)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(order[lang], []).append(grams(text.as_py()))
        for lang, found in held.items():
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": np.full(len(gram), lang, np.int32), "gram": gram.view(np.int64), "n": n})

    counted = (chosen.select("lang", "text").mapInArrow(count, "lang int, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT).toArrow())
    lang, gram, n = (counted[c].to_numpy() for c in ("lang", "gram", "n"))
    totals = np.bincount(lang, n, minlength=len(sizes))
    rate = n / np.maximum(totals, 1)[lang]
    distinct, at = np.unique(gram, return_inverse=True)
    highest = np.zeros(len(distinct))
    np.maximum.at(highest, at, rate)
    keep = rate >= 0.5 * highest[at]
    return LanguageFilter.build([s[0] for s in sizes], gram[keep].view(np.uint64), lang[keep])


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id, text)."""
    parts = (model.languages, model.masks, model.by_chance)
    held, key = docs.sparkSession.sparkContext.broadcast(parts), f"languages:{uuid.uuid4().hex}"

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = kept_in_process(key, lambda: LanguageFilter(*held.value))
        for batch in batches:
            rows = [languages.decide(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(decide, "doc_id bigint, lang_pred string, score double"))
