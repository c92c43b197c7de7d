"""The stages from raw documents to packed sequences on a small made-up corpus."""

from __future__ import annotations

import random
from centrum.llm import language_id, line_quality
from centrum.llm.decontamination import find_benchmark_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_hit int, found_email int"


def text_of(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=words)) + "."


def rows(texts):
    return [(i, t, "en", "s", 0, "own", 7, 8) for i, t in texts]


def test_models_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    nothing = language_id.fit(docs.limit(0))
    assert [tuple(r)[1:] for r in language_id.identify(docs, nothing).collect()] == [("und", 0.0)]
    model = line_quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in line_quality.score(docs, model).collect()] == [0.5]


def test_more_languages_than_bits(spark):
    alphabet = [chr(c) for c in range(0x4E00, 0x4E00 + 70 * 5)]
    words = {f"l{i:02}": "".join(alphabet[5 * i:5 * i + 5]) for i in range(70)}
    docs = spark.createDataFrame([(i, f"{w} " * 9, lang) for i, (lang, w) in enumerate(words.items())],
                                 "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, lang in enumerate(words)}


def test_a_repeated_item_is_named_once(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "one two"), (5, "two three")], "item_id long, text string")
    assert [r["items"] for r in find_benchmark_text(docs, items, width=2).collect()] == [["5"]]
