"""Shared lines and phrases against plain counts over all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from centrum.llm import phrases
from centrum.llm.shared_lines import drop_shared_lines


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_of_many_documents_go(spark):
    random.seed(1)
    parts = ["Menu", " menu\t", "MENU\r", "Über uns", "über uns", "a", "", "  ", "one\x0b", "\xa0", "x|y", "\x1ca"]
    rows = [(i, "\n".join(random.choices(parts, k=random.randint(0, 8)) + [f"own {i}"] * (i % 3))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, "a\na"), (None, "a\na"), (3, rows[3][1]), (5, "rare\nMenu"), (6, "rare")]
    rows += [(200, "\n".join(f"{i % 7} menu" if i % 2 else "menu" for i in range(5000)))]
    documents = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            documents[lowered(line.strip(" \t\n\x0b\x0c\r"))].add(text if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [lowered(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        kept = [line for line, key in zip(lines, keys) if not key or len(documents[key]) < 12]
        expected.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id int, text string, lines int, `n.docs` string")
    found = drop_shared_lines(docs.repartition(3), min_docs=12).collect()
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found) == sorted(expected)
    assert sum(r.n_dropped for r in found) > 50 and found[0].rest["n.docs"] == "x"
    assert drop_shared_lines(docs.limit(0)).count() == 0


def plain_phrases(rows, longest, at_least, top):
    count, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count.update((lang or "und", *found[at:at + size]) for size in range(1, longest + 1)
                         for at in range(len(found) - size + 1))
    often = {p: a for p, a in count.items() if len(p) > 2 and a >= at_least}
    inside = {(p[0], *p[at:at + size]): 0 for p in often for size in range(2, len(p) - 1) for at in range(1, len(p) - size + 1)}
    for p, a in often.items():
        for size in range(2, len(p) - 1):
            for at in range(1, len(p) - size + 1):
                inside[(p[0], *p[at:at + size])] = max(a, inside[(p[0], *p[at:at + size])])
    result = defaultdict(list)
    for (lang, *p), a in often.items():
        if 100 * inside.get((lang, *p), 0) < 50 * a:
            cuts = [(count[(lang, *p[:k])], count[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            result[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for lang, found in result.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("longest, often, edges", [(3, 20_000, 1_000_000), (3, 50, 500), (2, 50, 20), (4, 20, 100)])
def test_phrases_and_their_counts(spark, monkeypatch, longest, often, edges):
    """With few and many slices for frequent words, and texts and slices that are counted in many parts."""
    monkeypatch.setattr(phrases, "OFTEN", often)
    monkeypatch.setattr(phrases, "EDGES_AT_ONCE", edges)
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 3000)
    random.seed(7)
    vocabulary = ["The", "the", "of", "É", "é", "a", "b-c", "\xa0", "10", "\x00"] + [f"w{i}" for i in range(20)]
    weights = [100 // (1 + i) for i in range(30)]
    rows = [(random.choice(["en", "fr", None]), "".join(
        word + random.choices([" ", "  ", "\t", ". ", ",", "\n", "\r"], [60, 3, 3, 3, 3, 3, 1])[0]
        for word in random.choices(vocabulary, weights, k=random.randint(0, 80)))) for _ in range(700)]
    rows += [("en", "for the time being"), (None, None), ("en", ""), ("x", "single")] * 12
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = sorted(map(tuple, phrases.strongest_phrases(docs, longest, top=40).collect()))
    assert found == sorted(plain_phrases(rows, longest, 10, 40)) and len(found) > 100
    assert phrases.strongest_phrases(docs.limit(0), longest).count() == 0
