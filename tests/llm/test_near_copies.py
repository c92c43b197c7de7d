"""Near copies of texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from centrum.llm import neighbour_graph
from centrum.llm.neighbour_graph import near_duplicate_vectors
from centrum.llm.shingle_join import near_duplicates


def smallest_ids(ids, links):
    found = dict.fromkeys(ids)
    for start in sorted(found):
        waiting = [start] if found[start] is None else []
        while waiting:
            node = waiting.pop()
            if found[node] is None:
                found[node] = start
                waiting += links.get(node, ())
    return found


@pytest.mark.parametrize("width, similarity", [(1, 0.8), (3, 0.9)])
def test_documents(spark, width, similarity):
    random.seed(3)
    rows = []
    for i in range(300):
        same = random.Random(i // 10)
        words = same.choices([f"w{k}" for k in range(300)], k=same.choice([3, 9, 12, 25, 60, 150]))
        for _ in range(random.randint(0, 3)):
            words[random.randrange(len(words))] = f"w{random.randrange(300)}"
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, " "), (902, "a"), (903, "A"), (904, "É"), (905, "é")]
    # two linked sets on either side of a power of two
    rows += [(906, " ".join(f"v{k}" for k in range(62))), (907, " ".join(f"v{k}" for k in range(68)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumnRenamed("x", "n_shingles").repartition(3)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a:a + width]) for a in range(max(1, len(words) - width + 1))} if words else set()
    links = {i: [j for j, b in sets.items() if a and b and 10 * len(a & b) >= round(10 * similarity) * len(a | b)]
             for i, a in sets.items()}
    first = smallest_ids(sets, links)
    assert sorted(map(tuple, near_duplicates(docs, width, similarity).collect())) == [
        (i, len(s), first[i]) for i, s in sorted(sets.items())]
    assert near_duplicates(docs.limit(0), width, similarity).count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(5)
    rows, centre = [], rng.normal(size=16)
    for i in range(400):
        near = i % 4 == 0  # one group of a quarter of all vectors, more than any neighbour list holds
        rows.append((i, (centre + 0.03 * rng.normal(size=16) if near else rng.normal(size=16)).tolist(), i % 8 // 4))
    rows += [(500, rows[1][1], 0), (501, rows[1][1], None), (502, None, 0), (503, [0.0] * 16, 0), (504, [float("nan")] * 16, 0),
             (505, [None] * 16, 0), (506, [], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()
    units = {i: (label, np.asarray(v) / np.linalg.norm(v)) for i, v, label in rows if i <= 500}
    links = {i: [j for j, (m, w) in units.items() if i != j and m == n and v @ w >= 0.98] for i, (n, v) in units.items()}
    first = smallest_ids([r[0] for r in rows], links)
    assert sorted(map(tuple, found)) == [(i, len(links.get(i, ())), first[i], first[i] == i) for i, *_ in rows]


def test_tight_subgroups_are_linked(spark):
    """Every group has two variants with more near copies than a neighbour list holds."""
    rng = np.random.default_rng(2)
    variants = [v + side * 0.07 * w for v, w in (np.linalg.qr(rng.normal(size=(32, 2)))[0].T for _ in range(100)) for side in (-1, 1)]
    vectors = np.repeat(variants, 15, axis=0) + 0.001 * rng.normal(size=(3000, 32))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert ((units @ units.T >= 0.98).sum(axis=1) == 30).all()
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 29, i // 30 * 30) for i in range(3000)]


def test_links_that_the_search_misses_are_found(spark, monkeypatch):
    """The search finds nothing; one label has many links, the other a single one."""
    monkeypatch.setattr(neighbour_graph, "projected", lambda *_: spark.createDataFrame([], neighbour_graph.LINKS))
    vectors = np.random.default_rng(4).normal(size=(2000, 32))
    vectors[1:1000:2] = vectors[:1000:2]
    vectors[1999] = vectors[1000]
    vectors[1::2, 0] += 0.01
    rows = [(i, v.tolist(), i // 1000) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()
    first = {i: i // 2 * 2 if i < 1000 else i for i in range(1999)} | {1999: 1000}
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (i, int(i < 1000 or i in (1000, 1999)), first[i]) for i in range(2000)]
