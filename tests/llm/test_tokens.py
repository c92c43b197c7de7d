"""Encoding, alignment, token files, separator scan and packing against plain encodings of the same texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from centrum.llm import encoding, queries, token_alignment, token_files
from centrum.llm.packing import Example, Packer, pack_documents
from centrum.llm.separator_scan import count_tokens

#: Made-up texts with the cases that could split or merge tokens differently.
TEXTS = ["Plain words, and more words.", None, "", "don't I'VE it's", "é́ ΑΣ ΑΣ\x1cx\x85y", "a  b\n\nc\td", "# ## \"x\"",
         "<|endoftext|> inside", "12 345.6***", "word " * 9000]
END = 2


@pytest.fixture(scope="module")
def vocabulary():
    return encoding.vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def expected(vocabulary):
    plain = Tokenizer.from_str(vocabulary)
    return [np.asarray([*plain.encode(t or "", add_special_tokens=False).ids, END], "<u4") for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "more") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)


def test_cached_chunks_give_the_same_ids(vocabulary, expected):
    encode = encoding.ChunkIds(vocabulary).encode
    assert [encode(t or "") for t in TEXTS] == [e[:-1].tobytes() for e in expected]


def test_token_files_give_back_every_document(spark, docs, vocabulary, expected, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), vocabulary, END, length=64, batch_rows=4)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    starts = np.cumsum([0, *map(len, expected)])
    assert [tuple(r) for r in rows] == [
        (i, starts[i], len(e), zlib.crc32(e.tobytes())) for i, e in enumerate(expected)]
    table = token_files.open_sequences(str(tmp_path / files.orderBy("part").first().file))
    assert len(table["ids"][0].as_py()) == len(table["used"][0].as_py()) == 64


def test_empty_table_gives_no_files(spark, docs, vocabulary, tmp_path):
    assert token_files.write_token_files(docs.limit(0), str(tmp_path), vocabulary, END).count() == 0
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_separators_are_found_whatever_the_blocks(spark, tmp_path, block):
    streams = {"open": [5, 9, 9, 4, 4, 4], "closed": [1] * 20 + [9], "none": [3, 3], "empty": []}
    rows, expected = [], []
    for name, ids in streams.items():
        np.asarray(ids, "<u2").tofile(tmp_path / name)
        rows.append((str(tmp_path / name), 2 * len(ids)))
        start = at = 0
        for place, token in enumerate(ids):
            if token == 9 or place == len(ids) - 1:
                expected.append((rows[-1][0], at, start, place + 1 - start, token == 9))
                start, at = place + 1, at + 1
    files = spark.createDataFrame(rows, "file string, n_bytes bigint")
    assert sorted(map(tuple, count_tokens(files, 9, 2, block).collect())) == sorted(expected)


def test_every_token_lies_in_one_piece_and_nothing_is_padded(docs, vocabulary, expected):
    pieces = pack_documents(docs, vocabulary, END, tokens=128).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        whole[p.doc_id] = whole.get(p.doc_id, b"") + p.ids
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.setdefault(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] += p.length
    assert whole == {i: e.tobytes() for i, e in enumerate(expected)}
    assert all(size == 128 or size & (size - 1) == 0 for size in sequences.values())


def test_all_limits_hold_without_cutting():
    rng = np.random.default_rng(3)
    waiting = []
    for i in range(300):
        bears = rng.random(rng.integers(1, 60)) < 0.5
        waiting.append(Example(i, np.zeros(len(bears), "<u4"), np.concatenate([[0], np.cumsum(bears)])))
    packer, seen = Packer(100, 4, 30, cut=False), []
    for pieces in packer.pack(waiting, True):
        assert sum(p.length for p in pieces) <= 100 and len(pieces) <= 4
        assert sum(p.example.bearing(p.start, p.start + p.length) for p in pieces) <= 30
        seen += [p.example.doc_id for p in pieces if p.start == 0]
    assert sorted(set(seen)) == list(range(300)) and not waiting


def plain_alignment(texts, a, b):
    """Tokens, groups and links of whole texts, end by end."""
    from collections import Counter

    found, count = [], Counter()
    for text in texts:
        ids = (a.tokenizer.encode(" " + text, add_special_tokens=False).ids, b.processor.encode(text)) if text else ([], [])
        if any(b"".join(v.tokens[i] for i in of) != (" " + text).encode() for v, of in zip((a, b), ids) if text):
            ids = [], []
        ends = []
        for v, of in zip((a, b), ids):
            at, own = 0, {}
            for place, i in enumerate(of):
                own[at := at + len(v.tokens[i])] = place
            ends.append(own)
        groups, links, before = [], [], (0, 0)
        for end in ends[0]:
            if end in ends[1]:
                until = ends[0][end] + 1, ends[1][end] + 1
                groups.append("|".join(",".join(map(str, of[x:y])) for of, x, y in zip(ids, before, until)))
                links.append((ids[0][until[0] - 1], ids[1][until[1] - 1]))
                before = until
        count.update(links)
        found.append((len(ids[0]), len(ids[1]), len(groups), ";".join(groups), links))
    best = {}
    for (_, i), n in count.items():
        best[i] = max(n, best.get(i, 0))
    return [(*row, sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)) for *row, links in found]


def test_token_alignment(spark, sf0001, monkeypatch):
    """Texts of the documents, and made-up ones with white space, marks and letters in all orders."""
    folder = os.environ["TOKENIZER_DIR"]
    a = encoding.vocabulary_text(os.path.join(folder, queries.BYTE_VOCABULARY))
    b = open(os.path.join(folder, queries.PIECE_VOCABULARY), "rb").read()
    monkeypatch.setattr(token_alignment, "REMEMBERED", 50)
    random.seed(6)
    parts = [" ", "  ", "\n", "\t", "\xa0", " ", "\x1c", ".", ",", "'s", "<|endoftext|>", "<s>", "<0x0A>", "▁", "é", "²", "3.",
             "中文", "😀", "word", "Word.", "internationalisation", "\x00", "_", "ﬁ", "é", "Ⅷ", "12"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)]
    texts += [" ".join(random.choices(parts, k=9)) for _ in range(300)] + [None, "", " ", "x" * 5000, "ab, " * 3000]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(80).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = token_alignment.weigh_links(token_alignment.align_tokens(docs, a, b), a, b).orderBy("doc_id").collect()
    expected = plain_alignment(texts, token_alignment.ByteVocabulary(a), token_alignment.PieceVocabulary(b))
    for text, row, plain in zip(texts, found, expected):
        assert tuple(row)[1:] == plain, repr(text)
    assert token_alignment.align_tokens(docs.limit(0), a, b).count() == 0
