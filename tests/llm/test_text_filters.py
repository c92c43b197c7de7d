"""Language, quality, personal data, benchmark text and page text on small made-up inputs."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F
from centrum.llm import decontamination, language_id, line_quality, personal_data, queries
from centrum.llm.main_text import extract_main_text, main_text


def read(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def test_held_out_languages(spark, sf001):
    found = queries.document_languages(spark, sf001).join(read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog " * 9, "en"), (2, "der hund und die katze " * 9, "de")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the dog"), (5, "die katze"), (5, "中")],
                                  "doc_id int, text string")
    assert [r.lang_pred for r in language_id.identify(asked, model).orderBy("doc_id").collect()][:5] == [
        "und", "und", "und", "en", "de"]
    assert language_id.identify(asked.limit(0), model).count() == 0


def test_held_out_quality(spark, sf001):
    found = queries.document_quality(spark, sf001)
    known = found.join(read(spark, sf001, "labels"), "doc_id").where("held_out")
    assert known.agg(F.avg(F.expr("int(quality = predicted)"))).first()[0] >= 0.95
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_marginals_match_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    good, change = rng.normal(size=4), rng.normal(size=(2, 2))
    chance, total = np.zeros(4), 0.0
    for labels in itertools.product((0, 1), repeat=4):
        weight = np.exp(sum(g * y for g, y in zip(good, labels)) + sum(change[a, b] for a, b in zip(labels, labels[1:])))
        chance, total = chance + weight * np.asarray(labels), total + weight
    padded = np.concatenate([good, [0.0, 0.0]])[None]
    assert np.allclose(line_quality.forward_backward(padded, change, np.asarray([4]))[0][0, :4], chance / total)


def test_personal_data_lies_where_plain_expressions_find_it(spark):
    """Addresses, card and phone numbers here are made up for the test."""
    random.seed(4)
    parts = ["@", ".", "-", " ", "+", "(", "_", "é", "😀", "\x01", "a", "B", "1", "20", "4242 4242 4242 4242", "x@y.org",
             "10.0.0.255", "256", "+1 (415) 555-2671", ","]
    texts = ["".join(random.choices(parts, k=random.randint(0, 25))) for _ in range(400)]
    texts += ["a" * 2000, "1 " * 2000, "1." * 500, "4 2 4 2 4 2 4 2 4 2 4 2 4 2 4 2", "4-2-" * 7 + "4-2", None, ""]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = [int(c) for c in text if c in "0123456789"]
        doubled = [d * 2 - 9 * (d > 4) if at % 2 else d for at, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in personal_data.find_personal_data(docs).collect():
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, row.text or "") if holds(kind, m[0])]
            assert [(s.begin, s.end) for s in row[f"found_{kind}"]] == expected, (kind, row.text)


def test_checksums_context_and_redaction(spark):
    """The account and national numbers are made up for the test."""
    texts = ["IBAN DE89370400440532013000.", "IBAN DE89370400440532013001.", "SSN 123-45-6789", "part 123-45-6789",
             "mail a@b.org or 1.2.3.4", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()] == [
        "IBAN [IBAN].", texts[1], "SSN [NATIONAL_ID]", texts[3], "mail [EMAIL] or [IP]", None]


def test_benchmark_words_are_marked_in_place(spark):
    items = [(1, "One two, three four."), (2, "four"), (3, None), (10, "one TWO three four"), (4, "!")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame([(1, "É one two  THREE four five"), (2, "one two three"), (3, None), (4, "")],
                                 "doc_id int, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, benchmark, width=4).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].items) == (6, 4, ["1", "10", "2"])
    assert [(p.begin, p.end) for p in found[1].passages] == [(2, 21)]
    assert [(found[i].n_words, found[i].n_hit) for i in (2, 3, 4)] == [(3, 0), (0, 0), (0, 0)]
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


PAGE = """<html><head><title>x</title><script>var t = "</p>";</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies, really, we do.</p></div>
<div class=content><h1>Tea &amp; cake</h1><div><p>One, two<br>three <a href=x>fo<b>ur</b></a>.<p>Five<ul><li>six<li>seven</ul></div>
<div id="comments"><p>nice, post, ever</p></div><form><p>mail</p></form></div><aside><p>side, side</p></aside><footer>end</footer>"""


def test_page_keeps_its_article_only(spark):
    assert main_text(PAGE) == "Tea & cake One, two three four. Five six seven"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "<nav>x</nav>")],
                                  "page_id int, url string, html string")
    assert [len(r.text) for r in extract_main_text(pages).orderBy("page_id").collect()] == [46, 0, 0]
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_short_section_beside_a_long_one_is_kept():
    long = "".join(f"<p>Paragraph {i}, which is long, and goes on, and on, for a while.</p>" for i in range(20))
    links = "<ul><li><a href=a>First source</a><li><a href=b>Second source</a><li><a href=c>Third source</a></ul>"
    for tag in ("article", "main"):
        text = main_text(f"<body><nav>Home</nav><{tag}><section>{long}</section><section><p>Short.</p><p>End.</p>{links}</section>"
                         f"<aside>Advert</aside></{tag}><div><p>Other</p></div></body>")
        assert text.startswith("Paragraph 0") and text.endswith("while. Short. End. First source Second source Third source")


PROSE = "".join(f"<p>Sentence {i} of the story, which goes on, and tells more than eighty characters of news.</p>" for i in range(4))


def test_wrappers_with_telling_names_keep_the_article():
    """Also where the names are plain lies: an element around the whole article is no menu or form."""
    story = " ".join(re.findall("<p>(.*?)</p>", PROSE))
    for start in ('<div class="layout has-sidebar">', '<div class="post ad-free">', '<div class="content hidden md:block">',
                  "<form action=x>", "<form action=x><article>", '<div class="menu"><h1></h1>', "<p title=it's></p>", "<p title='></p>"):
        for around in ("<nav>Home</nav>", '<div class="sidebar"><p>Read this, and that, too.</p></div>'):
            assert main_text(f"<body>{around}{start}{PROSE}</div>{around}") == story, start
    comments = PROSE.replace("story", "comment") * 3
    assert main_text(f"<body><div class=page>{PROSE}</div><div id=comments>{comments}</div>") == story
    assert main_text('<div hidden><p>No, no, no.</p></div><div style="display: none"><p>No, no.</p></div>') == ""


def test_articles_of_generated_pages():
    random.seed(8)
    for _ in range(200):
        def sentence():
            return " ".join(random.choices(["tea", "milk,", "cup", "&amp;", "spoon", "sugar,"], k=random.randint(8, 40)))

        parts = [(random.choice(["p", "p", "p", "h2", "blockquote"]), sentence()) for _ in range(random.randint(3, 12))]
        article = "".join(f"<{tag}>{text}</{tag}>" for tag, text in parts)
        tag = random.choice(["article", "main", "div class=story", "section id=text"])
        wrapper = random.choice(["", "<div class=wrap>", "<form id=page>", '<div class="no-sidebar">'])
        outside = [f"<nav><a href=x>{sentence()}</a></nav>", f"<div class=ads><p>{sentence()}</p></div>",
                   f"<aside><p>{sentence()}</p></aside>", f"<ul class=menu><li><a href=y>{sentence()}</a></ul>"]
        page = f"<html><body>{wrapper}{random.choice(outside)}<{tag}>{article}</{tag.split()[0]}>{random.choice(outside)}"
        assert main_text(page) == " ".join(text for _, text in parts).replace("&amp;", "&"), page


def test_time_grows_with_the_page_only():
    import time

    def seconds(make, size):
        page, begin = make(size), time.process_time()
        main_text(page)
        return time.process_time() - begin

    for make in (lambda n: "<div>text, " * n, lambda n: "<a b='" * n + ">", lambda n: "<div>" * n + "</p>" * n,
                 lambda n: "<div x=\"y>" * n, lambda n: "<div>" * n + "<li>x" * n):
        small, large = (min(seconds(make, size) for _ in range(3)) for size in (4_000, 32_000))
        assert large < 24 * small + 0.2


def test_many_addresses_in_one_text_keep_their_places(spark):
    """More matches than one section holds; the addresses are made up for the test."""
    from centrum.llm.personal_data import SECTION, find_personal_data

    text = "é😀 " + " ".join(f"made.up{at}@example.org" for at in range(3 * SECTION + 1))
    found = find_personal_data(spark.createDataFrame([(text,)], "text string")).first().found_email
    assert [(s.begin, s.end) for s in found] == [m.span() for m in re.finditer(r"[\w.]+@[\w.]+", text)]
