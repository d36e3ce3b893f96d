"""Phrase search, personal data, main text, licences, toxicity and language on small rows."""

import textwrap
import time
import tracemalloc

import pyarrow as pa
import pytest

from pharmacdm.llm.language import fit_language, identify_language
from pharmacdm.llm.licenses import TEMPLATES, scan_licenses
from pharmacdm.llm.main_text import extract_main_text, main_text, train_block_tree
from pharmacdm.llm.personal_data import find_personal_data, redact
from pharmacdm.llm.phrase_index import build_index, contamination_report, find_passages
from pharmacdm.llm.toxicity import _savings, fit_toxicity, score_toxicity

TEXTS = "doc_id bigint, text string"


def test_contamination_counts_words_in_passages(spark):
    item = "the quick brown fox jumps over one lazy dog today again"
    docs = [(1, f"before {item.upper()} after"), (2, "Short, item!"), (3, item.replace("fox", "cat")), (4, None), (5, ""), (6, "short x item")]
    items = [(10, item), (11, "short item"), (9, None), (11, "short item")]
    report = contamination_report(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in report.collect()) == [
        (1, 13, 11, 1, True), (2, 2, 2, 1, True), (3, 11, 0, 0, False), (4, 0, 0, 0, False), (5, 0, 0, 0, False), (6, 3, 0, 0, False),
    ]
    none = contamination_report(spark.createDataFrame(docs, TEXTS), spark.createDataFrame([], "item_id bigint, text string"))
    assert none.filter("contaminated").count() == 0 and none.count() == len(docs)


def test_proximity_allows_displaced_words(spark):
    index = build_index(spark.createDataFrame([(1, "alpha beta x gamma"), (2, "alpha far away from here gamma beta")], TEXTS))
    items = spark.createDataFrame([(5, "alpha beta gamma")], "item_id bigint, text string")
    assert find_passages(index, items).count() == 0
    assert find_passages(index, items, slack=1).select("row").distinct().count() == 1


def test_personal_data(spark):
    # Invented addresses and numbers; the card number only satisfies the check digit.
    text = "é a.b@mail.example.com, 10.0.0.256, 10.0.0.25; 4111 1111 1111 1111, 4111111111111112, +1 (202) 555-0143 end"
    docs = spark.createDataFrame([(1, text, 3), (2, None, 0), (3, "", 0), (4, "1" * 20000, 1)], "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: [(s.kind, text[s.first : s.last]) for s in r.spans if s.strict] for r in find_personal_data(docs).collect()}
    assert found == {
        1: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")], 2: [], 3: [], 4: [],
    }
    cleaned = {r.doc_id: r for r in redact(docs).collect()}
    assert cleaned[1].text == "é [email], 10.0.0.256, [ip]; [card], 4111111111111112, [phone] end" and cleaned[1].n_chars == len(cleaned[1].text)
    assert cleaned[2].text is None and cleaned[3].text == "" and redact(docs).columns == docs.columns


@pytest.mark.parametrize(
    "text, expected",
    [
        # Invented numbers, not those of anyone.
        ("Call me at 202-555-0143.", "Call me at [phone]."),
        ("Call me at 202-555-0143 - or write.", "Call me at [phone] - or write."),
        ("Mon bureau: 01 42 68 53 00.", "Mon bureau: [phone]."),
        ("Her number is (202)555-0188, she said.", "Her number is [phone], she said."),
        ("Phone 2025550143", "Phone [phone]"),
        ("Telefon 030/5550123.", "Telefon [phone]."),
        ("His SSN is 123-45-6789.", "His SSN is [identity]."),
        ("Order no. 202-555-0143.", "Order no. 202-555-0143."),
        ("We sold 2025550143 of them in 10 12 14 16 18 days.", "We sold 2025550143 of them in 10 12 14 16 18 days."),
        ("Version 202-555-0143.7", "Version 202-555-0143.7"),
    ],
)
def test_numbers_in_loose_formats(spark, text, expected):
    assert redact(spark.createDataFrame([(1, text)], TEXTS)).first().text == expected


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies here.</div>"
        "<article><h1>A &amp; B</h1><p>Some <b>bold</b>  text<br>goes on.</p><p>Short.</p></article><div id=comments><p>Nice one, thank you for this long and good article.</p></div><footer>(c)</footer>"
    )
    rows = extract_main_text(spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0)], "page_id int, html string, text int")).collect()
    assert [r.text for r in rows] == ["A & B\nSome bold text goes on.\nShort.", "", ""]


def test_layout_names_do_not_hide_the_article():
    tree = train_block_tree()
    long = "This article tells at some length what happened on that day and why it still matters to all of us."
    teaser = "<div class=sidebar><article><p>Read here what else there is to say about many other things of today.</p></article></div>"
    for page in (
        f"<html class=has-header><body class='single right-sidebar'><p>{long}</p></body></html>",
        f"<body class=sidebar><article><p>{long}</p></article></body>",
        f"<div id=main class=no-sidebar><p>{long}</p>{teaser}</div>",
        f"<div class=right-sidebar><p>{long}</p></div>",
        f"<div class=right-sidebar><article class='post comments-open'><p>{long}</p></article>{teaser}</div>",
        f"<div class='page banner'><main><p>{long}</p></main><div class=comments><article class=comment-body><p>{long}</p></article></div></div>",
        f"<form id=all><article><p>{long}</p></article></form>",
    ):
        assert main_text(page, tree) == long, page
    assert main_text(f"<article><p>{long}</p></article><div class=right-sidebar><p>{long}</p></div>{teaser}", tree) == long


def test_articles_stay_whole():
    tree = train_block_tree()
    long = "This article tells at some length what happened on that day and why it still matters to all of us."
    menu = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
    for page, text in (
        (f"<article><p>{long}</p><p><a href=x>See the source</a></p><ul><li><a>One</a></li><li><a>Two</a></li></ul></article>", f"{long}\nSee the source\nOne\nTwo"),
        ("<p>Hello world.</p>", "Hello world."),
        (f"{menu}<h1>A headline</h1><p>Short.</p><p>{long}</p><p>Also <a>short</a> text.</p>{menu}", f"A headline\nShort.\n{long}\nAlso short text."),
        (f"<article><p title=it's>{long}</p><p>It's all.</p></article>", f"{long}\nIt's all."),
        (f"<article><p title='a > b' class=x>{long}</p></article>", long),
        (f"<div class='alert-system story'><p>{long}</p></div>", long),
        (f"<div class=alert-system><p>{long}</p></div>", long),
        (f"<article><p>{long}</p><p class=ad>Buy this now.</p><p>The end.</p></article>", f"{long}\nThe end."),
        (f"<article><ul><li class=ad>Buy<li>First<li>Second</ul></article>", "First\nSecond"),
    ):
        assert main_text(page, tree) == text, page


def test_time_grows_with_the_page():
    tree, started = train_block_tree(), time.monotonic()
    assert main_text("<article><p>Text" + "<div>" * 60_000 + "</span></section>" * 60_000, tree) == "Text"
    assert len(main_text("<p>word " * 100_000, tree)) == 499_999
    assert time.monotonic() - started < 20


def test_licenses(spark):
    docs = [(1, "\nfirst line\nreleased under the  MIT license\nlast"), (2, "Released last year"), (3, None), (3, "Licensed under CC BY-SA 4.0")]
    found = sorted((r.doc_id, r.line, r.license) for r in scan_licenses(spark.createDataFrame(docs, TEXTS)).collect())
    assert found == [(1, 2, "MIT"), (3, 0, "CC-BY-SA-4.0")]


def test_licenses_inside_and_across_lines(spark):
    wrapped = ["\n".join(f" * {line}" for line in textwrap.wrap(TEMPLATES[name][-1], 70)) for name in ("MIT", "GPL-3.0", "BSD-3-Clause", "Apache-2.0")]
    docs = [(1, "Copyright (c) 2020 Foo. Released under the MIT License."), (2, "\n\n".join(["/*", *wrapped, "*/"])), (3, "Released under the"), (4, "MIT License.")]
    docs.append((5, "Released under the MIT License. Or: licensed under the Apache License,\nVersion 2.0, as you like.\nReleased under the MIT License."))
    found = sorted((r.doc_id, r.line, r.license) for r in scan_licenses(spark.createDataFrame(docs, TEXTS).coalesce(1)).collect())
    assert [(i, name) for i, _, name in found if i == 2] == [(2, "MIT"), (2, "GPL-3.0"), (2, "BSD-3-Clause"), (2, "Apache-2.0")]
    assert [row for row in found if row[0] != 2] == [(1, 0, "MIT"), (5, 0, "Apache-2.0"), (5, 0, "MIT"), (5, 2, "MIT")]


def test_each_notice_names_its_own_license(spark):
    names = [name for name, wordings in TEMPLATES.items() for _ in wordings]
    texts = [f"Some words before. {wording} Some words after." for wordings in TEMPLATES.values() for wording in wordings]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(names))
    assert scan_licenses(spark.createDataFrame([], TEXTS)).count() == 0


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def test_toxicity_on_held_out_rows(spark, documents, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = fit_toxicity(documents, labels)
    held = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"
    rows = score_toxicity(documents.select("doc_id", "text"), model).filter(held).join(labels, "doc_id").collect()
    toxic, clean = ([r.toxicity for r in rows if r.toxic == x] for x in (1, 0))
    better = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert better > 0.8 and sum(c >= 0.7 for c in clean) <= 0.03 * len(clean)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50000)], TEXTS)
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(odd, model).collect())
    assert fit_toxicity(documents, labels.limit(0)) is None and score_toxicity(odd, None).filter("toxicity = 0").count() == 3


def test_language_on_held_out_rows(spark, documents):
    held = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    model = fit_language(documents.filter(f"not ({held})"))
    rows = identify_language(documents.filter(held), model).filter("lang is not null and text is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    odd = identify_language(spark.createDataFrame([(1, None), (2, ""), (3, "12 % 4")], TEXTS), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_toxicity_remembers_words_in_little_memory():
    # Made-up words, all different.
    texts = pa.array([" ".join(f"w{n:x}q{n * 7919:x}" for n in range(first, first + 2000)) for first in range(0, 40000, 2000)])
    measure = _savings((b"toxic words of a test", b"ordinary words of a test"))
    tracemalloc.start()
    rows = sum(len(features) for features in measure(texts))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == len(texts) and kept < 40000 * 20
