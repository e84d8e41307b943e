"""Very long runs, deep nesting and pages whose layout is named like a menu. All texts are made up for the tests."""

from __future__ import annotations

import time

import pytest

from playerlens.llm import html_text, pseudonyms, word_bpe

ARTICLE = "<h1>Heading of it</h1><p>" + "A sentence that tells the story. " * 20 + "</p><p>" + "And it goes on here. " * 20 + "</p>"
MENU = "<nav><a>Home</a></nav><div class='menu'><a>News</a></div>"
COMMENTS = "<div class='comments'><p>" + "I like this a lot, says a reader. " * 3 + "</p></div>"


@pytest.mark.parametrize("layout", [
    '<form id="aspnetForm">%s</form>', '<div class="wrapper footer-fixed">%s</div>', '<div class="site nav-open">%s</div>',
    '<div class="post comments-open">%s</div>', '<div class="page login-page">%s</div>', '<form><div class="site nav-open">%s</div></form>'])
def test_articles_inside_layouts_with_omitted_names_are_found(layout):
    text = html_text.main_text("<html><body>" + layout % (MENU + ARTICLE + COMMENTS) + "</body></html>")
    assert text.startswith("Heading of it\nA sentence") and text.endswith("goes on here.")


def test_long_comments_and_forms_beside_the_article_are_left_out():
    page = f"<body>{MENU}<div><h1>Short news</h1><p>It is only one sentence long, but it is the article.</p></div>{COMMENTS * 2}<form><p>Sign up</p></form></body>"
    assert "says a reader" not in html_text.main_text(page) and "Sign up" not in html_text.main_text(page)


def test_deep_nesting_takes_seconds():
    start = time.monotonic()
    for page in ("<div>" * 50_000 + ARTICLE, "<div>" * 30_000 + "<header>" * 30_000 + ARTICLE, "<div>" * 30_000 + "</span>" * 30_000 + ARTICLE):
        html_text.main_text(page)
    assert time.monotonic() - start < 30


def test_long_runs_of_letters_are_searched_once(spark):
    texts = ["a" * 1_000_000, "x.y@example.com_z@example.org " + "é" * 200_000, "write to a.b@example.org, please"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    start = time.monotonic()
    found = {row["doc_id"]: row["text"] for row in pseudonyms.pseudonymise_documents(docs, "key").collect()}
    assert time.monotonic() - start < 60
    assert found[0] == texts[0] and "a.b@example.org" not in found[2] and "x.y@" not in found[1] and "_z@" not in found[1]


def test_frequent_words_are_bounded(spark):
    counts = spark.createDataFrame([(f"w{i}", 1 + i // 10) for i in range(1000)], "word string, n long")
    top = word_bpe._frequent(counts, 100)
    assert 50 < len(top) <= 100 and {f"w{i}" for i in range(950, 1000)} <= set(top)
    assert word_bpe._frequent(counts, 5) == [] and len(word_bpe._frequent(counts, 1000)) == 1000
