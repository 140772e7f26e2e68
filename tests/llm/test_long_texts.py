"""Very long and broken texts, made up for the tests, take time in proportion to their length and lose nothing."""

import time

import pytest

from rankclean.llm import licenses, page_text

TAG = "SPDX-License-Identifier: "


@pytest.fixture(scope="module")
def model():
    return page_text.PageModel()


def seconds(call, *args):
    start = time.perf_counter()
    return call(*args), time.perf_counter() - start


def test_many_licence_tags_in_one_text():
    automaton = licenses.phrase_automaton()
    text = "é word " * 50_000 + f"{TAG}MIT or ISC and more {TAG}Foo under the MIT License " * 10_000
    found, took = seconds(licenses.find_licenses, text, automaton)
    first = 100_000 + 12
    assert found[1:6] == (10_000, first, first + 9_999 * 16, "mit", "isc,mit") and found[7] == ["MIT or ISC"] * 10_000
    assert took < 10


@pytest.mark.parametrize("junk, shown", [
    ("if a < b and c <d ", True), ("<d ", False), ("</p ", False), ("<a '", False), ("<!-- ", False), ("<script ", False), ("<a \"<b '", False),
    ("</section>", False), ("<div>", False), ("<script></script ", False)])
def test_unclosed_markup(model, junk, shown):
    """Text before broken markup stays, and so does text that only looks like markup."""
    page = "<html><body><article><h1>Title</h1><p>" + "Plain words, in a long enough line. " * 8 + "</p>"
    (text,), took = seconds(model.extract, [page + junk * 100_000])
    assert text.startswith("Title\nPlain words, in a") and took < 20
    if shown:
        assert text.count("if a < b and c") == 100_000


def test_deep_nesting_with_unmatched_ends(model):
    page = "<div>" * 20_000 + "</section>" * 50_000 + "text"
    _, took = seconds(page_text.parse_page, page)
    assert took < 5


def test_tags_end_where_browsers_end_them():
    texts = lambda page: ["".join(run).strip() for node in page_text.parse_page(page) for _, run in node.texts]
    assert texts('<div title="a > b">one</div><p class=\'x>y\'>two</p>') == ["one", "two"]
    assert texts('<div title="a>one</div>two') == ["one", "two"]
    assert texts("<p>one<!-- two </p> three") == ["one"]
    assert texts("<p>one<script>x > y") == ["one"]
    assert texts("<p>1 < 2 and 3 > 2</p>") == ["1 < 2 and 3 > 2"]
