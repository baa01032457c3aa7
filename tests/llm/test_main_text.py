"""Main text of pages. The pages are made up for the test."""

import pytest

from revlens.llm.main_text import blocks_of, main_text, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div>
<article><h1>Fish &amp; chips</h1><p><b>One<br>two <i>th</i>ree &lt; four<p>Five
 six</p><ul><li>a<li>b</ul><div class="share-box">Share</div><!-- <p>no</p> --><form>Name</form></article>
<section id="comments"><article>Nice!</article></section><footer>&copy;</footer></body></html>"""


def _texts(html):
    return [b.text for b in blocks_of(html)]


def test_article_without_furniture():
    assert _texts(PAGE) == ["Fish & chips", "One two three < four", "Five six", "a", "b"]


@pytest.mark.parametrize(
    "html,want",
    [("", []), ("plain", ["plain"]), ("<p>a<p", ["a"]), ("<article><p>cut &am", ["cut &am"]), ("a < b > c", ["a < b > c"]),
     ("<nav>x</nav>", []), ("<p title='a>b'>t</p>", ["t"]), ("</p></div>x", ["x"]), ("<p>a \n b</p><!-- open", ["a b"])],
)
def test_odd_markup(html, want):
    assert _texts(html) == want


@pytest.mark.parametrize(
    "html,want",
    [("<html><head><meta charset=utf-8><title>T</title><body><p>Story</p></body></html>", ["Story"]),
     ("<head><link rel=x><p>Story", ["Story"]),
     ("<body><form id=page><nav>Menu</nav><article><p>Story</p><form>Name</form></article><button>Go</button></form>", ["Story"]),
     ("<body><a href=#s>Skip</a><form id=page><label>Find</label><input><div><p>A long story</p></div></form>", ["Skip", "A long story"]),
     ("<body><div class=sidebar-left><nav>Menu</nav><main><p>Story</main></div>", ["Story"]),
     ("<body><p>A long story</p><form>Your name <input></form>", ["A long story"])],
)
def test_open_heads_and_forms_around_pages_keep_the_text(html, want):
    assert _texts(html) == want


@pytest.mark.parametrize(
    "html,want",
    [("<article><h2 id=related-work>Related work</h2><p id=notice-period>Three months</article>", ["Related work", "Three months"]),
     ("<div class=social-studies><article><h1>Maps</h1><p>Story</article></div><p>Teaser", ["Maps", "Story"]),
     ("<div class=social-studies><article><p>Story</article></div>", ["Story"]),
     ("<div><p>Story</div><section id=comments><article>Nice!</article></section>", ["Story"]),
     ("<p>Hi<form><p>Your name</p>and a long explanation of why we ask</form>", ["Hi"]),
     ("<p>A much longer note above the form than before<form><p>Your name</form>", ["A much longer note above the form than before"])],
)
def test_names_and_lengths_dont_cost_text(html, want):
    assert _texts(html) == want


def test_deep_and_long_pages_take_linear_time():
    assert _texts("<div>" * 20_000 + "x") == ["x"]
    assert len(_texts("<p>y" * 100_000)) == 100_000
    assert _texts("<a href='" * 20_000) == []
    deep = "".join(f"<div>{i}" for i in range(20_000))
    blocks, hashes, holding = read_page(deep)
    assert len(blocks) == len(hashes) == len(holding) == 20_000


def test_templates_of_a_host_go_and_repeated_articles_stay(spark):
    page = "<body><div><div>Follow us</div></div><div><p>Story {0}</p><p>Same closing line</p></div></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i), 1) for i in range(12)]
    rows += [(100 + i, "https://b.example/", page.format(0), 1) for i in range(12)]  # one page, many addresses
    rows += [(200, None, None, 1), (201, "no address", "", 1), (201, "no address", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert main_text(pages).count() == len(rows)
    assert got[3] == "Story 3\n\nSame closing line"
    assert got[105] == "Follow us\n\nStory 0\n\nSame closing line"
    assert got[200] == got[201] == ""
    assert main_text(pages.limit(0)).collect() == []


def test_repeated_text_stays_and_repeated_links_go(spark):
    answers, links = "<ul><li>Yes<li>No</ul>", "<div><a href='/x'>Follow</a> | <a href='/y'>Share</a></div>"
    rows = [(i, "https://a.example/", f"<p>Question {i}</p>" + (answers if i < 12 else "")) for i in range(60)]
    rows += [
        (100 + i, "https://b.example/", f"<article><h1>Day {i}</h1><div class='entry'><p>Same</p></div>{answers}{links}</article>")
        for i in range(12)
    ]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Question 3\n\nYes\n\nNo"
    assert got[103] == "Day 3\n\nSame\n\nYes\n\nNo"


def test_a_menu_that_other_pages_name_is_known_without_its_name(spark):
    page = "<{0}><ul><li>Home<li>News</ul></{0}><p>Story {1}</p>"
    rows = [(i, "https://a.example/", page.format("nav" if i < 12 else "div", i)) for i in range(14)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(14)}
