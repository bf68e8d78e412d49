"""Main text of pages made up for the test."""

import time

import pytest

from relaydesk.llm.main_text import main_text, main_texts

FIRST = "The bridge was closed on Monday after engineers found cracks in two of its supports."
SECOND = "Repairs are expected to take six weeks, and ferries will run every half hour until then."

PAGE = f"""<!DOCTYPE html><html><head><title>Bridge</title><style>p {{ color: red }}</style></head><body>
<header><a href="/">Home</a> <p>The daily paper of the whole valley</p></header>
<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for all of our readers.</div>
<main><article><h1>Bridge   closed</h1>
<p>{FIRST.replace("two of", "<b>two</b> of")}
<p>{SECOND.replace("and ferries", "&amp; <a href='/f'>ferries</a>")}</p>
<ul><li>Opened: 1931<li>Length: 410&nbsp;m</ul>
<script>var x = "<p>not text</p>";</script></article>
<section id="comments"><p>I have always said that this bridge would not last, and nobody listened to me.</p></section></main>
<aside>Read also: ten bridges that you must see before they close as well.</aside>
<footer>All rights reserved by the publisher of this newspaper.</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE).split("\n") == ["Bridge closed", FIRST, SECOND.replace("and ferries", "& ferries"), "Opened: 1931", "Length: 410 m"]


def test_broken_and_plain_pages_give_their_text():
    assert main_text("just text, no markup") == "just text, no markup"
    assert main_text("<p>open <b>bold<p>next &lt;tag&gt; &#233;") == "open bold\nnext <tag> é"
    assert main_text("<div><p>cut off <a href='x") .startswith("cut off")
    assert main_text("") == main_text("<script>only()</script>") == ""


def test_deep_and_long_pages_are_read_whole():
    assert main_text("<div>" * 20_000 + "deep down" + "</div>" * 20_000) == "deep down"
    lines = [f"Paragraph number {i} of a very long page." for i in range(20_000)]
    assert main_text("<body><div>" + "".join(f"<p>{x}</p>" for x in lines)) == "\n".join(lines)


def test_every_row_has_a_text(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (2, "u", "<p>a page", "x"), (None, "u", PAGE, "x")]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((repr(r["page_id"]), r["url"], len(r["text"])) for r in got if r["url"]) == [("2", "u", 0), ("2", "u", 6), ("None", "u", len(main_text(PAGE)))]
    assert len(got) == 4
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize(
    "attributes",
    ['style="overflow:hidden"', 'class="overflow-hidden"', 'class="content has-sidebar"', 'class="content-sidebar-wrap"', 'id="search"', 'data-state="hidden"'],
)
def test_an_element_around_the_article_is_not_dropped_for_its_attributes(attributes):
    story = "The harbour was quiet that morning, and the boats lay still in the early light. " * 6
    page = f'<body><div {attributes}><p>{story}</p><p>{story}</p></div><div class="sidebar">Other news of today</div><div hidden>{story}</div></body>'
    assert main_text(page) == "\n".join([story.strip()] * 2)


def test_a_marked_element_around_an_article_stays():
    story = "The harbour was quiet that morning, and the boats lay still in the early light. " * 3
    links = "<ul>" + "<li><a href=x>Another page about something else entirely</a></li>" * 20 + "</ul>"
    assert main_text(f'<body><div class="widget"><article><p>{story}</p></article></div>{links}</body>') == story.strip()


LONG = "The council met on Tuesday to discuss the plans for the new harbour wall and its cost. " * 5


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_titles_leads_and_short_closing_parts_stay(around):
    parts = ["A title", "A short lead.", LONG.strip(), LONG.strip(), "One.", "Two.", "Three."]
    links = "<ul>" + "<li><a href=x>Another page about something else entirely</a></li>" * 20 + "</ul>"
    page = (
        f"<body><div>{links}</div><{around}><h1>{parts[0]}</h1><p>{parts[1]}</p><div><p>{LONG}</p><p>{LONG}</p></div>"
        f"<div><p>One.</p><p>Two.</p><p>Three.</p></div></{around}></body>"
    )
    assert main_text(page).split("\n") == parts


@pytest.mark.parametrize(
    "broken", ["<a ", "</b>", "<div>", "<div></b>", "<ul><div><li></li>", "<p><button><div>", "<a href=\"x>", "<a 'x\">", "<script", "</script ", "<!-- ", "<td><header>", "<"]
)
def test_a_megabyte_of_broken_markup_takes_seconds(broken):
    began = time.process_time()
    main_text("<body><p>text</p>" + broken * (1_000_000 // len(broken)))
    assert time.process_time() - began < 20


def test_a_class_that_only_begins_like_an_aside_is_text():
    page = f'<body><main><p>{LONG}</p><div class="share-price">The share price fell.</div><div class="share-buttons">Send this</div></main></body>'
    assert main_text(page) == f"{LONG.strip()}\nThe share price fell."
