"""Test that extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import queries
from forgelens.llm.main_text import extract_article, extract_main_text
from tests.comparing import assert_rows_equal

A, B, C, NOISE = (
    f"{word} part of the text, which goes on for a while, as prose does, before it comes to an end."
    for word in ("First", "Second", "Third", "Unwanted")
)
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with commas, to read</a></li>" * 8
    + "</ul>"
)
BODY_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
COMMENTS_HTML = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 5


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article><h1>Title</h1>{BODY_HTML}</article>"
        f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
        f"<div>{LINK_LIST_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div>Made in a shed.</div>",
        f"<div><h1>Title</h1><div>{BODY_HTML}</div>{LINK_LIST_HTML}</div>",
        f"<main><article><h1>Title</h1>{BODY_HTML}</article><section id=comments>{COMMENTS_HTML}</section>",
        f"<article><header><h1>Title</h1><p>By someone</p></header><section><p>{A}</p></section>"
        f"<div class=adSlot>{NOISE}</div><section><p>{B}</p><p>{C}</p></section>{LINK_LIST_HTML}</article>",
        f"<h1>Title</h1><div class=part><p>{A}</p></div><div class='cookie-notice'>{NOISE}</div>"
        f"<div class=part><p>{B}<p>{C}</div>",
        f"<body class='sidebar'><form><div class='page has-sidebar'><h1>Title</h1>{BODY_HTML}"
        f"<form><p>{NOISE}</p><button>Send</button></form></div></form>",
        f"<table><tr><td>{LINK_LIST_HTML}<td><h1>Title</h1>{A}<br> <br>{B}<br><br>{C}</table>",
        f"<div><h1 id='share-it'>Title</h1><ul><li>{A}<li>{B}</ul><blockquote>{C}</blockquote>"
        f"<p hidden>{NOISE}<p style='display: none'>{NOISE}</div>",
        f"<article><h1>Title</h1>{BODY_HTML}</article><div><p>{NOISE}</p></div>",
        f"<div id=content-sidebar><article><h2>Title</h2>{BODY_HTML}</article><aside>{NOISE}</div>",
        f"<div class='post comments-open'><div class=post-header><h1>Title</h1>By someone</div>"
        f"{BODY_HTML}</div><div class=comments>{COMMENTS_HTML}</div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_article(page) == "\n\n".join(["Title", A, B, C])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b&#233;&#x1F600; &lt;p&gt;", "a &amp; bé😀 <p>"),
        (
            "<p> un<b>bro</b>ken \n\t and<br>on <a href=x>link</a>",
            "unbroken and on link",
        ),
        ("<p>a<script>x = '</p>'</script><!-- <p>no --><style>p{}</style>b", "ab"),
        (f"<div class=ad>{NOISE}</div><article><p>Hi</article>", "Hi"),
        (f"<title>Only</title><nav>{LINK_LIST_HTML}</nav><article></article>", ""),
        ("plain text", "plain text"),
        ("<p>a<![odd]>b &#" + "9" * 5000 + ";", "ab �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article(page) == text


_FRAGMENTS = (
    "<p> </p> <div> </div> <a href=x> <li> <td> <h1> </h2> <br> <svg> <![ <!-- < & x ,"
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*_FRAGMENTS.split(), " ", "<article>", "<nav>"])).map(
        "".join
    )
)
def test_normalises_whitespace_for_arbitrary_markup(page):
    assert all(
        block == " ".join(block.split())
        for block in extract_article(page).split("\n\n")
    )


def test_handles_null_duplicate_and_long_pages(spark):
    pages_df = spark.createDataFrame(
        zip([None, "", "<p>a", "<p>a", BODY_HTML * 5000]), "text string"
    )
    expected = ["", "", "a", "a", "\n\n".join([A, B, C] * 5000)]
    assert_rows_equal(pages_df.select(extract_main_text("text")), zip(expected))


def test_page_articles_match_reference_on_sample_data(spark, large_sample):
    def extract_with_regex(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("</?b>|<br>", " ", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = queries.read_table(spark, large_sample, "pages").collect()
    expected = [
        (page_id, url, extract_with_regex(page), len(extract_with_regex(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_articles(spark, large_sample), expected)
