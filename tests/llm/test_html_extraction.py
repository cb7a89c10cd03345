"""Tests for extracting the main text from HTML. All pages, including the malformed ones, are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardlight.llm.html_extraction import (
    extract_main_text,
    extract_article,
    gaussian_smooth,
    two_means_threshold,
)

FIRST_PARAGRAPH = "The harbour wall was rebuilt over three summers, stone by stone, by the families who fish there."
SECOND_PARAGRAPH = "Nobody had kept the drawings, so the masons worked from old postcards and from what they remembered."
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in "Home News Sport About".split()
    )
    + "</ul>"
)
ARTICLE_HTML = f"<h1>The wall</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_TEXT = f"The wall\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}\nThe end."
HTML_FRAGMENTS = """
    <p> </p> <div> </div> <a> </a> <li> <td> <tr> <h1> <nav> <article> </article> <x-y> </x-y> <svg> </svg>
    <br/> <script> <![x <!-- < > &# &amp text
""".split()
COMMENT_TEXT = "I walked along this wall last year and have to say that it really did not look finished to me at all."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f'<div class="cookie-bar">{COMMENT_TEXT}</div><main>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside><form>{COMMENT_TEXT}</form></main>',
        f'<article>{ARTICLE_HTML}<div class=ad>{COMMENT_TEXT}</div><section id=comments>{f"<p>{COMMENT_TEXT}" * 9}</section></article>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>All rights reserved by the Gazette.</p></div>",
        f'<div class="x1">{ARTICLE_HTML}</div><div class="x2">'
        + f"<div><a href=u>Ann</a><p>{COMMENT_TEXT}</p></div>" * 6,
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather: <b>fair</b></table>",
        f'<form id="page"><div class="has-sidebar"><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></div></form>',
        f'<title>x</title><script>var p = "</p>{COMMENT_TEXT}";</script><style>p {{}}</style><!-- {COMMENT_TEXT} -->{ARTICLE_HTML}',
        f"<div><h1>The wall</h1></div><section><p>{FIRST_PARAGRAPH}</section>"
        f"<section><h2>Later</h2><p>{SECOND_PARAGRAPH}<p>The end.</section>",
        f'<article>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><p style="display: none">{COMMENT_TEXT}</p>{MENU_HTML}<button>Share</button>',
        f'<article>{ARTICLE_HTML.replace("<h2>", "<div><a href=shop>Buy a boat today</a></div><h2>")}</article>',
        f'{MENU_HTML}<div><div class="post-header"><h1><a href=self>The wall</a></h1></div>{ARTICLE_HTML[17:]}</div>',
        f'<div class="x1">{MENU_HTML}</div>{ARTICLE_HTML}<div class="x2">All rights reserved by the Gazette.</div>',
        f"<h1>The wall</h1><div><p>{FIRST_PARAGRAPH}</div><h2>Later</h2><div><p>{SECOND_PARAGRAPH}</div><div><p>The end.</div>",
        f'<div class="x1"><h1>Gazette</h1></div><div class="x2">{ARTICLE_HTML}</div><div class="x3"><p>{COMMENT_TEXT}</div>',
        f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div></div><div id="comments">{f"<p>{COMMENT_TEXT}" * 9}</div>',
        f'<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form><footer>{f"<p>{COMMENT_TEXT}" * 9}</footer>',
        f"<div><p>{COMMENT_TEXT}</p><button>Accept</button></div><div>{ARTICLE_HTML}</div>",
        f'{MENU_HTML}<div class="x1">{ARTICLE_HTML}</div>{MENU_HTML}<div class="x2">{f"<p>{COMMENT_TEXT}" * 9}</div>',
        f'<title>The wall</title><div class="x1">{ARTICLE_HTML}</div>{MENU_HTML}<div class="x2">{f"<p>{COMMENT_TEXT}" * 9}</div>',
        f'<div class="x1"><h1>Gazette</h1><p>{COMMENT_TEXT}</div>{MENU_HTML}<div class="x2">{ARTICLE_HTML.replace("h1", "h3")}</div>',
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_article(page) == ARTICLE_TEXT


def test_text_to_tag_ratio_alone_separates_content_from_markup():
    tag_heavy_html = "".join(
        f"<p><b>{word}</b> <i>{word}</i></p>" for word in COMMENT_TEXT.split() * 3
    )
    assert (
        extract_article(
            f"<div>{tag_heavy_html}</div><div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\tchips, &#163;5 &lt;b&gt;: un<b>believ</b>able <a href=x>value</a> "
    page += "<p><b>Caf&eacute;<br>open"
    assert (
        extract_article(page) == "Fish & chips, £5 <b>: unbelievable value\nCafé\nopen"
    )


def test_parses_pathological_markup_like_a_browser():
    assert (
        extract_article(f"<p>a&#{'9' * 10_000};b</p>" + '<a href="x' * 20_000)
        == "a\ufffdb"
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 7.0), 2) == pytest.approx([7, 7])
    assert gaussian_smooth(np.eye(15)[7], 1)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([9.0, 1, 2, 8, 1, 12])) == 8


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(tokens):
    text = extract_article("".join(tokens))
    assert text == text.strip()


def test_handles_null_empty_long_and_duplicate_pages_with_conflicting_columns(spark):
    long_page = "<div>" * 3000 + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (None, ARTICLE_HTML),
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (5, long_page),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, html string")
    ).withColumnRenamed("id", "text")
    expected = [
        ARTICLE_TEXT,
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df).select("page_id", "text")
        )
    ] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_handles_non_utf8_page(spark):
    page_df = spark.sql(
        "SELECT CAST(encode('<p>Café au lait', 'ISO-8859-1') AS STRING) AS html"
    )
    assert collect_sorted_rows(extract_main_text(page_df).select("text")) == [
        ("Caf\ufffd au lait",)
    ]
