"""Test main text extraction on handwritten page layouts and on the sample pages. All pages are synthetic."""

import html
import math
import random
import re

import pytest

from hazledger.llm import queries
from hazledger.llm.html_tree import Node
from hazledger.llm.main_text import (
    compute_composite_density,
    extract_pages,
    extract_main_text,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, read_sample_rows

A = generate_text("a", 60)
B = generate_text("b", 90)
C = generate_text("c", 40)
NOISE = generate_text("noise", 400)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">link {n}</a></li>' for n in range(8))
    + "</ul>"
)
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article><aside>{NOISE}</aside>"
    ),
    "unnamed": f"<div>{LINKS}</div><div>{C} x</div><div><h1>Title</h1>{BODY}</div><div><p>{A} y</p></div>",
    "headline apart": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>{C} x<tr><td>Imprint</table>",
    "long comments": f'<div><h1>Title</h1>{BODY}</div><div id="readerComments"><p>{NOISE}</p><p>{NOISE}</p></div>',
    "unnamed comments": f"<article><h1>Title</h1>{BODY}</article><div><p>{NOISE}</p><p>{NOISE}</p></div>",
    "furniture within": (
        f'<article><header><h1>Title</h1></header><p>{A}</p><div class="ad-slot">Buy</div><p>Short.<p>{B}'
        f"<form><label>Mail<input></label></form><div>{LINKS}</div><p hidden>x</p><p>{C}<footer>Tags</footer></article>"
    ),
    "split by an advert": (
        f'<div>{LINKS}</div><div><h1>Title</h1><div class="part"><p>{A}</p><p>Short.</p><p>{B}</p></div>'
        f'<div class="x">Buy</div><div class="part"><p>{C}</p></div></div>'
    ),
    "sections": f"{LINKS}<div><h1>Title</h1><section><p>{A}<p>Short.</section><section><p>{B}<p>{C}</section></div>",
    "dense list": f"<div>{LINKS}</div><div><h1>Title</h1><ul><li>{A}<li>Short.<li>{B}</ul><p>{C}</p></div>",
    "line breaks": f"<div>{LINKS}</div><div><h1>Title</h1>{A}<br><br>Short.<br> <br/>{B}<br><br>{C}</div>",
    "wrapped": f'<form><div class="has-sidebar"><div class="sidebar">{C}</div><div><h1>Title</h1>{BODY}</form>',
    "flat": f"<div>Site</div><div>{LINKS}</div><h1>Title</h1>{BODY}<div>Imprint</div>",
    "boxed paragraphs": f"{LINKS}<div><h1>Title</h1>"
    + "".join(f"<div><p>{p}</div>" for p in (A, "Short.", B, C)),
    "named parts": f'<div><div class="entry-header"><h1 id="related-work">Title</h1></div>{BODY}</div>{LINKS}',
    "articles as comments": f"<article><h1>Title</h1>{BODY}<section><article>{NOISE}</article></section></article>",
    "bare": f"<h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>let a='</p>'</script></head><body>"
    assert extract_main_text(head + LAYOUTS[layout]) == "\n".join(
        ["Title", A, "Short.", B, C]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b<b>c</b> <a href=x>d</a><br>e </p>", "a bc d e"),
        (
            "<p>&amp;amp; &lt;p&gt; &#233;&#x1F600; &nosuch; AT&T",
            "&amp; <p> é😀 &nosuch; AT&T",
        ),
        ("<P>a<!-- <p>hidden --> b < c<![odd[ x ]]></P></div>", "a b < c"),
        (
            '<pre>x <span class="comment"># y</span></pre><span class="ad">z</span>',
            "x # y",
        ),
        ('<p>cut off <a href="/x', "cut off"),
        ("<p>cut off</", "cut off"),
        ("<p>a</p><script>never closed <p>b", "a"),
        ("﻿plain text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        (f"<div>{LINKS}</div>", ""),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, text):
    assert extract_main_text(page) == text


def test_density_matches_formula_and_decreases_with_links():
    body = Node("body", chars=1000, link_chars=100)
    plain_node = Node("p", chars=200, tags=4)
    linked_node = Node("p", chars=200, tags=4, link_chars=50, link_tags=2)
    expected = (
        200
        / 4
        * math.log(200 / 50 * 4 / 2)
        / math.log(math.log(200 / 150 * 50 + 100 / 1000 * 200 + math.e))
    )
    assert (
        compute_composite_density(plain_node, body)
        > compute_composite_density(linked_node, body)
        == pytest.approx(expected)
    )


def test_handles_deeply_nested_long_and_fuzzed_pages():
    assert extract_main_text("<div><b>" * 20_000 + "deep") == "deep"
    assert extract_main_text("<p>word</p>" * 50_000) == "\n".join(["word"] * 50_000)
    rng, fragments = (
        random.Random(1),
        re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))
        + [
            "text ",
            "<",
            "&",
            "<!",
            "&#" + "9" * 5000,
        ]
        * 20,
    )
    for _ in range(2000):
        assert "\n\n" not in extract_main_text("".join(rng.choices(fragments, k=30)))


def test_handles_nulls_duplicates_and_empty_input(spark):
    columns = {
        "page_id": "bigint",
        "url": "string",
        "html": "string",
        "text": "string",
        "n_chars": "string",
    }
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>é😀</p>", "x", "y"),
        (2, "u", "<p>é😀</p>", "x", "y"),
    ]
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "é😀", 2),
        (2, "u", "é😀", 2),
    ]
    assert_rows_equal(extract_pages(make_df(spark, rows, **columns)), expected)
    assert extract_pages(make_df(spark, [], **columns)).collect() == []


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    def parse_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_sample_rows(sample_dir, "pages", ["page_id", "url", "html"])
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)
