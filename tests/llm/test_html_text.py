"""Tests for extracting the main text from HTML. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_rows
from tollgate.llm import queries
from tollgate.llm.html_text import extract_main_text, main_text

A = random_text(1, 70)
B = random_text(2, 50)
C = random_text(3, 60)
OTHER = random_text(4, 25)
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(8))
STORY = f"<p>{A}<p>{B}</p><p>Short.</p><p>{C}</p>"
COMMENT = f'<div class="k"><div><a href="/u">ann</a> today</div><p>{OTHER}</p></div>'
FRAGMENTS = '< > </ <p> <td> <li> <a <! <![ <!-- --> &# & " x <div> </div>'.split()

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>"
        f"<header><h1>Title</h1></header>{STORY}<footer>{OTHER}</footer></article>"
        f'<section id="comments">{f"<article><p>{OTHER * 9}</p></article>" * 9}</section></main>'
        f"<aside>{OTHER}</aside><form><p>{OTHER}</p></form>"
    ),
    "classes": (
        f'<div class="cookieNotice">{OTHER}</div><div class="page with-sidebar"><div class="post">'
        f'<h1>Title</h1><p>{A}</p><div class="ad-slot">{OTHER}</div><p>{B}</p><p>Short.</p>'
        f'<p>{C}</p></div><div id="sidebar"><p>{OTHER}</p></div></div>'
    ),
    "nameless": (
        f'<div class="a"><ul>{LINKS}</ul></div><div class="b">{OTHER}</div><div class="c">'
        f'<h1>Title</h1><div class="d">{STORY}<ul>{LINKS}</ul></div><div class="e">{COMMENT * 4}'
        f'</div></div><div class="f"><p>{OTHER}</p><ul>{LINKS}</ul></div>'
    ),
    "table": (
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br><br>{B}<br>Short.<br>{C}"
        f"<tr><td>{OTHER}</table>"
    ),
    "split": (
        f'<ul>{LINKS}</ul><div><h1>Title</h1><div class="t"><p>{A}</p><p>{B}</p></div>'
        f'<div class="u">{OTHER}</div><div class="t"><p>Short.</p><p>{C}</p></div></div>'
    ),
    "sections": (
        f"<ul>{LINKS}</ul><article><h1>Title</h1><section><p>{A}</p><blockquote>{B}</blockquote>"
        f"</section><section><h2>Short.</h2></section><ul><li>{C}</ul></article><div>{OTHER}</div>"
    ),
    "lead": f"<div><div><h1>Title</h1><p>{A}</div><div><p>{B}<p>Short.<p>{C}</div></div>",
    "in a form": f"<form><ul>{LINKS}</ul><div><h1>Title</h1>{STORY}</div><div>{OTHER}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        '<head><title>Tab</title><style>p{}</style><script>a="</p><p>b"</script></head>'
    )
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n") == ["Title", A, B, "Short.", C]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a\n\t b&nbsp;&amp;&#233;&#x1F642; &lt;p&gt; </p>", "a b &é🙂 <p>"),
        ('<p>un<b>bro</b>ken <a href="/x">link</a>.</p>', "unbroken link."),
        ("<div><p><b>open<br><p>next</div>", "open\nnext"),
        (
            '<p>seen<span hidden>a</span><i style="display: none">b</i><!-- c --></p>',
            "seen",
        ),
        ('<p>cut off</p><div class="x', "cut off"),
        ("<p>a<![odd[b]]></p></span></div>", "a"),
        ('<div class="x3ad9f has-sidebar"><p>a</p><p class="ad2 top">b</p></div>', "a"),
        (
            f"<div>{OTHER}</div><div><h1>Title</h1><p>{B}</p></div><div>{OTHER}</div>",
            f"Title\n{B}",
        ),
        (
            f"<div><div><h1>T</h1><p>{OTHER}</p></div><div>{COMMENT * 9}</div></div>",
            f"T\n{OTHER}",
        ),
        (f"<div><div>{A}</div><div>b</div></div>", f"{A}\nb"),
        ("plain 1 < 2", "plain 1 < 2"),
        (f"<nav><ul>{LINKS}</ul></nav><footer>{OTHER}</footer>", ""),
        (f"<div><ul>{LINKS}</ul></div>", ""),
    ],
)
def test_extracts_text_from_valid_and_malformed_markup(page, text):
    assert main_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<div>{f'<p>{B}</p>' * 20_000}</div>") == "\n".join([B] * 20_000)
    assert main_text("<div><span>" * 20_000 + A) == A


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_no_errors_or_blank_lines(parts):
    assert "\n\n" not in main_text("".join(parts))


def test_extracts_articles_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for page_id, url, page in collect_rows(
        spark.read.parquet(f"{data_dir}/pages.parquet")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    texts_df = queries.page_texts(spark, data_dir)
    assert collect_rows(texts_df) == expected
    assert "Exchange" not in get_physical_plan(texts_df)


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (None, "<p>a", "old"),
        (1, None, "old"),
        (2, "", None),
        *[(3, "b", "old")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, html string, text string")
    )
    actual = collect_rows(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(None, "a"), (1, ""), (2, ""), (3, "b"), (3, "b")]
    assert extract_main_text(pages_df.limit(0)).count() == 0
