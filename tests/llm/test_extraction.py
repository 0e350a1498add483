"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtide.llm.extraction import extract_text, extract_main_text
from tests.builders import make_df, values
from tests.llm.corpus import prose, with_conflicting_columns

FIRST = prose(1, 50)
SECOND = prose(2, 70)
OTHER = prose(3, 45)
BODY = f"<p>{FIRST}<h2>Part two</h2><p>Short<ul><li>one<li>two</ul><blockquote><p>A quote</blockquote><p>{SECOND}</p>"
ARTICLE = "\n".join(
    ["Title", FIRST, "Part two", "Short", "one", "two", "A quote", SECOND]
)
LINKS = "<ul>" + '<li><a href="/">Another page, worth a look.</a></li>' * 30 + "</ul>"
COMMENTS_HTML = f"<div class=k><b>Ann</b><p>{OTHER}</p></div>" * 9
HTML_FRAGMENTS = [
    *"<>/=\"'& x",
    "<p",
    "</p>",
    "<div>",
    "<!--",
    "<script>",
    "<a href>",
    "<td>",
    "<h1>",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>"
    f"<div>{BODY}</div><aside>{OTHER}</aside><form><p>{OTHER}</form></article>{COMMENTS_HTML}</main><footer>{OTHER}</footer>",
    "named": f'<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class=post><h1>Title</h1>{BODY}'
    f'<div class="ad-slot">{OTHER}</div></div><div class=sidebar>{OTHER}</div><div id=comments>{COMMENTS_HTML}</div></div>',
    "unnamed": f"<div class=a>{LINKS}</div><div class=b><p>{OTHER}</div><div class=c><div class=d><h1>Title</h1>{BODY}"
    f"</div><div class=e><h3>Talk</h3>{COMMENTS_HTML}</div><div class=f>{LINKS}<p>{OTHER}</div></div><div>{OTHER}</div>",
    "table": f"<table><tr><td class=a>{LINKS}<td class=b><h1>Title</h1>{BODY}<td class=c>{OTHER}<tr><td>© Us</table>",
    "two headlines": f"<div class=a><div><h1>Site</h1><p>{OTHER}</div></div><div class='b no-ads'><h1>Title</h1>"
    f"{BODY.replace('<h2>', '<div><h2>')}</div></div><div class=c>{COMMENTS_HTML}</div>",
    "headline outside": f"<div><article><p>A teaser.</article></div><h1>Title</h1><article>{BODY}</article>"
    f"<div><p>{OTHER * 9}</div>",
    "form": f"<form><div class=a>{LINKS}</div><div class=b><h1>Title</h1><div>{BODY}</div></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


def test_density_ratios_find_article_without_semantic_markup():
    page = f"<div class=a>{LINKS}</div><div class=b>{BODY}</div><div class=c>{COMMENTS_HTML}</div><div>Imprint</div>"
    assert extract_main_text(page) == ARTICLE.removeprefix("Title\n")


def test_strips_markup_and_decodes_entities():
    page = """<article><P title="a > b">x &lt; y &amp;amp; <b>z</b>ed &#233;\n\t1 < 2<!-- <p>no -->
        <span hidden>no</span><script>var no = "</p>"</SCRIPT><style>p {}</style>
        <button>no</button><br>next <a href=/>link</a>."""
    assert extract_main_text(page) == "x < y &amp; zed é 1 < 2\nnext link."


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages():
    nested_page = "<div>" * 20_000 + "Deep 😀"
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = enumerate(
        [
            None,
            "",
            f"<nav>{LINKS}</nav>",
            "plain",
            "plain",
            nested_page,
            long_page,
            "&#" + "9" * 5000,
        ]
    )
    result = extract_text(
        with_conflicting_columns(
            make_df("page_id long, html string", rows), "text", "n_chars"
        )
    )
    expected_texts = [
        "",
        "",
        "",
        "plain",
        "plain",
        "Deep 😀",
        "\n".join([FIRST] * 5000),
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert values(result, "text", "n_chars", by="page_id") == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_text(make_df("html string", [])).isEmpty()
