import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwake.llm.html_text import (
    composite_density,
    extract_main_text,
    html_to_main_text,
)
from shopwake.llm.queries import page_main_texts
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import create_df, generate_text, with_clashing_columns

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 300)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "classes": f'<div class="site-header">Site</div><div class="cookieNotice">{NOISE}</div><div id="post">{ARTICLE_HTML}</div>'
    f'<div id="comments"><article><p>{NOISE}</p><p>{NOISE}</p></article></div>',
    "blog": '<div class="post tag-cookies has-comments"><div class="post-header"><h1>Title</h1></div>'
    f'<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div><ol class="comment-list"><li>{NOISE}</ol>',
    "no hints": f'<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>(c) <a href="/">Site</a></div>',
    "no hints, long notice": f"<div>{NAV_LINKS_HTML}</div><div>{generate_text(4, 30)}</div><div>{ARTICLE_HTML}</div><div>{generate_text(5, 20)}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/a>Imprint</a></table>",
    "bare body": f"{NAV_LINKS_HTML}{ARTICLE_HTML}",
    "wrapped in a form": f'<form><div class="sidebar-layout"><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></div></form>',
    "furniture inside": f'<article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad">{NOISE}</div><p>Short.'
    f"<span hidden>x</span></p><form><p>Sign up</p><button>Go</button></form><p>{SECOND}</p><footer>Tags</footer>"
    "</article>",
    "sections": f"<div>{generate_text(6, 25)}</div><article><h1>Title</h1><section><p>{FIRST}</p></section><section>Short."
    f"</section><section><p>{SECOND}</p></section></article>",
    "two containers": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>Title</h1><p>{FIRST}</p></div></div><div>{NAV_LINKS_HTML}</div>"
    f"<div><div><p>Short.</p><p>{SECOND}</p></div></div>",
    "headline outside": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1>"
    f"<div><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>var end = "</p>";</script></head>'
    assert (
        html_to_main_text(
            f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600;</p>", "a &amp; <b> é😀"),
        ("<p> a \n\t b<i>c</i> <a href=/x>d</a> </p><p> </p>", "a bc d"),
        (
            "<p><b>never closed<br><p>next<ul><li>one<li>two</ul>tail",
            "never closed\nnext\none\ntwo\ntail",
        ),
        ("<article><p><a href=/x>only a link</a></p></article>", "only a link"),
        ("plain < text <", "plain < text <"),
        pytest.param("<p>kept" + "<a " * 50_000, "kept", id="endless tag"),
        pytest.param("<p>kept" + "<!--" * 50_000, "kept", id="endless comment"),
        pytest.param(f"a&#{'9' * 5000};b &", "a\ufffdb &", id="endless number"),
        ("</div></p><![odd]>kept<script>cut off", "kept"),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
    ],
)
def test_handles_block_elements_entities_and_malformed_markup(markup, text):
    assert html_to_main_text(markup) == text


def test_density_matches_formula_and_decreases_with_links():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, base)
    )
    no_links, some_links, all_links = (
        composite_density(100, 4, *link_stats, 0.3)
        for link_stats in ((0, 0), (20, 2), (100, 4))
    )
    assert no_links > some_links > all_links


HTML_FRAGMENTS = "<p> </p> <li> <ul> </ul> <td> <tr> <table> <div> </div> <nav> <article> <h1> <a href=x> <svg> <! <![ < & word"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in html_to_main_text(" ".join(fragments)).splitlines()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(page_main_texts(spark, str(data_root / "sf0.1"))) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    schema = "page_id bigint, html string, text int"
    long_text = generate_text(9, 200_000)
    rows = [
        (None, "<p>a"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "<div>" * 5000 + "deep"),
        (4, f"<p>{long_text}"),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(create_df(spark, schema, rows))
    )
    assert to_sorted_tuples(extracted_df, "page_id", "text") == [
        (None, "a"),
        (1, ""),
        (2, ""),
        (2, ""),
        (3, "deep"),
        (4, long_text),
    ]
    assert to_sorted_tuples(extract_main_text(create_df(spark, schema, []))) == []
