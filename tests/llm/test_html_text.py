"""Tests for article extraction and boilerplate removal, with and without semantic markup. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal
from tidewatch.llm.html_text import (
    find_cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tidewatch.llm.queries import page_texts

FIRST, SECOND, OTHER = (generate_text(random.Random(seed), 80) for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
ARTICLE = "\n\n".join(["Title", FIRST, "Short.", "More", "one", "two", SECOND, "End."])
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)

LAYOUTS = {
    "bare": BODY,
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
    "no hints": f"<div>Site</div><div>{MENU}</div><div>{BODY}</div><div>{MENU}<p>Buy now</p></div><div>© Us</div>",
    "table": f"<table><tr><td>{MENU}<p>Log in</p></td><td>{BODY}</td></tr><tr><td>{MENU}© Us</td></tr></table>",
    "comments": f'<div class="post has-comments">{BODY}</div><div id="comments"><article><p>{OTHER * 5}</article></div>',
    "inside": f'<main><div id="cookieBox">{OTHER}</div>{BODY}<form><p>{OTHER}</form>{MENU}<footer>x</footer>',
    "wrapped": f'<form><div class="sidebar-layout"><article>{BODY}</article><div>{OTHER}</div></div></form>',
    "unseen": f'<title>x</title><script>"<p>x</p>"</script><!-- x --><p hidden>{OTHER}</p>{BODY}<style>p{{}}</style>',
    "unnamed comments": f"<main><article>{BODY}<article><p>{OTHER}</article></article><article><p>{OTHER * 3}",
    "title apart": "<main>" + BODY.replace("</h1>", "</h1><article>"),
    "named header": "<article>"
    + BODY.replace(
        "<h1>Title</h1>", '<div class="post-header"><h1>Title</h1>By us</div>'
    ),
    "own header": "<article>"
    + BODY.replace("<h1>Title</h1>", "<header><h1>Title</h1><p>By us</p></header>"),
    "all in a form": f'<form><div class="menu">{MENU}</div><div>{BODY}</div><div class="sidebar">{OTHER}</div></form>',
    "named wrapper": f'<div class="header"><h1>Site</h1></div><div class="page sidebar-right"><div>{BODY}</div></div>',
    "long comments": f'<div>{BODY}</div><div id="comments"><h1>Comments</h1><p>{OTHER * 9}</div>',
    "headed comments": f"<main>{BODY}<section><h2>12 Comments</h2><div><p>{OTHER}</div></section></main>",
    "labelled": f'<main>{BODY}<div aria-label="Advertisement"><p>Buy</div><div itemprop="comment"><p>{OTHER}</div>',
    "wordy label": f'<main><div aria-label="How to share a cookie">{BODY}</div></main>',
    "inline adverts": f'<article>{BODY}</p><ins class="ad">Buy now</ins><span class="advert">Sale</span></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp; b&nbsp;&#x1F600;\n\t&lt;c&gt; </p>", "a &amp; b 😀 <c>"),
        (
            "<p>in<b>line</b> and<br>broken, <a href=x>linked</a> too",
            "inline and broken, linked too",
        ),
        ("<p><b>open<p>on", "open\n\non"),
        ("<p>one<span hidden>unseen<p hidden>unseen<p>two", "one\n\ntwo"),
        ("<p>one<noscript><p>unseen</p></noscript> two", "one two"),
        ('<pre>x = 1 <span class="comment"># why</span></pre>', "x = 1 # why"),
        (
            f"<main><p>{FIRST}<h2>Comments</h2><p>{SECOND}",
            f"{FIRST}\n\nComments\n\n{SECOND}",
        ),
        ("just text", "just text"),
        ("<![if x]><![oops]><p>kept</p></div></b>", "kept"),
        (f"<nav>{MENU}</nav><article></article><footer>{OTHER}</footer>", ""),
        (f"<div>{FIRST}</div><div>{SECOND}</div>", f"{FIRST}\n\n{SECOND}"),
        ("<p>cut off" + "<a " * 50_000, "cut off"),
        ("<p>cut off" + "<!--" * 50_000, "cut off"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>{FIRST}" * 5000, "\n\n".join([FIRST] * 5000)),
    ],
    ids=lambda text: text[:16],
)
def test_extracts_block_text(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("paragraphs", [1, 4, 40])
@pytest.mark.parametrize(
    "layout",
    [
        "{}",
        f"<div>{{}}</div><div><p>{OTHER}</div>",
        f"{{}}<div><h3>Elsewhere</h3><p>{OTHER}</div>",
    ],
    ids=["alone", "wrapped", "teaser"],
)
def test_keeps_lead_and_body_with_different_css_classes(layout, paragraphs):
    article = f'<h1>Title</h1><div class="lead"><p>{FIRST}</div><div class="body">{f"<p>{SECOND}" * paragraphs}</div>'
    assert extract_page_text(layout.format(article)) == "\n\n".join(
        ["Title", FIRST, *[SECOND] * paragraphs]
    )


@pytest.mark.parametrize(
    "gap", ['<div class="ad">Buy now</div>', '<div><a href="/print">Print</a></div>']
)
def test_keeps_body_separated_from_lead_by_boilerplate_and_heading(gap):
    body = f'<div class="body"><h2>More</h2>{f"<p>{SECOND}" * 4}</div>'
    blocks = extract_page_text(
        f'<h1>Title</h1><div class="lead"><p>{FIRST}</div>{gap}{body}'
    ).split("\n\n")
    assert blocks == ["Title", FIRST, "More", *[SECOND] * 4]


def generate_page(rng: random.Random) -> tuple[str, str]:
    """Return the HTML and expected article text of a page of non-semantic divs with a notice, teasers and comments."""

    def render_div(css_class: str, content: str) -> str:
        return f'<div class="{css_class}">{content}</div>'

    def render_paragraphs(texts: list[str]) -> str:
        return "".join(f"<p>{text}</p>" for text in texts)

    def generate_words(max_words: int) -> str:
        return generate_text(rng, rng.randint(1, max_words))

    title = generate_words(8)
    texts = [
        generate_text(rng, 30),
        *(generate_words(rng.choice([5, 120])) for _ in range(rng.randrange(9))),
    ]
    bodies = [
        render_paragraphs(texts),
        render_div("k", render_paragraphs(texts)),
        render_div("k", render_paragraphs(texts[:2]))
        + render_div("k", render_paragraphs(texts[2:])),
        "".join(render_div("k", text) for text in texts),
    ]
    comments = (
        render_div(
            "c",
            f"<a href=u>{generate_words(2)}</a>{render_paragraphs([generate_words(60)])}",
        )
        for _ in range(rng.randrange(6))
    )
    parts = [
        render_div("a", f"<a href=/>{generate_words(2)}</a>{MENU}"),
        render_div(
            "b", f"{render_paragraphs([generate_words(30)])}<button>OK</button>"
        ),
        render_div("m", f"<h1>{title}</h1>{rng.choice(bodies)}"),
        render_div("d", f"<h3>{generate_words(2)}</h3>{''.join(comments)}"),
        render_div(
            "e",
            f"<h3>{generate_words(2)}</h3>{render_paragraphs([generate_words(25)])}{MENU}",
        ),
        render_div("f", generate_words(20)),
    ]
    return "".join(parts), "\n\n".join([title, *texts])


def test_extracts_articles_without_semantic_markup():
    pages = [generate_page(random.Random(seed)) for seed in range(500)]
    assert sum(
        extract_page_text(page) == article for page, article in pages
    ) >= 0.98 * len(pages)


def test_handles_random_malformed_html():
    rng = random.Random(0)
    fragments = "<p> </p> <li> <td> </tr> <table> <a/href> </a> <script> </script> <!-- <![ <? &# < > x <main> <h1>".split()
    for _ in range(3000):
        text = extract_page_text("".join(rng.choices(fragments, k=12)))
        assert text == text.strip()


def test_smoothing_and_threshold():
    assert gaussian_smooth(np.full(4, 3.0), 2) == pytest.approx([3] * 4)
    assert gaussian_smooth(np.array([0, 0, 0, 0, 1.0, 0, 0, 0, 0]), 1)[
        3:6
    ] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)
    assert find_cluster_threshold(np.array([1, 2, 90, 1, 200, 120.0])) == 90
    assert find_cluster_threshold(np.full(5, 7.0)) == 7


def test_query_extracts_articles_from_sample_pages(spark, stored_data):
    expected = []
    for page in pq.read_table(stored_data / "sf0.01/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", x)).split())
                    for x in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, str(stored_data / "sf0.01")), expected)


def test_extracts_sample_articles_using_only_tag_ratios(stored_data):
    pages = pq.read_table(stored_data / "sf0.01/pages.parquet")["html"].to_pylist()
    stripped_pages = (
        re.sub("<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert sum(
        extract_page_text(original) == extract_page_text(stripped)
        for original, stripped in zip(pages, stripped_pages)
    ) >= 0.98 * len(pages)


def test_edge_case_rows(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [
        (None, None, "<p>a", "x"),
        (1, "u", None, "x"),
        (2, "u", "", "x"),
        (3, "u", "b", "x"),
        (3, "u", "b", "x"),
    ]
    expected = [
        (None, None, "a"),
        (1, "u", ""),
        (2, "u", ""),
        (3, "u", "b"),
        (3, "u", "b"),
    ]
    assert_rows_equal(
        extract_main_text(with_conflicting_columns(table(spark, schema, rows))),
        expected,
    )
    assert_rows_equal(extract_main_text(table(spark, schema, [])), [])
