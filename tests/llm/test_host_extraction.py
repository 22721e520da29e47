import html
import re
import time

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm.host_extraction import extract_main_text, find_consensus_paths
from topupwatch.llm.html_blocks import Page
from topupwatch.llm.queries import page_texts

STORY = prose("story", 60)
NOISE = prose("noise", 25)


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def extract_best_container_text(markup):
    page = Page(markup)
    return page.text_at(page.best_container().path)


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    rows = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page_id, markup in read_sample_column(sample_dir, "pages", "html").items():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (rows[page_id].text, rows.pop(page_id).n_chars) == (
            expected,
            len(expected),
        )
    assert not rows


def test_host_consensus_overrides_page_level_heuristic(spark):
    def render_page(post_id, story, teaser):
        return f'<div class="entry post-{post_id}"><p>{story}</div><div class="x"><p>{teaser}</div>'

    typical_pages = [
        (f"https://News.test/{n}", render_page(n, prose(n, 200), "Short."))
        for n in range(8)
    ]
    misleading_html = render_page(99, "Brief news.", STORY)
    outlier_pages = [
        ("http://news.test:80/99", misleading_html),
        ("http://other.test/99", misleading_html),
        ("http://news.test/about", f"<section><p>{STORY}</section>"),
    ]
    pages_df = pages(spark, outlier_pages + typical_pages)
    assert find_consensus_paths(pages_df).collect() == [
        ("news.test", ["body/div.entry.post-#"])
    ]
    rows = collect_by_id(extract_main_text(pages_df), "page_id")
    actual = [(rows[n].text, rows[n].by_consensus) for n in range(3)]
    assert actual == [("Brief news.", True), (STORY, False), (STORY, False)]


def test_empty_consensus_container_falls_back_to_next_path(spark):
    paths = spark.createDataFrame(
        [("a.test", ["body/div.one", "body/div.two"])], ["host", "paths"]
    )
    html_pages = [
        f'<div class="one"></div><div class="two">{text}</div>{NOISE}'
        for text in ("2", "")
    ]
    pages_df = pages(spark, [("a.test", markup) for markup in html_pages])
    rows = collect_by_id(extract_main_text(pages_df, paths), "page_id")
    assert [rows[n].text for n in range(2)] == ["2", ""]


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{article}</article>{furniture}</div>',
        '<div id="nav-layout"><div class="ad-free"><div>{article}</div>{furniture}</div></div>',
        '<main><article class="post comments-open">{article}{furniture}</article></main>',
        "<form>{furniture}<div>{article}</div></form>",
        "<form><aside><article>Teaser</article></aside><article>{article}</article></form>",
    ],
)
def test_finds_article_inside_boilerplate_like_container(layout):
    site_header = '<div class="header"><h1>Site</h1><p>Motto</div>'
    boilerplate = (
        f'<div class="sidebar">{NOISE}</div><div id="comments"><p>{STORY * 3}</div>'
    )
    markup = site_header + layout.format(
        article=f"<h1>Title</h1><p>{STORY}</p>", furniture=boilerplate
    )
    assert extract_best_container_text(markup) == f"Title {STORY}"


@pytest.mark.parametrize(
    "unmarked",
    [
        "<ul><li><a href=/>Home</a><li><div><a href=/about> About us </a></div></ul>",
        f"<section><h3>3 Comments</h3><div><article><p>{STORY * 3}</article></div></section>",
        f"<div><h2>Leave a reply</h2>{NOISE}</div>",
    ],
    ids=["menu", "comments", "reply box"],
)
def test_excludes_menus_and_comments_without_semantic_markup(unmarked):
    markup = f"<div><h1>Title</h1><p>{STORY}</p>{unmarked}<div>End.</div></div>"
    assert extract_best_container_text(markup) == f"Title {STORY} End."


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<article>See:<ul><li><a>One</a><li><a>Two</a></ul></article>",
            "See: One Two",
        ),
        (
            "<div>See:<ul><li><a>One</a> first<li><a>Two</a></ul></div>",
            "See: One first Two",
        ),
        (
            "<div><h1>Top</h1><p>Text<div><h2>Comments in C</h2></div>",
            "Top Text Comments in C",
        ),
        (
            "<p>a<p>b<div><h5>3 comments</h5><h1>Top</h1>Text</div>",
            "3 comments Top Text",
        ),
    ],
)
def test_preserves_content_resembling_menus_or_comments(markup, expected):
    assert extract_best_container_text(markup) == expected


def test_excludes_boilerplate_with_headings():
    comments = f'<section id="comments"><h1>Comments</h1><p>{STORY * 3}</section>'
    assert (
        extract_best_container_text(f"<article>Brief news.</article>{comments}")
        == "Brief news."
    )
    assert (
        extract_best_container_text(
            f'<div class="modal"><h1>Hello</h1>{STORY}</div><p>{STORY * 2}'
        )
        == STORY * 2
    )
    assert (
        extract_best_container_text('<div class="header"><h1>Site</h1><p>Motto</div>')
        == ""
    )
    assert (
        extract_best_container_text(
            f'<aside><div class="widget"><h1>About</h1>{STORY}</div></aside>'
        )
        == ""
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><ul><li>{NOISE}<li>Two</nav>",
        f"<header><p>{NOISE}</header>",
        f"<footer>{NOISE}</footer>",
        f"<aside><article>{NOISE}</article></aside>",
        f"<div class='cookie-notice'><div>{NOISE}</div>{NOISE}</div>",
        f"<DIV ID=topAd>{NOISE}</DIV>",
        f'<p class="sponsored">{NOISE}',
        f"<form><label>{NOISE}<input value='>'><textarea></form></textarea></form>",
        f'<section id="comments"><h2>Comments</h2><article><p>{STORY * 3}</article></section>',
        f"<noframes>{NOISE}</noframes><datalist><option>{NOISE}</datalist>",
        f'<div role="navigation">{NOISE}</div>',
        f'<table><tr class="comment"><td>{NOISE}</table>',
        '<p> <a class="share-link">Share</a> <a class="reply">Reply</a></p>',
        f'<div style="display: none">{NOISE}</div><span hidden>{NOISE}</span>',
        '<script>var end = "</article>";</script><style>p > b {}</style><!-- <p>no</p> -->',
    ],
)
def test_excludes_boilerplate_inside_and_around_article(furniture):
    article = f"<article><h1>Title</h1>{furniture}<p>{STORY}</p></article>"
    markup = (
        f'<body class="has-sidebar nav-open">{furniture}{article}{furniture}</body>'
    )
    assert extract_best_container_text(markup) == f"Title {STORY}"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>un<b>brok</b>en<br>line<p>next", "unbroken line next"),
        ("&lt;b&gt; &amp;amp; &#x263A;", "<b> &amp; ☺"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        (
            "<title>No</title><p> 1 < 2\n\tor  <a href='x>y'>3</a> > 2 </i></div>",
            "1 < 2 or 3 > 2",
        ),
        (
            "<form><article><header><h1>Top</h1>By me</header>Text</article></form>",
            "Top Text",
        ),
        (
            "<main><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></main>",
            "a b c d e",
        ),
        ("<article><p>Cut off <a href='", "Cut off"),
        ('<pre><span class="comment"># one</span>\nx = 1</pre>', "# one x = 1"),
        (
            '<main><table><tr class="header"><th>Year<tr><td>2020</table></main>',
            "Year 2020",
        ),
        (
            '<p>Now <b class="share-price">12</b>.<span class="ad"> Buy!</span>',
            "Now 12.",
        ),
        (
            "<main><header><h1>Top</h1><nav><h2>Go</h2></nav></header>Text</main>",
            "Top Text",
        ),
    ],
    ids=lambda text: text[:20],
)
def test_handles_block_elements_entities_and_malformed_html(markup, expected):
    assert extract_best_container_text(markup) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "</p>", "<a b='", "<!--", "<", "<script", "&"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_best_container_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_nulls_long_pages_duplicates_and_conflicting_columns(spark):
    long_text = prose("long", 200_000)
    input_rows = [(None, text) for text in EDGE_CASE_TEXTS[:6]] + [
        ("a.test", f"<main>{long_text}</main>")
    ] * 2
    pages_df = add_conflicting_columns(
        pages(spark, input_rows), "text", "host", "paths", "page"
    )
    rows = collect_by_id(extract_main_text(pages_df), "page_id")
    assert [rows[n].text for n in range(8)] == [
        "",
        "",
        "",
        "",
        "one",
        "Two WORDS",
        long_text,
        long_text,
    ]
    assert {(row.host, row.paths, row.page) for row in rows.values()} == {("mine",) * 3}


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
