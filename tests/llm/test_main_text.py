import html
import re
import time

import pytest

from feedhouse.llm import queries
from feedhouse.llm.main_text import LineBlockConfig, extract_main_text
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

main_text = LineBlockConfig().main_text

FIRST = generate_text(60, 1)
SECOND = generate_text(80, 2)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>No.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nNo.\n{SECOND}\nEnd."
LINKS = "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(40))


def test_text_density_finds_article_without_semantic_markup():
    page = (
        f"<div><ul>{LINKS}</ul></div><div>We value your privacy.</div><div>{ARTICLE_HTML}</div>"
        f"<div><p>Popular now</p><ul>{LINKS}</ul></div><div>All rights reserved.</div>"
    )
    assert main_text(page) == ARTICLE_TEXT


def test_extracts_article_from_table_layout():
    page = f"<table><tr><td>Welcome<br>Log in<td>{ARTICLE_HTML}<td>Buy now</table>"
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "mark",
    [
        'role="main"',
        "ROLE=article",
        'itemscope itemtype="https://schema.org/NewsArticle"',
    ],
)
def test_semantic_attributes_identify_article(mark):
    teaser = f"<div><p>{generate_text(300, 3)}</p></div>"
    assert (
        main_text(f"{teaser}<div {mark}>{ARTICLE_HTML}</div>{teaser}") == ARTICLE_TEXT
    )
    assert (
        main_text(f"<form>Search<div {mark}>{ARTICLE_HTML}</div></form>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "title", ["Comments", "12 responses", "Kommentare (3)", "Leave a reply"]
)
def test_removes_comment_section_identified_only_by_heading(title):
    comments = f"<div><h3>{title}</h3><div><p>{generate_text(400, 3)}</p></div></div>"
    assert (
        main_text(f"<div>{title}</div><div>{ARTICLE_HTML}</div>{comments}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "layout", ["<div>{}{}</div>", "<article>{}<div>{}</div></article>"]
)
def test_keeps_article_section_titled_comments(layout):
    page = layout.format(ARTICLE_HTML, f"<h2>Comments</h2><p>{FIRST}</p>")
    assert main_text(page) == f"{ARTICLE_TEXT}\nComments\n{FIRST}"


def test_keeps_short_blocks_between_dense_blocks():
    page = f"<div>Hello</div><div>{FIRST}</div><div>No.</div><div>{SECOND}</div><div>Bye</div>"
    assert main_text(page) == f"{FIRST}\nNo.\n{SECOND}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article><h2>Teaser</h2>{}</article></aside>",
        "<footer><p>{}</footer>",
        "<form><label>Name</label><textarea>{}</textarea></form>",
        '<div class="cookie-notice">{}</div>',
        "<div id=adSlot1><div>{}</div></div>",
        '<section id="comments"><article><p>{}</p></article></section>',
        '<div style="display: none">{}</div>',
        "<p hidden>{}",
        "<script>if (a<b) write('</p>{}')</script>",
        "<STYLE>/* {} */</STYLE >",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_regardless_of_length_and_position(furniture, wrapper):
    boilerplate = furniture.format(generate_text(500, 3))
    article = ARTICLE_HTML.replace("<p>End.", f"{boilerplate}<p>End.")
    assert (
        main_text(f"{boilerplate}<{wrapper}>{article}</{wrapper}>{boilerplate}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp; b&nbsp;&lt;p&gt; &#x1F642;&eacute; &amp;lt;</p>",
            "a & b <p> 🙂é &lt;",
        ),
        ("<p>  in<b>line</b>\n\t <i>marks </i></p><p>a<br>b", "inline marks\na\nb"),
        ('<p title="a > b">1 < 2 and 3 > 2</p>', "1 < 2 and 3 > 2"),
        (
            "<header>Site</header><article><header><h1>Hi</h1></header>Yo</article>",
            "Hi\nYo",
        ),
        ('<article><p>See</p><p><a href="/">this</a></p></article>', "See\nthis"),
        (
            '<form><div class="sidebar-layout"><main><p>Wrapped</p></main></div></form>',
            "Wrapped",
        ),
        ('<div class="has-sidebar"><p>Stated</p></div>', "Stated"),
        ('<article><p>Cut off <a href="/x', "Cut off"),
        (
            '<div id="header">Site</div><div class="post-header"><h1>Hi</h1></div>Yo',
            "Hi\nYo",
        ),
        (
            '<a name="top"><h2 id="related-work">Related work</h2>None',
            "Related work\nNone",
        ),
        ("Just text", "Just text"),
        (f"<title>Only furniture</title><ul>{LINKS}</ul>", ""),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>", "</p>", "<b></i>", "&#9", "9"]
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 3


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = generate_text(100_000, 4)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, f"<p>{long_text}"),
    ]
    pages_df = add_conflicting_columns(table(spark, rows, "page_id long, html string"))
    result_df = extract_main_text(pages_df)
    assert result_df.columns == [*pages_df.columns, "text"]
    assert_same_rows(
        result_df.select("page_id", "text"),
        [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, long_text)],
    )
    assert extract_main_text(result_df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark):
    def build_expected_row(page_id, url, page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page_id, url, text, len(text)

    rows = read_sample_rows("pages", "page_id", "url", "html", scale="sf0.1")
    assert_same_rows(
        queries.page_texts(spark, sample_dir("sf0.1")),
        [build_expected_row(*r) for r in rows],
    )
