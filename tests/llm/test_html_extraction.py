"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.html_extraction import extract_main_text
from ledgerloom.llm.html_page import Page
from ledgerloom.llm.queries import page_main_texts
from tests.llm.support import with_conflicting_columns, without_broadcasts
from tests.support import (
    read_feed_rows,
    get_sample_data_dir,
    create_df,
    sort_rows,
    rows_of,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "Much more text than the article has. " * 20
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(5))
TAGS = "a article b div form h1 header li main nav p script table td".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}" for tag in TAGS for slash in ("", "/")),
    *">>>\"'=",
    "<!--",
    "&#9999999",
]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<article><h1>A &amp; B</h1><p>x&#233;y &lt;b&gt;\n\t z<p>one<br>two</article>",
            "A & B xéy <b> z one two",
        ),
        (
            "<p>un<b>bro</b>ken <a href='a>b'>link</a></p><P>1 < 2</P>",
            "unbroken link 1 < 2",
        ),
        (
            '<title>T</title><script>t="</p><p>no";</script><style>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        (
            f"<header>{LONG_TEXT}</header><nav>{LONG_TEXT}</nav><main>Text.</main><aside>{LONG_TEXT}<footer>x",
            "Text.",
        ),
        (
            f'<div class="post">Text.</div><div id="comments"><article>{LONG_TEXT}</article></div>',
            "Text.",
        ),
        (
            '<article>One.<div class="ad-1">Buy</div><form>Go</form><p hidden>no</p>Two.</article>',
            "One. Two.",
        ),
        (
            f'<div class="cookieNotice">{LONG_TEXT}</div><div><ul>{LINKS}</ul><p>Text.</div>',
            "Text.",
        ),
        (
            '<form><div class="sidebar-layout"><main><p>Text.</main></div></form>',
            "Text.",
        ),
        ('<div class="page has-sidebar"><p class="lead shadow">Text.</div>', "Text."),
        (
            f"<article><h1>Title</h1><section>Short.</section><div>{LONG_TEXT}</div></article>",
            f"Title Short. {LONG_TEXT.strip()}",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></article>",
            "one two a b c",
        ),
        (f"<nav>{LINKS}</nav><footer>Only furniture</footer>", ""),
        (
            f'<form id="all"><ul>{LINKS}</ul><div class="content">Text.</div></form>',
            "Text.",
        ),
        (
            f'<div class="page sidebar-left"><div id="post">Text.</div><div id="sidebar">{LONG_TEXT}',
            "Text.",
        ),
        (
            '<article class="post comments-open"><h2>Title</h2>Text.</article>',
            "Title Text.",
        ),
        (
            f'<div id="post">Text.</div><div class="sidebar-wrap"><div class="text">{LONG_TEXT}',
            "Text.",
        ),
        (
            '<div>The whole text.<form><div class="text">Sign up</div></form>',
            "The whole text.",
        ),
        (
            f'<div class="comments-wrap"><div class="content">{LONG_TEXT}</div></div>',
            "",
        ),
        (
            "<article><header><h1>Title</h1></header>Text.<footer>Tags</footer>",
            "Title Text.",
        ),
        (
            "<div><div class=a><h1>Title</h1><div class=b>The story of the day.</div></div>"
            "<div class=c><div>A reader writes at length.</div></div></div>",
            "Title The story of the day.",
        ),
        (
            f'<div class="menu-open"><article><div><h1>Title</h1>{LONG_TEXT}</div>End.</article></div>',
            f"Title {LONG_TEXT}End.",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        ('</div></p>stray<a href="cut off', "stray"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).extract()[0] == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(markup):
    text, _ = Page(markup).extract(["body>div"])
    assert text == " ".join(text.split())


def test_host_consensus_overrides_page_heuristic(spark):
    def make_page(class_suffix, article, teaser="Read on."):
        return f'<div class="c{class_suffix} left"><p>{article}</div><div class="right"><p>{teaser}</div>'

    misleading_page = make_page(9, "A short story.", LONG_TEXT)
    rows = [(i, f"https://news.test/{i}", make_page(i, LONG_TEXT)) for i in range(5)]
    rows += [
        (5, "https://NEWS.test/5", misleading_page),
        (6, "https://alone.test/", misleading_page),
        (7, "https://news.test/other", "<section>Another template.</section>"),
    ]
    result_df = extract_main_text(
        create_df(without_broadcasts(spark), rows, PAGE_SCHEMA)
    ).filter("page_id > 4")
    assert rows_of(result_df, "page_id", "text", "path", "by_consensus") == [
        (5, "A short story.", "body>div.*.left", True),
        (6, LONG_TEXT.strip(), "body>div.right", False),
        (7, "Another template.", "body>section", False),
    ]


def test_extracts_article_instead_of_teaser_for_every_host_template(spark):
    def make_common_page(article, sidebar):
        return (
            f'<div class="left">{article}</div><div class="right">{sidebar}</div>',
            article.strip(),
        )

    def make_rare_page(css_class):
        return (
            f'<div class="left">Read on.</div><div class="{css_class}">{LONG_TEXT}</div>',
            LONG_TEXT.strip(),
        )

    pages = [make_common_page(LONG_TEXT, "Read on.")] * 30 + [
        make_common_page("A short story.", LONG_TEXT)
    ] * 2
    pages += [
        make_rare_page(css_class) for css_class in ("essay", "recipe", "letter", "poem")
    ] * 2
    rows = [
        (i, f"https://news.test/{i}", markup) for i, (markup, _) in enumerate(pages)
    ]
    result_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA))
    assert rows_of(result_df, "page_id", "text", "by_consensus") == [
        (i, text, True) for i, (_, text) in enumerate(pages)
    ]


@pytest.mark.parametrize("filling", ["", "&nbsp;", "<nav>Home</nav>"])
def test_skips_consensus_container_without_text(filling):
    page = Page(f"<div>{filling}</div><section>The story of the day.</section>")
    assert page.extract(["body>div"]) == ("The story of the day.", "body>section")


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in read_feed_rows(get_sample_data_dir("sf0.01"), "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert [
        row[:4]
        for row in rows_of(page_main_texts(spark, get_sample_data_dir("sf0.01")))
    ] == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    large_text = "\U0001f600 word " * 200_000 + "end"
    rows = [
        (1, None, None),
        (2, "no scheme", ""),
        (None, "http://a/", f"<p>{large_text}"),
        *[(3, None, "x")] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    )
    assert rows_of(result_df, "page_id", "url", "text", "n_chars") == [
        (None, "http://a/", large_text, len(large_text)),
        (1, None, "", 0),
        (2, "no scheme", "", 0),
        *[(3, None, "x", 1)] * 2,
    ]
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).isEmpty()
