"""HTML extraction returns the full article text without boilerplate. All pages are synthetic."""

import html
import re

import pytest

from daymark.llm.html_extraction import (
    LineBlockConfig,
    extract_main_text,
    find_dense_regions,
    main_text,
    filter_peak_regions,
)
from daymark.llm.reports import page_texts
from tests.llm.corpus import prose
from tests.support import assert_rows, read_input_rows

FIRST, SECOND = prose(1, 90), prose(2, 70)
MENU_HTML = "".join(
    f'<li><a href="/{n}">Section number {n} of this site</a>' for n in range(30)
)


def test_dense_region_extends_from_density_rise_to_drop():
    def get_dense_ranges(lengths, config=LineBlockConfig()):
        return (
            region.lines
            for region in filter_peak_regions(
                list(find_dense_regions(lengths, config)), config
            )
        )

    lengths = [20, 0, 0, 0, 10, 5, 300, 0, 0, 8, 0, 0, 0, 30, 0, 0, 0, 200]
    assert list(get_dense_ranges(lengths)) == [range(4, 10), range(17, 18)]
    assert list(get_dense_ranges(lengths, LineBlockConfig(lines=4))) == [range(18)]
    assert list(get_dense_ranges([0, 0])) == list(get_dense_ranges([])) == []


def test_extracts_article_by_density_without_semantic_markup():
    page = f"""<div><div>Welcome, guest</div></div><div><ul>{MENU_HTML}</ul></div>
        <div><div><h1>Title</h1><div>{FIRST}</div><div>Yes.</div><p>{SECOND}</div></div>
        <div><div>Some rights reserved, others not.</div></div>"""
    assert main_text(page) == f"Title\n{FIRST}\nYes.\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div>We use cookies.</div><div>{}</div><div><div>Pat</div><p>Nice post!</p></div><div>Imprint</div>",
        "<table><tr><td>News of the day<td>{}<td>Weather: fine<tr><td>Imprint</table>",
        f"<article>{{}}</article><div><p>{prose(4, 150)}</div>",
    ],
)
def test_excludes_unlabelled_siblings_of_article(layout):
    article = (
        f'<h1>Title</h1><p>{FIRST}</p><div class="advert">Buy now</div><p>The end.</p>'
    )
    assert main_text(layout.format(article)) == f"Title\n{FIRST}\nThe end."


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{}</section><section>{}</section><section>{}</section></main>",
        "<main><div>{}</div><div><div>{}</div><div>{}</div></div></main>",
        "<div><section>{}</section><section><section>{}</section><section>{}</section></section></div>",
        "<div><div><div>{}</div></div><div><div>{}</div></div><div><div>{}</div></div></div>",
    ],
)
def test_keeps_short_sections_beside_long_section_without_article_tag(layout):
    sections = [("Title", FIRST), ("Details", prose(5, 900)), ("Outlook", SECOND)]
    article = layout.format(
        *(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections)
    )
    page = f"<body>{article}<div><h3>About this site</h3><p>{prose(6, 60)}</p></div></body>"
    assert main_text(page) == "\n".join(
        line for section in sections for line in section
    )


ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
COMMENTS_HTML = "".join(
    f"<div><div>Reader {n}</div><p>{prose(n, 8 * n)}</p></div>" for n in range(1, 8)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<form><div>{ARTICLE_HTML}</div></form><div>Imprint</div>",
        f'<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{prose(3)}</p></div></div>',
        f'<div>We use cookies.</div><div class="sidebar">{ARTICLE_HTML}</div>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f"<article><h2>Teaser</h2><p>{prose(3, 80)}</p></article><div>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><article><h2>Teaser</h2><p>{prose(3, 140)}</p></article>",
        f"<article>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div></article>",
        f"<article>{ARTICLE_HTML}<article><p>{prose(3)}</p></article></article>",
        f"<article><ul>{MENU_HTML}</ul>{ARTICLE_HTML}<ul>{MENU_HTML}</ul></article>",
        f"<article><h1>Title</h1><p>{FIRST}</p><ul>{MENU_HTML}</ul><p>{SECOND}</p></article>",
        f"<article><header><h1><a href='/'>Title</a></h1></header><div><p>{FIRST}</p><p>{SECOND}</p></div></article>",
        f"<div>{ARTICLE_HTML}</div><div id='comments'>{COMMENTS_HTML * 5}</div>",
        f"<div>{ARTICLE_HTML}<form><p>Your name</p><button>Send</button></form></div>",
    ],
    ids=range(13),
)
def test_ignores_wrappers_teasers_comments_and_link_lists(page):
    assert main_text(page) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "wrapper",
    ["<form><div>{}</div></form>", '<div class="content-sidebar-wrap">{}</div>'],
)
def test_extracts_wrapped_article_without_headline(wrapper):
    assert (
        main_text(
            f"<div>{prose(3, 25)}</div>" + wrapper.format(f"<p>{FIRST}<p>{SECOND}")
        )
        == f"{FIRST}\n{SECOND}"
    )


def test_keeps_article_elements_regardless_of_id_or_length():
    page = f"""<article><h1>Title</h1><p>{FIRST}</p><section id="social-history"><h2>History</h2><p>Brief.</p></section>
        <div><div><pre>x = 1</pre></div></div><h2 id="related-work">Related work</h2><p><a href="/s">Source</a></p>
        <table><tr><td>One<td>Two</table></article>"""
    assert (
        main_text(page)
        == f"Title\n{FIRST}\nHistory\nBrief.\nx = 1\nRelated work\nSource\nOne\nTwo"
    )


def test_removes_labelled_boilerplate_regardless_of_density():
    long_text = prose(3, 400)
    page = f"""<html class="has-sidebar"><head><title>T</title><script>x = "</p>{long_text}"</script><style>p {{}}</style>
        <body><header>{long_text}</header><div id="cookie-notice">{long_text}</div><form><main><article>
        <header><h1>Title</h1></header><p>{FIRST}<div class="ad slot">{long_text}</div><!-- <p>{long_text} -->
        <p hidden>{long_text}<p>The <a href="/x?a>b">end</a>.</article>
        <section class="comments"><article><p>{long_text}</article></section></main></form>
        <aside>{long_text}</aside><footer>{long_text}"""
    assert main_text(page) == f"Title\n{FIRST}\nThe end."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; &#x42;&#67; &eacute;&nbsp; \n\t b<b>o</b>ld<br>next</p>",
            "a &lt; BC é bold\nnext",
        ),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<P>Hi</DIV></p><p>cut <a href='x", "Hi\ncut"),
        ("<p>Hi<script>never closed", "Hi"),
        ("<p>Hi <svg/>there<![if]></p>", "Hi there"),
        ("<nav>Only a menu</nav>", ""),
        ("<div class=ad>Only an advert</div><article></article>", ""),
        pytest.param("&#" + "9" * 5_000 + ";", "\ufffd", id="overlong reference"),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, text):
    assert main_text(page) == text


def test_deeply_nested_long_pages_are_not_truncated():
    assert main_text(
        "<div><b>" * 20_000 + "</i>" * 20_000 + "<p>word" * 20_000
    ) == "\n".join(["word"] * 20_000)


def test_extraction_preserves_null_and_duplicate_rows(spark):
    rows = [
        (1, None, "clash"),
        (None, "", None),
        (2, "<p>Hi", "clash"),
        (2, "<p>Hi", "clash"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    assert_rows(
        extract_main_text(pages).drop("html"),
        [(1, ""), (None, ""), (2, "Hi"), (2, "Hi")],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def _extract_declared_article(page_source):
    article = re.search("<article>(.*)</article>", page_source, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def test_report_matches_article_text_of_sample_pages(spark, sample):
    expected = [
        (page["page_id"], page["url"], _extract_declared_article(page["html"]))
        for page in read_input_rows(sample, "pages")
    ]
    assert_rows(page_texts(spark, sample), [(*row, len(row[2])) for row in expected])


def test_extracts_sample_articles_by_density_with_semantic_markup_stripped(sample):
    pages = [page["html"] for page in read_input_rows(sample, "pages")]
    stripped_pages = (
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert sum(
        main_text(stripped) == _extract_declared_article(page)
        for stripped, page in zip(stripped_pages, pages)
    ) >= 0.98 * len(pages)
