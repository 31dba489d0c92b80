import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.html_extraction import extract_main_text
from reelwise.llm.kernels.text_density import main_text
from reelwise.llm.queries import html_extraction
from reelwise.session import create_small_df
from tests.comparison import rows
from tests.llm.samples import prose, with_conflicting_columns

# All pages, including their reader comments and ads, are synthetic test data.
BLOCKS = ["A title", prose(1, 80), "Short.", prose(2, 60)]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{seed}">{prose(seed, 4)}</a>' for seed in range(10, 22))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{prose(seed, 150)}</p></div>'
    for seed in range(30, 34)
)
LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{prose(3, 400)}</aside></main>"
        f"<form>{prose(4, 30)}<input></form><footer>{prose(5, 40)}</footer>"
    ),
    "class names": (
        f'<div class="page has-sidebar"><div id="cookieNotice">{prose(3, 40)}</div><div>{ARTICLE_HTML}</div></div>'
        f'<div class="ad-slot">{prose(4, 20)}</div>'
    ),
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments">{COMMENTS_HTML}</section>',
    "density alone": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>{prose(3, 8)}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>{prose(3, 6)}</table>",
    "furniture inside": (
        f'<div>{LINKS_HTML}</div><article>{ARTICLE_HTML}<div class="advert">Buy</div>{LINKS_HTML}<script>"<p>x</p>"</script>'
        f'<p hidden>x</p><p style="display: none">x</p><div class="comment-list">{COMMENTS_HTML}</div></article>'
    ),
    "form around the page": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "header of the article": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header><div>')}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == " ".join(BLOCKS)


def test_preserves_order_of_multipart_article():
    parts = [prose(1, 70), prose(2, 200), prose(3, 90)]
    page = f"<div>{LINKS_HTML}</div>".join(
        ["", *(f'<div class="part"><p>{part}</p></div>' for part in parts), ""]
    )
    assert main_text(page) == " ".join(parts)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x5B57; &amp;amp; &nosuch;</p>",
            "a&b <i> é字 &amp; &nosuch;",
        ),
        ("<p> un<b>bro</b>ken\n\t word<br>next<p>block", "unbroken word next block"),
        (
            '<p>see <a href="/x" title="a > b">this link</a>, 1 < 2<!-- <p>no --></p></span>',
            "see this link, 1 < 2",
        ),
        ("plain text", "plain text"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "white space",
        "stray markup",
        "no markup",
        "no article",
        "deep",
    ],
)
def test_converts_markup_to_normalized_text(markup, text):
    assert main_text(markup) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&;#![-\"'= x1",
                "<p>",
                "</p>",
                "<a href",
                "<li>",
                "<td>",
                "<script>",
                "<!--",
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [prose(seed, 20) for seed in range(10_000)]
    pages = [
        (1, None),
        (2, ""),
        (3, "<p>".join(["<article>", *paragraphs])),
        (4, "<p>x"),
        (4, "<p>x"),
        (None, "<p>y"),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id bigint, html string"), "text", "url"
    ).coalesce(2)
    texts = ["", "", " ".join(paragraphs), "x", "x", "y"]
    expected = [(page_id, text, "mine") for (page_id, _), text in zip(pages, texts)]
    assert rows(extract_main_text(pages_df), "page_id", "text", "url") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    expected = []
    for page_id, url, page in rows(read_corpus_table(spark, medium_dir, "pages")):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(html_extraction(spark, medium_dir)) == expected
