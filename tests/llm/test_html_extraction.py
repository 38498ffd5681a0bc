import re
from html import unescape
from random import Random

import pytest

from askhouse.llm.html_extraction import extract_main_text, extract_host
from askhouse.llm.html_pages import parse_page
from askhouse.llm.html_templates import extract_article_text
from askhouse.llm.queries import page_texts
from tests.llm.corpus import prose, read_column, with_clashing_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

SCHEMA = "page_id long, url string, html string"


def make_unlabelled_page(rng: Random, common_paragraph: str) -> tuple[str, str]:
    """Return a synthetic page without semantic markup and its expected article text."""
    title = prose(rng, 4)
    paragraphs = [prose(rng, 60) for _ in range(rng.randint(1, 4))]
    paragraphs += [common_paragraph] * (rng.random() < 0.7)
    comments = "".join(
        f"<div class=r><div class=w>{prose(rng, 2)}</div><p>{prose(rng, 50)}</p></div>"
        for _ in range(rng.randint(1, 5))
    )
    html = (
        f"<div><p>Welcome to our site</p><a href=/>{prose(rng, 3)}</a></div>"
        f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Tell your friends about us</div>"
        f"<div>{prose(rng, 8)}</div><div>{comments}</div><div>All rights reserved</div>"
    )
    return html, " ".join([title, *paragraphs])


def test_extracts_articles_from_sample_pages(spark, site):
    urls = read_column(site, "pages", "url")
    expected = []
    for id_, html in read_column(site, "pages", "html").items():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((id_, urls[id_], text, len(text)))
    assert_rows_equal(page_texts(spark, site), expected)


def test_infers_template_from_pages_of_same_host(spark, any_size):
    rng = Random(1)
    cases = [
        make_unlabelled_page(rng, "A sentence that many articles quote.")
        for _ in range(20)
    ]
    cases.append(
        (
            "<h1>Another layout</h1><p>on the same host",
            "Another layout on the same host",
        )
    )
    pages = make_df(
        spark, SCHEMA, [(n, "//a.example", html) for n, (html, _) in enumerate(cases)]
    )
    assert "Tell your friends" in extract_article_text(parse_page(cases[0][0]), None)
    expected = [(n, "//a.example", article) for n, (_, article) in enumerate(cases)]
    assert_rows_equal(extract_main_text(pages), expected)


def test_edge_case_rows(spark):
    rng = Random(2)
    long_text = prose(rng, 300_000)
    bodies = [prose(rng, 30) for _ in range(6)]
    # Both headings appear on every page of the host, but their order varies.
    headings = [("<h2>A</h2><h3>B</h3>", "A B "), ("<h3>B</h3><h2>A</h2>", "B A ")] * 3
    cases = [
        (1, None, "<p>no host", "no host"),
        (None, "not a url", None, ""),
        (3, "", "", ""),
        (4, "http://long.example", f"<p>{long_text}", long_text),
        *[(5, "http://same.example", "<h1>One</h1><p>article", "One article")] * 6,
        *[
            (n, "//mixed.example", html + bodies[n], text + bodies[n])
            for n, (html, text) in enumerate(headings)
        ],
    ]
    pages = with_clashing_columns(make_df(spark, SCHEMA, [case[:3] for case in cases]))
    assert_rows_equal(
        extract_main_text(pages), [(id_, url, text) for id_, url, _, text in cases]
    )


def test_empty_input(spark):
    assert_rows_equal(extract_main_text(make_df(spark, SCHEMA, [])), [])


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a<b>b</b> \n c<br>d<P>&lt;e&gt; &amp;amp; &#x1F600;",
            "ab c d <e> &amp; 😀",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><article><header>Head</header>body text",
            "Head body text",
        ),
        (
            "<p>text<div class='x cookie-notice'>no</div><p hidden>no<form>no</form>",
            "text",
        ),
        (
            "<article>kept<section id=comments><article>no</article></section></article>",
            "kept",
        ),
        (
            "<form><nav>no</nav><h1>In</h1><p>a form <button>no</button></form>",
            "In a form",
        ),
        (
            "<ul><li><a href=/>Home</a><li>an item</ul><p><a href=x>a link</a>",
            "an item a link",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div><p>d<script>never closed",
            "a b c d",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + '<a b="' * 20_000, "deep", id="deep and broken"
        ),
    ],
)
def test_extracts_text_from_single_page(html, expected):
    assert extract_article_text(parse_page(html), None) == expected


def test_extract_host(spark):
    urls = ["HTTPS://me@WWW.A.example:80/x", "a.example/b?c=//d", "", None]
    hosts = make_df(spark, "url string", zip(urls)).select(extract_host("url"))
    assert collect_tuples(hosts) == [("a.example",), ("a.example",), (None,), (None,)]
