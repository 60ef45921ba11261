"""Test main content extraction on synthetic sites with known article text."""

import random

import pyarrow as pa
import pytest

from sirenhouse.llm.html_tokens import tokenize
from sirenhouse.llm.templates import infer_templates, extract_articles
from tests.building import collect_sorted
from tests.llm.building import random_words, table, with_conflicting_columns

# This template has no semantic markup, so boilerplate can only be detected by comparing pages.
PLAIN_PAGE_TEMPLATE = (
    "<html><body><div><h2>The Daily Example</h2><p>Read us every morning.</div>"
    "<div><div><p>Also today: {teaser}</div><div><h1>{headline}</h1><div>{body}<p>Tell a friend!</p></div></div>"
    "<div><h3>Readers say</h3><p>{teaser}</p></div></div><div>All rights reserved.</div></body></html>"
)
SEMANTIC_PAGE_TEMPLATE = (
    "<!DOCTYPE html><title>{headline}</title><script>if (a < b) write('</p>')</script><body class='has-sidebar'>"
    "<header>{teaser}</header><nav><a href='/'>{teaser}</a></nav><div class='cookie-notice'>{teaser}</div>"
    "<article><header><h1>{headline}</h1></header>{body}<div class=ad>{teaser}</div><form>{teaser}</form>"
    "<div>Print this page</div></article><section id='comments'><article>{teaser}</article></section><footer>{teaser}"
)


def make_site_pages(rng, host, template, num_pages, shared_paragraphs=()):
    """Yield (url, html, article) for each page. Every third article starts with `shared_paragraphs`."""
    for page_index in range(num_pages):
        headline, teaser, *unique_paragraphs = (
            " ".join(random_words(rng, num_words))
            for num_words in [4, 5] + [40] * rng.randint(1, 5)
        )
        paragraphs = (
            unique_paragraphs
            if page_index % 3
            else [*shared_paragraphs, *unique_paragraphs]
        )
        html = template.format(
            headline=headline,
            teaser=teaser,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
        )
        yield f"https://{host}/{page_index}?from=x", html, "\n\n".join(
            [headline, *paragraphs]
        )


def collect_extracted_articles(spark, rows):
    pages_df = with_conflicting_columns(
        table(spark, rows, url=pa.string(), html=pa.string(), expected=pa.string())
    )
    articles_df = extract_articles(
        pages_df.selectExpr("*", "'old' AS text"), infer_templates(pages_df)
    )
    assert articles_df.columns == [*pages_df.columns, "text"]
    return collect_sorted(articles_df, "url", "expected", "text")


def test_extracts_exact_article_text_across_hosts(spark):
    rng = random.Random(1)
    shared_paragraphs = ["A passage that is quoted often.", "And its second paragraph."]
    long_text = " ".join(random_words(rng, 100_000))
    duplicate_template = SEMANTIC_PAGE_TEMPLATE.replace(
        "<div>Print this page</div>", ""
    ).replace("{body}", "<p>Same.")
    rows = [
        *make_site_pages(
            rng, "bare.example", PLAIN_PAGE_TEMPLATE, 12, shared_paragraphs
        ),
        *make_site_pages(
            rng, "Marked.example:8080", SEMANTIC_PAGE_TEMPLATE, 9, shared_paragraphs
        ),
        *[
            (
                "http://copies.example/",
                duplicate_template.format(headline="H", teaser=i),
                "H\n\nSame.",
            )
            for i in range(6)
        ],
        (
            "http://alone.example/",
            "<ul><li><a href=/>Home</a></ul><p>One<p>Two <a href=/>x</a>",
            "One\n\nTwo x",
        ),
        (None, f"<aside>No</aside><main>{long_text}</main>After", long_text),
        (
            "http://anchor.example/",
            "<a name=top><article>All in a link</article><p>After",
            "All in a link",
        ),
        ("http://bare.example/null", None, ""),
        ("not a url", "", ""),
    ]
    rows += [rows[0]] * 30
    results = collect_extracted_articles(spark, rows)
    assert len(results) == len(rows)
    assert [(url, text) for url, _, text in results] == [
        (url, expected) for url, expected, _ in results
    ]


@pytest.mark.parametrize("count", [12, 1], ids=["template", "single page"])
def test_embedded_card_does_not_replace_main_article(spark, count):
    template = "<nav>Home</nav><div><h1>{headline}</h1>{body}<article><p>CARD</p></article></div><footer>Imprint"
    rows = [
        (url, html.replace("CARD", f"See {url}"), f"{article}\n\nSee {url}")
        for url, html, article in make_site_pages(
            random.Random(2), "cards.example", template, count
        )
    ]
    results = collect_extracted_articles(spark, rows)
    assert [text for *_, text in results] == [expected for _, expected, _ in results]


def test_long_embedded_card_does_not_replace_shorter_article(spark):
    rng = random.Random(3)
    card_text = " ".join(random_words(rng, 80))
    html = PLAIN_PAGE_TEMPLATE.format(
        headline="Brief",
        teaser="More",
        body=f"<p>One line.</p><article>{card_text}</article>",
    )
    short_article_row = (
        "https://bare.example/brief",
        html,
        f"Brief\n\nOne line.\n\n{card_text}",
    )
    results = collect_extracted_articles(
        spark,
        [
            *make_site_pages(rng, "bare.example", PLAIN_PAGE_TEMPLATE, 12),
            short_article_row,
        ],
    )
    assert [text for *_, text in results] == [expected for _, expected, _ in results]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; b&#33; &copy;\n\t&nbsp;c</p>&#" + "9" * 5000,
            ["a &lt; b! © c", "\N{REPLACEMENT CHARACTER}"],
        ),
        ("<P>in<b>li</B>ne<br/>break<p>next", ["inline break", "next"]),
        (
            "<div title='a > b'>1 < 2 <!-- <p>no --></div></span></div>end",
            ["1 < 2", "end"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        (
            "before<style>p { }</STYLE >after<svg/> more<script>never closed",
            ["beforeafter more"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("cut <a href='" + "<a " * 20_000, ["cut"]),
    ],
    ids=["references", "inline", "stray", "implied", "unseen", "deep", "unclosed"],
)
def test_tokenizes_malformed_html_into_text_blocks(html, blocks):
    assert [token.text for token in tokenize(html) if token.text] == blocks


def test_empty_input_returns_no_rows(spark):
    assert collect_extracted_articles(spark, []) == []
