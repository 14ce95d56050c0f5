"""Tests for HTML text extraction and site template detection. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from martwright.llm.html_outline import parse_outline
from martwright.llm.site_templates import (
    extract_text,
    find_templates,
    extract_main_text,
)
from tests.llm.corpus import generate_text
from tests.support import to_multiset, frame

SCHEMA = "page_id bigint, url string, html string"

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>t="</p><p>x"</script>
<body class="has-sidebar"><form><header><h1>Site</h1></header><div id="cookieNotice">We use cookies.</div>
<ul><li><a href="/a?b>c">Home</a><li><a href=/>About</a></ul><!-- <p>old</p> -->
<main><p>Filed under news<article class="post tag-social"><header><h1 id="related-work">Head&shy;line</h1></header>
<p>One <b>bo</b>ld&nbsp;  word,<br>a <a href="/">link</a> &amp;amp; 1 < 2.<span class="ad">Buy!</span>
<div class="advert">Buy more!</div><p hidden>Secret<p><a href="/">Only a link</a>
<table><tr><td>Left<td>Right</table><aside>Aside</aside><footer>Tags</footer>
<section class="comments"><article><p>First!</p></article></section></article></main>
<div role="complementary"><article>Teaser</article></div><footer>&copy; Site</footer></form>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            BOILERPLATE_HTML,
            "Head\xadline\nOne bold word, a link &amp; 1 < 2.\nOnly a link\nLeft\nRight",
        ),
        ("Just &#x41; text", "Just A text"),
        (
            "<div><a href=/>Home</a> | <a href=/>Shop</a></div><DIV>Body<P>More</div>Tail",
            "Body\nMore\nTail",
        ),
        ("<nav>Menu</nav><form>Name<button>Send</button></form>", ""),
        ("<p>Kept<script>never closed <p>Lost", "Kept"),
        ("</p></b><p>Stray ends</i> do nothing<a href='", "Stray ends do nothing"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "Deep" + "<b " * 50_000, "Deep"),
    ],
    ids=range(8),
)
def test_extracts_main_text_without_templates(page, text):
    assert extract_main_text(parse_outline(page), {}) == text


def extract_texts(spark, pages):
    extracted_df = extract_text(
        frame(spark, SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)])
    )
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


def test_removes_unmarked_subtrees_only_on_hosts_where_they_repeat(
    spark, nothing_is_small
):
    def make_page(seed):
        return f"<div><p>Welcome</p><p>Open daily</p></div><div><p>{generate_text(seed, 3)}</p><p>Thanks</p></div>"

    pages = [
        (f"HTTPS://user@Busy.example:80/{page_id}", make_page(page_id))
        for page_id in range(300)
    ]
    pages += [
        ("http://quiet.example/", make_page(300)),
        *[(url, make_page(301 + n)) for n, url in enumerate([None, "?"] * 3)],
    ]
    full_texts = [
        f"Welcome\nOpen daily\n{generate_text(page_id, 3)}\nThanks"
        for page_id in range(300, 307)
    ]
    assert extract_texts(spark, pages) == [
        *(generate_text(page_id, 3) for page_id in range(300)),
        *full_texts,
    ]


def test_duplicate_articles_and_frequent_quotes_are_not_treated_as_templates(spark):
    story = generate_text(1, 50)
    quote = generate_text(2, 10)
    sites = {
        "copies": [[story]] * 5,
        "near-copies": [[story, f"Edition {n}"] for n in range(5)],
        "quotes": [
            [generate_text(10 + n, 50), *[quote] * (n % 2), "Sign up now"]
            for n in range(10)
        ],
    }
    pages = [
        (f"//{host}/", f"<article><p>{'<p>'.join(paragraphs)}")
        for host, articles in sites.items()
        for paragraphs in articles
    ]
    expected = [
        "\n".join(paragraphs).removesuffix("\nSign up now")
        for articles in sites.values()
        for paragraphs in articles
    ]
    assert extract_texts(spark, pages) == expected


def test_reuses_templates_and_preserves_columns_for_edge_case_rows(spark):
    crawl_df = frame(
        spark,
        SCHEMA,
        [(n, "http://a.example/", f"<p>Banner<p>Story {n}") for n in range(3)],
    )
    rows = [(1, "http://a.example/new", "<p>Banner<p>News")] * 2 + [
        (None, None, None),
        (2, "", ""),
    ]
    pages_df = frame(spark, SCHEMA, rows).withColumns(
        {"host": F.lit("x"), "text": F.lit("old")}
    )
    assert to_multiset(extract_text(pages_df, find_templates(crawl_df))) == to_multiset(
        [(1, "http://a.example/new", "x", "News")] * 2
        + [(None, None, "x", ""), (2, "", "x", "")]
    )
