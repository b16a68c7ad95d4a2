"""Test main text extraction. All pages and URLs are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm.html_lines import extract_text_lines
from staywise.llm.page_differencing import longest_common_subsequence, extract_main_text
from staywise.llm.queries import page_texts
from staywise.sources.scratch import local_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article_paragraphs(article_id):
    return [generate_text((article_id, paragraph_no), 30) for paragraph_no in range(2)]


def make_non_semantic_page(section, article_id):
    """Build an HTML page with no semantic markup to identify the article."""
    blocks = [
        "Welcome to our site",
        f"You are in {section}",
        *make_article_paragraphs(article_id),
        "Tell a friend",
        "All rights reserved",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_page_texts(spark, rows):
    return extract_main_text(local_table(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )


@settings(deadline=None, database=None)
@given(st.text("abcd", max_size=14), st.text("bcde", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    subsequence = [
        left[index] for index in sorted(longest_common_subsequence(left, right))
    ]
    assert len(subsequence) == lcs_length(left, right) and re.search(
        ".*".join(subsequence), right
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <![ <!-- --> &# & ; p li a script = " x 9 / <p> </p> <li> <b>'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_text_lines("".join(fragments))
    )


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e &amp;lt; &#233;&nbsp;f", ["ab c d", "e &lt; é f"]),
        (
            '<title>t</title><script>s = "</p><p>"</script><style>p{}</style><!-- <p>c -->x < y',
            ["x < y"],
        ),
        (
            '<ul><li>a<li>b</ul><table><tr><td>c<td title="1 > 0">d</table>',
            ["a", "b", "c", "d"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><span class="ad">d</span></i>',
            ["b"],
        ),
        (f"<p>a&#{'9' * 5000};b", ["a\N{REPLACEMENT CHARACTER}b"]),
    ],
)
def test_extracts_one_line_per_visible_block(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


@pytest.mark.parametrize("slices", [1, 7])
def test_removes_template_shared_with_nearest_page_regardless_of_partitioning(
    spark, slices
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", slices)
    sections = {
        page_id: ["arts", "news", "sport", "travel", "work"][page_id // 2]
        for page_id in range(10)
    }
    rows = [
        (n, f"HTTPS://Site.example/{name}/{n}#top", make_non_semantic_page(name, n))
        for n, name in sections.items()
    ]
    actual_df = extract_main_text(local_table(session, rows, PAGES_SCHEMA)).drop("url")
    assert_same_rows(
        actual_df,
        [
            (page_id, "\n\n".join(make_article_paragraphs(page_id)), page_id ^ 1, 4, 0)
            for page_id in sections
        ],
    )


def test_pairs_pages_only_within_host_and_preserves_article_in_duplicates(spark):
    page = make_non_semantic_page("news", 1)
    full_text = "\n\n".join(re.findall("<div>(.*?)</div>", page))
    article = "\n\n".join(make_article_paragraphs(1))
    rows = [
        (1, "http://a.example/news/1", page, full_text),
        (2, "http://b.example/news/1", page, article),
        (3, "http://b.example/news/1?from=feed", page, article),
        (
            4,
            "http://b.example/news/0",
            make_non_semantic_page("news", 0),
            "\n\n".join(make_article_paragraphs(0)),
        ),
        (
            5,
            "http://b.example/news/2",
            make_non_semantic_page("news", 2),
            "\n\n".join(make_article_paragraphs(2)),
        ),
        *[(6, "http://c.example/", page, full_text)] * 2,
        (None, None, page, full_text),
        (7, None, None, ""),
    ]
    assert_same_rows(
        extract_page_texts(spark, [row[:3] for row in rows]),
        [(row[0], row[3]) for row in rows],
    )


@pytest.mark.parametrize("slices", [1, 7])
def test_consecutive_exact_and_near_duplicates_pair_with_nearest_distinct_page(
    spark, slices
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", slices)
    page = make_non_semantic_page("news", 1)
    dates = {n: f"Printed on day {n}" for n in range(10, 18)}
    rows = [
        *[
            (n, f"http://a.example/1?v={n}", page, make_article_paragraphs(1), 8)
            for n in range(8)
        ],
        (
            8,
            "http://a.example/2",
            make_non_semantic_page("news", 2),
            make_article_paragraphs(2),
            7,
        ),
        (
            9,
            "http://b.example/0",
            make_non_semantic_page("news", 0),
            make_article_paragraphs(0),
            10,
        ),
        *[
            (
                n,
                f"http://b.example/1?v={n}",
                f"{page}<div>{day}</div>",
                [*make_article_paragraphs(1), day],
                9,
            )
            for n, day in dates.items()
        ],
    ]
    actual_df = extract_main_text(
        local_table(session, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    expected = [
        (page_id, "\n\n".join(lines), partner_id)
        for page_id, _, _, lines, partner_id in rows
    ]
    assert_same_rows(actual_df.select("page_id", "text", "partner_id"), expected)


def test_removes_dynamic_boilerplate_and_keeps_shared_paragraphs(spark):
    def make_page(n):
        return f"""<body class="has-sidebar"><header>Site {n}</header><div><a href=/>Home {n}</a> | <a>Up</a></div>
            <div id="cookie-notice">Cookies {n}</div><main><article><header><h1>Title {n}</h1>By {n}</header>
            <p>{make_article_paragraphs(n)[0]}<div class="ad">Buy {n}</div><p>A quotation.<div>Print this page</div>
            <form><label>Mail {n}</label></form></article><section class="comments"><article><p>Nice {n}</article>
            </section></main><aside>More {n}</aside><div>Loose {n}</div><footer>End {n}"""

    actual_df = extract_page_texts(
        spark, [(n, f"http://site.example/{n}", make_page(n)) for n in range(3)]
    )
    assert_same_rows(
        actual_df,
        [
            (n, f"Title {n}\n\n{make_article_paragraphs(n)[0]}\n\nA quotation.")
            for n in range(3)
        ],
    )


def test_long_pages_are_not_truncated(spark):
    lines_by_page = {
        n: [f"line {line_no} of page {n}" for line_no in range(30_000)]
        for n in range(2)
    }
    rows = [
        (n, f"http://site.example/{n}", "<div>Next</div>".join(["", *lines]))
        for n, lines in lines_by_page.items()
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(local_table(spark, rows, PAGES_SCHEMA), "text")
    )
    assert_same_rows(
        actual_df.select("page_id", "text"),
        [(n, "\n\n".join(lines)) for n, lines in lines_by_page.items()],
    )


def test_query_extracts_article_from_every_sample_page(spark, corpus_dir, corpus):
    expected = []
    for page in corpus["pages"]:
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        page_texts(spark, corpus_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert page_texts(spark, empty_dir).collect() == []
