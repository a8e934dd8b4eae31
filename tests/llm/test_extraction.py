"""Tests for HTML text extraction. All pages defined here, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest

from scripdesk.llm.extraction import extract_text
from scripdesk.llm.page_suffixes import BoilerplateConfig, count_pages_per_interval
from scripdesk.llm.queries import page_texts
from tests.llm.corpora import generate_text
from tests.support import (
    get_data_folder,
    get_executed_plan,
    make_df,
    sort_rows,
    read_table_rows,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string, html string, shard string, text string"


def make_unlabelled_page(article, page_id):
    """Build an HTML page with no semantic tags or class names that identify the boilerplate."""
    advert = f"Try our offer number {page_id % 3} today while stocks last"
    body = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    return (
        f'<div class="a">Home About Contact Shop Help</div><div class="b">{advert}</div><div class="c">{body}'
        f'<p>Tell your friends about this story on every network</p></div><div class="d">Made by the same firm</div>'
    )


def test_suffix_array_counts_match_brute_force():
    rng = random.Random(0)
    for length in (1, 2, 3, 5, 8):
        pages = [
            [*rng.choices([0, 1], k=rng.randrange(40)), 2 + page_id]
            for page_id in range(9)
        ]
        windows = [
            [tuple(page[i : i + length]) for i in range(len(page))] for page in pages
        ]
        expected = [
            sum(window in other for other in windows)
            for page_windows in windows
            for window in page_windows
        ]
        interval_ids, counts = count_pages_per_interval(
            np.concatenate(pages), np.array(list(map(len, pages))), length
        )
        assert counts[interval_ids].tolist() == expected


@pytest.mark.parametrize("shard_bytes", [1 << 22, 60_000, 1500])
def test_removes_boilerplate_by_frequency_and_preserves_quotes_and_duplicates(
    spark, shard_bytes
):
    quote = "A well known saying that many of these articles like to quote at length"
    notice = '<div class="e">A rare notice that just two pages of the whole host happen to show</div>'
    articles = [
        generate_text(n % 190, 60) + f"\n{quote}" * (n % 4 == 0) for n in range(200)
    ]
    pages = [
        make_unlabelled_page(text, n) + notice * (n in (7, 8))
        for n, text in enumerate(articles)
    ]
    rows = [
        (n, f"https://News.example.org:80/{n}", page) for n, page in enumerate(pages)
    ]
    result_df = extract_text(
        make_df(spark, PAGE_SCHEMA, rows),
        BoilerplateConfig(trust_markup=False),
        shard_bytes,
    )
    assert collect_sorted_tuples(result_df, "page_id", "text") == list(
        enumerate(articles)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 22, 2000])
def test_template_threshold_is_inclusive_regardless_of_sharding(spark, shard_bytes):
    template, common = (
        " ".join(generate_text(seed, 12).split()) for seed in ("template", "common")
    )
    page_lines = [
        [f"own{n}", *[template] * (n < 40), f"more{n}", *[common] * (n >= 11)]
        for n in range(50)
    ]
    rows = [
        (n, "a.example", "<article>" + "<p>".join(lines))
        for n, lines in enumerate(page_lines)
    ]
    result_df = extract_text(make_df(spark, PAGE_SCHEMA, rows), shard_bytes=shard_bytes)
    assert [text.split("\n") for _, _, text in collect_sorted_tuples(result_df)] == [
        [x for x in lines if x != template] for lines in page_lines
    ]
    assert (
        get_executed_plan(result_df)
        .partition("Initial Plan")[0]
        .count("tokenize_pages")
        == 1
    )


def test_extracts_single_page_hosts_using_markup(spark):
    cases = {
        "<p>a&amp;b &lt;i&gt; &#233;\n c<b>d</b><br>e<p class='x\ny'>f": "a&b <i> é cd\ne\nf",
        "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->kept": "kept",
        "<header>h</header><nav>n</nav><article><header>Title</header>Body</article><footer>f": "Title\nBody",
        "<main>Body<div id='comments'><article>Nice</article></div><form>Name</form></main><aside>s": "Body",
        "<div class='cookie-notice'>c</div><div class='has-sidebar address'>Body</div><div><a>Next</a></div>": "Body",
        "</div></b>stray <![if x]> tags <": "stray tags <",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    }
    rows = [(n, f"//host{n}.example", markup) for n, markup in enumerate(cases)]
    assert collect_sorted_tuples(
        extract_text(make_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
    ) == list(enumerate(cases.values()))


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = " ".join(generate_text(0, 100_000).split())
    duplicate_row = (
        3,
        "no url",
        "<p>the very same row of more than eight words comes twice</p>",
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        duplicate_row,
        duplicate_row,
        (None, "http://a.example/", f"<p>{long_text}"),
    ]
    expected = [
        (1, None, ""),
        (2, "", ""),
        *[(3, "no url", duplicate_row[2][3:-4])] * 2,
        (None, "http://a.example/", long_text),
    ]
    assert collect_sorted_tuples(
        extract_text(make_df(spark, PAGE_SCHEMA, rows))
    ) == sort_rows(expected)
    assert extract_text(make_df(spark, PAGE_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_extracts_exact_article_text_from_sample_pages(spark, scale):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("</?b>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = sorted(
        (page["page_id"], extract_article(page))
        for page in read_table_rows(get_data_folder(scale), "pages")
    )
    assert (
        collect_sorted_tuples(
            page_texts(spark, get_data_folder(scale)), "page_id", "text"
        )
        == expected
    )


def test_preserves_main_content_inside_boilerplate_wrapper(spark):
    inner_html = '<p>The story</p><div class="comments"><article>A reply</article></div><form>Your name</form>'
    pages = [
        f"<form><p>Search</p><main>{inner_html}</main><p>Send</p></form>",
        f'<div class="sidebar-left"><p>Archive</p><div role="main" class="nav-open">{inner_html}</div></div>',
    ]
    result_df = extract_text(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(n, f"site{n}.example", page) for n, page in enumerate(pages)],
        )
    )
    assert collect_sorted_tuples(result_df, "text") == [("The story",)] * 2
