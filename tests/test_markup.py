"""Test text extraction from individual HTML pages. All pages, valid or malformed, are synthetic."""

import sys
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.functions import markup
from moodwire.functions.markup import BOILERPLATE_NAME_WEIGHT, read_article, read_blocks
from tests import plain_html

FRAGMENTS = [
    *(
        f"<{name}>"
        for name in ("article", "MAIN", "p", "p", "P", "div", "b", "br", "hr", "ul")
    ),
    *(f"</{name}>" for name in ("article", "main", "p", "p", "div", "b", "span")),
    '<span title="1 > 0 <p>">',
    "<a href=/x?a=1&b='2 id='</p>'>",
    "<article-list>",
    "<p/>",
    "<br />",
    "<!-- <article>old</article> -->",
    "<script>if (a<b) write('<p>x</p>')</script>",
    "<STYLE>p>a{}</STYLE >",
    *(
        "word",
        " two words ",
        "\n",
        "&nbsp;",
        "&amp;lt;",
        "&#x2014;",
        "a < b",
        "\u2028é\u3000",
    ),
]


@pytest.mark.parametrize(
    ("page", "rule", "text"),
    [
        ("<main>m</main><article>a <b>b</b></article>", "article", "a\nb"),
        ("<article></article><article>x</article><main>m</main>", "main", "m"),
        ("<article>a<article>b</article>c</article>d", "article", "a\nb\nc"),
        ("<p>a <b>b</b></p><p>c</p><p>d</p>", "paragraphs", "ab\n\nc\n\nd"),
        ("<p>a</p><p>b</p>", "none", ""),
        ("<p></p><p></p><p></p>", "paragraphs", "\n\n\n\n"),
        ("<p>a<ul><li>b</ul><p>c<div><p>d</div>e", "paragraphs", "a\n\nc\n\nd"),
        ("<div><article>in</div>out", "article", "in"),
        ("<article>a<!-- x -->b&nbsp;", "article", "a\nb"),
        ("<article>&lt;p&gt; 1 < 2", "article", "<p> 1 < 2"),
        ("<article>a<a href='cut > off", "article", "a"),
        ("<article>a<!-- cut <b>off", "article", "a"),
        ("<article>a<script>cut <b>off", "article", "a"),
        pytest.param(
            f"<main>&#{'9' * 5000};&amp;", "main", "\ufffd&", id="endless-entity"
        ),
        ("<p>a<p>b<p", "none", ""),
        ("", "none", ""),
    ],
)
def test_extraction_rules(page, rule, text):
    assert read_article(page) == (rule, text)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_tag_soup_extraction_matches_tree_based_reference(fragments):
    page = "".join(fragments)

    assert read_article(page) == plain_html.extract(page)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b></i>",
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script></scrip",
        "&",
        "<p class='x ",
    ],
)
def test_pathological_pages_parse_in_linear_time(unit):
    page = "<article>" + unit * 100_000
    start_time = time.perf_counter()

    read_article(page)
    read_blocks(page)

    assert time.perf_counter() - start_time < 10


def test_blocks_include_link_length_and_boilerplate_weight():
    page = "<nav><a>Home</a></nav><p>See <a>this</a><br>page</p><p class='x share-bar'>Like"

    assert [block[:3] for block in read_blocks(page)] == [
        ("Home", 4, 0.0),
        ("See this page", 4, 1.0),
        ("Like", 0, BOILERPLATE_NAME_WEIGHT),
    ]


def test_page_parser_keeps_worker_memory_bounded(spark):
    def tokenize_and_count_allocations(page):
        return page.split(), sys.getallocatedblocks()

    return_type = pa.struct({"words": pa.list_(pa.string()), "held": pa.int64()})
    page = F.concat(F.col("id").cast("string"), F.repeat(F.lit(" word"), 1000))
    parsed = markup._apply_page_parser(
        tokenize_and_count_allocations, return_type, page
    )
    pages = spark.range(3000, numPartitions=1).withColumn("read", parsed)

    aligned_count, allocation_growth = pages.agg(
        F.count_if(F.col("read.words")[0] == F.col("id")),
        F.max("read.held") - F.min("read.held"),
    ).first()

    assert aligned_count == 3000
    assert allocation_growth < 500_000
