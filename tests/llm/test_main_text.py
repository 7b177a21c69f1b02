"""Test main text extraction on held-out and hand-written pages, all of which are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from moodwire.llm import main_text
from moodwire.llm.corpus import read_table
from moodwire.llm.example_pages import generate_example_pages
from moodwire.llm.page_blocks import parse_blocks
from tests.llm.support import prose, table
from tests.support import get_physical_plan, collect_records, read_records

ARTICLE = ["A headline", prose(1, 60), "Yes.", prose(2, 35), prose(3, 8)]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}" for text in ARTICLE[1:])
LINKS = "<ul>" + "<li><a href=/x>Another page</a>" * 4 + "</ul>"
COMMENTS_HTML = (
    f"<div><b>ann</b><p>{prose(4, 90)}</p></div><article><p>{prose(5, 70)}</article>"
)
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main>{BODY}</main><footer>{prose(6, 40)}</footer>",
    f"<article>{BODY}<aside>{prose(7, 50)}</aside><section id=comments>{COMMENTS_HTML}</section>",
    f"<div class=cookieBar>{prose(8, 30)}</div><div>{BODY}</div><div class=comments>{COMMENTS_HTML}",
    f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>All rights reserved.</div>",
    f"<nav>{LINKS}<article class='post comments-open'>{BODY}</article>",
    f"<form><table><tr><td>{LINKS}<td><div>{BODY}</div></table></form>",
    f"<article>{BODY}<form><p>Sign up for more<button>Go</button></form><p hidden>Secret",
]


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train_tree(generate_example_pages(spark))


def extract_texts(spark, tree, pages):
    rows = [{"page_id": page_id, "html": page} for page_id, page in enumerate(pages)]
    extracted = main_text.extract_main_text(table(spark, "pages", rows), tree)
    return [row["text"] for row in collect_records(extracted.orderBy("page_id"))]


def test_extracts_article_from_all_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == ["\n\n".join(ARTICLE)] * len(LAYOUTS)


def test_classifies_held_out_blocks_with_high_precision_and_recall(spark, tree):
    held_out = collect_records(generate_example_pages(spark, seed=1))

    texts = extract_texts(spark, tree, [page["html"] for page in held_out])

    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(page_texts)
            for block in text.split("\n\n")
        }
        for page_texts in (texts, [page["text"] for page in held_out])
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_extracts_sample_articles_without_shuffle(spark, tree, sample_data):
    expected = {}
    for page in read_records(sample_data, "pages"):
        blocks = re.split(
            "<p>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))

    extracted = main_text.extract_main_text(
        read_table(spark, sample_data, "pages"), tree
    )

    assert {
        row["page_id"]: row["text"] for row in collect_records(extracted)
    } == expected
    assert extracted.filter(F.col("n_chars") != F.length("text")).isEmpty()
    plan = get_physical_plan(extracted)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_tree_splits_on_adjacent_block_features(spark):
    page = "<p>one two<p><a href=/>link</a><p>three four<p>five six"
    training_df = spark.createDataFrame(
        [(page, "three four")] * 40, "html string, text string"
    )

    trained_tree = main_text.train_tree(training_df)

    assert trained_tree == main_text.SplitNode(
        "previous_link_density", 0.5, False, True
    )


def test_returns_one_row_per_edge_case_page(spark, tree):
    long_text = prose(9, 100_000)
    pages = [
        None,
        "",
        "<script>'<p>x'</script>",
        "<![x[ <![if",
        f"<article><p>{long_text}<a href='cut",
    ]

    assert extract_texts(spark, tree, pages) == ["", "", "", "", long_text]
    assert extract_texts(spark, tree, []) == []
    null_page_results = main_text.extract_main_text(
        table(spark, "pages", [{}, {}]), tree
    )
    assert null_page_results.collect() == [(None, None, "", 0)] * 2


def test_parse_blocks_decodes_entities_and_computes_features():
    page = "<title>Tab</title><p> Fish &amp;\n<b>ch</b>ips<br>at <a href=/>noon</a><div>&#x41;</p>B"

    assert [block[:3] for block in parse_blocks(page)] == [
        ("Fish & chips at noon", 5, 0.2),
        ("AB", 1, 0.0),
    ]


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b></i>", "<", "<a ", "<!--", "<p><li>", "&#999"]
)
def test_parse_blocks_handles_pathological_markup(unit):
    assert parse_blocks("<p>kept</p>" + unit * 30_000)[0][0] == "kept"
