"""Test jobs that depend on text extraction against a row-by-row reference implementation."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from moodwire.operators.main_content import extract_main_content, extract_with_fallback
from moodwire.operators.pages import NO_PAGE_ERROR
from moodwire.plans.collect import collect_stories
from moodwire.queries import classification, collection
from moodwire.sources import jsonl
from moodwire.sources.dataset import read_table
from tests import plain_html
from tests.support import assert_same_rows, create_df, collect_records, read_records


class FakeSite:
    """A dataset's feeds, items and pages as plain dictionaries."""

    def __init__(self, dataset):
        fetches = sorted(
            read_records(dataset, "api_items"), key=lambda row: row["fetch_id"]
        )
        self.items = {row["id"]: row for row in fetches if row["fetch_error"] is None}
        self.linked = [
            item
            for item in self.items.values()
            if item["item_type"] == "story" and item["url"]
        ]
        self.downloads = sorted(
            read_records(dataset, "page_fetches"), key=lambda row: row["fetch_id"]
        )
        for page in self.downloads:
            if page["fetch_error"] is None and page["html"] is not None:
                page["rule"], text = plain_html.extract(page["html"])
                page["text"] = text[:100_000]
        self.pages = defaultdict(dict, {page["url"]: page for page in self.downloads})
        self.ranks = defaultdict(list)
        for snapshot in read_records(dataset, "feed_snapshots"):
            for rank, item_id in enumerate(parse_feed_ids(snapshot["body"])):
                if item_id is not None:
                    self.ranks[snapshot["feed"], item_id].append(rank)

    def collected(self):
        for item in self.linked:
            page = self.pages[item["url"]]
            if min(self.ranks.get(("top", item["id"]), [1000])) < 1000 and page.get(
                "text"
            ):
                item_columns = (
                    "id posted_by unix_time item_type title url score descendants kids"
                )
                yield {name: item[name] for name in item_columns.split()} | {
                    "text": page["text"],
                    "text_length": len(page["text"]),
                    "scraped_at": page["fetched_at"].replace(tzinfo=None).isoformat(),
                }

    def outcome(self, best_rank, item):
        if best_rank >= 1000:
            return "beyond_limit"
        if item is None:
            return "no_item"
        if item["item_type"] != "story":
            return "not_story"
        if not item["url"]:
            return "no_url"
        text = self.pages[item["url"]].get("text")
        if text is None:
            return "fetch_failed"
        return "classifiable" if len(text) > 100 else "too_short" if text else "no_text"


def parse_feed_ids(body):
    try:
        ids = json.loads(body)
    except (TypeError, ValueError):
        return []
    is_valid = isinstance(ids, list) and all(
        type(item_id) in (int, type(None)) for item_id in ids
    )
    return ids if is_valid else []


def mean(values):
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def test_extract_text(spark, dataset):
    expected = [
        {name: page[name] for name in ("fetch_id", "url", "rule", "text")}
        | {"text_length": len(page["text"])}
        for page in FakeSite(dataset).downloads
        if "text" in page
    ]

    assert_same_rows(collection.extract_text(spark, dataset), expected)


def test_attach_pages(spark, dataset):
    site, expected = FakeSite(dataset), []
    for item in site.linked:
        page = site.pages[item["url"]]
        row = {"id": item["id"], "title": item["title"], "url": item["url"]}
        if "text" in page:
            row |= {
                "text": page["text"],
                "scraped_at": page["fetched_at"],
                "scrape_error": None,
            }
        else:
            error = (
                NO_PAGE_ERROR
                if page.get("fetch_error") is None
                else page["fetch_error"]
            )
            row |= {"text": "", "scraped_at": None, "scrape_error": error}
        expected.append(row | {"text_length": len(row["text"])})

    assert_same_rows(collection.attach_pages(spark, dataset), expected)


def test_collect_stories(spark, dataset):
    assert_same_rows(
        collection.collect_stories(spark, dataset), list(FakeSite(dataset).collected())
    )


def test_collection_funnel(spark, dataset):
    site = FakeSite(dataset)
    feed_sizes = Counter(feed for feed, _ in site.ranks)
    outcome_counts = Counter(
        (feed, site.outcome(min(ranks), site.items.get(item_id)))
        for (feed, item_id), ranks in site.ranks.items()
    )
    expected = [
        {
            "feed": feed,
            "outcome": outcome,
            "story_count": count,
            "share": count / feed_sizes[feed],
        }
        for (feed, outcome), count in outcome_counts.items()
    ]

    assert_same_rows(collection.collection_funnel(spark, dataset), expected)


def test_host_scrape_health(spark, dataset):
    pages_by_host = defaultdict(list)
    for page in FakeSite(dataset).downloads:
        host = (
            re.split("[/?#:]", page["url"].partition("://")[2])[0]
            .lower()
            .removeprefix("www.")
        )
        pages_by_host[host or None].append(page)
    expected = []
    for host, pages in pages_by_host.items():
        lengths = [len(page["text"]) for page in pages if "text" in page]
        errors = sorted(
            page["fetch_error"] for page in pages if page["fetch_error"] is not None
        )
        expected.append(
            {
                "host": host,
                "fetches": len(pages),
                "urls": len({page["url"] for page in pages}),
                "failed": len(pages) - len(lengths),
                "no_text": lengths.count(0),
                "avg_text_length": mean(lengths),
                "top_error": max(errors, key=errors.count, default=None),
            }
        )

    assert_same_rows(collection.host_scrape_health(spark, dataset), expected)


def test_feed_to_daily_sentiment(spark, dataset):
    labels = sorted(
        read_records(dataset, "candidate_labels"), key=lambda row: row["label_id"]
    )
    labels = [label for label in labels if label["label_set"] == "sentiment"]
    groups = defaultdict(list)
    for story in FakeSite(dataset).collected():
        if story["unix_time"] is not None and len(story["text"]) > 100:
            words = [word.lower() for word in re.findall("[A-Za-z]+", story["text"])]
            weights = [
                1 + sum(word in label["cue_words"] for word in words)
                for label in labels
            ]
            top_label = labels[weights.index(max(weights))]["label_text"]
            sentiment = "optimistic" if "optimism" in top_label else "pessimistic"
            confidence = max(weights) / sum(weights)
            if max(story["text"]) <= " ":
                sentiment, confidence = "unknown", 0.0
            day = datetime.fromtimestamp(story["unix_time"], UTC).date()
            groups[day, sentiment].append(story | {"confidence": confidence})
    expected = [
        {
            "day": day,
            "sentiment_label": sentiment,
            "article_count": len(stories),
            "avg_confidence": mean(story["confidence"] for story in stories),
            "avg_upvotes": mean(story["score"] for story in stories),
            "avg_comments": mean(story["descendants"] for story in stories),
        }
        for (day, sentiment), stories in groups.items()
    ]

    assert_same_rows(classification.feed_to_daily_sentiment(spark, dataset), expected)


def test_feed_limit_is_applied_before_item_filter(spark, tmp_path):
    snapshots_df = create_df(
        spark, "feed_snapshots", [{"feed": "new", "body": "[1, 2, 3]"}]
    )
    kinds = {1: "job", 2: "story", 3: "story"}
    items = [
        {"fetch_id": n, "id": n, "item_type": kind, "url": "u"}
        for n, kind in kinds.items()
    ]
    pages_df = create_df(
        spark, "page_fetches", [{"fetch_id": 1, "url": "u", "html": "<main>text"}]
    )

    count = collect_stories(
        snapshots_df,
        create_df(spark, "api_items", items),
        pages_df,
        str(tmp_path),
        "new",
        2,
    )

    assert count == 1
    assert [
        story.id for story in jsonl.read_stories(spark, str(tmp_path)).collect()
    ] == [2]


def test_unknown_feed_is_rejected(spark, awkward_data):
    with pytest.raises(ValueError, match="unknown feed"):
        collection.collect_stories(spark, awkward_data, feed="worst")


def test_raw_files_have_row_limit_unescaped_unicode_and_api_field_names(
    spark, tmp_path
):
    story = {"posted_by": "zoë \U0001f680", "unix_time": 5, "item_type": "story"}
    stories_df = create_df(
        spark, "raw_stories", [{"id": n, **story} for n in range(427)]
    )

    jsonl.append_stories(stories_df.coalesce(1), str(tmp_path))

    files = [
        path.read_text("utf-8").splitlines() for path in sorted(tmp_path.glob("part-*"))
    ]
    assert [len(lines) for lines in files] == [100, 100, 100, 100, 27]
    assert files[0][0] == '{"id":0,"by":"zoë \U0001f680","time":5,"type":"story"}'


def test_validation_reads_all_files_and_quarantines_malformed_lines(spark, tmp_path):
    # The truncated line is synthetic test data.
    for name, content in {
        "a.jsonl": '{"id": 1}\r\n\n{"id": ',
        "old/b.txt": '{"id": 2}',
    }.items():
        Path(tmp_path, "raw", name).parent.mkdir(exist_ok=True)
        Path(tmp_path, "raw", name).write_text(content)

    validated_df = jsonl.validate_folder(spark, f"{tmp_path}/raw", f"{tmp_path}/out")

    assert {row.id for row in validated_df.collect()} == {1, 2, None}
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/verdict=quarantined")
    assert [row.rejected_line for row in quarantine_df.collect()] == ['{"id": ']


def test_schema_inference_includes_undeclared_fields(spark, tmp_path):
    Path(tmp_path, "a.jsonl").write_text('{"id": 1}\n{"id": 2, "dead": true}')

    inferred_df = jsonl.read_with_inferred_schema(spark, str(tmp_path))

    assert collect_records(inferred_df) == [
        {"id": 1, "dead": None},
        {"id": 2, "dead": True},
    ]


def extract_main_texts(spark, pages):
    rows = [
        {"fetch_id": n, "url": url, "html": html} for n, (url, html) in enumerate(pages)
    ]
    extracted_df = extract_main_content(create_df(spark, "page_fetches", rows))
    return [row.text for row in extracted_df.orderBy("fetch_id").collect()]


def test_main_content_does_not_require_semantic_markup(spark):
    body = [
        f"Paragraph {n} of the story runs on for a good many words." for n in range(3)
    ]
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    menu = (
        "<div><a href=/>Home</a> | <a href=/all>All of our many other stories</a></div>"
    )
    teaser = "<div><div><p>Coming next week.</p></div></div>"
    layouts = [
        f"{menu}<div>{paragraphs}</div>{teaser}",
        f"<article>Teaser</article><table><tr><td>{menu}</td><td>{paragraphs}</td></table>",
        f"<div>{''.join(f'<section><p>{text}</section>' for text in body)}</div>{teaser}",
        f"<title>Tab</title>{paragraphs}<aside>{'Long advertisement. ' * 50}</aside>",
    ]
    # The last entry simulates a binary file.
    no_text = [
        "",
        menu,
        "<script>'<p>text</p>'</script>",
        "%DOC \N{REPLACEMENT CHARACTER} stream",
    ]

    texts = extract_main_texts(
        spark, [(f"u{n}", html) for n, html in enumerate(layouts + no_text)]
    )

    assert texts == ["\n".join(body)] * len(layouts) + [""] * len(no_text)


def test_main_content_extracts_full_article_from_common_layouts(spark):
    body = [
        f"Paragraph {n} of the story runs on for a good many words." for n in range(6)
    ]
    tags = [f"<p>{text}</p>" for text in body]
    paragraphs = "".join(tags)
    links = "<a href=/>Home</a> <a href=/all>Archive</a>"
    comments = (
        f"<div class=comments><p>{'A reader disagrees at length. ' * 30}</p></div>"
    )
    layouts = [
        f'<article class="post comments-open">{paragraphs}{comments}</article>',
        f'<div class="site sidebar-right"><div>{paragraphs}</div><div class=sidebar>About us</div>',
        f"<nav>{links}<article>{paragraphs}</article><footer>Ours</footer>",
        "".join(f"<div><div>{paragraph}</div></div>" for paragraph in tags),
        f"<article><section>{''.join(tags[:5])}</section><section>{tags[5]}</section></article>",
        f"<div>{''.join(tags[:4])}</div><div><p>Join us!</p>{links}</div><div>{tags[4]}{tags[5]}",
    ]
    revisions = [
        f"{paragraphs}<p>{f'Revision {n} is the longest. ' * 9}" for n in range(3)
    ]

    texts = extract_main_texts(
        spark,
        [(f"u{n}", html) for n, html in enumerate(layouts)]
        + [("https://a.example/story", html) for html in revisions],
    )

    assert texts[: len(layouts)] == ["\n".join(body)] * len(layouts)
    assert [text.split("\n")[:-1] for text in texts[len(layouts) :]] == [body] * 3


def test_long_boilerplate_is_removed_and_boilerplate_only_page_uses_fallback(spark):
    notice = "We value your privacy. " * 40
    stories = ["First story.", "Second story.", "Third story.", ""]
    rows = [
        {
            "fetch_id": n,
            "url": f"https://a.example/{n}",
            "html": f"<main><p>{notice}<p>{story}",
        }
        for n, story in enumerate(stories)
    ]

    extracted_df = extract_with_fallback(
        create_df(spark, "page_fetches", rows), tasks=2
    )

    assert [row.text for row in sorted(extracted_df.collect())] == [
        *stories[:3],
        notice.strip(),
    ]


def test_themed_page_extraction_has_high_recall_and_precision(spark, larger_data):
    extracted_df = collection.extract_site_articles(spark, larger_data)
    text_by_id = {row["fetch_id"]: row["text"] for row in collect_records(extracted_df)}
    matched_count = expected_count = actual_count = 0
    for page in read_records(larger_data, "site_pages"):
        article = re.search(r"(?s)<article>\s*<h1>.*?</article>", page["html"] or "")
        if article and page["fetch_id"] in text_by_id:
            texts = text_by_id[page["fetch_id"]], plain_html.extract(article[0])[1]
            actual_words, expected_words = (
                Counter(re.findall(r"\w+", text)) for text in texts
            )
            matched_count += (actual_words & expected_words).total()
            expected_count += expected_words.total()
            actual_count += actual_words.total()

    assert matched_count / expected_count > 0.99
    assert matched_count / actual_count > 0.97


def test_main_content_drops_site_boilerplate_but_keeps_refetched_article(spark):
    def to_html(story):
        return f"<div><p>{story} is told here at some length.</p><p>Subscribe today!</p></div>"

    stories = ["First", "Second", *["Third"] * 4]
    pages = [
        (f"https://a.example/{n}", to_html(story)) for n, story in enumerate(stories)
    ]

    *texts, other_site_text = extract_main_texts(
        spark, [*pages, ("https://b.example/", to_html("Other"))]
    )

    assert texts == [f"{story} is told here at some length." for story in stories]
    assert other_site_text.endswith("Subscribe today!")


def test_main_content_keeps_code_block_repeated_across_site(spark):
    pages = [
        (f"https://a.example/{n}", f"<p>Lesson number {n}.<pre>make</pre>")
        for n in range(4)
    ]

    assert extract_main_texts(spark, pages) == [
        f"Lesson number {n}.\nmake" for n in range(4)
    ]


def test_main_content_has_high_recall_and_precision_without_semantic_tags(
    spark, sample_data
):
    pages_df = read_table(spark, sample_data, "page_fetches")
    semantic_tag_regex = "(?i)<(/?)(article|main|nav|footer|aside)( [^>]*)?>"
    masked_df = pages_df.withColumn(
        "html", F.regexp_replace("html", semantic_tag_regex, "<$1div>")
    )
    text_by_id = {
        row["fetch_id"]: row["text"]
        for row in collect_records(extract_main_content(masked_df))
    }
    matched_count = expected_count = actual_count = 0
    for page in FakeSite(sample_data).downloads:
        if page.get("rule") in ("article", "main") and 0 < len(page["text"]) < 100_000:
            actual_words, expected_words = (
                Counter(re.findall(r"\w+", t))
                for t in (text_by_id[page["fetch_id"]], page["text"])
            )
            matched_count += (actual_words & expected_words).total()
            expected_count += expected_words.total()
            actual_count += actual_words.total()

    assert matched_count / expected_count > 0.97
    assert matched_count / actual_count > 0.97
