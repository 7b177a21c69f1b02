"""Tests for table maintenance jobs: text re-extraction, story retraction and text offloading."""

import json
from collections import Counter
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.functions.json_edit import merge_objects
from moodwire.operators import daily, listing
from moodwire.operators.items import get_withdrawn_ids
from moodwire.plans import reextract, retract, serving, text_archive
from moodwire.queries import collection, scratch
from moodwire.sources import jsonl
from moodwire.sources.dataset import read_table
from tests.support import (
    CrashingTarget,
    assert_same_rows,
    at,
    create_df,
    collect_records,
    read_records,
)
from tests.test_collection import FakeSite

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | st.text('"\\{],:é\n a'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('"a}'), children, max_size=3),
    max_leaves=6,
)


@given(*[st.dictionaries(st.text('aé"', max_size=2), JSON_VALUES, max_size=4)] * 2)
def test_merge_objects_matches_dict_merge(record, patch):
    merged = merge_objects(
        json.dumps(record, indent=1), json.dumps(patch, ensure_ascii=False)
    )

    assert merged == json.dumps(
        record | patch, ensure_ascii=False, separators=(",", ":")
    )


def test_merge_objects_preserves_number_literals_and_keeps_last_duplicate_key():
    record = r'{"a": 1, "n": [1.0, 1E400, 0.10000000000000000001], "\u0061": "\ud800"}'

    assert (
        merge_objects(record, "{}")
        == r'{"a":"\ud800","n":[1.0,1E400,0.10000000000000000001]}'
    )


def build_expected_refreshed_story(line, pages):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        story = json.loads(line, parse_constant=reject_constant)
        page = pages[story["url"]] if story["type"] == "story" and story["url"] else {}
    except (KeyError, TypeError, ValueError):
        return None
    if not page.get("text"):
        return None
    text = page["text"]
    scraped_at = page["fetched_at"].replace(tzinfo=None).isoformat()
    return story | {"text": text, "text_length": len(text), "scraped_at": scraped_at}


def test_reextraction_refreshes_lines_or_passes_them_through(spark, dataset):
    lines_by_id = {
        row["line_id"]: row["line"] for row in read_records(dataset, "story_lines")
    }
    pages = FakeSite(dataset).pages

    for row in collect_records(collection.reextract_raw_stories(spark, dataset)):
        line = lines_by_id.pop(row.pop("line_id"))
        story = build_expected_refreshed_story(line, pages) or {}
        record = row.pop("record")
        assert json.loads(record) == story if story else record == line
        page_fields = {name: story.get(name) for name in jsonl.PAGE_FIELDS}
        assert row == {
            "renewed": bool(story),
            **page_fields,
            "field_names": sorted(story) or None,
        }
    assert not lines_by_id


def test_reextraction_is_idempotent(spark, tmp_path):
    # The line with a type mismatch and the truncated line are synthetic test data.
    lines = [
        '{"type": "story", "url": "u", "score": "7", "x": {"\\u00e9": null}}',
        '{"id": ',
        "",
    ]
    page = {
        "fetch_id": 1,
        "url": "u",
        "html": "<main>né",
        "fetched_at": at("2025-12-05"),
    }
    pages_df = create_df(spark, "page_fetches", [page])
    lines_df = spark.createDataFrame([(line,) for line in lines * 150], "line string")

    reextract.reextract_stories(lines_df, pages_df, f"{tmp_path}/once")
    reextract.reextract_stories(
        jsonl.read_lines(spark, f"{tmp_path}/once"), pages_df, f"{tmp_path}/twice"
    )

    lines_per_file = [
        path.read_text("utf-8").splitlines() for path in tmp_path.glob("twice/part-*")
    ]
    refreshed_line = (
        '{"type":"story","url":"u","score":"7","x":{"é":null},'
        '"text":"né","text_length":2,"scraped_at":"2025-12-05T00:00:00"}'
    )
    assert Counter(sum(lines_per_file, [])) == Counter(
        [refreshed_line, *lines[1:]] * 150
    )
    assert max(map(len, lines_per_file)) <= 100


def test_retraction_retried_after_partial_failures_matches_full_recompute(
    spark, awkward_data, tmp_path
):
    stories_df = read_table(spark, awkward_data, "classified_stories")
    api_items_df = read_table(spark, awkward_data, "api_items")
    classified_table = scratch.table(spark, "c", ["id"])
    daily_table = scratch.table(spark, "d", ["day"])
    articles_table = serving.open_published_articles(spark, str(tmp_path))
    classified_table.replace(stories_df)
    serving.publish_daily_stats(daily.daily_stats(stories_df), daily_table)
    serving.publish_articles(listing.daily_articles(stories_df), articles_table)

    for targets in (
        (CrashingTarget(daily_table), articles_table),
        (daily_table, CrashingTarget(articles_table)),
    ):
        with pytest.raises(ConnectionError):
            retract.retract_stories(api_items_df, classified_table, *targets)
    assert (
        retract.retract_stories(
            api_items_df, classified_table, daily_table, articles_table
        ).count()
        > 0
    )
    assert (
        retract.retract_stories(
            api_items_df, classified_table, daily_table, articles_table
        ).count()
        == 0
    )

    remaining_df = stories_df.join(get_withdrawn_ids(api_items_df), "id", "left_anti")
    assert_same_rows(classified_table.read(), remaining_df)
    assert_same_rows(
        daily_table.read(), daily.with_day_as_string(daily.daily_stats(remaining_df))
    )
    candidates_df = listing.build_listing_candidates(
        listing.daily_articles(remaining_df)
    )
    assert_same_rows(articles_table.read(), listing.deduplicate_by_url(candidates_df))


def test_offloaded_texts_can_be_restored_after_failed_attempts(spark, sample_data):
    table = scratch.classified_stories(spark, sample_data)
    raw_df = read_table(spark, sample_data, "raw_stories")
    original_df = table.read()
    archive = scratch.table(spark, "archive", text_archive.ARCHIVE_KEY)
    lossy_archive = SimpleNamespace(
        exists=archive.exists,
        read=archive.read,
        upsert=lambda df: archive.upsert(df.limit(5)),
    )

    with pytest.raises(RuntimeError, match="cannot restore"):
        text_archive.offload_texts(table, raw_df, lossy_archive)
    with pytest.raises(ConnectionError):
        text_archive.offload_texts(table, raw_df, CrashingTarget(archive))
    for _ in range(2):
        text_archive.offload_texts(table, raw_df, archive)

    assert "text" not in table.read().columns
    assert_same_rows(
        text_archive.restore_texts(table.read(), raw_df, archive), original_df
    )
    missing_from_raw_df = (
        original_df.join(raw_df, ["id", "text"], "left_anti").select("text").distinct()
    )
    assert_same_rows(archive.read().select("text"), missing_from_raw_df)
