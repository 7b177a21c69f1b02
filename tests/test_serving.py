"""Test serving layer guarantees: sort order, idempotent reruns and incremental writes."""

from datetime import date

import pytest

from moodwire import workspace
from moodwire.operators import daily, listing
from moodwire.operators.stories import get_eligible_stories
from moodwire.plans import classified, late_days, serving
from moodwire.queries import scratch
from moodwire.queries import serving as queries
from moodwire.queries.catalogue import QUERIES
from moodwire.queries.classification import build_recorded_endpoint
from moodwire.sources import files
from moodwire.sources.dataset import append_to_table, read_table
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    collect_records,
    run_duckdb,
)


@pytest.mark.parametrize(
    ("build", "table_name"),
    [
        (serving.build_daily_stats, "daily_stats"),
        (serving.build_daily_articles, "daily_articles"),
    ],
)
def test_derived_tables_are_orc_sorted_by_day_desc_and_overwritten_only_on_request(
    spark, awkward_data, build, table_name
):
    warehouse = scratch.warehouse(spark)
    classified.replace_table(
        read_table(spark, awkward_data, "classified_stories"), warehouse.classified
    )
    table = getattr(warehouse, table_name)

    days = [row.day for row in build(warehouse.classified, table).collect()]

    assert days == sorted(days, reverse=True)
    assert all(path.endswith(".orc") for path in table.read().inputFiles())
    with pytest.raises(FileExistsError):
        build(warehouse.classified, table)
    assert build(warehouse.classified, table, replace=True).count() == len(days)


def test_rebuild_recovers_from_partial_failure_on_rerun(spark, awkward_data):
    days = scratch.published_days(spark, awkward_data)
    articles = scratch.published_articles(spark, awkward_data)
    warehouse = scratch.warehouse(spark)
    endpoint = build_recorded_endpoint(spark, awkward_data)
    inputs = scratch.prepare_raw_folder(spark, awkward_data), endpoint, warehouse

    with pytest.raises(ValueError, match="has the columns"):
        serving.rebuild_batch_layer(*inputs, days, published_articles=days)
    for _ in range(2):
        serving.rebuild_batch_layer(*inputs, days, articles)

    expected = run_duckdb(awkward_data, queries.BATCH_LAYER_REBUILD_SQL).to_pylist()
    assert_same_rows(
        listing.summarize_published_tables(days.read(), articles.read()), expected
    )
    single_day_df = warehouse.daily_articles.read().filter("day = DATE '2025-12-05'")
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


def test_upserting_url_with_new_date_removes_it_from_old_day(spark, tmp_path):
    target = serving.open_published_articles(spark, str(tmp_path))
    target.replace(
        create_df(
            spark,
            "published_articles",
            [{"url": "u", "day": "2025-12-05", "author": "ann"}],
        )
    )
    story = {"url": "u", "date_published": at("2025-12-01")}

    serving.publish_articles(
        listing.daily_articles(create_df(spark, "classified_stories", [story])), target
    )

    assert listing.get_articles_for_day(target.read(), "2025-12-05").isEmpty()
    assert (
        listing.get_articles_for_day(target.read(), "2025-12-01").first().author is None
    )


def test_late_load_writes_only_affected_days_and_is_idempotent(spark):
    existing_rows = [
        {"id": day, "date_published": at(f"2025-12-0{day}"), "score": 10}
        for day in (1, 2, 3)
    ]
    posted_at = int(at("2025-12-02").timestamp())
    story = {"item_type": "story", "text": "x" * 101, "unix_time": posted_at}
    late_df = create_df(
        spark, "raw_stories", [{**story, "id": 9, "score": 4}, {**story, "id": 1}]
    )
    existing_df = create_df(spark, "classified_stories", existing_rows)
    table = scratch.table(spark, "days", ["day"])
    late_days.initialize_table(existing_df, table)

    for _ in range(2):
        late_days.apply_load("tuesday", late_df, existing_df, table)

    assert files.list_partition_numbers(spark, f"{table.path}/version=1", "change") == [
        0,
        1,
    ]
    assert spark.read.parquet(f"{table.path}/version=1/change=1").count() == 1
    stats = sorted(late_days.read_daily_stats(table).collect())
    assert stats[1] == (date(2025, 12, 2), 2, 1, 7.0, None)


def test_incremental_merge_matches_single_merge(spark, awkward_data):
    stories = get_eligible_stories(read_table(spark, awkward_data, "raw_stories"))
    stats = read_table(spark, awkward_data, "published_days")

    for batch_filter in ("id < 30", "id >= 30"):
        stats = daily.merge_daily_stats(stats, stories.filter(batch_filter))

    assert_same_rows(stats, queries.merge_daily_stats(spark, awkward_data))


def test_merge_weights_published_mean_by_article_count(spark):
    published = [{"day": "2025-12-05", "article_count": 2, "avg_comments": 10.0}]
    stories = [{"date_published": at("2025-12-05"), "descendants": 4}]

    merged = daily.merge_daily_stats(
        create_df(spark, "published_days", published),
        create_df(spark, "classified_stories", stories),
    )

    assert merged.collect() == [("2025-12-05", 3, 0.0, 8.0)]


def test_preview_filters_before_limit_and_sorts_by_key(spark):
    authors = {"a": "bo", "d": "ann", "c": "ann", "B": "ann", "A": None}
    articles = create_df(
        spark,
        "published_articles",
        [{"url": u, "author": a} for u, a in authors.items()],
    )

    preview = listing.preview_table(articles, "url", 2, ["url"], {"author": "ann"})

    assert preview.collect() == [("B",), ("c",)]


@pytest.mark.parametrize(
    "name", ["build_daily_articles", "stream_cutover", "jsonl_scan"]
)
def test_supports_directory_tables_and_paths_with_spaces(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    expected = collect_records(QUERIES[name](spark, awkward_data))
    for table_name in ("classified_stories", "article_messages", "story_lines"):
        df = read_table(spark, awkward_data, table_name).repartition(3)
        append_to_table(df, f"{tmp_path}/data set", table_name)
    monkeypatch.setattr(
        workspace, "_shared_root", lambda _: f"{tmp_path}/shared folder"
    )

    assert_same_rows(QUERIES[name](spark, f"{tmp_path}/data set"), expected)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "data set",
        "shared folder",
    ]
