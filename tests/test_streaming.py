"""Tests for streaming jobs with out-of-order data, restarts and batch replay after a crash."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.operators import messages
from moodwire.plans.announce import publish_new_article_events, read_article_events
from moodwire.queries import scratch
from moodwire.queries import streams as queries
from moodwire.queries.classification import load_sentiment_labels
from moodwire.schemas import TABLES
from moodwire.sources.dataset import read_table
from moodwire.sources.messages import MessageFolder, stream_kafka
from moodwire.streaming import (
    decode,
    feed_stays,
    item_stats,
    live_listing,
    page_pairs,
    speed_layer,
)
from moodwire.streaming.runs import StreamRun, await_all
from tests.support import (
    CrashingTarget,
    assert_same_rows,
    at,
    create_df,
    run_duckdb,
    read_records,
)

NUM_BATCHES = 3


class StreamInputDir:
    """A file stream source directory that tests append rows to."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / name
        self.name = name
        self.folder.mkdir()

    def add(self, rows):
        batch_df = create_df(self.spark, self.name, rows).coalesce(1)
        batch_df.write.parquet(str(self.folder), mode="append")

    def stream(self):
        return self.spark.readStream.schema(TABLES[self.name]).parquet(str(self.folder))


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/progress")


@pytest.fixture
def arrivals(spark, awkward_data, tmp_path):
    """Write a table's rows in batches in random order, yielding a new stream after each batch."""

    def stream_in_batches(name):
        rows = read_records(awkward_data, name)
        input_dir = StreamInputDir(spark, tmp_path, name)
        random.Random(3).shuffle(rows)
        for batch_index in range(NUM_BATCHES):
            input_dir.add(rows[batch_index::NUM_BATCHES])
            yield input_dir.stream()

    return stream_in_batches


@pytest.fixture
def check(awkward_data):
    return lambda df, sql: assert_same_rows(
        df, run_duckdb(awkward_data, sql).to_pylist()
    )


def run_with_crash(streams, start_job, target):
    """Restart the job for each batch, injecting one crash after the second batch is written."""
    for batch_index, stream in enumerate(streams):
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="crashed after writing"):
                await_all(*start_job(stream, CrashingTarget(target)))
        await_all(*start_job(stream, target))


def message(offset, arrived_at, day="2025-12-05", **metrics):
    payload = json.dumps({"day": day, **metrics}).encode()
    return {
        "partition_no": 0,
        "msg_offset": offset,
        "arrived_at": at(arrived_at),
        "payload": payload,
    }


@pytest.mark.parametrize(
    ("start", "table", "key", "statement"),
    [
        (
            speed_layer.start_daily_stats,
            "article_messages",
            "day",
            "STREAM_DAILY_STATS_SQL",
        ),
        (
            speed_layer.start_deduplicated_stats,
            "article_messages",
            "day",
            "STREAM_REDELIVERY_SAFE_STATS_SQL",
        ),
        (
            speed_layer.start_sliding_activity,
            "article_messages",
            "window_start",
            "STREAM_SLIDING_ACTIVITY_SQL",
        ),
        (
            item_stats.start_item_stats,
            "api_items",
            "day",
            "STREAM_ITEM_DAILY_STATS_SQL",
        ),
    ],
)
def test_streaming_aggregations(
    spark, arrivals, run, check, start, table, key, statement
):
    target = scratch.table(spark, "figures", [key])

    run_with_crash(
        arrivals(table), lambda stream, sink: [start(stream, sink, run)], target
    )

    check(target.read(), getattr(queries, statement))


def test_speed_layer(spark, awkward_data, arrivals, run, check, tmp_path):
    target = scratch.published_days(spark, awkward_data)
    decoded_path = f"{tmp_path}/decoded"

    run_with_crash(
        arrivals("article_messages"),
        lambda stream, sink: speed_layer.start_speed_layer(
            stream, sink, run, decoded_path
        ),
        target,
    )

    check(target.read(), queries.SPEED_LAYER_UPSERT_SQL)
    messages_df = read_table(spark, awkward_data, "article_messages")
    expected_df = (
        messages.decode(messages_df)
        .filter("status = 'rejected'")
        .select(messages_df.columns)
    )
    rejected_df = decode.read_decoded(spark, decoded_path, messages.REJECTED)
    assert_same_rows(rejected_df.select(messages_df.columns), expected_df)


def test_continuous_speed_layer_reads_topic_once(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "article_messages")
    target = scratch.table(spark, "t", ["day"])
    run = StreamRun(f"{tmp_path}/progress", every="100 milliseconds")
    active_queries = speed_layer.start_speed_layer(input_dir.stream(), target, run)
    try:
        input_dir.add([message(1, "2025-12-05", upvotes=30)])
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()

    assert target.read().collect() == [("2025-12-05", 1, 30.0, 0.0)]
    sources = [
        query.lastProgress["sources"][0]["description"] for query in active_queries
    ]
    assert ["article_messages" in source for source in sources] == [True, False]


def test_live_listing(spark, awkward_data, arrivals, run, check):
    target = scratch.published_articles(spark, awkward_data)
    labels = load_sentiment_labels(spark, awkward_data)

    run_with_crash(
        arrivals("raw_stories"),
        lambda stream, sink: [
            live_listing.start_classify_publish(stream, labels, sink, run)
        ],
        target,
    )

    check(target.read(), queries.STREAM_CLASSIFY_PUBLISH_SQL)


def test_feed_stays(spark, arrivals, run, check, tmp_path):
    slots_table = feed_stays.open_slots_table(spark, f"{tmp_path}/slots")

    run_with_crash(
        arrivals("feed_snapshots"),
        lambda stream, sink: [feed_stays.start_tracking(stream, sink, run)],
        slots_table,
    )

    check(feed_stays.read_stays(slots_table), queries.STREAM_FEED_STAYS_SQL)


def test_decoding(spark, arrivals, run, check, tmp_path):
    output_path = f"{tmp_path}/decoded"

    for stream in arrivals("article_messages"):
        await_all(decode.start_decoding(stream, output_path, run))

    check(
        decode.read_decoded(spark, output_path).drop("arrived_at", "payload"),
        queries.STREAM_DECODE_SQL,
    )
    rejected_rows = decode.read_decoded(spark, output_path, messages.REJECTED).collect()
    assert b'{"day": "2025-12-05"' in [row.payload for row in rejected_rows]


def test_story_page_join(spark, arrivals, run, check, tmp_path):
    output_path = f"{tmp_path}/pairs"

    for items_stream, pages_stream in zip(
        arrivals("api_items"), arrivals("page_fetches")
    ):
        await_all(
            page_pairs.start_pairing(items_stream, pages_stream, output_path, run)
        )

    check(page_pairs.read_pairs(spark, output_path), queries.STREAM_STORY_PAGE_JOIN_SQL)


def test_watermark_bounds_join_state(spark, run, tmp_path):
    items_dir, pages_dir = (
        StreamInputDir(spark, tmp_path, name) for name in ("api_items", "page_fetches")
    )
    fetches = [
        {"fetch_id": n, "url": "u", "fetched_at": at(f"2025-12-0{n}")}
        for n in range(1, 6)
    ]
    items_dir.add({**fetch, "id": 1, "item_type": "story"} for fetch in fetches)
    pages_dir.add({**fetch, "html": "page"} for fetch in fetches)
    output_path = f"{tmp_path}/pairs"

    query = page_pairs.start_pairing(
        items_dir.stream(), pages_dir.stream(), output_path, run, horizon="1 hour"
    )
    await_all(query)

    assert sorted(page_pairs.read_pairs(spark, output_path).collect()) == [
        (n, n, 1, "u", 4) for n in range(1, 6)
    ]
    assert (
        query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2 + page_pairs.SALTS
    )


def test_watermark_bounds_deduplication_state(spark, run, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "article_messages")
    target = scratch.table(spark, "t", ["day"])
    input_dir.add([message(n, f"2025-12-0{n}") for n in (1, 2, 3, 3)])

    query = speed_layer.start_deduplicated_stats(
        input_dir.stream(), target, run, horizon="1 hour"
    )
    await_all(query)

    assert target.read().collect() == [("2025-12-05", 3, 0.0, 0.0)]
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [1, 1]


def test_watermark_bounds_sliding_window_state(spark, run, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "article_messages")
    input_dir.add([message(n, f"2025-12-0{n}") for n in (1, 2, 3)])
    target = scratch.table(spark, "activity", ["window_start"])

    query = speed_layer.start_sliding_activity(
        input_dir.stream(), target, run, horizon="1 hour"
    )
    await_all(query)

    assert target.read().count() == 12
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4


def test_watermark_bounds_feed_slot_state(spark, run, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "feed_snapshots")
    input_dir.add(
        {"feed": "top", "fetched_at": at(f"2025-12-0{n}"), "body": "[7]"}
        for n in (1, 2, 3)
    )
    slots_table = feed_stays.open_slots_table(spark, f"{tmp_path}/slots")

    query = feed_stays.start_tracking(
        input_dir.stream(), slots_table, run, horizon="1 hour"
    )
    await_all(query)

    assert feed_stays.read_stays(slots_table).count() == 3
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_cutover_discards_earlier_streamed_messages(spark, run, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "article_messages")
    target = scratch.table(spark, "t", ["day"])
    input_dir.add(
        [message(1, "2025-12-05T01:00", upvotes=900), message(2, "2025-12-05", "stale")]
    )
    await_all(*speed_layer.start_speed_layer(input_dir.stream(), target, run))
    scores_by_time = {"2025-12-05T01:00": 10, "2025-12-05T12:00": 500}
    rows = [
        {"date_published": at(time), "score": score}
        for time, score in scores_by_time.items()
    ]
    classified_df = create_df(spark, "classified_stories", rows)
    cutover = at("2025-12-05T12:00")

    for offset, upvotes in ((3, 20), (4, 60)):
        input_dir.add([message(offset, "2025-12-05T12:00", upvotes=upvotes)])
        await_all(
            *speed_layer.start_after_cutover(
                classified_df, input_dir.stream(), cutover, target, run
            )
        )

    assert target.read().collect() == [("2025-12-05", 3, 30.0, 0.0)]


def test_item_stats_deletes_days_with_no_remaining_stories(spark, run, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "api_items")
    target = scratch.table(spark, "t", ["day"])
    story = {"id": 1, "item_type": "story", "url": "u", "unix_time": 0, "score": 5}
    fetches = [
        ({"fetch_id": 2, **story}, [("1970-01-01", 5.0)]),
        (
            {"fetch_id": 3, **story, "unix_time": 86_400, "score": 8},
            [("1970-01-02", 8.0)],
        ),
        ({"fetch_id": 4, "id": 1}, []),
        ({"fetch_id": 1, **story}, []),
    ]

    for fetch, expected in fetches:
        input_dir.add([fetch])
        await_all(item_stats.start_item_stats(input_dir.stream(), target, run))

        assert [
            (str(row.day), row.avg_upvotes) for row in target.read().collect()
        ] == expected


def test_continuous_run_publishes_as_messages_arrive(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "article_messages")
    target = scratch.table(spark, "t", ["day"])
    run = StreamRun(f"{tmp_path}/progress", every="100 milliseconds")
    query = speed_layer.start_daily_stats(input_dir.stream(), target, run)
    try:
        for count, upvotes, mean in ((1, 30, 30.0), (2, 10, 20.0)):
            input_dir.add([message(count, "2025-12-05", upvotes=upvotes)])
            query.processAllAvailable()

            assert target.read().collect() == [("2025-12-05", count, mean, 0.0)]
    finally:
        query.stop()


def test_article_events_are_published_once_and_consumed_by_speed_layer(
    spark, awkward_data, run, check, tmp_path
):
    topic = MessageFolder(spark, f"{tmp_path}/topic")
    fetches_df = read_table(spark, awkward_data, "api_items")
    for snapshot_df in (fetches_df.filter("id < 20"), fetches_df, fetches_df):
        publish_new_article_events(snapshot_df, topic)
    target = scratch.table(spark, "t", ["day"])

    await_all(speed_layer.start_daily_stats(topic.stream(), target, run))

    check(read_article_events(topic), queries.EMIT_ARTICLE_EVENTS_SQL)
    assert (
        sum(row.article_count for row in target.read().collect())
        == topic.read().count()
    )


def test_kafka_stream_starts_at_latest_offset(spark, monkeypatch):
    captured_options = {}

    def fake_load(_, **options):
        captured_options.update(options)
        schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
        return spark.createDataFrame([(None, b"{}", 2, 7, None)], schema)

    monkeypatch.setattr(type(spark.readStream), "load", fake_load)

    messages_df = stream_kafka(spark, "broker.example:9092", "articles")

    assert messages_df.dtypes == create_df(spark, "article_messages", []).dtypes
    assert messages_df.collect() == [(7, 2, None, b"{}")]
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "articles",
        "startingOffsets": "latest",
    }
