"""Speed layer: daily stats updated incrementally from new-article messages.

The state store holds each day's running sums. Each micro-batch upserts stats computed from those
sums instead of incrementing earlier output, so replaying a batch is idempotent.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators import daily
from moodwire.operators.messages import EVENT, MESSAGE_KEY, decode, events
from moodwire.operators.skew import deduplicate_within_batches
from moodwire.schemas import PUBLISHED_DAYS
from moodwire.sources.targets import KeyedFolder, Target
from moodwire.streaming.decode import start_decoding, stream_events
from moodwire.streaming.runs import StreamRun, await_all, with_optional_watermark


def start_daily_stats(
    messages: DataFrame, target: Target, run: StreamRun
) -> StreamingQuery:
    """Maintain daily stats from the stream alone, counting every delivery."""
    return _start_daily_aggregation(events(messages), target, run)


def start_deduplicated_stats(
    messages: DataFrame, target: Target, run: StreamRun, horizon: str | None = None
) -> StreamingQuery:
    """Maintain daily stats from the stream alone, deduplicating redelivered messages.

    Every message's partition and offset stay in state indefinitely unless a watermark `horizon`,
    such as the topic's retention period, is set.
    """
    article_events = events(messages).select(
        *MESSAGE_KEY, "arrived_at", "day", *daily.METRICS
    )
    watermarked = with_optional_watermark(
        deduplicate_within_batches(article_events), "arrived_at", horizon
    )
    # Duplicates share an arrival time; including it in the key lets the watermark evict state.
    return _start_daily_aggregation(
        watermarked.dropDuplicates([*MESSAGE_KEY, "arrived_at"]), target, run
    )


def start_speed_layer(
    messages: DataFrame,
    published_days: Target,
    run: StreamRun,
    decoded_path: str | None = None,
) -> list[StreamingQuery]:
    """Update the published stats incrementally and quarantine undecodable messages.

    The topic is read and decoded once, into the events and rejects outputs under `decoded_path`,
    which defaults to a subdirectory of `run.progress`. Stats are computed from the events output.

    On the first start, the table's current stats are snapshotted alongside the checkpoint and used
    as the baseline for every later batch.
    """
    baseline = _open_baseline_table(messages, run)
    if not baseline.exists():
        empty_stats = messages.sparkSession.createDataFrame([], PUBLISHED_DAYS)
        baseline.replace(
            published_days.read() if published_days.exists() else empty_stats
        )
    baseline_stats = baseline.read()

    def upsert_stats(sums: DataFrame, _: int) -> None:
        published_days.upsert(daily.update_stats_incrementally(baseline_stats, sums))

    decoded_path = decoded_path or f"{run.progress}/decoded"
    decode_query = start_decoding(messages, decoded_path, run.part("decoding"))
    try:
        if run.every is None:
            # An availableNow query only reads events that exist when it starts, so decode first.
            await_all(decode_query)
        sums = daily.daily_sums(stream_events(messages.sparkSession, decoded_path))
        return [decode_query, run.part("counting").for_each_batch(sums, upsert_stats)]
    except BaseException:
        decode_query.stop()
        raise


def start_after_cutover(
    classified_stories: DataFrame,
    messages: DataFrame,
    cutover: datetime,
    published_days: Target,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Rebuild stats from the stories before `cutover`, then apply messages from `cutover` onward.

    Each cutover has its own checkpoint, so earlier streaming sums are not carried over, while
    restarting the same cutover resumes it. Stop the previous speed layer first, and make sure
    `messages` starts at or before the cutover.
    """
    if cutover.tzinfo is None:
        raise ValueError("the cut-over needs a time zone")
    run = run.part(f"cutover-{cutover.astimezone(UTC):%Y%m%dT%H%M%S%f}")
    if not _open_baseline_table(messages, run).exists():
        rebuilt_stats = daily.daily_stats(
            classified_stories.filter(F.col("date_published") < cutover)
        )
        published_days.replace(daily.with_day_as_string(rebuilt_stats))
    new_messages = messages.filter(F.col("arrived_at") >= cutover)
    return start_speed_layer(new_messages, published_days, run)


def start_sliding_activity(
    messages: DataFrame,
    target: Target,
    run: StreamRun,
    length: str = "60 minutes",
    step: str = "15 minutes",
    horizon: str | None = None,
) -> StreamingQuery:
    """Upsert delivery, article and unusable-message counts and metric totals per sliding window.

    Rows are keyed by `window_start`. A total that overflows 64 bits becomes null instead of failing
    the query.
    """
    article_count = F.count_if(F.col("status") == EVENT)
    totals = (
        F.sum(F.coalesce(metric, F.lit(0)).cast("decimal(20, 0)"))
        .try_cast("bigint")
        .alias(f"total_{metric}")
        for metric in daily.METRICS
    )
    window_stats = (
        with_optional_watermark(decode(messages), "arrived_at", horizon)
        .groupBy(F.window("arrived_at", length, step))
        .agg(
            F.count("*").alias("deliveries"),
            article_count.alias("articles"),
            (F.count("*") - article_count).alias("unusable"),
            *totals,
        )
    )
    activity = window_stats.select(
        F.col("window.start").alias("window_start"), *window_stats.columns[1:]
    )
    return run.for_each_batch(activity, lambda batch_df, _: target.upsert(batch_df))


def _start_daily_aggregation(
    articles: DataFrame, target: Target, run: StreamRun
) -> StreamingQuery:
    return run.for_each_batch(
        daily.daily_sums(articles),
        lambda sums, _: target.upsert(daily.stats_from_sums(sums)),
    )


def _open_baseline_table(messages: DataFrame, run: StreamRun) -> KeyedFolder:
    return KeyedFolder(messages.sparkSession, f"{run.progress}/base", ["day"])
