"""Test approximate queries against exact results, and ML models against held-out data."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from moodwire.learning import sentiment, topics, upvotes
from moodwire.operators import estimates
from moodwire.operators.scorers import Label
from moodwire.plans.summaries import update_reach_sketches
from moodwire.queries import estimates as queries
from moodwire.queries import scratch
from moodwire.queries.classification import classify_stories
from moodwire.schemas import POLAR_LABELS
from moodwire.sources.dataset import read_table
from tests.support import assert_same_rows, at, create_df, collect_records, read_records


@pytest.fixture(params=["larger_data", "awkward_data", "empty_data"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_counts(spark, dataset):
    stories_by_period = defaultdict(list)
    for story in read_records(dataset, "classified_stories"):
        if story["date_published"]:
            day = story["date_published"].date().isoformat()
            for period in (("day", day), ("month", day[:7]), ("all", "all")):
                stories_by_period[period].append(story)

    reach = collect_records(queries.approx_reach(spark, dataset))

    assert sorted((row["grain"], row["period"]) for row in reach) == sorted(
        stories_by_period
    )
    for row in reach:
        stories = stories_by_period[row["grain"], row["period"]]
        assert row["article_count"] == len(stories)
        for column in ("author", "url"):
            exact_count = len({story[column] for story in stories if story[column]})
            assert row[f"{column}s"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_reach_sketches_support_arbitrary_date_ranges(spark):
    posts = [(1, "ann"), (2, "ann"), (2, "bo"), (3, None), (4, "cy")]
    rows = [
        {"date_published": at(f"2025-12-0{day}"), "author": author}
        for day, author in posts
    ]
    target = scratch.table(spark, "sketches", ["day"])

    for batch in (rows[:2], rows[1:]):
        sketches = update_reach_sketches(
            create_df(spark, "classified_stories", batch), target
        )

    for start, end, expected in ((1, 3, (4, 2, 0)), (5, 9, (0, 0, 0))):
        reach = estimates.estimate_reach_between(
            sketches, date(2025, 12, start), date(2025, 12, end)
        )
        assert reach.first() == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, dataset):
    values = defaultdict(list)
    for story in read_records(dataset, "classified_stories"):
        for metric, column in (("upvotes", "score"), ("comments", "descendants")):
            if story[column] is not None:
                values[story["sentiment_label"], metric].append(story[column])

    quantiles = collect_records(queries.approx_engagement_quantiles(spark, dataset))

    assert len(quantiles) == 5 * len(values)
    for row in quantiles:
        sorted_values = sorted(values[row["sentiment_label"], row["metric"]])
        min_rank = bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect_right(sorted_values, row["estimate"])
        tolerance = 0.001 * len(sorted_values) + 1
        assert row["value_count"] == len(sorted_values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row["percent"] / 100 * len(sorted_values)
            <= max_rank + tolerance
        )


def test_finds_frequent_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    host_expr = """CASE WHEN id % 3 = 0 THEN 'big' WHEN id % 300 IN (1, 2, 4) THEN 'one-percent'
        WHEN id % 300 = 5 THEN 'small' ELSE string(id) END"""
    stories = spark.range(90_000).selectExpr(
        f"concat('https://www.', {host_expr}, '/page') AS url",
        "'optimistic' AS sentiment_label",
    )

    result = estimates.find_frequent_hosts(stories).collect()

    assert {row.label_rows for row in result} == {90_000}
    assert {row.host: row.estimated_rows for row in result} == pytest.approx(
        {"big": 30_000, "one-percent": 900}, abs=450
    )


def test_approx_frequent_hosts_respects_frequency_thresholds(spark, dataset):
    exact_counts = defaultdict(Counter)
    for story in read_records(dataset, "classified_stories"):
        host = re.split("[/?#:]", (story["url"] or "").partition("://")[2])[0]
        if host := host.lower().removeprefix("www."):
            exact_counts[story["sentiment_label"]][host] += 1

    result = collect_records(queries.approx_frequent_hosts(spark, dataset))

    for label in POLAR_LABELS:
        shares = {
            host: count / exact_counts[label].total()
            for host, count in exact_counts[label].items()
        }
        reported = {row["host"] for row in result if row["sentiment_label"] == label}
        assert {host for host, share in shares.items() if share >= 0.01} <= reported
        assert all(shares[host] >= 0.005 for host in reported)


def test_sampled_share_is_close_to_monthly_population_share(spark, dataset):
    flags_by_month = defaultdict(list)
    for story in collect_records(classify_stories(spark, dataset)):
        if story["date_published"] and story["sentiment_label"] in POLAR_LABELS:
            flags_by_month[f"{story['date_published']:%Y-%m}"].append(
                story["sentiment_label"] == "optimistic"
            )

    shares = collect_records(queries.sampled_sentiment_share(spark, dataset))

    assert sorted(row["month"] for row in shares) == sorted(flags_by_month)
    for row in shares:
        flags = flags_by_month[row["month"]]
        assert (row["population"], row["sampled"]) == (
            len(flags),
            min(len(flags), 1000),
        )
        tolerance = 0.07 if len(flags) > 1000 else 1e-12
        assert row["optimistic_share"] == pytest.approx(
            sum(flags) / len(flags), abs=tolerance
        )


def test_duplicate_stories_are_sampled_independently(spark):
    labels = [
        Label(1, "s", "optimism", ("gain",)),
        Label(2, "s", "pessimism", ("risk",)),
    ]
    stories = spark.range(30_000).select(
        F.when(F.col("id") < 10_000, "gain").otherwise("risk").alias("text"),
        F.lit(at("2025-12-05")).alias("date_published"),
    )

    row = estimates.estimate_sentiment_share(stories, labels).first()

    assert row == ("2025-12", 30_000, 1000, pytest.approx(1 / 3, abs=0.07))


def test_distilled_model_beats_baseline_and_can_be_reloaded(
    spark, larger_data, tmp_path
):
    classified = read_table(spark, larger_data, "classified_stories")

    result = sentiment.distill(classified, str(tmp_path))

    held_out = [
        row for row in collect_records(result.predictions) if row["role"] == "test"
    ]
    match_count = sum(
        row["predicted_label"] == row["sentiment_label"] for row in held_out
    )
    assert result.agreement == pytest.approx(match_count / len(held_out))
    assert result.agreement >= result.baseline + 0.08
    reloaded = sentiment.predict(str(tmp_path), classified.select("id", "text")).drop(
        "text"
    )
    assert_same_rows(reloaded, result.predictions.select(*reloaded.columns))


def rare_word(number):
    return F.translate(number.cast("string"), "0123456789", "abcdefghij")


def test_distilled_model_handles_large_vocabulary(spark, tmp_path):
    word_id = F.floor(F.col("id") / 15)
    label = F.when(word_id % 2 == 0, "optimistic").otherwise("pessimistic")
    columns = {"text": rare_word(word_id), "sentiment_label": label}
    stories = spark.range(15 * 40_000).withColumns(columns)

    assert sentiment.distill(stories, str(tmp_path)).agreement > 0.9


def test_topics_use_distinctive_words_among_thousands_of_more_frequent_words(spark):
    def build_text(start, end):
        return F.array_join(F.transform(F.sequence(start, end), rare_word), " ")

    offset = 10_000 + F.col("id") % 2 * 100
    text = F.concat_ws(
        " ", build_text(F.lit(0), F.lit(5000)), build_text(offset, offset + 20)
    )

    result = topics.discover_topics(
        spark.range(20).withColumn("text", text), topic_count=2
    )

    assert len({(row.id % 2, row.topic) for row in result.assignments.collect()}) == 2
    assert {topic.words[0] for topic in result.topics} == {"baaaa", "babaa"}


def test_held_out_labels_do_not_leak_into_distilled_model(
    spark, awkward_data, tmp_path
):
    classified = read_table(spark, awkward_data, "classified_stories")
    label = F.when(F.col("id") % 5 == 0, "optimistic").otherwise(
        F.col("sentiment_label")
    )

    original = sentiment.distill(classified, f"{tmp_path}/a").predictions
    altered = sentiment.distill(
        classified.withColumn("sentiment_label", label), f"{tmp_path}/b"
    )

    assert (
        original.filter(F.col("optimism").between(0, 1)).count() == classified.count()
    )
    assert_same_rows(
        original.select("id", "optimism"), altered.predictions.select("id", "optimism")
    )


def test_upvote_model_beats_mean_baseline(spark, larger_data):
    classified = read_table(spark, larger_data, "classified_stories")

    forecast = upvotes.predict_upvotes(classified, at("2025-11-27"))

    residuals = [
        r["predicted_log"] - math.log1p(r["upvotes"])
        for r in collect_records(forecast.predictions)
    ]
    assert forecast.error == pytest.approx(
        math.hypot(*residuals) / math.sqrt(len(residuals))
    )
    assert forecast.error <= 0.95 * forecast.baseline_error


def test_upvote_model_is_robust_to_duplicates(spark, larger_data):
    classified = read_table(spark, larger_data, "classified_stories")
    duplicated = classified.withColumn(
        "id", F.explode(F.sequence(F.col("id") * 10, F.col("id") * 10 + 9))
    )

    forecast = upvotes.predict_upvotes(duplicated, at("2025-11-27"))

    assert forecast.error <= 0.95 * forecast.baseline_error


def test_future_scores_do_not_leak_into_upvote_model(spark, awkward_data):
    classified = read_table(spark, awkward_data, "classified_stories").filter(
        "score >= 0"
    )
    is_held_out = F.col("date_published") >= at("2025-11-27")
    altered = classified.withColumn(
        "score", F.when(is_held_out, 9999).otherwise(F.col("score"))
    )

    original_predictions, altered_predictions = (
        upvotes.predict_upvotes(stories, at("2025-11-27")).predictions.drop("upvotes")
        for stories in (classified, altered)
    )

    assert (
        original_predictions.filter(F.abs("predicted_log") < 1000).count()
        == classified.filter(is_held_out).count()
    )
    assert_same_rows(original_predictions, altered_predictions)


def mutual_information(words_by_topic):
    corpus_counts = sum(words_by_topic.values(), Counter())
    total = corpus_counts.total()
    return sum(
        count / total * math.log2(count * total / (corpus_counts[word] * topic_total))
        for counts, topic_total in (
            (counts, counts.total()) for counts in words_by_topic.values()
        )
        for word, count in counts.items()
    )


def test_topics_have_higher_mutual_information_than_baseline(spark, larger_data):
    texts = defaultdict(str)
    for story in read_records(larger_data, "classified_stories"):
        texts[story["id"]] = max(texts[story["id"]], story["text"])

    result = topics.discover_topics(
        read_table(spark, larger_data, "classified_stories")
    )

    learned = defaultdict(Counter)
    baseline = defaultdict(Counter)
    topic_sizes = Counter()
    for story_id, word_count, topic in result.assignments.collect():
        words = [word.lower() for word in re.findall("[A-Za-z]+", texts[story_id])]
        assert word_count == len(words) > 0
        learned[topic].update(words)
        baseline[story_id % 8].update(words)
        topic_sizes[topic] += 1
    assert mutual_information(learned) >= mutual_information(baseline) + 0.15
    assert len(topic_sizes) >= 6
    assert max(topic_sizes.values()) <= 0.6 * topic_sizes.total()
    assert {topic.number: topic.size for topic in result.topics} == topic_sizes
    assert all(len(topic.words) == topics.KEYWORDS_PER_TOPIC for topic in result.topics)


def test_identical_texts_get_same_topic(spark):
    texts = ["chip wafer", "court law", "chip wafer", "1234", "", "court law"]
    stories = create_df(
        spark, "classified_stories", [{"id": n, "text": t} for n, t in enumerate(texts)]
    )

    topic_by_id = {
        row.id: row.topic
        for row in topics.discover_topics(stories).assignments.collect()
    }

    assert topic_by_id.keys() == {0, 1, 2, 5}
    assert topic_by_id[0] == topic_by_id[2] != topic_by_id[1] == topic_by_id[5]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_models_handle_empty_and_tiny_datasets(spark, tmp_path, count):
    story = {"text": "same words", "score": 4, "sentiment_label": "optimistic"}
    days = [at("2025-11-27") - timedelta(days=n) for n in range(count)]
    rows = [{"id": n, "date_published": day, **story} for n, day in enumerate(days)]
    stories = create_df(spark, "classified_stories", rows)

    distilled = sentiment.distill(stories, str(tmp_path)).predictions
    forecast = upvotes.predict_upvotes(stories, at("2025-11-27")).predictions

    assert distilled.filter(F.col("optimism").between(0, 1)).count() == count
    assert forecast.filter(F.abs("predicted_log") < 10).count() == min(count, 1)
    assert topics.discover_topics(stories).assignments.count() == count
