"""Unsupervised topic discovery from article text, using spherical k-means on TF-IDF vectors.

Feature hashing includes every word without collecting a vocabulary to the driver.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.text import words
from moodwire.operators.skew import first_per_key, top_n_per_key
from moodwire.workspace import ScratchTables, materialize

DIMENSIONS = 1 << 16
KEYWORDS_PER_TOPIC = 10
# Added to each IDF weight to avoid a zero vector when a document's words appear in every document.
_MIN_WEIGHT = 1e-6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Topic:
    """A discovered topic with its cluster id, story count and distinguishing keywords."""

    number: int
    size: int
    words: list[str]


@dataclass(frozen=True)
class TopicDiscoveryResult:
    """One (`id`, `word_count`, `topic`) row per story that has words, plus the non-empty topics."""

    assignments: DataFrame
    topics: list[Topic]


def discover_topics(
    classified_df: DataFrame,
    topic_count: int = 8,
    seed: int = 0,
    num_features: int = DIMENSIONS,
) -> TopicDiscoveryResult:
    """Deduplicate stories by id and cluster them into at most `topic_count` topics."""
    deduplicated_df = first_per_key(classified_df, ["id"], [F.desc("text")])
    texts_df = deduplicated_df.filter(F.col("text").rlike("[A-Za-z]"))
    hasher = HashingTF(numFeatures=num_features, inputCol="words", outputCol="counts")
    term_counts_df = hasher.transform(
        texts_df.select("id", words(F.col("text")).alias("words"))
    ).withColumns(
        {
            "word_count": F.size("words").cast("bigint"),
            "words": F.array_distinct("words"),
        }
    )
    with ScratchTables(classified_df.sparkSession) as scratch:
        stories_df = _with_topic(
            scratch.store(term_counts_df, "word-counts"), topic_count, seed
        )
        assignments_df = materialize(
            stories_df.select("id", "word_count", "topic"), "topics"
        )
        topic_sizes = dict(assignments_df.groupBy("topic").count().collect())
        keywords = _get_topic_keywords(
            stories_df, [topic_sizes.get(topic, 0) for topic in range(topic_count)]
        )
    topics = [
        Topic(topic_id, size, keywords[topic_id])
        for topic_id, size in sorted(topic_sizes.items())
    ]
    for topic in topics:
        log.info(
            "topic %d has %d stories: %s",
            topic.number,
            topic.size,
            " ".join(topic.words),
        )
    return TopicDiscoveryResult(assignments_df, topics)


def _with_topic(stories_df: DataFrame, topic_count: int, seed: int) -> DataFrame:
    if stories_df.isEmpty():
        return stories_df.withColumn("topic", F.lit(0))
    idf_weights = IDF(inputCol="counts").fit(stories_df).idf + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    tfidf_df = idf_scaler.transform(stories_df)
    k_means = KMeans(
        k=topic_count,
        distanceMeasure="cosine",
        maxIter=8,
        seed=seed,
        predictionCol="topic",
    )
    return k_means.fit(tfidf_df).transform(tfidf_df)


def _get_topic_keywords(
    stories_df: DataFrame, topic_sizes: list[int]
) -> dict[int, list[str]]:
    """Return each topic's top words by in-topic minus overall relative document frequency."""
    occurrences_df = stories_df.select("topic", F.explode("words").alias("word"))
    doc_counts_df = occurrences_df.groupBy("topic", "word").count()
    overall_freq = F.try_divide(
        F.sum("count").over(Window.partitionBy("word")), F.lit(sum(topic_sizes))
    )
    scored_df = doc_counts_df.withColumn(
        "lead", F.col("count") / F.get(F.lit(topic_sizes), "topic") - overall_freq
    )
    top_words_df = top_n_per_key(
        scored_df, ["topic"], [F.desc("lead"), F.asc("word")], KEYWORDS_PER_TOPIC
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return dict(top_words_df.groupBy("topic").agg(ranked_words).collect())
