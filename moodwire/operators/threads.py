"""Reconstruct discussion threads from the parent links of comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.operators.classify import classify
from moodwire.operators.graphs import trace_ancestors
from moodwire.operators.items import get_latest_items, is_story
from moodwire.operators.scorers import Label, Scorer, cue_word_scorer
from moodwire.operators.skew import lookup
from moodwire.operators.stories import get_most_confident_labels
from moodwire.workspace import materialize


def find_comment_roots(api_items: DataFrame) -> DataFrame:
    """Find each comment's root, the nearest ancestor that is not a comment.

    Root and depth are null if an ancestor is missing or the parent chain contains a cycle.
    """
    items = _materialize_items(api_items)
    roots = items.filter(~_is_comment()).select(
        F.col("id").alias("ancestor"),
        F.col("id").alias("root_id"),
        F.col("item_type").alias("root_type"),
    )
    depth = F.when(F.col("root_id").isNotNull(), F.col("depth").cast("int")).alias(
        "depth"
    )
    ancestors = trace_ancestors(items.filter(_is_comment()))
    return lookup(ancestors, roots, ["ancestor"]).select(
        "id", "root_id", "root_type", depth
    )


def compute_thread_stats(api_items: DataFrame) -> DataFrame:
    """Aggregate each story's loaded comments and compare their count with the reported count."""
    items = _materialize_items(api_items, "posted_by", "descendants")
    comments = items.filter(_is_comment())
    threads = (
        trace_ancestors(comments)
        .join(comments.select("id", "posted_by"), "id")
        .groupBy(F.col("ancestor").alias("id"))
        .agg(
            F.count("*").alias("loaded_comments"),
            F.count_if(F.col("depth") == 1).alias("direct_replies"),
            F.count_distinct("posted_by").alias("commenters"),
            F.max("depth").cast("int").alias("max_depth"),
        )
    )
    stories = (
        items.filter(is_story())
        .join(threads, "id", "left")
        .fillna(0, threads.columns[1:])
    )
    return stories.select(
        "id",
        F.col("descendants").alias("reported_comments"),
        "loaded_comments",
        (F.col("descendants") - F.col("loaded_comments")).alias("missing_comments"),
        "direct_replies",
        "commenters",
        "max_depth",
    )


def compute_discussion_sentiment(
    api_items: DataFrame,
    classified: DataFrame,
    labels: Sequence[Label],
    scorer: Scorer = cue_word_scorer,
) -> DataFrame:
    """Cross-tabulate the labels of classified stories against the labels of their comments.

    Only comments on classified stories are scored. Short comments often tie across all labels and
    are marked `undecided`. `share` is the fraction of all comments on stories with the same label.
    """
    article_labels = get_most_confident_labels(classified).toDF(
        "ancestor", "article_label"
    )
    comments = get_latest_items(api_items).filter(_is_comment())
    matched_comments = lookup(
        trace_ancestors(comments), article_labels, ["ancestor"], "inner"
    )
    is_tie = F.col("sentiment_score") == 1 / len(labels)
    comment_label = F.when(is_tie, "undecided").otherwise(F.col("sentiment_label"))
    label_total = F.sum("comments").over(Window.partitionBy("article_label"))
    return (
        classify(
            comments.select("id", "text").join(matched_comments, "id"), labels, scorer
        )
        .groupBy("article_label", comment_label.alias("comment_label"))
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("ancestor").alias("stories"),
            F.avg("sentiment_score").alias("avg_confidence"),
        )
        .withColumn("share", F.col("comments") / label_total)
    )


def _is_comment() -> Column:
    return F.col("item_type").eqNullSafe("comment")


def _materialize_items(api_items: DataFrame, *extra_columns: str) -> DataFrame:
    items = get_latest_items(api_items).select(
        "id", "item_type", "parent", *extra_columns
    )
    return materialize(items, "thread-items")
