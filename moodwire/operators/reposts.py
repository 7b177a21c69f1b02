"""Detect reposts by exact URL, or by transitive matches on URL and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import ascii_lower, is_non_empty
from moodwire.operators.engagement import sentiment_count_aggs, top_story_sort_key
from moodwire.operators.graphs import connected_components
from moodwire.operators.skew import lookup, salted_lookup
from moodwire.workspace import materialize


def repost_history(classified: DataFrame) -> DataFrame:
    """Summarize each URL that was submitted under two or more story IDs."""
    stories = classified.filter(is_non_empty(F.col("url")))
    # Few URLs are reposted, so filter to those before computing the distinct counts.
    reposts = lookup(
        stories, _find_duplicate_keys(stories, ["url"]), ["url"], "left_semi"
    )
    optimistic_count, pessimistic_count = sentiment_count_aggs()
    top_story = F.min(top_story_sort_key())
    return reposts.groupBy("url").agg(
        F.count_distinct("id").alias("submissions"),
        F.count_distinct("author").alias("authors"),
        F.min("date_published").alias("first_published"),
        F.max("date_published").alias("last_published"),
        top_story["id"].alias("best_id"),
        top_story["score"].alias("best_upvotes"),
        ((optimistic_count > 0) & (pessimistic_count > 0)).alias("labels_disagree"),
    )


def repost_clusters(classified: DataFrame) -> DataFrame:
    """Cluster story IDs transitively connected by shared URLs or titles, and sum their upvotes.

    Titles are trimmed and compared ignoring ASCII case. For each URL or title, an ID gets an edge
    only to the lowest ID that shares it, so the edge count stays linear in the row count.
    """
    match_columns = [F.col("url"), ascii_lower(F.trim("title")).alias("title")]
    unpivoted = classified.unpivot("id", match_columns, "kind", "trait")
    match_values = unpivoted.filter(is_non_empty(F.col("trait"))).distinct()
    join_keys = ["kind", "trait"]
    edges = (
        salted_lookup(
            match_values,
            _find_duplicate_keys(match_values, join_keys),
            join_keys,
            ["id"],
            "inner",
        )
        .filter(F.col("id") != F.col("lowest_id"))
        .select(F.col("lowest_id").alias("source"), F.col("id").alias("target"))
        .distinct()
    )
    components = connected_components(materialize(edges, "repost-links"))

    stories = classified.groupBy("id").agg(
        F.coalesce(F.max("score"), F.lit(0)).alias("upvotes")
    )
    members = stories.join(components.withColumnRenamed("node", "id"), "id", "left")
    clusters = (
        members.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("id").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.sum("upvotes").alias("cluster_upvotes"),
        )
    )
    # Treat each isolated ID as its own component, which also avoids null-key skew in the join.
    keyed_members = members.withColumn("component", F.coalesce("component", "id"))
    return salted_lookup(keyed_members, clusters, ["component"], ["id"]).select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.coalesce("cluster_upvotes", "upvotes").alias("cluster_upvotes"),
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that occur with more than one ID, and the `lowest_id` of each."""
    id_bounds = df.groupBy(*keys).agg(
        F.min("id").alias("lowest_id"), F.max("id").alias("highest_id")
    )
    return id_bounds.filter(F.col("lowest_id") < F.col("highest_id")).drop("highest_id")
