"""Classify incoming stories and upsert them into the URL-keyed listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators import listing
from moodwire.operators.classify import classify
from moodwire.operators.items import is_linked_story
from moodwire.operators.scorers import Label, Scorer, cue_word_scorer
from moodwire.operators.skew import repartition_evenly
from moodwire.operators.stories import get_eligible_stories
from moodwire.sources.targets import Target
from moodwire.streaming.runs import StreamRun


def start_classify_publish(
    raw_stories: DataFrame,
    labels: Sequence[Label],
    published_articles: Target,
    run: StreamRun,
    scorer: Scorer = cue_word_scorer,
    tasks: int | None = None,
) -> StreamingQuery:
    """Classify incoming stories, deduplicate by URL against published rows and upsert the result.

    Deduplication keeps the top-ranked row regardless of arrival order, so replaying a batch is
    idempotent. The scorer runs on the source partitions unless `tasks` sets a partition count.
    """
    eligible = get_eligible_stories(
        raw_stories.filter(is_linked_story()).dropna(subset="unix_time")
    )
    articles = listing.daily_articles(
        classify(repartition_evenly(eligible, tasks), labels, scorer)
    )

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        # Cache the batch because it is used twice and scoring is expensive.
        candidates_df = incoming_df = listing.deduplicate_by_url(batch_df).persist()
        try:
            if published_articles.exists():
                candidates_df = published_articles.read(
                    matching=incoming_df
                ).unionByName(incoming_df)
            published_articles.upsert(listing.deduplicate_by_url(candidates_df))
        finally:
            incoming_df.unpersist()

    return run.for_each_batch(listing.build_listing_candidates(articles), publish_batch)
