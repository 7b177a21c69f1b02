"""Remove stories that were deleted or unlinked at the source, which upserts alone do not handle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.dates import utc_date
from moodwire.operators import daily, listing
from moodwire.operators.items import get_withdrawn_ids
from moodwire.operators.skew import lookup, semi_join_by_keys, anti_join_by_keys
from moodwire.sources.targets import Target
from moodwire.workspace import materialize


def retract_stories(
    api_items: DataFrame,
    classified: Target,
    published_days: Target,
    published_articles: Target,
) -> DataFrame:
    """Delete withdrawn stories from all three tables; return each deleted row's id, day and URL.

    Only the affected days and URLs are recomputed from the remaining stories: empty days are
    dropped, and each URL falls back to its top-ranked remaining story, if any. The classified table
    is updated last, so rerunning an interrupted job finds the same stories.
    """
    existing = classified.read().withColumn(
        "day", utc_date("date_published").cast("string")
    )
    withdrawn = lookup(existing, get_withdrawn_ids(api_items), ["id"], "left_semi")
    deleted_rows = materialize(
        withdrawn.select("id", "day", "url"), "withdrawn-stories"
    )
    deleted_ids = deleted_rows.select("id").distinct()
    remaining = anti_join_by_keys(existing, deleted_ids, ["id"])

    affected_days = deleted_rows.select("day").dropna().distinct()
    stats = daily.with_day_as_string(
        daily.daily_stats(semi_join_by_keys(remaining, affected_days))
    )
    published_days.upsert(stats, instead_of=affected_days)

    affected_urls = (
        deleted_rows.dropna().filter(F.col("url") != "").select("url").distinct()
    )
    candidates = listing.build_listing_candidates(
        listing.daily_articles(semi_join_by_keys(remaining, affected_urls))
    )
    published_articles.upsert(
        listing.deduplicate_by_url(candidates), instead_of=affected_urls
    )

    classified.upsert(classified.read().limit(0), instead_of=deleted_ids)
    return deleted_rows
