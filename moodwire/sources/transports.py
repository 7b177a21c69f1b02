"""Transports for the three external services, called live or replayed from recorded responses.

Each transport processes a whole DataFrame of requests:

* an item transport takes distinct `id`s and the attempt number, and returns rows like
  `schemas.API_ITEMS`;
* a page transport takes rows with distinct `url`s and adds the columns of `schemas.PAGE_FETCHES`;
* a model endpoint takes stories with a JSON `request`, null for rows that must not be sent, and
  adds the response's `status` and `body`.

If a request has no response, an item transport omits the row and the others add nulls.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once
from moodwire.functions.strict_json import parse_integer_array, parse_object
from moodwire.functions.text import url_host
from moodwire.operators.skew import (
    first_per_key,
    lookup,
    semi_join_by_keys,
    salted_lookup,
    top_n_per_key,
)
from moodwire.schemas import FIELD_TO_COLUMN
from moodwire.session import get_task_slots
from moodwire.sources.http import Client, request_per_row, send

ItemTransport = Callable[[DataFrame, int], DataFrame]
PageTransport = Callable[[DataFrame], DataFrame]
ModelEndpoint = Callable[[DataFrame], DataFrame]

PAUSE_SECONDS = 0.5
FIRST_RETRY_WAIT_SECONDS = 1.0
# Fixed by default so that load on the third-party API does not scale with cluster size.
SITE_CONNECTIONS = 8

# API path templates, and the item fields that are parsed into columns.
_FEED_PATH = "%sstories.json"
_ITEM_PATH = "item/%d.json"
_ITEM_FIELDS = (
    "`by` string, `time` bigint, `type` string, title string, url string, text string, "
    "score bigint, descendants bigint, kids array<bigint>, parent bigint"
)


@dataclass(frozen=True)
class LiveSite:
    """Client for the news site's JSON API at `base_url`; `items` is an item transport.

    Requests run in `connections` concurrent tasks, each pausing between requests. Retries use
    exponential backoff, doubling the wait on each attempt.
    """

    base_url: str
    client: Client = send
    connections: int = SITE_CONNECTIONS
    pause: float = PAUSE_SECONDS
    first_retry_wait: float = FIRST_RETRY_WAIT_SECONDS

    def feeds(self, feed_names: DataFrame, attempt: int) -> DataFrame:
        """Poll each `feed`, returning snapshots with a `fetch_error` column."""
        body = F.col("reply.body")
        parse_error = F.when(
            parse_integer_array(body).isNull(), "reply is not a list of ids"
        )
        return self._get(
            feed_names, F.format_string(_FEED_PATH, "feed"), attempt
        ).select(
            F.unix_micros("reply.received_at").alias("snapshot_id"),
            "feed",
            F.col("reply.received_at").alias("fetched_at"),
            body,
            F.coalesce("reply.error", parse_error).alias("fetch_error"),
        )

    def items(self, ids: DataFrame, attempt: int) -> DataFrame:
        """Fetch each `id`, keeping the raw response in `body` so that no field is lost.

        The API returns `null` for an unknown id, which is not treated as an error.
        """
        body = F.when(F.col("reply.error").isNull(), F.col("reply.body"))
        is_valid = F.col("item").isNotNull() | body.rlike(r"\A\s*null\s*\z")
        parse_error = F.when(is_valid, None).otherwise("reply is not an item")
        return (
            self._get(ids, F.format_string(_ITEM_PATH, "id"), attempt)
            .withColumn("item", evaluate_once(parse_object(body, _ITEM_FIELDS)))
            .select(
                F.unix_micros("reply.received_at").alias("fetch_id"),
                "id",
                F.col("reply.received_at").alias("fetched_at"),
                F.coalesce("reply.error", parse_error).alias("fetch_error"),
                "item.*",
                body.alias("body"),
            )
            .withColumnsRenamed(FIELD_TO_COLUMN)
        )

    def _get(self, df: DataFrame, path: Column, attempt: int) -> DataFrame:
        return request_per_row(
            df.repartition(self.connections),
            self.client,
            F.concat(F.lit(self.base_url.rstrip("/") + "/"), path),
            host_pause=self.pause,
            initial_wait=(
                self.first_retry_wait * 2 ** (attempt - 2) if attempt > 1 else 0.0
            ),
        )


@dataclass(frozen=True)
class LivePages:
    """Downloads web pages, waiting `pause` seconds between requests to the same host.

    URLs are partitioned by host, because the rate limit rather than cluster size bounds per-host
    throughput. Hosts are interleaved so that a task keeps working while one host is throttled.
    """

    client: Client = send
    connections: int | None = None
    pause: float = PAUSE_SECONDS

    def __call__(self, urls: DataFrame) -> DataFrame:
        url = F.col("url")
        by_host = urls.repartition(
            self.connections or get_task_slots(urls.sparkSession), url_host(url)
        )
        interleaved = by_host.sortWithinPartitions(F.xxhash64(url))
        return request_per_row(
            interleaved, self.client, url, host_pause=self.pause
        ).select(
            F.unix_micros("reply.received_at").alias("fetch_id"),
            *urls.columns,
            F.col("reply.received_at").alias("fetched_at"),
            F.col("reply.body").alias("html"),
            F.col("reply.error").alias("fetch_error"),
        )


@dataclass(frozen=True)
class LiveEndpoint:
    """Posts each request to the model service at `url`, using `connections` concurrent tasks."""

    url: str
    client: Client = send
    connections: int | None = None

    def __call__(self, stories: DataFrame) -> DataFrame:
        request = F.col("request")
        repartitioned = stories.repartition(
            self.connections or get_task_slots(stories.sparkSession)
        )
        responses = request_per_row(
            repartitioned, self.client, F.when(request.isNotNull(), self.url), request
        )
        return responses.select(*stories.columns, "reply.status", "reply.body")


@dataclass(frozen=True)
class RecordedItems:
    """Replays each id's n-th recorded fetch on the n-th attempt, if there is one."""

    api_items: DataFrame

    def __call__(self, ids: DataFrame, attempt: int) -> DataFrame:
        requested_items = lookup(self.api_items, ids, ["id"], "left_semi")
        ranked_fetches = top_n_per_key(
            requested_items, ["id"], [F.asc("fetch_id")], attempt
        )
        return ranked_fetches.filter(F.col("place") == attempt).drop("place")


@dataclass(frozen=True)
class RecordedPages:
    """Replays the first recorded download for each URL."""

    page_fetches: DataFrame

    def __call__(self, urls: DataFrame) -> DataFrame:
        first_fetches = self.page_fetches.groupBy("url").agg(
            F.min("fetch_id").alias("fetch_id")
        )
        responses = semi_join_by_keys(
            self.page_fetches, first_fetches.join(urls, "url", "left_semi")
        )
        return urls.join(responses, "url", "left")


@dataclass(frozen=True)
class RecordedEndpoint:
    """Replays the latest recorded response for each story `id`.

    The stories are scanned twice, first to detect skewed ids. Those are salted by request and
    source partition id; the partition id also spreads out exact duplicates.
    """

    model_replies: DataFrame

    def __call__(self, stories: DataFrame) -> DataFrame:
        latest_replies = first_per_key(
            self.model_replies, ["story_id"], [F.desc("reply_id")]
        )
        responses = latest_replies.select(
            F.col("story_id").alias("id"), "status", "body"
        )
        return salted_lookup(
            stories, responses, ["id"], [F.spark_partition_id(), "request"]
        )
