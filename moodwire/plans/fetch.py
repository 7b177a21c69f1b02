"""Call external services and persist the responses as tables, so reads trigger no requests."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import is_blank
from moodwire.operators.endpoint import remote_scores
from moodwire.operators.pages import NO_PAGE_ERROR, has_page
from moodwire.operators.scorers import Label
from moodwire.sources.targets import Target
from moodwire.sources.transports import ItemTransport, ModelEndpoint, PageTransport
from moodwire.workspace import materialize

API_ATTEMPTS = 3


def call_with_retry(
    requests: DataFrame,
    transport: Callable[[DataFrame, int], DataFrame],
    attempts: int = API_ATTEMPTS,
) -> DataFrame:
    """Send each distinct request, retrying on `fetch_error`, and return its last response.

    Each attempt runs as a batch over the requests that are still failing, so one slow failure does
    not block other requests. Each batch is materialized before the next starts. The result includes
    the number of `attempts` made and whether the last one `succeeded`.
    """
    if attempts < 1:
        raise ValueError("at least one attempt is needed")
    join_keys = requests.columns
    has_error = F.col("fetch_error").isNotNull()
    pending = requests.distinct()
    results: list[DataFrame] = []
    failures = None
    for attempt in range(1, attempts + 1):
        responses = transport(pending, attempt).withColumn("attempts", F.lit(attempt))
        batch = materialize(responses, "attempt")
        if failures is not None:
            # Keep the previous failure if the transport returned no response for a retry.
            results.append(failures.join(batch, join_keys, "left_anti"))
        results.append(batch.filter(~has_error))
        failures = batch.filter(has_error)
        pending = failures.select(*join_keys)
        if attempt == attempts or pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, results, failures).withColumn(
        "succeeded", ~has_error
    )


def fetch_items(
    ids: DataFrame,
    transport: ItemTransport,
    target: Target,
    attempts: int = API_ATTEMPTS,
) -> DataFrame:
    """Fetch each distinct `id` with retries, overwrite `target` and return its contents."""
    target.replace(call_with_retry(ids.select("id"), transport, attempts))
    return target.read()


def fetch_pages(
    linked_stories: DataFrame, transport: PageTransport, target: Target
) -> DataFrame:
    """Download each distinct URL once, without retries, overwrite `target` and return its contents.

    `stories` counts the stories linking to each URL. Failures have an error message and no `html`.
    Each page is written by the task that downloads it, so pages are never shuffled or refetched.
    """
    urls = linked_stories.groupBy("url").agg(F.count("*").alias("stories"))
    downloads = transport(urls).withColumns(
        {
            "succeeded": has_page(),
            "html": F.when(has_page(), F.col("html")),
            "fetch_error": F.when(
                ~has_page(), F.coalesce("fetch_error", F.lit(NO_PAGE_ERROR))
            ),
        }
    )
    target.replace(downloads)
    return target.read()


def fetch_scores(
    stories: DataFrame, endpoint: ModelEndpoint, labels: Sequence[Label], target: Target
) -> DataFrame:
    """Call the endpoint once per non-blank text, overwrite `target` and return its contents."""
    texts = stories.select("id", "text").filter(~is_blank(F.col("text")))
    target.replace(remote_scores(texts, endpoint, labels).drop("text"))
    return target.read()
