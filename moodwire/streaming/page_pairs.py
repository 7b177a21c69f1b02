"""Stream-stream join of story fetches with subsequent page fetches for the same URL."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.dates import floor_div
from moodwire.operators.items import is_linked_story, filter_successful_fetches
from moodwire.operators.pages import has_page
from moodwire.operators.skew import anti_join_by_keys
from moodwire.streaming.runs import StreamRun, with_optional_watermark

PAGE_WAIT = timedelta(minutes=10)
SALTS = 16

_PAIR_LOG_SCHEMA = "item_fetch_id bigint, page_fetch_id bigint, id bigint, url string, html_length bigint"


def start_pairing(
    api_items: DataFrame,
    page_fetches: DataFrame,
    output_path: str,
    run: StreamRun,
    max_delay: timedelta = PAGE_WAIT,
    horizon: str | None = None,
    num_salts: int = SALTS,
) -> StreamingQuery:
    """Log every story fetch, and every page fetch of its URL within `max_delay` after it.

    Either side may arrive first, and lateness is unbounded unless `horizon` sets a watermark. An
    outer join would delay unmatched stories until the watermark passed; logging them immediately
    lets `read_pairs` report unmatched stories at any time. The join key includes the URL and a time
    bucket, so only fetches that are close in time are compared.

    Spark does not handle skew in streaming joins, so the stories for each URL and time bucket are
    salted across `num_salts` keys, and each page fetch is replicated to all of them without its
    HTML. `num_salts` must not change while the same checkpoint is in use.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return floor_div(
            F.unix_micros(timestamp_col), max_delay // timedelta(microseconds=1)
        )

    stories = (
        filter_successful_fetches(api_items)
        .filter(is_linked_story())
        .select(F.col("fetch_id").alias("item_fetch_id"), "id", "url", "fetched_at")
    )
    keyed_stories = with_optional_watermark(stories, "fetched_at", horizon).withColumn(
        "slot",
        F.explode(F.array(time_bucket("fetched_at"), time_bucket("fetched_at") + 1)),
    )
    keyed_stories = keyed_stories.withColumn(
        "salt", F.pmod(F.hash("item_fetch_id"), F.lit(num_salts))
    )
    pages = page_fetches.filter(has_page()).select(
        F.col("fetch_id").alias("page_fetch_id"),
        F.col("url").alias("page_url"),
        F.col("fetched_at").alias("page_at"),
        time_bucket("fetched_at").alias("page_slot"),
        F.length("html").cast("bigint").alias("html_length"),
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("page_salt"),
    )
    join_conditions = [
        F.col("url") == F.col("page_url"),
        F.col("slot") == F.col("page_slot"),
        F.col("salt") == F.col("page_salt"),
        F.col("page_at") >= F.col("fetched_at"),
        F.col("page_at") <= F.col("fetched_at") + max_delay,
    ]
    pairs = keyed_stories.join(
        with_optional_watermark(pages, "page_at", horizon), join_conditions
    ).select("item_fetch_id", "page_fetch_id", "id", "url", "html_length")
    pair_log = pairs.unionByName(stories.drop("fetched_at"), allowMissingColumns=True)
    return run.append_to(pair_log, output_path)


def read_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the pairs matched so far, plus unmatched story fetches with null page columns."""
    pair_log = spark.read.schema(_PAIR_LOG_SCHEMA).parquet(output_path)
    is_pair = F.col("page_fetch_id").isNotNull()
    pairs = pair_log.filter(is_pair)
    return pairs.unionByName(
        anti_join_by_keys(pair_log.filter(~is_pair), pairs, ["item_fetch_id"])
    )
