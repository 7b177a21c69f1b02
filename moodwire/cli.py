"""Command-line interface with one subcommand per pipeline step."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import engagement, feeds, listing, main_content, pages
from moodwire.operators.entailment import build_entailment_scorer
from moodwire.operators.scorers import DEFAULT_SENTIMENT_LABELS
from moodwire.plans import (
    announce,
    classified,
    collect,
    reextract,
    retract,
    serving,
    text_archive,
)
from moodwire.plans.serving import Warehouse
from moodwire.queries.catalogue import QUERIES
from moodwire.session import build_session
from moodwire.sources import jsonl
from moodwire.sources.dataset import read_table
from moodwire.sources.messages import MessageFolder, stream_kafka
from moodwire.sources.targets import KeyedFolder, Target
from moodwire.sources.transports import LiveEndpoint, LivePages, LiveSite
from moodwire.streaming import live_listing, speed_layer
from moodwire.streaming.runs import StreamRun, await_all

EXTRACTORS = {
    "markup": pages.extract_text,
    "main-content": main_content.extract_with_fallback,
}

# Options for all subcommands. Each command accepts the options matching its function's parameters;
# those without a default are required. A `warehouse` parameter expands to those of `Warehouse`.
OPTIONS = {
    "api_url": {"help": "base url of the news site's JSON API"},
    "archive": {"help": "folder of the texts that the raw folder does not hold"},
    "classified_folder": {
        "help": "keep the classified table here instead of in the catalog"
    },
    "connections": {"help": "parallel calls to the model service", "type": int},
    "cutover": {
        "help": "instant of the last rebuild, with offset",
        "type": datetime.fromisoformat,
    },
    "data": {"help": "dataset folder with one Parquet table per input"},
    "database": {"help": "catalog database of the batch tables"},
    "day": {"help": "day to look up, like 2025-11-27"},
    "endpoint": {"help": "url of the model service"},
    "every": {"help": "run until stopped, at this interval, like '1 minute'"},
    "extractor": {
        "help": "how article text is found in a page",
        "choices": list(EXTRACTORS),
    },
    "feed": {"help": "ranked feed to collect", "choices": feeds.FEEDS},
    "kafka": {"help": "bootstrap servers; without them the topic is a folder"},
    "limit": {"help": "print no more than this many rows", "type": int},
    "location": {
        "help": "folder of the database; by default below Spark's warehouse folder"
    },
    "model": {"help": "folder of an exported entailment model"},
    "name": {"help": "query to run", "choices": list(QUERIES), "metavar": "NAME"},
    "output": {"help": "new folder for the result, which is otherwise printed"},
    "progress": {"help": "shared folder where the stream keeps its progress"},
    "published": {"help": "folder of the two published tables"},
    "raw": {"help": "folder of collected stories as JSON Lines"},
    "stories": {"help": "how many feed entries to try", "type": int},
    "tasks": {
        "help": "tasks to share the parsing of pages or the model's work",
        "type": int,
    },
    "topic": {"help": "topic of new-article messages"},
}


def collect_feed(
    spark: SparkSession,
    api_url: str,
    raw: str,
    feed: str = "top",
    stories: int = feeds.DEFAULT_FEED_LENGTH,
    extractor: str = "markup",
    data: str | None = None,
    tasks: int | None = None,
) -> None:
    """Fetch a feed's stories and their pages, and append them to the raw folder."""
    site = LiveSite(api_url)
    extract_fn = partial(EXTRACTORS[extractor], tasks=tasks)
    collect.crawl(spark, site, LivePages(), raw, feed, stories, extract_fn, data)


def renew_text(
    spark: SparkSession,
    raw: str,
    data: str,
    output: str,
    extractor: str = "markup",
    tasks: int | None = None,
) -> None:
    """Copy the raw folder, re-extracting article text from the downloaded pages."""
    lines_df = jsonl.read_lines(spark, raw)
    page_fetches_df = read_table(spark, data, "page_fetches")
    reextract.reextract_stories(
        lines_df, page_fetches_df, output, partial(EXTRACTORS[extractor], tasks=tasks)
    )


def classify(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: str,
    endpoint: str,
    connections: int | None = None,
) -> None:
    """Classify the raw stories with the model service and overwrite the classified table."""
    service = LiveEndpoint(endpoint, connections=connections)
    classified.classify_folder(spark, raw, service, warehouse.classified)


def classify_new(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: str,
    model: str,
    tasks: int | None = None,
) -> None:
    """Classify stories missing from the classified table, running inference on the executors."""
    stories_df = jsonl.read_stories(spark, raw)
    scorer = build_entailment_scorer(spark, model)
    classified.classify_new_stories(
        stories_df, DEFAULT_SENTIMENT_LABELS, warehouse.classified, scorer, tasks
    )


def retry_failed(
    spark: SparkSession,
    warehouse: Warehouse,
    endpoint: str,
    connections: int | None = None,
) -> None:
    """Retry model service requests for rows labelled error."""
    classified.retry_failures(
        warehouse.classified, LiveEndpoint(endpoint, connections=connections)
    )


def refresh_votes(spark: SparkSession, warehouse: Warehouse, data: str) -> None:
    """Merge newer vote and comment counts into the classified table."""
    classified.refresh_engagement(
        warehouse.classified, read_table(spark, data, "api_items")
    )


def offload_text(
    spark: SparkSession, warehouse: Warehouse, raw: str, archive: str
) -> None:
    """Remove article text from the classified table, archiving any that is not in the raw folder."""
    archive_target = KeyedFolder(spark, archive, text_archive.ARCHIVE_KEY)
    text_archive.offload_texts(
        warehouse.classified, jsonl.read_stories(spark, raw), archive_target
    )


def retract_withdrawn(
    spark: SparkSession, warehouse: Warehouse, data: str, published: str
) -> None:
    """Remove deleted or unlinked stories from the classified and published tables."""
    targets = (
        warehouse.classified,
        _get_days_target(spark, published),
        _get_articles_target(spark, published),
    )
    retract.retract_stories(read_table(spark, data, "api_items"), *targets)


def publish(spark: SparkSession, warehouse: Warehouse, published: str) -> None:
    """Derive the daily tables from the classified table and publish them."""
    serving.refresh_serving_layer(
        warehouse,
        _get_days_target(spark, published),
        _get_articles_target(spark, published),
    )


def rebuild(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: str,
    endpoint: str,
    published: str,
    connections: int | None = None,
) -> None:
    """Classify and publish in one run."""
    service = LiveEndpoint(endpoint, connections=connections)
    targets = _get_days_target(spark, published), _get_articles_target(spark, published)
    serving.rebuild_batch_layer(raw, service, warehouse, *targets)


def announce_articles(spark: SparkSession, data: str, topic: str) -> None:
    """Publish an event to a topic folder for each linked story that does not have one yet."""
    api_items_df = read_table(spark, data, "api_items")
    announce.publish_new_article_events(api_items_df, MessageFolder(spark, topic))


def follow(
    spark: SparkSession,
    warehouse: Warehouse,
    topic: str,
    published: str,
    progress: str,
    kafka: str | None = None,
    every: str | None = None,
    cutover: datetime | None = None,
) -> None:
    """Run the speed layer, updating the published daily metrics from article messages."""
    if kafka:
        messages_df = stream_kafka(spark, kafka, topic, since=cutover)
    else:
        messages_df = MessageFolder(spark, topic).stream()
    days_target = _get_days_target(spark, published)
    stream_run = StreamRun(progress, every)
    if cutover is None:
        await_all(*speed_layer.start_speed_layer(messages_df, days_target, stream_run))
    else:
        stories_df = warehouse.classified.read()
        await_all(
            *speed_layer.start_after_cutover(
                stories_df, messages_df, cutover, days_target, stream_run
            )
        )


def follow_stories(
    spark: SparkSession,
    raw: str,
    model: str,
    published: str,
    progress: str,
    every: str | None = None,
    tasks: int | None = None,
) -> None:
    """Stream stories from the raw folder, classify them and update the published listing."""
    stories_df = jsonl.read_stories(spark, raw, as_stream=True)
    labels = DEFAULT_SENTIMENT_LABELS
    scorer = build_entailment_scorer(spark, model)
    target = _get_articles_target(spark, published)
    stream_run = StreamRun(progress, every)
    await_all(
        live_listing.start_classify_publish(
            stories_df, labels, target, stream_run, scorer, tasks
        )
    )


def report(spark: SparkSession, warehouse: Warehouse) -> None:
    """Compare engagement between optimistic and pessimistic articles."""
    _print_rows(engagement.sentiment_engagement(warehouse.classified.read()))


def stats(spark: SparkSession, published: str, day: str) -> None:
    """Look up one day's published metrics."""
    _print_rows(
        listing.get_stats_for_day(_get_days_target(spark, published).read(), day)
    )


def articles(
    spark: SparkSession,
    published: str,
    day: str,
    output: str | None = None,
    limit: int | None = None,
) -> None:
    """List one day's published articles."""
    _write_output(
        listing.get_articles_for_day(
            _get_articles_target(spark, published).read(), day
        ),
        output,
        limit,
    )


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    limit: int | None = None,
) -> None:
    """Run a named query against a dataset folder."""
    _write_output(QUERIES[name](spark, data), output, limit)


COMMANDS: Sequence[Callable[..., None]] = (
    collect_feed,
    renew_text,
    classify,
    classify_new,
    retry_failed,
    refresh_votes,
    offload_text,
    retract_withdrawn,
    publish,
    rebuild,
    announce_articles,
    follow,
    follow_stories,
    report,
    stats,
    articles,
    query,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command = options.pop("command")
    if "database" in options:
        warehouse_options = {
            parameter.name: options.pop(parameter.name)
            for parameter in _get_cli_parameters(Warehouse)
        }
        options["warehouse"] = Warehouse(spark, **warehouse_options)
    command(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in _get_cli_parameters(command):
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def _get_cli_parameters(command: Callable) -> Iterator[inspect.Parameter]:
    for parameter in inspect.signature(command).parameters.values():
        if parameter.name == "warehouse":
            yield from _get_cli_parameters(Warehouse)
        elif parameter.name != "spark":
            yield parameter


def _get_days_target(spark: SparkSession, published: str) -> Target:
    return serving.open_published_days(spark, f"{published}/days")


def _get_articles_target(spark: SparkSession, published: str) -> Target:
    return serving.open_published_articles(spark, f"{published}/articles")


def _write_output(df: DataFrame, output: str | None, limit: int | None) -> None:
    if output is None:
        _print_rows(df if limit is None else df.limit(limit))
    else:
        df.write.parquet(output)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as untruncated TSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
