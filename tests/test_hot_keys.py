"""End-to-end skew tests: one key has a third of the rows, within an hour or at one timestamp."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.queries.catalogue import QUERIES
from moodwire.schemas import TABLES
from moodwire.session import fallback_settings
from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_records,
    run_duckdb,
    shuffling_into,
)
from tests.test_sql_statements import STATEMENTS

NUM_ROWS = 12_000
# Disable broadcast joins, AQE partition coalescing and skew joins so they cannot mask a hot key.
NO_SKEW_MITIGATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}
TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_BASE_ITEM_EXPRS = {
    "fetch_id": "n",
    "item_type": "'story'",
    "fetched_at": "time",
    "unix_time": "0",
}
_FEED_SNAPSHOT_EXPRS = {
    "snapshot_id": "n",
    "feed": "'top'",
    "body": "format_string('[%d]', n)",
}
_PAGE_EXPRS = {
    "fetch_id": "n",
    "url": "n",
    "html": "'<main>text'",
    "fetched_at": "time",
}
# A third of the IDs have no item and another third have no URL, so their page join key is null.
_MISSING_URL_TABLES = {
    "feed_snapshots": _FEED_SNAPSHOT_EXPRS,
    "api_items": {
        **_BASE_ITEM_EXPRS,
        "id": "if(hot, -1 - n, n)",
        "url": "if(n % 3 = 1, n, NULL)",
    },
    "page_fetches": _PAGE_EXPRS,
}
_HOT_ITEM_TABLES = {"api_items": {**_BASE_ITEM_EXPRS, "id": "key", "score": "n % 50"}}
# Input columns for each query, as SQL expressions over `n` (row number), `hot`, `key` and `time`.
TABLES_BY_QUERY = {
    "votes_at_listing": {
        "feed_snapshots": {
            **_FEED_SNAPSHOT_EXPRS,
            "fetched_at": "time",
            "body": "'[' || key || ']'",
        },
        **_HOT_ITEM_TABLES,
    },
    "vote_growth": _HOT_ITEM_TABLES,
    "feed_turnover": {
        "feed_snapshots": {**_FEED_SNAPSHOT_EXPRS, "feed": "key", "fetched_at": "time"}
    },
    "cell_history": {
        "store_cells": {
            "cell_id": "n",
            "store_name": "'days'",
            "row_key": "key",
            "column_name": "'metrics:article_count'",
            "written_at": "time",
            "cell_value": "string(n div 7 % 2)",
        }
    },
    "collection_funnel": _MISSING_URL_TABLES,
    "collection_backlog": _MISSING_URL_TABLES,
    "remote_scores": {
        "raw_stories": {"id": "key", "text": "'the same text'"},
        "model_replies": {
            "reply_id": "n",
            "story_id": "key",
            "status": "200 + n % 2 * 300",
        },
    },
    "repost_clusters": {
        "classified_stories": {"id": "n", "url": "key", "title": "n div 2"}
    },
    "stream_story_page_join": {
        "api_items": {**_BASE_ITEM_EXPRS, "id": "n", "url": "key"},
        "page_fetches": _PAGE_EXPRS,
    },
}
WITHIN_AN_HOUR, AT_ONE_INSTANT = 100, 0
CASES = [(name, WITHIN_AN_HOUR) for name in list(TABLES_BY_QUERY)[:4]]
CASES += [(name, AT_ONE_INSTANT) for name in TABLES_BY_QUERY]


def write_dataset(spark, output_dir, table_exprs, millis_apart):
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS n",
        "n % 3 = 0 AS hot",
        "if(hot, 0, n) AS key",
        f"timestamp_millis(n * if(hot, {millis_apart}, 60000)) AS time",
    )
    for name, ddl in TABLES.items():
        path = f"{output_dir}/{name}.parquet"
        if name in table_exprs:
            schema = StructType.fromDDL(ddl)
            columns = (
                F.expr(table_exprs[name].get(field.name, "NULL")).cast(field.dataType)
                for field in schema
            )
            with fallback_settings(spark, TIMESTAMP_MICROS_CONF):
                df.select(*columns).toDF(*schema.names).write.parquet(path)
        else:
            pq.write_table(
                create_arrow_table(name, awkward.LABELS * (name == "candidate_labels")),
                path,
            )


def measure_shuffle_reads(spark, log_dir, action):
    """Return the result of `action` and each stage's per-task shuffle read counts from the event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        result = action()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    stage_reads = defaultdict(list)
    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            stage_reads[event["Stage ID"]].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
    return result, list(stage_reads.values())


@pytest.mark.parametrize(("name", "millis_apart"), CASES)
def test_hot_key_does_not_skew_shuffle_reads(spark, tmp_path, name, millis_apart):
    write_dataset(spark, tmp_path, TABLES_BY_QUERY[name], millis_apart)

    with fallback_settings(spark, NO_SKEW_MITIGATION_CONF), shuffling_into(spark, 32):
        rows, stage_reads = measure_shuffle_reads(
            spark,
            tmp_path / "events",
            lambda: collect_records(QUERIES[name](spark, str(tmp_path))),
        )

    assert (
        max(
            max(reads) / sum(reads)
            for reads in stage_reads
            if sum(reads) > NUM_ROWS / 4
        )
        < 0.15
    )
    if name in STATEMENTS:
        assert_same_rows(rows, run_duckdb(tmp_path, STATEMENTS[name]).to_pylist())


def test_cell_history_shuffles_unskewed_data_once(spark, tmp_path):
    columns = TABLES_BY_QUERY["cell_history"]["store_cells"] | {"row_key": "n div 20"}
    write_dataset(spark, tmp_path, {"store_cells": columns}, WITHIN_AN_HOUR)

    rows, stage_reads = measure_shuffle_reads(
        spark,
        tmp_path / "events",
        lambda: collect_records(QUERIES["cell_history"](spark, str(tmp_path))),
    )

    assert sum(map(sum, stage_reads)) < 1.5 * NUM_ROWS
    assert_same_rows(rows, run_duckdb(tmp_path, STATEMENTS["cell_history"]).to_pylist())
