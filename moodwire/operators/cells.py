"""Export, query and maintain the wide-column serving store as a table of versioned binary cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions import encoding
from moodwire.functions.dates import parse_day
from moodwire.functions.text import is_non_empty
from moodwire.operators.listing import require_day
from moodwire.operators.ordered import assign_range_partitions
from moodwire.operators.skew import first_per_key, lookup, split_hot_keys
from moodwire.schemas import SENTIMENT_LABELS

DAYS, ARTICLES = "days", "articles"
COLUMN_FAMILY = "metrics:"

# Per store, the fields that readers display and the column prefixes they try, in priority order.
FIELDS = {
    DAYS: ("article_count", "avg_upvotes", "avg_comments"),
    ARTICLES: (
        "day",
        "author",
        "title",
        "upvotes",
        "sentiment_label",
        "classification_confidence",
        "url",
    ),
}
PREFIXES = {
    DAYS: ("", COLUMN_FAMILY, "stats:", "daily:"),
    ARTICLES: ("", COLUMN_FAMILY),
}
# Batch writers encode these as eight bytes and other writers as decimal text. Readers infer the
# encoding from the value's length.
COUNTERS = ("article_count", "upvotes")

CELL_KEY = ["store_name", "row_key", "column_name"]


def export_cells(
    df: DataFrame, store_name: str, key_column: str, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Unpivot a keyed table to one cell per non-null value: `counters` as bytes, others as text."""

    def encode_field(name: str) -> Column:
        if name in counters:
            return encoding.encode_counter(F.col(name)).alias(name)
        return F.col(name).cast("string").cast("binary").alias(name)

    fields = [name for name in df.columns if name != key_column]
    return (
        df.select(F.col(key_column).alias("row_key"), *map(encode_field, fields))
        .unpivot("row_key", fields, "field", "cell_value")
        .filter(F.col("cell_value").isNotNull())
        .select(
            F.lit(store_name).alias("store_name"),
            "row_key",
            F.concat(F.lit(COLUMN_FAMILY), "field").alias("column_name"),
            "cell_value",
        )
    )


def filter_valid_cells(cells: DataFrame, store_name: str | None = None) -> DataFrame:
    """Keep cells that have a row key, column name and value, optionally filtering by store."""
    if store_name is not None:
        cells = cells.filter(F.col("store_name") == store_name)
    return cells.filter(is_non_empty(F.col("row_key"))).dropna(
        subset=["column_name", "cell_value"]
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell; ties go to the last to arrive (highest `cell_id`)."""
    return first_per_key(cells, CELL_KEY, [F.desc("written_at"), F.desc("cell_id")])


def compact(cells: DataFrame) -> DataFrame:
    """Return the latest version of each valid cell, with its version count in `versions`."""
    latest = F.max(F.struct("written_at", "cell_id", "cell_value")).alias("newest")
    return (
        filter_valid_cells(cells)
        .groupBy(F.xxhash64(*CELL_KEY), *CELL_KEY)
        .agg(latest, F.count("*").alias("versions"))
        .select(
            *CELL_KEY,
            "newest.cell_id",
            "newest.written_at",
            "newest.cell_value",
            "versions",
        )
    )


def compute_pending_writes(desired: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the minimal set of writes that syncs the store with the rows in `desired`.

    `action` is `put` for a missing or changed cell, and `delete` for a stored cell of those rows
    that is absent from `desired`. Such a stale cell would otherwise be read in place of a null or,
    if its column name has no prefix, shadow the new value. Other rows are unaffected.
    """
    stored = get_latest_cells(filter_valid_cells(cells)).select(
        *CELL_KEY, F.col("cell_value").alias("stored")
    )
    join_keys = ["store_name", "row_key"]
    affected_cells = lookup(
        stored, desired.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    action = F.when(F.col("cell_value").isNull(), "delete").otherwise("put")
    return (
        desired.join(affected_cells, CELL_KEY, "full")
        .filter(~F.col("cell_value").eqNullSafe(F.col("stored")))
        .select(*CELL_KEY, action.alias("action"), "cell_value")
    )


def build_article_rows(cells: DataFrame) -> DataFrame:
    """Rebuild the typed article listing from cells; missing or unparseable values become null."""
    upvotes = _value(COLUMN_FAMILY + "upvotes")
    return _rows(filter_valid_cells(cells, ARTICLES), _family_columns(ARTICLES)).select(
        F.col("row_key").alias("url"),
        _decode_text_field("day").alias("day"),
        _decode_text_field("author").alias("author"),
        _decode_text_field("title").alias("title"),
        F.coalesce(
            encoding.decode_counter(upvotes),
            encoding.parse_integer(_decode_text_field("upvotes")),
        ).alias("upvotes"),
        _decode_text_field("sentiment_label").alias("sentiment_label"),
        _parse_confidence().alias("classification_confidence"),
    )


def stats_for_day(cells: DataFrame, day: str) -> DataFrame:
    """Return one day's stats as strings, or no rows if the day is not found.

    A binary article count under any column family takes precedence over one written as text.
    """
    day_cells = filter_valid_cells(cells, DAYS).filter(
        F.col("row_key") == require_day(day)
    )
    is_count = F.col("column_name").endswith("article_count")
    counter = F.when(
        is_count, encoding.decode_counter(F.col("cell_value")).cast("string")
    )
    first_counter = F.min_by(counter, F.when(counter.isNotNull(), F.col("column_name")))
    row = _rows(
        get_latest_cells(day_cells), _all_columns(DAYS), first_counter.alias("counter")
    )

    def resolve_text(field: str) -> Column:
        values = (_value(prefix + field) for prefix in PREFIXES[DAYS])
        return F.coalesce(encoding.decode_text(F.coalesce(*values)), F.lit(""))

    return row.select(
        F.col("row_key").alias("day"),
        F.coalesce("counter", resolve_text("article_count")).alias("article_count"),
        resolve_text("avg_upvotes").alias("avg_upvotes"),
        resolve_text("avg_comments").alias("avg_comments"),
    )


def articles_for_day(cells: DataFrame, day: str) -> DataFrame:
    """Return the articles whose current day equals `day`, as strings sorted by row key."""
    day = require_day(day)
    columns = _family_columns(ARTICLES)
    article_cells = filter_valid_cells(cells, ARTICLES).filter(
        F.col("column_name").isin(columns)
    )
    day_matches = article_cells.filter(
        (F.col("column_name") == COLUMN_FAMILY + "day")
        & (encoding.decode_text(F.col("cell_value")) == day)
    )
    display_columns = (
        _format_display_value(field, _value(COLUMN_FAMILY + field)).alias(field)
        for field in FIELDS[ARTICLES]
    )
    candidates = lookup(
        article_cells,
        day_matches.select("row_key").distinct(),
        ["row_key"],
        "left_semi",
    )
    rows = _rows(candidates, columns)
    return (
        rows.select("row_key", *display_columns)
        .filter(F.col("day") == day)
        .orderBy("row_key")
    )


def resolve_fields(cells: DataFrame) -> DataFrame:
    """Return the source column and display value that readers use for each field of each row."""

    def resolve_field(store_name: str, field: str) -> Column:
        columns = [prefix + field for prefix in PREFIXES[store_name]]
        source_candidates = (
            F.when(_value(column).isNotNull(), column) for column in columns
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            F.coalesce(*source_candidates).alias("source_column"),
            _format_display_value(field, F.coalesce(*map(_value, columns))).alias(
                "shown"
            ),
        )

    def resolve_store_fields(store_name: str) -> Column:
        fields = (resolve_field(store_name, field) for field in FIELDS[store_name])
        return F.when(F.col("store_name") == store_name, F.array(*fields))

    known_store_cells = filter_valid_cells(cells).filter(
        F.col("store_name").isin(*FIELDS)
    )
    rows = _rows(known_store_cells, [*_all_columns(DAYS), *_all_columns(ARTICLES)])
    return rows.select(
        "store_name",
        "row_key",
        F.inline(F.coalesce(*map(resolve_store_fields, FIELDS))),
    )


def audit_articles(cells: DataFrame) -> DataFrame:
    """List the current article cells that are `missing` or `invalid` and need publishing."""
    upvotes = _value(COLUMN_FAMILY + "upvotes")
    rules = {
        "day": parse_day(_decode_text_field("day")).isNotNull(),
        # A leading zero byte rules out eight-digit text and negative counts.
        "upvotes": upvotes.isNull()
        | (
            (F.length(upvotes) == encoding.COUNTER_BYTES)
            & F.startswith(upvotes, F.lit(b"\x00"))
        ),
        "sentiment_label": _decode_text_field("sentiment_label").isin(
            *SENTIMENT_LABELS
        ),
        "classification_confidence": _parse_confidence().between(0, 1),
    }
    checks = [
        F.struct(
            F.lit(COLUMN_FAMILY + field).alias("column_name"),
            F.col(COLUMN_FAMILY + field)["cell_id"].alias("cell_id"),
            F.coalesce(is_valid, F.lit(False)).alias("sound"),
        )
        for field, is_valid in rules.items()
    ]
    problem = F.when(F.col("cell_id").isNull(), "missing").otherwise("invalid")
    return (
        _rows(
            filter_valid_cells(cells, ARTICLES),
            [COLUMN_FAMILY + field for field in rules],
        )
        .select("row_key", F.inline(F.array(*checks)))
        .filter(~F.col("sound"))
        .select("row_key", "column_name", problem.alias("problem"), "cell_id")
    )


def build_version_history(cells: DataFrame) -> DataFrame:
    """Collapse each cell's versions into SCD Type 2 periods, from `valid_from` until `valid_to`.

    Cells with non-skewed row keys are shuffled once, by row. Hot keys that are too large for one
    task are split into ranges of equal row count and first merged within each range. Only a cell's
    first and last period in each range can be affected by other ranges, so only those are merged
    in a single task, even for a frequently updated cell. The input is scanned three times, so it
    should be materialized.
    """
    row_keys = ["store_name", "row_key"]
    cell_keys = ["cell_hash", *CELL_KEY]
    regular_cells, hot_cells = split_hot_keys(filter_valid_cells(cells), row_keys)
    regular_periods = _merge_periods(
        _open_periods(regular_cells.repartition(*row_keys)), cell_keys
    )

    partitioned = assign_range_partitions(
        _open_periods(hot_cells), [*cell_keys, "valid_from"]
    )
    range_keys = [*cell_keys, "_range"]
    is_interior = (F.col("period") > 1) & F.col("valid_to").isNotNull()
    interior_range_id = F.when(is_interior, F.col("_range"))
    range_periods = _merge_periods(partitioned, range_keys)
    hot_periods = _merge_periods(
        range_periods.withColumn("_range", interior_range_id), range_keys
    )

    periods = regular_periods.unionByName(hot_periods.drop("_range"))
    return periods.select(*CELL_KEY, "valid_from", "valid_to", "cell_value", "versions")


def _open_periods(cells: DataFrame) -> DataFrame:
    """Create an open-ended period for the latest version of each cell at each timestamp."""
    hashed = cells.withColumn("cell_hash", F.xxhash64(*CELL_KEY))
    dedup_keys = ["cell_hash", *CELL_KEY, "written_at"]
    return first_per_key(hashed, dedup_keys, [F.desc("cell_id")]).select(
        "cell_hash",
        *CELL_KEY,
        F.col("written_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "cell_value",
        F.lit(1).alias("versions"),
    )


def _merge_periods(periods: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Per group, close each open period when the next starts, or merge them if values match."""
    window = Window.partitionBy(*group_keys).orderBy("valid_from")
    next_value_matches = (
        F.lead("cell_value").over(window).eqNullSafe(F.col("cell_value"))
    )
    run_ends = periods.withColumns(
        {
            "goes_on": F.col("valid_to").isNull() & next_value_matches,
            "earliest": F.min("valid_from").over(window),
            "next_from": F.lead("valid_from").over(window),
            "so_far": F.sum("versions").over(window),
        }
    ).filter(~F.col("goes_on"))
    has_valid_from = F.col("valid_from").isNotNull()
    return run_ends.select(
        *group_keys,
        F.row_number().over(window).alias("period"),
        "cell_value",
        F.coalesce(F.lag("next_from").over(window), "earliest").alias("valid_from"),
        F.when(has_valid_from, F.coalesce("valid_to", "next_from")).alias("valid_to"),
        (F.col("so_far") - F.lag("so_far", default=0).over(window)).alias("versions"),
    )


def _rows(cells: DataFrame, columns: Sequence[str], *aggregates: Column) -> DataFrame:
    """Pivot cells into one row per key, with the latest version of each column in `columns`."""
    version = F.struct("written_at", "cell_id", "cell_value")
    latest = (
        F.max(F.when(F.col("column_name") == name, version)).alias(name)
        for name in columns
    )
    return cells.groupBy(F.xxhash64("row_key"), "store_name", "row_key").agg(
        *latest, *aggregates
    )


def _family_columns(store_name: str) -> list[str]:
    return [COLUMN_FAMILY + field for field in FIELDS[store_name]]


def _all_columns(store_name: str) -> list[str]:
    return [
        prefix + field
        for field in FIELDS[store_name]
        for prefix in PREFIXES[store_name]
    ]


def _value(column: str) -> Column:
    return F.col(column)["cell_value"]


def _decode_text_field(field: str) -> Column:
    return encoding.decode_text(_value(COLUMN_FAMILY + field))


def _parse_confidence() -> Column:
    return encoding.parse_decimal(_decode_text_field("classification_confidence"))


def _format_display_value(field: str, value: Column) -> Column:
    text = F.coalesce(encoding.decode_text(value), F.lit(""))
    if field in COUNTERS:
        return F.coalesce(encoding.decode_counter(value).cast("string"), text)
    if field == "url":
        return F.when(text == "", F.col("row_key")).otherwise(text)
    return text
