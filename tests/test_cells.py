"""Test wide-column store reads against a pure Python reference implementation."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodwire.operators import cells
from moodwire.queries import serving
from moodwire.sources.dataset import read_table
from tests.support import assert_same_rows, at, create_df, collect_records, read_records

DAY = "2025-12-05"
DAY_FIELDS = ["article_count", "avg_upvotes", "avg_comments"]
ARTICLE_FIELDS = (
    "day author title upvotes sentiment_label classification_confidence url".split()
)


def read_latest_values(dataset, store_name):
    """Map each row key to the latest value of each of its columns."""
    rows = defaultdict(dict)
    store_cells = read_records(dataset, "store_cells")
    for cell in sorted(
        store_cells, key=lambda cell: (cell["written_at"], cell["cell_id"])
    ):
        is_valid = cell["row_key"] and None not in (
            cell["column_name"],
            cell["cell_value"],
        )
        if is_valid and cell["store_name"] == store_name:
            rows[cell["row_key"]][cell["column_name"]] = cell["cell_value"]
    return rows


def counter(value):
    return int.from_bytes(value[:8], signed=True)


def shown(field, value, row_key):
    if field in ("article_count", "upvotes") and len(value) >= 8:
        return str(counter(value))
    return value.decode(errors="replace") or (row_key if field == "url" else "")


def test_cells_to_rows(spark, dataset):
    expected = []
    for url, values in read_latest_values(dataset, "articles").items():
        raw_values = {field: values.get(f"metrics:{field}") for field in ARTICLE_FIELDS}
        row = {
            field: None if value is None else shown(field, value, url)
            for field, value in raw_values.items()
        }
        for field, pattern, cast in (
            ("upvotes", r"[+-]?\d+", int),
            ("classification_confidence", r"[+-]?\d+(\.\d*)?", float),
        ):
            row[field] = (
                cast(row[field]) if re.fullmatch(pattern, row[field] or "") else None
            )
        expected.append(row | {"url": url})

    assert_same_rows(serving.cells_to_rows(spark, dataset), expected)


def test_resolve_fields(spark, dataset):
    expected = []
    for store_name, fields, prefixes in (
        ("days", DAY_FIELDS, ["", "metrics:", "stats:", "daily:"]),
        ("articles", ARTICLE_FIELDS, ["", "metrics:"]),
    ):
        for row_key, values in read_latest_values(dataset, store_name).items():
            for field in fields:
                source_column = next(
                    (p + field for p in prefixes if p + field in values), None
                )
                expected.append(
                    {
                        "store_name": store_name,
                        "row_key": row_key,
                        "field_name": field,
                        "source_column": source_column,
                        "shown": shown(field, values.get(source_column, b""), row_key),
                    }
                )

    assert_same_rows(serving.resolve_fields(spark, dataset), expected)


def test_articles_for_day_are_sorted_by_row_key(spark, dataset):
    articles = [
        {"row_key": key}
        | {f: shown(f, values.get(f"metrics:{f}", b""), key) for f in ARTICLE_FIELDS}
        for key, values in sorted(read_latest_values(dataset, "articles").items())
    ]

    actual = collect_records(serving.articles_for_day(spark, dataset))

    assert actual == [article for article in articles if article["day"] == DAY]


@pytest.mark.parametrize("day", [DAY, "2025-11-27", "2025-12-5"])
def test_stats_for_day(spark, dataset, day):
    expected = []
    if values := read_latest_values(dataset, "days").get(day):
        row = {"day": day}
        for field in DAY_FIELDS:
            columns = [
                prefix + field for prefix in ("", "metrics:", "stats:", "daily:")
            ]
            first_value = next(
                (values[column] for column in columns if column in values), b""
            )
            row[field] = first_value.decode(errors="replace")
        for column, value in sorted(values.items(), reverse=True):
            if column.endswith("article_count") and len(value) >= 8:
                row["article_count"] = str(counter(value))
        expected.append(row)

    assert collect_records(serving.stats_for_day(spark, dataset, day)) == expected


@pytest.mark.parametrize("day", [None, ""])
@pytest.mark.parametrize(
    "lookup",
    [serving.stats_for_day, serving.articles_for_day, serving.published_day_listing],
)
def test_lookup_requires_day(spark, awkward_data, lookup, day):
    with pytest.raises(ValueError, match="day is required"):
        lookup(spark, awkward_data, day)


def test_articles_round_trip_through_cell_export(spark, dataset):
    published_df = read_table(spark, dataset, "published_articles")
    export_df = cells.export_cells(published_df, cells.ARTICLES, "url")
    cells_df = export_df.withColumns(
        {"cell_id": F.lit(0), "written_at": F.lit(at("2025-12-10"))}
    )

    expected_df = published_df.filter("url <> ''").dropna(
        how="all", subset=published_df.columns[1:]
    )
    assert_same_rows(cells.build_article_rows(cells_df), expected_df)


def test_counters_are_exported_as_bytes_and_means_as_text(spark):
    df = create_df(
        spark,
        "published_days",
        [{"day": DAY, "article_count": 2, "avg_comments": 84.5}],
    )

    exported = collect_records(cells.export_cells(df, cells.DAYS, "day"))

    assert {cell["column_name"]: cell["cell_value"] for cell in exported} == {
        "metrics:article_count": bytes([0, 0, 0, 0, 0, 0, 0, 2]),
        "metrics:avg_comments": b"84.5",
    }


@pytest.mark.parametrize("other_rows", [0, 2000], ids=["hot", "ordinary"])
def test_version_history_handles_null_keys_ties_and_duplicates(spark, other_rows):
    days = [at(f"2025-12-0{day}") for day in range(1, 5)]
    key = {"store_name": None, "row_key": "odd", "column_name": ""}
    writes = [(0, b"a"), (1, b"lost"), (1, b"a"), (2, b""), (3, b"a"), (3, None)]
    rows = [
        {**key, "cell_id": cell_id, "written_at": days[day], "cell_value": value}
        for cell_id, (day, value) in enumerate(writes)
    ]
    invalid = [
        rows[0] | bad
        for bad in ({"row_key": None}, {"row_key": ""}, {"column_name": None})
    ]
    filler = [
        rows[0] | {"store_name": "days", "row_key": str(n)} for n in range(other_rows)
    ]

    history_df = cells.build_version_history(
        create_df(spark, "store_cells", [*rows, *invalid, *filler, *rows])
    )

    assert collect_records(
        history_df.filter("store_name IS NULL").orderBy("valid_from")
    ) == [
        {
            **key,
            "valid_from": days[0],
            "valid_to": days[2],
            "cell_value": b"a",
            "versions": 2,
        },
        {
            **key,
            "valid_from": days[2],
            "valid_to": days[3],
            "cell_value": b"",
            "versions": 1,
        },
        {
            **key,
            "valid_from": days[3],
            "valid_to": None,
            "cell_value": b"a",
            "versions": 1,
        },
    ]
