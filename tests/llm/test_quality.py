"""Test quality counts against DuckDB, and verdicts against labels and synthetic low-quality text."""

import duckdb
import pytest

from moodwire.llm import quality, queries
from moodwire.llm.corpus import read_table
from tests.llm.support import make_document_rows, make_edge_case_documents, prose, table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    read_records,
)


def expected_counts(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        return connection.sql(queries.QUALITY_COUNTS_SQL).to_arrow_table()


@pytest.fixture(scope="module")
def sample_verdicts(spark, sample_data):
    return queries.quality_verdicts(spark, sample_data)


def test_sample_corpus_counts_match_duckdb(spark, sample_data, sample_verdicts):
    expected = expected_counts(read_table(spark, sample_data, "documents"))

    assert_same_rows(
        sample_verdicts.select(expected.column_names), expected.to_pylist()
    )


def test_edge_case_counts_match_duckdb(spark):
    edge_cases = [
        "a",
        "a a a",
        "a a a a",
        "a b c\x0ba b c",
        "x\n \nx\n \nx\r\n#\xa0\U0001f680",
    ]
    texts = [
        *edge_cases,
        "a b " * 9000,
        *(row.get("text") for row in make_edge_case_documents()),
    ]
    documents = table(spark, "documents", make_document_rows(texts))
    expected = expected_counts(documents)

    verdicts_df = quality.evaluate_quality(documents)

    assert_same_rows(verdicts_df.select(expected.column_names), expected.to_pylist())
    assert "Python" not in get_physical_plan(
        quality.compute_quality_metrics(documents)
    ) + get_physical_plan(verdicts_df)


def test_verdicts_agree_with_labels(sample_data, sample_verdicts):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_data, "labels")
    }
    verdicts = [
        row for row in collect_records(sample_verdicts) if not row["base_failed"]
    ]

    good_kept, bad_kept = (
        [row["kept"] for row in verdicts if labels.get(row["doc_id"]) == label]
        for label in (1, 0)
    )

    assert sum(good_kept) >= 0.98 * len(good_kept)
    assert sum(bad_kept) <= 0.1 * len(bad_kept)


def test_quality_thresholds_depend_on_source(spark):
    def make_rows(source, lang, count, transform=str):
        texts = (transform(prose(f"{source}{transform}{i}", 80)) for i in range(count))
        return [{"source": source, "lang": lang, "text": text} for text in texts]

    valid_rows = [
        *make_rows("news", "en", 130),
        *make_rows("telegrams", "en", 35, str.upper),
        *make_rows(None, None, 35, str.upper),
        *make_rows("tiny", None, 1, str.upper),
    ]
    outlier_rows = make_rows("news", "en", 3, str.upper) + make_rows(
        "tinier", "en", 1, str.upper
    )
    documents = table(spark, "documents", valid_rows + outlier_rows)

    filtered_df = quality.drop_low_quality(documents)

    assert filtered_df.columns == documents.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row["text"] for row in valid_rows
    )


def test_evaluates_every_edge_case_row(spark):
    filtered_df = quality.drop_low_quality(
        table(spark, "documents", make_edge_case_documents())
    )

    assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == [
        1002,
        1003,
        1003,
        1003,
        None,
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert quality.evaluate_quality(table(spark, "documents", [])).count() == 0
