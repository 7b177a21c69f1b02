"""Edge case tests for column expressions. The malformed values are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from moodwire.functions import dates, encoding, strict_json, text
from tests.support import at


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression on each input value."""

    def evaluate(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_dates_roll_over_at_utc_midnight_and_out_of_range_epochs_are_null(apply):
    seconds = [1764287999, 1764288000, -1, None, 2**63 - 1]

    days = apply(
        lambda value: dates.utc_date(dates.from_epoch(value)), "bigint", seconds
    )

    assert days == [
        date(2025, 11, 27),
        date(2025, 11, 28),
        date(1969, 12, 31),
        None,
        None,
    ]


def test_iso_timestamps_ignore_session_dst_transitions(apply):
    iso_strings = [
        "2025-03-09T02:30:00",
        "2025-11-02T03:45:00.250000",
        "2025-11-02T04:45:00.000001",
        "1969-12-31T23:59:59.900000",
    ]

    assert apply(dates.utc_iso, "timestamp", map(at, iso_strings)) == iso_strings


def test_words_contain_only_ascii_letters(apply):
    value = "It's 5\N{KELVIN SIGN} in \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}zmir, CAFÉ_x2y"

    assert apply(text.words, "string", [value]) == [
        ["it", "s", "in", "zmir", "caf", "x", "y"]
    ]


def test_counter_encoding_round_trips(apply):
    numbers = [0, 1, -1, 2**63 - 1, -(2**63), None]

    encoded = apply(encoding.encode_counter, "bigint", numbers)

    assert encoded[:-1] == [number.to_bytes(8, signed=True) for number in numbers[:-1]]
    assert apply(encoding.decode_counter, "binary", encoded) == numbers


def test_invalid_utf8_replacement_matches_python(apply):
    rng = random.Random(4)
    alphabet = b"A\x80\x9f\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(2000)]

    decoded = apply(encoding.decode_text, "binary", values)

    assert decoded == [value.decode(errors="replace") for value in values]


def test_duplicate_json_keys_keep_last_value(apply):
    json_strings = ['{"a": 1, "a": 2}', '{"b": {"a": 1, "a": 1}}', '{"a": 1}}', None]

    parsed = apply(
        lambda value: strict_json.parse_object(value, "a bigint"),
        "string",
        json_strings,
    )

    assert parsed == [{"a": 2}, {"a": None}, None, None]


def test_json_type_is_inferred_from_literal_syntax(apply):
    expected_types = {
        "1" + "0" * 50: "integer",
        "-0": "integer",
        "2.0": "decimal",
        "1e3": "decimal",
        "1e999": "decimal",
        '"12"': "string",
        json.dumps('é"' * 200_000): "string",
        '{"a": ":"}': "object",
    }

    def infer_type(value):
        return strict_json.json_type(strict_json.parse_field_type_hints(value)["a"])

    assert apply(
        infer_type, "string", (f'{{"a" : {value}}}' for value in expected_types)
    ) == list(expected_types.values())
