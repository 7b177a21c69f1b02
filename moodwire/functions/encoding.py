"""Conversions between typed values and the string or binary encodings used by external systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTER_BYTES = 8


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null for whitespace padding, `NaN`, etc."""
    decimal_pattern = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
    return F.when(text.rlike(decimal_pattern), text.try_cast("double"))


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def encode_counter(number: Column) -> Column:
    """Encode a signed integer as eight big-endian bytes."""
    return F.unhex(F.lpad(F.hex(number), 2 * COUNTER_BYTES, "0"))


def decode_counter(value: Column) -> Column:
    """Decode the first eight bytes as a signed big-endian integer; return null if too short."""
    signed_decimal = F.conv(F.hex(F.substring(value, 1, COUNTER_BYTES)), 16, -10)
    return F.when(F.length(value) >= COUNTER_BYTES, signed_decimal.cast("bigint"))
