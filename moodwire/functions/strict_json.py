"""Strict JSON parsing for unvalidated input.

By default, Spark accepts single quotes, `NaN` and trailing content, and cannot distinguish an
explicit null from a missing field. Here, fields declared as `variant` preserve that distinction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.columns import let
from moodwire.functions.encoding import parse_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a string containing exactly one JSON object into a struct with schema `fields_ddl`.

    Return null for any other input, or if a field does not match its declared type. Duplicate keys
    resolve to the last value.
    """
    # The parser stops after the first value. Wrapping the input in an envelope forces it to
    # continue to the trailing checksum, which it reaches only if nothing else follows the object.
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = f"values array<struct<{fields_ddl}>>, checksum bigint, corrupt string"

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (parsed["checksum"] == checksum)
        return F.when(
            is_valid & (F.size(parsed["values"]) == 1), F.get(parsed["values"], 0)
        )

    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_value(text: Column) -> Column:
    """Parse a string containing exactly one JSON value, with no duplicate keys, into a variant."""
    # As in `parse_object`, the checksum is the second element only if nothing follows the value.
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def unwrap(values: Column) -> Column:
        return F.when(F.get(values, 1).try_cast("bigint") == checksum, F.get(values, 0))

    return let(F.try_parse_json(envelope).cast("array<variant>"), unwrap)


def parse_integer_array(text: Column) -> Column:
    """Parse exactly one JSON array of integers and nulls; return null for any other input."""
    is_flat_array = text.rlike(r"\A\s*+\[[-0-9,nul\s]*+\][ \t\r\n]*+\z")
    return F.from_json(
        F.when(is_flat_array, text), "array<bigint>", _STRICT_JSON_OPTIONS
    )


def parse_field_type_hints(text: Column) -> Column:
    """Map each top-level field of a valid JSON object to a type hint string for `json_type`.

    Duplicate keys resolve to the last value.
    """
    # Blank out string values so that they cannot be mistaken for numbers or arrays.
    string_pattern = r'(?:[^"\\]++|\\.)*+'
    masked_json = F.regexp_replace(
        text, rf'("{string_pattern}"\s*+:)|("){string_pattern}(")', "$1$2$3"
    )

    def deduplicate_keys(fields: Column) -> Column:
        keys = F.reverse(F.map_keys(fields))
        values = F.reverse(F.map_values(fields))
        distinct_keys = F.array_distinct(keys)
        last_values = F.transform(
            distinct_keys,
            lambda key: F.element_at(values, F.array_position(keys, key).cast("int")),
        )
        has_unique_keys = F.size(distinct_keys) == F.size(fields)
        return F.when(has_unique_keys, fields).otherwise(
            F.map_from_arrays(distinct_keys, last_values)
        )

    return let(
        F.from_json(masked_json, "map<string,string>", _STRICT_JSON_OPTIONS),
        deduplicate_keys,
    )


def json_type(type_hint: Column) -> Column:
    """Infer the JSON type of a `parse_field_type_hints` value, separating integers and decimals."""
    return (
        F.when(type_hint.isNull(), "null")
        .when(type_hint == "", "string")
        .when(type_hint.startswith("["), "array")
        .when(type_hint.startswith("{"), "object")
        .when(type_hint.isin("true", "false"), "boolean")
        .when(type_hint.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )


def as_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, else null."""
    is_non_numeric = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_non_numeric, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number (truncated toward zero) or a string of signed digits to a 64-bit integer.

    Return null for any other variant, or on overflow.
    """
    variant_type = F.schema_of_variant(value)
    return F.when(
        ~variant_type.isin("STRING", "BOOLEAN"), value.try_cast("bigint")
    ).when(variant_type == "STRING", parse_integer(value.cast("string")))
