"""Update fields of a JSON object while preserving all other values exactly.

Spark's parsers either require a schema or convert `1.0` to `1` and round long numbers, so the
object is tokenized and split into members as text instead.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s"\[\]{},:]++')


def with_fields(record: Column, fields: Column) -> Column:
    """Merge a struct's fields into the valid JSON object `record`; return null if either is null.

    Duplicate keys resolve to the last value. Non-ASCII characters are not escaped.
    """

    def merge_batch(records: pa.Array, patches: pa.Array) -> pa.Array:
        pairs = zip(records.to_pylist(), patches.to_pylist())
        return pa.array(
            [None if None in pair else merge_objects(*pair) for pair in pairs],
            pa.string(),
        )

    return F.arrow_udf(merge_batch, "string")(
        F.make_valid_utf8(record), F.to_json(fields)
    )


def merge_objects(record: str, patch: str) -> str:
    """Shallow-merge the JSON object `patch` into `record`."""
    merged = (
        "{" + ",".join((_parse_members(record) | _parse_members(patch)).values()) + "}"
    )
    # Lone surrogates cannot be encoded as UTF-8, so keep them escaped.
    return merged.encode(errors="backslashreplace").decode()


def _parse_members(record: str) -> dict[str, str]:
    """Map each top-level key to its serialized key-value pair."""
    members, tokens, depth = {}, [], 0
    for token in _TOKEN.findall(record):
        depth -= token in ("]", "}")
        if depth > 1 or (depth == 1 and token != ","):
            is_string = token.startswith('"')
            tokens.append(
                json.dumps(json.loads(token), ensure_ascii=False)
                if is_string
                else token
            )
        elif tokens:
            members[tokens[0]], tokens = "".join(tokens), []
        depth += token in ("[", "{")
    return members
