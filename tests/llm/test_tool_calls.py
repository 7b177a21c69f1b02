"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from moodwire.llm import tool_calls
from moodwire.llm.corpus import TABLE_SCHEMAS
from moodwire.llm.json_schema import find_violations
from tests.llm.support import table
from tests.support import collect_records

MESSAGES_SCHEMA = f"{TABLE_SCHEMAS['conversations']}, tool_calls {tool_calls.TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "items": {"properties": {"by": {"enum": ["bus", 3]}}},
        },
        "flags": {"additionalProperties": {"type": "boolean"}},
    },
}
EXPECTED_VIOLATIONS = {
    '{"city": "Oslo", "days": 2.0, "stops": [{"by": 3}, 5], "flags": {"a.b": true}}': [],
    '{"city": "[1]", "days": null}': [],
    '{"city": 12, "days": "3"}': ["type:$.city", "type:$.days"],
    '{"city": null, "days": 1.5}': ["type:$.city", "type:$.days"],
    '{"city": "X", "days": 0}': ["minLength:$.city", "minimum:$.days"],
    '{"city": "Bergen", "days": 1e3}': ["maxLength:$.city", "maximum:$.days"],
    '{"town": "Oslo"}': ["required:$.city", "unexpected:$.town"],
    '{"city": "Oslo", "stops": [{}, {"by": "3"}, null]}': ["enum:$.stops[1].by"],
    '{"city": "Oslo", "stops": {}, "flags": {"a": 1}}': [
        "type:$.flags.a",
        "type:$.stops",
    ],
    "[]": ["type:$"],
}


def call(call_id, *deps, name="any", arguments=None):
    arguments = arguments or json.dumps({"uses": [f"${{{dep}}}" for dep in deps]})
    return {"id": call_id, "name": name, "arguments": arguments}


def make_tool_call_message(turn, *calls, conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
    }


def answers(turn, call_id, text="done", conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "tool_call_id": call_id,
        "text": text,
    }


@pytest.fixture
def link(spark):
    tool_definitions = [
        {"name": "trip", "parameters": json.dumps(TOOL_SCHEMA)},
        *[{"name": "any"}] * 2,
        {},
    ]
    tools = table(spark, "name string, parameters string", tool_definitions)
    return lambda rows, schema=MESSAGES_SCHEMA: tool_calls.link_events(
        table(spark, schema, rows), tools
    )


def test_validates_nested_arguments(spark):
    arguments_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_VIOLATIONS], "text string"
    )

    violations_df = arguments_df.select(
        "text", find_violations(F.parse_json("text"), F.lit(json.dumps(TOOL_SCHEMA)))
    )

    assert dict(violations_df.collect()) == EXPECTED_VIOLATIONS


def test_reports_unsupported_schema_keywords(spark):
    properties = {
        "code": {"pattern": "^a", "description": "A code"},
        "pair": {"items": [{"type": "string"}]},
        "const": {"type": "integer"},
        "absent": {"$ref": "#"},
    }
    schema = json.dumps({"anyOf": [{"required": ["absent"]}], "properties": properties})
    value = F.parse_json(F.lit('{"code": "b", "pair": [1], "const": 1}'))

    violations = spark.range(1).select(find_violations(value, F.lit(schema))).first()[0]

    locations = ["$.code:pattern", "$.pair:items", "$:anyOf"]
    assert violations == [f"unsupported_keyword:{location}" for location in locations]


def test_serialises_conversation_as_ordered_canonical_json(link):
    trip_call = call("b", name="trip", arguments='{ "days": 2.0,\n "city": "${a}" }')
    rows = [
        answers(2, "b", '{"z": [1.00, {"b": null, "a": "\\u00e9"}], "a": 0.50}'),
        answers(3, "a", '12 "apples"'),
        make_tool_call_message(1, trip_call, call("a", arguments="{}"))
        | {"text": "Looking."},
        {"conv_id": 1, "turn": 0, "role": "user", "text": "Where to?\n"},
    ]

    (actual,) = collect_records(tool_calls.serialise(link(rows)))

    result = {"a": 0.5, "z": [1, {"a": "é", "b": None}]}
    events = [
        {"type": "message", "role": "user", "content": "Where to?\n"},
        {"type": "message", "role": "assistant", "content": "Looking."},
        {"type": "tool_call", "id": "a", "name": "any", "arguments": {}},
        {"type": "tool_result", "id": "a", "name": "any", "content": '12 "apples"'},
        {
            "type": "tool_call",
            "id": "b",
            "name": "trip",
            "arguments": {"days": 2, "city": "${a}"},
        },
        {"type": "tool_result", "id": "b", "name": "trip", "content": result},
    ]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert actual["json"] == json.dumps(
        {"conv_id": 1, "events": events, "part": 0}, **canonical_options
    )
    assert (actual["n_events"], actual["n_calls"], actual["problems"]) == (6, 2, [])


def test_sorts_calls_in_dependency_order(link, many_partitions):
    rng, rows, deps = random.Random(0), [], {}
    for turn in range(40):
        ids = [f"{turn}.{i}" for i in range(8)]
        for call_id in ids:
            deps[call_id] = rng.sample(
                list(deps)[-10:], min(len(deps), rng.randrange(3))
            )
        rows.append(
            make_tool_call_message(
                turn, *(call(cid, *deps[cid]) for cid in rng.sample(ids, 8))
            )
        )
        rows += [answers(rng.randrange(99), cid) for cid in ids]

    events = link(rows)
    parts = collect_records(
        tool_calls.serialise(events, events_per_part=100).orderBy("part")
    )

    ordered_events = [
        event for part in parts for event in json.loads(part["json"])["events"]
    ]
    ids = [event["id"] for event in ordered_events]
    assert [event["type"] for event in ordered_events] == [
        "tool_call",
        "tool_result",
    ] * 320
    assert ids[::2] == ids[1::2]
    assert all(ids.index(dep) < ids.index(cid) for cid in deps for dep in deps[cid])
    assert [part["problems"] for part in parts] == [[]] * 7


def test_reports_validation_errors_without_dropping_events(link):
    rows_by_error = {
        "missing_id": [make_tool_call_message(0, call(None))],
        "duplicate_id": [
            make_tool_call_message(0, call("a")),
            make_tool_call_message(0, call("a")),
            answers(1, "a"),
        ],
        "unanswered": [make_tool_call_message(0, call("a"))],
        "unknown_tool": [
            make_tool_call_message(0, call("a", name=None)),
            answers(1, "a"),
        ],
        "malformed_arguments": [
            make_tool_call_message(0, call("a", arguments="{} }")),
            answers(1, "a"),
        ],
        "required:$.city": [
            make_tool_call_message(0, call("a", name="trip", arguments="{}")),
            answers(1, "a"),
        ],
        "cycle": [
            make_tool_call_message(0, call("a", "b"), call("b", "a")),
            answers(1, "a"),
            answers(1, "b"),
        ],
        "unknown_reference": [
            make_tool_call_message(0, call("a", "b")),
            make_tool_call_message(1, call("b")),
        ],
        "orphan_result": [answers(0, "a"), answers(None, None, None)],
        "duplicate_result": [
            make_tool_call_message(None, call("a")),
            answers(1, "a"),
            answers(1, "a"),
        ],
    }
    rows_by_error["unknown_reference"] += [answers(2, "a"), answers(2, "b")]
    cases = dict(zip([None, *range(20)], rows_by_error))
    rows = [
        row | {"conv_id": conv_id}
        for conv_id, name in cases.items()
        for row in rows_by_error[name]
    ]

    actual = collect_records(tool_calls.serialise(link(rows)))

    assert {row["conv_id"]: row["problems"] for row in actual} == {
        n: [cases[n]] for n in cases
    }
    assert sum(row["n_events"] for row in actual) == len(rows) + 1


def test_preserves_edge_case_turns_in_chat_without_tool_calls(link):
    long_turn = {"conv_id": 1, "turn": 1, "role": "user", "text": "é" * 1_000_000}

    events = link(
        [long_turn, long_turn, {"conv_id": 1, "text": ""}, {}], "conversations"
    )

    actual = [
        json.loads(row["json"])
        for row in collect_records(events.orderBy("conv_id", "position"))
    ]
    assert [event.get("content") for event in actual] == [
        None,
        "",
        long_turn["text"],
        long_turn["text"],
    ]


def test_empty_input_returns_no_conversations(link):
    assert tool_calls.serialise(link([])).count() == 0
