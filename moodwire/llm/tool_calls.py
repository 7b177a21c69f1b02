"""Convert chat logs with tool calls into ordered, validated conversations in canonical JSON.

A message has `conv_id`, `turn`, `role` and `text`. It may contain `tool_calls`, each a struct of
`id`, `name` and `arguments` (a JSON string), or hold the result of the call identified by its
`tool_call_id`. Arguments reference another call's result as `${id}`.

Logs list parallel calls in arbitrary order and results in arrival order. In the output, each call
comes after its dependencies and is followed by its result. Only built-in Spark functions are used,
and no step collects an entire conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.columns import let
from moodwire.functions.strict_json import parse_value
from moodwire.llm.json_schema import find_violations
from moodwire.operators.ordered import with_preceding_sums
from moodwire.operators.skew import lookup, salted_lookup
from moodwire.workspace import ScratchTables

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
TOOL_ROLE = "tool"
EVENTS_PER_PART = 1024

_REFERENCE = r'\$\{([^{}"]++)\}'
_CALLS_WITH_DEPENDENCIES_SCHEMA = (
    "array<struct<id: string, name: string, arguments: string, needs: array<string>>>"
)
_JOIN_KEYS = ["conv_id", "call_id"]
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def link_events(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each conversation's messages, calls and results as events, numbered by `position`.

    `tools` holds each tool's `name` and the JSON Schema of its `parameters`; for duplicate names,
    the lexicographically greatest schema is used. Each event has `kind`, `call_id`, `tool`,
    canonical `json` and validation errors in `problems`:

    * for calls: `missing_id`, `duplicate_id`, `unanswered`, `unknown_tool`, `malformed_arguments`,
      `cycle` (part of or blocked by a dependency cycle), `unknown_reference` (no matching call in
      the same or an earlier message), and a `keyword:path` for each schema violation;
    * for results: `orphan_result`, which stays at its original turn, and `duplicate_result`.

    Canonical JSON has sorted keys and no whitespace, redundant escapes, trailing zeros or null
    event fields. Invalid events are not dropped. Null conversation ids form one conversation, null
    turns sort first, ties within a turn are broken by content hash, and duplicate rows each produce
    an event. Logs without the two tool columns are plain chats, and empty input returns no events.
    """
    messages = _with_sort_key(messages)
    is_result = F.col("role").eqNullSafe(TOOL_ROLE) | F.col("call_id").isNotNull()
    results = messages.filter(is_result)
    chat_messages = messages.filter(
        ~is_result & (F.col("text").isNotNull() | (F.size("tool_calls") == 0))
    )
    message_cols = _build_event_columns(
        "message", F.array(), content=F.col("text"), role=F.col("role")
    )
    with ScratchTables(messages.sparkSession) as scratch:
        calls = scratch.store(_explode_sorted_calls(messages), "calls")
        call_summary = scratch.store(_links(calls, results), "links")
        tool_events = _build_result_events(results, call_summary).unionByName(
            _build_call_events(calls, call_summary, tools), allowMissingColumns=True
        )
        events = scratch.store(tool_events, "linked").unionByName(
            chat_messages.withColumn("tool", F.lit(None)).select(message_cols),
            allowMissingColumns=True,
        )
        sort_keys = ["place", "after"]
        ordered = with_preceding_sums(
            events, ["conv_id"], sort_keys, {"position": F.lit(1)}
        )
    return ordered.select(
        "conv_id", "position", "kind", "call_id", "tool", "problems", "json"
    )


def serialise(events: DataFrame, events_per_part: int = EVENTS_PER_PART) -> DataFrame:
    """Return each conversation as canonical `json`, splitting long ones into multiple `part`s."""
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    conv_id = F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))
    template = '{"conv_id":%s,"events":[%s],"part":%d}'
    parts = events.withColumn("part", F.floor(F.col("position") / events_per_part))
    return parts.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("kind") == "tool_call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.format_string(
            template, conv_id, F.array_join(sorted_json, ","), "part"
        ).alias("json"),
    )


def _with_sort_key(messages: DataFrame) -> DataFrame:
    """Add a `place` sort key that orders each message in its conversation, before its calls."""

    def get_optional_col(name: str, kind: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(kind)

    calls = F.coalesce(
        get_optional_col("tool_calls", TOOL_CALLS_SCHEMA), F.array()
    ).alias("tool_calls")
    call_id = get_optional_col("tool_call_id", "string").alias("call_id")
    content_hash = F.xxhash64("role", "text", calls, call_id).alias("message")
    normalized = messages.select(
        "conv_id", "turn", content_hash, "role", "text", calls, call_id
    )
    return normalized.withColumn(
        "place", F.struct("turn", "message", F.lit(-1).alias("step"))
    )


def _explode_sorted_calls(messages: DataFrame) -> DataFrame:
    """Explode each message's calls in dependency order. Turns already order across messages."""
    with_calls = messages.filter(F.size("tool_calls") > 0)
    exploded_calls = F.posexplode(_topological_order(F.col("tool_calls"))).alias(
        "step", "call"
    )
    return with_calls.select("conv_id", "turn", "message", exploded_calls).select(
        "conv_id",
        F.struct("turn", "message", "step").alias("place"),
        F.col("call.id").alias("call_id"),
        F.col("call.name").alias("tool"),
        "call.arguments",
        "call.needs",
        "call.is_stuck",
    )


def _topological_order(calls: Column) -> Column:
    """Sort a message's calls by Kahn's algorithm; those blocked by a cycle go last (`is_stuck`)."""

    def with_dependencies(call: Column) -> Column:
        ref_ids = F.regexp_extract_all(
            F.coalesce(call["arguments"], F.lit("")), F.lit(_REFERENCE), 1
        )
        return F.struct(
            call["id"], call["name"], call["arguments"], F.array_distinct(ref_ids)
        )

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def build_next_state(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.arrays_overlap(call["needs"], waiting_ids).eqNullSafe(True)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return F.struct(
                F.concat(state["done"], ready).alias("done"),
                F.filter(state["waiting"], is_blocked).alias("waiting"),
                (F.size(ready) > 0).alias("moved"),
            )

        return F.when(
            state["moved"], let(state["waiting"]["id"], build_next_state)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        def flag_calls(field: str, is_stuck: bool) -> Column:
            return F.transform(
                state[field], lambda call: call.withField("is_stuck", F.lit(is_stuck))
            )

        return F.concat(flag_calls("done", False), flag_calls("waiting", True))

    initial_state = F.struct(
        F.array(), F.transform(calls, with_dependencies), F.lit(True)
    )
    state_type = f"struct<done: {_CALLS_WITH_DEPENDENCIES_SCHEMA}, waiting: {_CALLS_WITH_DEPENDENCIES_SCHEMA}, moved: boolean>"
    return F.aggregate(calls, initial_state.cast(state_type), emit_ready_calls, finish)


def _links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the `first` call and counts of `calls` and `results` per conversation and call id."""
    keyed_calls = calls.select(*_JOIN_KEYS, F.struct("place", "tool").alias("call"))
    combined = keyed_calls.unionByName(
        results.select(*_JOIN_KEYS), allowMissingColumns=True
    )
    return (
        combined.dropna(subset="call_id")
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.min("call").alias("first"),
            F.count("call").alias("calls"),
            F.count_if(F.col("call").isNull()).alias("results"),
        )
    )


def _join_call_summary(df: DataFrame, call_summary: DataFrame) -> DataFrame:
    """Hash-join rows to the summary of their call id, so duplicate ids cause no join fan-out."""
    return salted_lookup(df, call_summary, _JOIN_KEYS, ["place"], hint="shuffle_hash")


def _build_call_events(
    calls: DataFrame, call_summary: DataFrame, tools: DataFrame
) -> DataFrame:
    references = _join_call_summary(
        calls.withColumn("call_id", F.explode("needs")), call_summary
    )
    is_resolved = F.col("first.place").dropFields("step") <= F.col("place").dropFields(
        "step"
    )
    dangling = (
        references.filter(~is_resolved.eqNullSafe(True))
        .select("conv_id", "place")
        .distinct()
    )
    schemas = tools.dropna(subset="name").groupBy(F.col("name").alias("tool"))
    schemas = schemas.agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )

    enriched = salted_lookup(
        _join_call_summary(calls, call_summary), schemas, ["tool"], ["conv_id", "place"]
    )
    enriched = lookup(
        enriched, dangling.withColumn("dangles", F.lit(True)), ["conv_id", "place"]
    )
    parsed = F.col("parsed")
    flags = {
        "missing_id": F.col("call_id").isNull(),
        "duplicate_id": F.col("calls") > 1,
        "unanswered": F.col("results") == 0,
        "unknown_tool": F.col("parameters").isNull(),
        "malformed_arguments": parsed.isNull(),
        "cycle": F.col("is_stuck"),
        "unknown_reference": F.col("dangles"),
    }
    violations = F.when(
        parsed.isNotNull(), find_violations(parsed, F.col("parameters"))
    )
    event_cols = _build_event_columns(
        "tool_call",
        F.concat(_get_active_flags(flags), F.coalesce(violations, F.array())),
        arguments=F.coalesce(parsed, F.col("arguments").cast("variant")),
        id=F.col("call_id"),
        name=F.col("tool"),
    )
    return enriched.withColumn("parsed", parse_value(F.col("arguments"))).select(
        event_cols
    )


def _build_result_events(results: DataFrame, call_summary: DataFrame) -> DataFrame:
    flags = {
        "orphan_result": F.col("first").isNull(),
        "duplicate_result": F.col("results") > 1,
    }
    enriched = _join_call_summary(results, call_summary).withColumns(
        {
            "after": F.col("place"),
            "place": F.coalesce("first.place", "place"),
            "tool": F.col("first.tool"),
        }
    )
    content = F.coalesce(parse_value(F.col("text")), F.col("text").cast("variant"))
    fields = {"content": content, "id": F.col("call_id"), "name": F.col("tool")}
    return enriched.select(
        *_build_event_columns("tool_result", _get_active_flags(flags), **fields),
        "after",
    )


def _get_active_flags(flags: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(is_set, name) for name, is_set in flags.items()))
    )


def _build_event_columns(
    kind: str, problems: Column, **fields: Column
) -> list[Column | str]:
    """Return an event's columns. Nested object keys are already sorted by variant parsing."""
    fields["type"] = F.lit(kind)
    json = F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        _IGNORE_NULLS_OPTIONS,
    )
    columns = {
        "kind": F.lit(kind),
        "problems": problems.cast("array<string>"),
        "json": json,
    }
    return [
        *_JOIN_KEYS,
        "place",
        "tool",
        *(value.alias(name) for name, value in columns.items()),
    ]
