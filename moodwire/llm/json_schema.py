"""Validating a JSON value against a JSON Schema, both of them columns, with built-in functions.

The keywords understood are those that tool definitions use: `type`, `enum`, `minimum`, `maximum`,
`minLength`, `maxLength`, `required`, `properties`, `additionalProperties` and `items`, nested to
any depth. Any other constraint of the standard is reported as `unsupported_keyword` wherever it
applies to a value, so nothing passes unchecked. Annotations and unknown keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.columns import let

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_STATE = (
    "struct<pending: array<struct<path: string, value: variant, rules: variant>>, "
    "found: array<string>>"
)
_UNSUPPORTED_KEYWORDS = (
    "$ref $dynamicRef $recursiveRef allOf anyOf oneOf not if const pattern multipleOf "
    "exclusiveMinimum exclusiveMaximum minItems maxItems uniqueItems contains prefixItems "
    "additionalItems unevaluatedItems minProperties maxProperties patternProperties propertyNames "
    "dependencies dependentRequired dependentSchemas unevaluatedProperties"
).split()
# JSON's types, by the first character of a value; all others start a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(value: Column, schema: Column) -> Column:
    """List, sorted, each `keyword:path` at which the variant `value` breaks the `schema` text.

    The value is walked level by level, as deep as the schema can reach.
    """

    def descend(state: Column, _: Column) -> Column:
        pending = F.flatten(F.transform(state["pending"], _get_children))
        found = F.concat(
            state["found"], F.flatten(F.transform(state["pending"], _check))
        )
        return F.struct(pending.alias("pending"), found.alias("found"))

    depth = F.regexp_count(schema, F.lit('"(properties|additionalProperties|items)"'))
    start = F.struct(
        F.array(_make_node(F.lit("$"), value, F.try_parse_json(schema))), F.array()
    )
    levels = F.sequence(F.lit(0), depth)
    return F.sort_array(F.aggregate(levels, start.cast(_STATE), descend)["found"])


def _make_node(path: Column, value: Column, rules: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), rules.alias("rules"))


def _get_rule(node: Column, keyword: str, kind: str) -> Column:
    return F.try_variant_get(node["rules"], f"$.{keyword}", kind)


def _or_empty(values: Column) -> Column:
    return F.coalesce(values, F.array())


def _get_children(node: Column) -> Column:
    """Pair the members or elements of a value with their rules."""

    def member(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_rule(node, "properties", _OBJECT), entry["key"]
        )
        rules = F.coalesce(declared, _get_rule(node, "additionalProperties", "variant"))
        return _make_node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], rules
        )

    def element(value: Column, place: Column) -> Column:
        path = F.format_string("%s[%d]", node["path"], place)
        return _make_node(path, value, _get_rule(node, "items", "variant"))

    members = F.transform(F.map_entries(node["value"].try_cast(_OBJECT)), member)
    elements = F.transform(node["value"].try_cast(_ARRAY), element)
    children = F.concat(_or_empty(members), _or_empty(elements))
    return F.filter(children, lambda child: child["rules"].isNotNull())


def _check(node: Column) -> Column:
    """List what is wrong with a value itself, apart from its children."""

    def with_text(json: Column) -> Column:
        kind = F.lit("number")
        for opener, name in _TYPE_BY_FIRST_CHAR.items():
            kind = F.when(json.startswith(opener), name).otherwise(kind)
        number = F.when(kind == "number", json.try_cast("double"))
        length = F.when(kind == "string", F.length(node["value"].try_cast("string")))
        single_type = F.split(_get_rule(node, "type", "string"), ",")
        allowed = F.coalesce(_get_rule(node, "type", "array<string>"), single_type)
        is_integer = F.array_contains(allowed, "integer") & (number % 1).eqNullSafe(0)
        options = F.transform(
            _get_rule(node, "enum", _ARRAY), lambda option: F.to_json(option)
        )
        broken = {
            "unexpected": F.to_json(node["rules"]) == "false",
            "type": ~F.array_contains(allowed, kind) & ~is_integer,
            "enum": ~F.array_contains(options, json),
            "minimum": number < _get_rule(node, "minimum", "double"),
            "maximum": number > _get_rule(node, "maximum", "double"),
            "minLength": length < _get_rule(node, "minLength", "int"),
            "maxLength": length > _get_rule(node, "maxLength", "int"),
        }
        reports = [
            F.when(is_broken, F.concat(F.lit(f"{keyword}:"), node["path"]))
            for keyword, is_broken in broken.items()
        ]
        return F.filter(F.array(*reports), lambda report: report.isNotNull())

    present = F.map_keys(node["value"].try_cast(_OBJECT))
    absent = F.array_except(_get_rule(node, "required", "array<string>"), present)
    missing = F.transform(
        absent, lambda key: F.format_string("required:%s.%s", node["path"], key)
    )
    return F.concat(
        let(F.to_json(node["value"]), with_text),
        _or_empty(missing),
        _find_unsupported_constraints(node),
    )


def _find_unsupported_constraints(node: Column) -> Column:
    """List the constraints on a value that are not checked, such as a list of `items` by place."""

    def is_unchecked(keyword: Column, rule: Column) -> Column:
        return keyword.isin(_UNSUPPORTED_KEYWORDS) | (
            (keyword == "items") & rule.try_cast(_ARRAY).isNotNull()
        )

    def report(keyword: Column) -> Column:
        return F.format_string("unsupported_keyword:%s:%s", node["path"], keyword)

    keywords = F.map_keys(F.map_filter(node["rules"].try_cast(_OBJECT), is_unchecked))
    return _or_empty(F.transform(keywords, report))
