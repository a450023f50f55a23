"""JSON Schema validation using only built-in DataFrame functions.

Values and schemas are ``variant`` columns. The supported keywords, at any depth, are ``type``, ``enum``,
``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``minItems``, ``maxItems``, ``required``,
``properties``, ``additionalProperties`` and ``items``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_repeat,
    array_size,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    left,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    rint,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
}.union(*_BOUND_KEYWORDS.values())
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}
# Breadth-first traversal state: the nodes to validate at the current level and the violations found so far.
_TRAVERSAL_STATE_SCHEMA = "struct<nodes: array<struct<path: string, value: variant, schema: variant>>, found: array<string>>"


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that :func:`find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unsupported))}."
        )
    for subschema in (
        *schema.get("properties", {}).values(),
        schema.get("additionalProperties"),
        schema.get("items"),
    ):
        if subschema is not None:
            require_supported_schema(subschema)


def schema_depth(schema: Mapping | bool | None) -> int:
    """Return the number of nesting levels that the schema validates."""
    if not isinstance(schema, Mapping):
        return int(schema is not None)
    subschemas = (
        *schema.get("properties", {}).values(),
        schema.get("additionalProperties"),
        schema.get("items"),
    )
    return 1 + max(map(schema_depth, subschemas))


def find_violations(value: Column, schema: Column, depth: int) -> Column:
    """Return the violations in the first ``depth`` levels as a sorted array of strings like ``$.tags[1]: type``."""

    def validate_level(state: Column, _: Column) -> Column:
        violations = flatten(transform(state["nodes"], _node_violations))
        children = F.filter(
            flatten(transform(state["nodes"], _children)),
            lambda node: node["schema"].isNotNull(),
        )
        return struct(
            children.alias("nodes"), concat(state["found"], violations).alias("found")
        )

    initial = struct(array(_make_node(lit("$"), value, schema)), array()).cast(
        _TRAVERSAL_STATE_SCHEMA
    )
    return aggregate(
        array_repeat(lit(0), depth),
        initial,
        validate_level,
        lambda acc: array_sort(acc["found"]),
    )


def json_type(value: Column) -> Column:
    """Return the value's JSON type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_by_first_char = map_from_arrays(lit(list(types)), lit(list(types.values())))
    return coalesce(
        try_element_at(type_by_first_char, left(to_json(value), lit(1))), lit("number")
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_schema_keyword(node: Column, keyword: str, as_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", as_type)


def _members(node: Column) -> Column:
    return try_variant_get(node["value"], "$", "map<string, variant>")


def _elements(node: Column) -> Column:
    return try_variant_get(node["value"], "$", "array<variant>")


def _children(node: Column) -> Column:
    def to_member_node(entry: Column) -> Column:
        declared = try_element_at(
            _get_schema_keyword(node, "properties", "map<string, variant>"),
            entry["key"],
        )
        schema = coalesce(
            declared, _get_schema_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def to_element_node(value: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_schema_keyword(node, "items", "variant"),
        )

    return coalesce(
        transform(map_entries(_members(node)), to_member_node),
        transform(_elements(node), to_element_node),
        array(),
    )


def _node_violations(node: Column) -> Column:
    value = node["value"]
    value_type = json_type(node["value"])
    number = try_variant_get(value, "$", "double")
    types = coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        array(_get_schema_keyword(node, "type", "string")),
    )
    is_integer = (value_type == "number") & (number == rint(number))
    failures = {
        "not allowed": try_variant_get(node["schema"], "$", "boolean").eqNullSafe(
            False
        ),
        "type": ~exists(
            types,
            lambda expected: (expected == value_type)
            | ((expected == "integer") & is_integer),
        ),
        "enum": ~array_contains(
            transform(
                _get_schema_keyword(node, "enum", "array<variant>"), _to_canonical_json
            ),
            _to_canonical_json(value),
        ),
    }
    sizes = {
        "number": number,
        "string": length(try_variant_get(value, "$", "string")),
        "array": array_size(_elements(node)),
    }
    for type_name, (min_key, max_key) in _BOUND_KEYWORDS.items():
        failures[min_key] = when(
            _get_schema_keyword(node, min_key, "double") > sizes[type_name],
            value_type == type_name,
        )
        failures[max_key] = when(
            _get_schema_keyword(node, max_key, "double") < sizes[type_name],
            value_type == type_name,
        )

    errors = array(
        *(
            when(failed, concat(node["path"], lit(f": {name}")))
            for name, failed in failures.items()
        )
    )
    missing_keys = array_except(
        _get_schema_keyword(node, "required", "array<string>"), map_keys(_members(node))
    )
    required_errors = transform(
        missing_keys, lambda key: format_string("%s.%s: required", node["path"], key)
    )
    return concat(array_compact(errors), coalesce(required_errors, array()))


def _to_canonical_json(value: Column) -> Column:
    return to_json(value)
