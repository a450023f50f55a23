"""Lossless parsing of untrusted JSON text.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing content, reformats numbers (``0.0004``
becomes ``4.0E-4``) and can't distinguish an array from a string containing one. It is therefore only used to
validate documents. Regexes then extract the *raw* values: substrings of the original text, with strings still quoted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    length,
    lit,
    regexp_extract_all,
    struct,
    substring,
    try_element_at,
    when,
    zip_with,
)

# Maximum nesting depth of arrays and objects in a document.
MAX_DEPTH = 128

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = '{"pumpledger:end-of-document":null}'

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = (
    rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|' * MAX_DEPTH
    + "(?!)"
    + r")*+[\]}]" * MAX_DEPTH
)
_VALUE = rf"{_STRING}|[\w.+-]++|{_NESTED}"
# Each match is anchored to the end of the previous one, so only top-level values are extracted.
_MEMBER = rf"\G(?:\A\s*+\{{|\s*+,)\s*+({_STRING})\s*+:\s*+({_VALUE})"
_ELEMENT = rf"\G(?:\A\[|\s*+,)\s*+({_VALUE})"


def is_json_value(column: str) -> Column:
    """Check that the named column contains exactly one complete JSON value of any type. Never null."""
    # The sentinel is the second and last array element only if the input is exactly one complete value.
    parsed = f"from_json(concat('[', {column}, ',{_END_SENTINEL}]'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return expr(f"slice({parsed}, 2, 2) <=> array('{_END_SENTINEL}')")


def is_json_object(column: str) -> Column:
    """Check that the named column contains exactly one JSON object, at most ``MAX_DEPTH`` deep. Never null."""
    return is_json_value(column) & col(column).rlike(rf"\A\s*+(?=\{{){_NESTED}\s*+\z")


def members(raw: Column) -> Column:
    """Return each ``key`` of a JSON object with its raw ``value``, in order. Non-objects have no members."""
    keys, values = (regexp_extract_all(raw, lit(_MEMBER), group) for group in (1, 2))
    return zip_with(
        keys,
        values,
        lambda key, value: struct(as_text(key).alias("key"), value.alias("value")),
    )


def elements(raw: Column) -> Column:
    """Return the raw elements of a JSON array, or null for any other value."""
    return when(raw.startswith("["), regexp_extract_all(raw, lit(_ELEMENT), 1))


def get_member(pairs: Column, key: str) -> Column:
    """Return the raw value of ``key`` from :func:`members`, or null. Duplicate keys resolve to the last value."""
    return try_element_at(F.filter(pairs, lambda pair: pair["key"] == key), lit(-1))[
        "value"
    ]


def as_text(raw: Column) -> Column:
    """Unquote and unescape a JSON string. JSON null becomes null, and other values are returned verbatim."""
    return (
        when(~raw.startswith('"'), when(raw != "null", raw))
        .when(
            raw.contains("\\"),
            from_json(concat(lit("["), raw, lit("]")), "array<string>")[0],
        )
        .otherwise(substring(raw, 2, length(raw) - 2))
    )


def json_type(raw: Column) -> Column:
    """Return the JSON type of a raw value."""
    return (
        when(raw == "null", "null")
        .when(raw.startswith('"'), "string")
        .when(raw.isin("true", "false"), "boolean")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .otherwise("number")
    )
