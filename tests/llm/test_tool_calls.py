"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json

import pytest

from pumpledger.llm.tool_calls import CALLS_SCHEMA, format_conversations
from tests.llm.support import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support.rows import make_df

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "any": {},
    "book": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": "string", "minLength": 2, "description": "Where to."},
            "nights": {"type": ["integer", "null"], "minimum": 1, "maximum": 30},
            "rooms": {
                "maxItems": 2,
                "items": {
                    "required": ["bed"],
                    "properties": {"bed": {"enum": ["twin", 2]}},
                },
            },
        },
    },
}


def make_tool_call(
    call_id: str | None,
    *depends_on: str,
    name: str | None = "any",
    arguments: str | None = "{}",
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(
    conv_id: int | None, turn: int, *calls: dict | None
) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id: int | None, turn: int, call_id: str | None) -> tuple:
    return conv_id, turn, "tool", f"from turn {turn}", None, call_id


def collect_formatted_conversations(spark, rows: list, **options) -> list:
    messages_df = with_colliding_columns(make_df(spark, MESSAGES_SCHEMA, rows))
    return (
        format_conversations(messages_df, TOOLS, **options)
        .orderBy("conv_id", "part", "piece")
        .collect()
    )


def extract_messages(rows: list) -> list[dict]:
    return [message for row in rows for message in json.loads(row.json)["messages"]]


def test_calls_and_results_are_serialized_as_canonical_json_in_dependency_order(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "a": true }'
    calls = (
        make_tool_call("d", "c", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "a"),
        make_tool_call("a", arguments=arguments),
    )
    rows = [
        (1, 0, "user", 'Say "hi"\n'),
        make_tool_call_message(1, 1, *calls),
        (1, 4, "assistant", "Done."),
    ]
    rows += [
        result(1, turn, call_id)
        for turn, call_id in ((2, "c"), (3, "d"), (5, "a"), (6, "b"))
    ]
    (conversation,) = collect_formatted_conversations(spark, rows[::-1] * 2)

    dependencies = {"b": ["a"], "c": ["a"], "d": ["b", "c"]}
    ordered_calls = [{"id": "a", "name": "any", "arguments": json.loads(arguments)}]
    ordered_calls += [
        {
            "id": call_id,
            "name": "any",
            "arguments": {},
            "depends_on": dependencies[call_id],
        }
        for call_id in dependencies
    ]
    result_turns = zip("abcd", (5, 6, 2, 3))
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "tool_calls": ordered_calls},
        *(
            {
                "role": "tool",
                "name": "any",
                "tool_call_id": call_id,
                "content": f"from turn {turn}",
            }
            for call_id, turn in result_turns
        ),
        {"role": "assistant", "content": "Done."},
    ]
    expected_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert conversation == (1, 0, 7, 4, [], True, expected_json, 0)


def test_invalid_references_are_reported_without_dropping_messages(spark):
    rows = [
        make_tool_call_message(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "gone", "e"),
            make_tool_call(None),
            None,
        ),
        *(
            result(1, turn, call_id)
            for turn, call_id in enumerate(["a", "b", "c", "c", "x", None], 1)
        ),
        make_tool_call_message(1, 7, make_tool_call("e", "c"), make_tool_call("a")),
        result(2, 0, "e"),
    ]
    first, second = collect_formatted_conversations(spark, rows)
    assert (first.n_messages, first.n_calls, first.valid, second.problems) == (
        8,
        6,
        False,
        ["e: result without call"],
    )
    assert first.problems == [
        "a: dependency cycle",
        "a: duplicate id",
        "b: dependency cycle",
        "c: duplicate result",
        "c: later dependency",
        "c: unknown dependency",
        "e: no result",
        "missing id",
        "result without call",
        "x: result without call",
    ]


def test_arguments_are_validated_recursively_against_tool_schema(spark):
    expected = {
        ("book", '{"city": "Ulm", "nights": 3.0, "rooms": [{"bed": 2}]}'): [],
        ("book", '{"city": "Ulm", "nights": null}'): [],
        ("book", '{"nights": 2.5, "pets": 1}'): [
            "$.city: required",
            "$.nights: type",
            "$.pets: not allowed",
        ],
        ("book", '{"city": "U", "nights": 31}'): [
            "$.city: minLength",
            "$.nights: maximum",
        ],
        ("book", '{"city": null, "nights": "0"}'): ["$.city: type", "$.nights: type"],
        ("book", '{"city": "Ulm", "rooms": [{"bed": "2"}, {}, 1]}'): [
            "$.rooms: maxItems",
            "$.rooms[0].bed: enum",
            "$.rooms[1].bed: required",
        ],
        ("book", "[]"): ["$: type"],
        **{
            ("book", arguments): ["malformed arguments"]
            for arguments in ('{"city": ', "{} {}", '{"a": 1, "a": 2}', "", None)
        },
        ("fly", "{}"): ["unknown tool"],
        (None, "{}"): ["unknown tool"],
    }
    rows = [
        make_tool_call_message(
            conv_id, 0, make_tool_call("a", name=name, arguments=arguments)
        )
        for conv_id, (name, arguments) in enumerate(expected)
    ]
    actual = collect_formatted_conversations(
        spark, rows + [result(conv_id, 1, "a") for conv_id in range(len(expected))]
    )
    assert [
        [problem.removeprefix("a: ") for problem in row.problems] for row in actual
    ] == list(expected.values())
    assert (
        json.loads(actual[7].json)["messages"][0]["tool_calls"][0]["arguments"]
        == '{"city": '
    )


def test_long_conversations_are_split_into_parts_and_null_keys_are_preserved(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1, None, None, None),
        make_tool_call_message(None, 3, make_tool_call("a")),
        result(None, 900, "a"),
    ]
    actual = collect_formatted_conversations(spark, rows, turns_per_part=4)
    assert [row[:3] for row in actual] == [
        (None, 0, 2),
        (1, None, 1),
        (1, 0, 4),
        (1, 1, 4),
        (1, 2, 3),
    ]
    assert [
        message.get("content")
        for row in actual[2:]
        for message in json.loads(row.json)["messages"]
    ] == EDGE_CASE_TEXTS
    assert all(row.valid for row in actual)


def test_skewed_turns_are_split_into_small_pieces_preserving_order(spark):
    rows = [
        (None, turn, "user", f"text {i}")
        for turn in (None, -1, 0, 1)
        for i in range(300)
    ]
    rows += [
        row
        for call_id in "abcdefgh"
        for row in (
            make_tool_call_message(None, 0, make_tool_call(call_id)),
            result(None, 1, call_id),
        )
    ]
    rows += [(1, 0, "user", "a"), (1, 1, "user", "b")]
    pieces = collect_formatted_conversations(spark, rows, rows_per_piece=50)
    assert extract_messages(pieces) == extract_messages(
        collect_formatted_conversations(spark, rows)
    )
    assert sum(row.n_messages for row in pieces) == len(rows)
    assert all(row.valid and row.n_messages < 80 for row in pieces)
    assert [(row.piece, row.n_messages) for row in pieces if row.conv_id == 1] == [
        (0, 2)
    ]


def test_results_are_grouped_with_their_call_and_exact_duplicates_are_removed(spark):
    rows = [
        make_tool_call_message(1, 0, make_tool_call("a")),
        *(result(1, turn, "a") for turn in range(10, 40)),
    ]
    for conv_id, repeats in ((2, 1), (3, 5)):
        rows += [
            make_tool_call_message(conv_id, 5, make_tool_call("a")),
            *[result(conv_id, 1, "a"), result(conv_id, 2, "a")] * repeats,
        ]
    actual = collect_formatted_conversations(spark, rows, turns_per_part=10)
    assert [row.n_messages for row in actual] == [31, 3, 3]
    assert [row.problems for row in actual] == [["a: duplicate result"]] * 3
    assert actual[1].json == actual[2].json


def test_skewed_results_follow_their_call_in_small_ordered_pieces(spark):
    rows = [
        (None, 0, "user", "before"),
        make_tool_call_message(None, 1, make_tool_call("b", "a"), make_tool_call("a")),
        (None, 2, "user", "after"),
    ]
    rows += [result(None, turn, "ab"[turn % 2]) for turn in range(-40, 160)]
    rows += [
        (None, turn, "tool", f"again {i}", None, "b")
        for turn in (None, 3)
        for i in range(100)
    ]
    pieces = collect_formatted_conversations(
        spark, rows, turns_per_part=10, rows_per_piece=20
    )
    messages = extract_messages(pieces)
    assert [message.get("tool_call_id") for message in messages] == [
        None,
        None,
        *"a" * 100,
        *"b" * 300,
        None,
    ]
    assert messages == extract_messages(collect_formatted_conversations(spark, rows))
    assert all(row.part == 0 and row.n_messages <= 45 for row in pieces)


def test_handles_missing_tool_columns_and_empty_input(spark):
    chat_df = make_df(
        spark,
        "conv_id long, turn long, role string, text string",
        [(1, 0, "user", "a"), (1, 0, "user", "b")],
    )
    assert [row.n_messages for row in format_conversations(chat_df, {}).collect()] == [
        2
    ]
    assert collect_formatted_conversations(spark, []) == []


def test_rejects_unsupported_json_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        format_conversations(
            make_df(spark, MESSAGES_SCHEMA, []), {"tool": {"items": {"oneOf": []}}}
        )
