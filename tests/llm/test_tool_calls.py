"""Tests for tool call formatting and validation. All chat turns and tool calls are synthetic."""

import json

import pytest

from afterbell.llm import json_values
from afterbell.llm.tool_calls import format_conversations
from afterbell.llm.tool_schemas import require_supported_schema, find_violations
from tests.llm.support import get_physical_plan, with_clashing_columns

MESSAGE_SCHEMA = """conv_id long, turn long, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def make_tool_call(call_id, x=1, name="add"):
    return call_id, name, json.dumps({"x": {"$result": x} if isinstance(x, str) else x})


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "", list(calls), None


def make_tool_message(conv_id, turn, call_id, text="2"):
    return conv_id, turn, "tool", text, None, call_id


def format_transcripts(spark, rows, **options):
    messages_df = with_clashing_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    return format_conversations(messages_df, TOOL_SCHEMAS, **options).orderBy(
        "conv_id", "part"
    )


def test_calls_are_ordered_and_followed_by_their_results_in_canonical_json(spark):
    rows = [
        (1, 0, "user", 'Add "é"\n', None, None),
        make_assistant_message(
            1, 1, make_tool_call("b", "a"), ("a", "add", '{ "y": 0.5, "x": 3.0 }')
        ),
        make_tool_message(1, 2, "b", "B"),
        (1, 3, "user", "Well?", None, None),
        make_tool_message(1, 4, "a", "A"),
    ]
    result = format_transcripts(spark, rows + rows[::-1])
    assert "ShuffledHashJoin" in get_physical_plan(result)
    (row,) = result.collect()
    assert (row.n_messages, row.n_calls, row.n_linked, row.problems, row.valid) == (
        5,
        2,
        2,
        [],
        True,
    )
    assert row.json == (
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"x":3,"y":0.5},"id":"a","name":"add"},{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"}'
        ']},{"content":"A","role":"tool","tool_call_id":"a"},{"content":"B","role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )


def test_reports_each_validation_error_without_dropping_messages(spark):
    cases = {
        "unknown_tool": [
            make_assistant_message(0, 0, make_tool_call("a", name="other")),
            make_tool_message(0, 1, "a"),
        ],
        "invalid_json": [
            make_assistant_message(1, 0, ("a", "add", "{")),
            make_tool_message(1, 1, "a"),
        ],
        "invalid_arguments: $.x type": [
            make_assistant_message(2, 0, make_tool_call("a", True)),
            make_tool_message(2, 1, "a"),
        ],
        "cycle": [
            make_assistant_message(
                3, 0, make_tool_call("a", "b"), make_tool_call("b", "a")
            ),
            make_tool_message(3, 1, "a"),
            make_tool_message(3, 1, "b"),
        ],
        "unresolved_reference": [
            *(
                make_assistant_message(4, 0, make_tool_call("a", "b")),
                make_tool_message(4, 1, "a"),
            ),
            *(
                make_assistant_message(4, 2, make_tool_call("b")),
                make_tool_message(4, 3, "b"),
            ),
        ],
        "duplicate_call": [
            make_assistant_message(5, 0, make_tool_call("a")),
            make_assistant_message(5, 1, make_tool_call("a")),
            make_tool_message(5, 2, "a"),
        ],
        "unanswered_call": [make_assistant_message(6, 0, make_tool_call("a"))],
        "orphan_result": [make_tool_message(7, 0, "a")],
        "duplicate_result": [
            make_assistant_message(8, 0, make_tool_call("a")),
            make_tool_message(8, 1, "a"),
            make_tool_message(8, 2, "a"),
        ],
        "missing_role": [(9, 0, None, "Hello", None, None)],
        "": [
            make_assistant_message(10, 0, make_tool_call("a")),
            make_tool_message(10, 1, "a"),
            make_assistant_message(10, 2, make_tool_call("b", "a")),
            make_tool_message(10, 3, "b"),
        ],
    }
    transcripts = format_transcripts(
        spark, [row for rows in cases.values() for row in rows]
    ).collect()
    assert [
        (",".join(row.problems), len(json.loads(row.json)["messages"]))
        for row in transcripts
    ] == [(problem, len(rows)) for problem, rows in cases.items()]


def test_splits_long_conversation_into_ordered_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        make_assistant_message(1, 0, make_tool_call("a")),
        *((1, turn, "user", str(turn), None, None) for turn in range(1, 250)),
    ]
    parts = format_transcripts(
        spark, [*rows, make_tool_message(1, 250, "a", "late")], part_messages=100
    ).collect()
    assert [(row.part, row.n_messages, row.valid) for row in parts] == [
        (0, 101, True),
        (1, 100, True),
        (2, 50, True),
    ]
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert contents == ["", "late", *map(str, range(1, 250))]


def test_handles_null_fields_and_empty_input(spark):
    long_text = "word " * 200_000
    rows = [
        (None,) * 6,
        make_assistant_message(None, 0, None, (None, None, None)),
        make_tool_message(None, 1, None, long_text),
    ]
    (row,) = format_transcripts(spark, rows).collect()
    assert row.problems == [
        "missing_role",
        "orphan_result",
        "unanswered_call",
        "unknown_tool",
    ]
    assert [message["content"] for message in json.loads(row.json)["messages"]] == [
        "",
        long_text,
        "",
    ]
    assert format_transcripts(spark, []).count() == 0


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 100_000, "{'a':1}"],
    ids=range(6),
)
def test_rejects_ambiguous_or_malformed_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (1, {"type": ["number", "null"], "minimum": 1, "maximum": 1}, []),
        (1.5, {"type": "integer"}, ["$ type"]),
        (True, {"enum": [1]}, ["$ enum"]),
        ("abc", {"maxLength": 2, "pattern": "^b"}, ["$ maxLength", "$ pattern"]),
        ([1, "x"], {"items": {"const": 1}, "minItems": 3}, ["$ minItems", "$[1] enum"]),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a required", "$.b not allowed"],
        ),
        (None, {"anyOf": [{"type": "string"}, {"type": "array"}]}, ["$ anyOf"]),
        ({"$result": "a"}, {"type": "string"}, []),
        (
            1,
            {"exclusiveMinimum": 1, "exclusiveMaximum": 1},
            ["$ exclusiveMinimum", "$ exclusiveMaximum"],
        ),
        ([0.3, 0.35], {"items": {"multipleOf": 0.1}}, ["$[1] multipleOf"]),
        ([[1, True], [1, 1]], {"items": {"uniqueItems": True}}, ["$[1] uniqueItems"]),
        (
            ["a", 1, 2],
            {"prefixItems": [{"type": "string"}, True], "items": False},
            ["$[2] not allowed"],
        ),
        (
            {},
            {"allOf": [{"minProperties": 1}, {"required": ["a"]}]},
            ["$ minProperties", "$.a required"],
        ),
        (
            [1, 1.5, "x"],
            {"items": {"oneOf": [{"type": "integer"}, {"type": "number"}]}},
            ["$[0] oneOf", "$[2] oneOf"],
        ),
        (
            [[1], [{"$result": "a"}]],
            {"items": {"not": {"items": {"const": 1}}}},
            ["$[0] not"],
        ),
        (2, {"const": 2, "enum": [1]}, ["$ enum"]),
        (
            ["up", "in"],
            {"items": {"$ref": "#/$defs/way"}, "$defs": {"way": {"enum": ["up"]}}},
            ["$[1] enum"],
        ),
        ([[[]], [1]], {"type": "array", "items": {"$ref": "#"}}, ["$[1][0] type"]),
        (1, {"$ref": "#"}, ["$ nested too deeply"]),
        (
            {"if": "x"},
            {"properties": {"if": {"format": "date", "description": "A day."}}},
            [],
        ),
    ],
)
def test_schema_keywords(value, schema, expected):
    require_supported_schema(schema)
    assert find_violations(value, schema) == expected


@pytest.mark.parametrize(
    ("rule", "message"),
    [
        ({"contains": {"const": 1}}, "contains"),
        ({"type": "int"}, "cannot use int"),
        ({"$ref": "#/$defs/absent"}, "no definition"),
        ({"items": [{"type": "string"}]}, "object or a boolean"),
    ],
)
def test_rejects_unsupported_schema_rules(spark, rule, message):
    with pytest.raises(ValueError, match=message):
        format_conversations(
            spark.createDataFrame([], MESSAGE_SCHEMA),
            {"add": {"properties": {"x": {"anyOf": [rule]}}}},
        )
