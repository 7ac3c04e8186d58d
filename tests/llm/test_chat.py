"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
import re
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from loanloom.llm.chat import (
    TOOL_CALLS_SCHEMA,
    format_conversations,
    sort_calls_topologically,
    link_tool_calls,
)
from loanloom.llm.json_schema import find_violations
from loanloom.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    collect_by_doc_id,
    get_executed_plan,
    with_conflicting_columns,
)

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {"type": "object", "properties": {"a": {"type": "integer"}}},
    "ping": {},
}


def call(call_id, *dependencies, name="ping", arguments=None) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "after": list(dependencies) or None,
    }


def make_tool_call_message(turn, *calls, text=None) -> tuple:
    return turn, "assistant", text, list(calls), None


def make_tool_result_message(turn, call_id, text="ok") -> tuple:
    return turn, "tool", text, None, call_id


def make_text_message(turn, text, role="user") -> tuple:
    return turn, role, text, None, None


def messages(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return create_small_dataframe(
        spark, Random(1).sample(rows, len(rows)), MESSAGE_SCHEMA
    ).coalesce(2)


def test_serialises_calls_and_results_as_canonical_json_in_dependency_order(spark):
    dependent_call = call(
        "2", "1", name="add", arguments='{ "z": {"y": 1.50, "x": [null]}, "a": 1 }'
    )
    turns = [
        make_text_message(0, 'a "quote"\né'),
        make_tool_call_message(1, dependent_call, call("1"), text="on it"),
        make_tool_result_message(2, "2", "3"),
        make_tool_result_message(3, "1"),
    ]
    messages_df = with_conflicting_columns(
        messages(spark, {1: turns * 2}), "place", "json", "key", "id", "problems"
    )
    (record,) = format_conversations(messages_df, TOOLS).collect()
    assert record.json == (
        '{"messages":[{"content":"a \\"quote\\"\\né","role":"user"},'
        '{"content":"on it","role":"assistant"},'
        '{"arguments":{},"call_id":"1","name":"ping","role":"assistant"},'
        '{"call_id":"1","content":"ok","name":"ping","role":"tool"},'
        '{"after":["1"],"arguments":{"a":1,"z":{"x":[null],"y":1.5}},"call_id":"2","name":"add","role":"assistant"},'
        '{"call_id":"2","content":"3","name":"add","role":"tool"}]}'
    )
    assert (
        record.part,
        record.n_events,
        record.n_calls,
        record.problems,
        record.valid,
    ) == (0, 6, 2, [], True)


def test_reports_every_validation_error_without_dropping_messages(cluster_like):
    tool_result = make_tool_result_message(9, "1")
    cases = {
        "": [
            make_tool_call_message(0, call("0")),
            make_tool_result_message(1, "0"),
            make_tool_call_message(2, call("1", "0", None), None),
            tool_result,
        ],
        "missing_turn": [make_text_message(None, None)],
        "missing_role": [make_text_message(0, "x" * 300_000, role=None)],
        "unknown_tool": [make_tool_call_message(0, call("1", name=None)), tool_result],
        "malformed_arguments": [
            make_tool_call_message(0, call("1", name="add", arguments='{"a": ')),
            tool_result,
        ],
        "invalid_arguments $.a: type": [
            make_tool_call_message(0, call("1", name="add", arguments='{"a": "1"}')),
            tool_result,
        ],
        "cyclic_dependency": [
            make_tool_call_message(0, call("1", "2"), call("2", "1")),
            tool_result,
            make_tool_result_message(9, "2"),
        ],
        "unmet_dependency": [
            make_tool_call_message(0, call("1", "2", "gone")),
            make_tool_call_message(1, call("2")),
            tool_result,
            make_tool_result_message(9, "2"),
        ],
        "duplicate_call_id": [
            make_tool_call_message(0, call("1")),
            make_tool_call_message(1, call("1")),
            tool_result,
        ],
        "unanswered_call": [make_tool_call_message(0, call("1"), call(None))],
        "orphan_result": [tool_result, make_tool_result_message(9, None)],
        "duplicate_result": [
            make_tool_call_message(0, call("1")),
            tool_result,
            make_tool_result_message(10, "1", "again"),
        ],
        "result_before_call": [make_tool_call_message(10, call("1")), tool_result],
    }
    records = sorted(
        format_conversations(
            messages(cluster_like, dict(enumerate(cases.values()))), TOOLS
        ).collect()
    )
    assert [",".join(record.problems) for record in records] == list(cases)
    expected_sizes = [
        sum(len(list(filter(None, turn[3] or [1]))) for turn in turns)
        for turns in cases.values()
    ]
    assert [
        len(json.loads(record.json)["messages"]) for record in records
    ] == expected_sizes
    assert '"raw_arguments":"{\\"a\\": "' in records[4].json


def test_splits_long_conversations_into_bounded_parts_even_with_tied_turns(
    cluster_like,
):
    ordered_turns = [make_text_message(turn, str(turn)) for turn in range(25)]
    tied_turns = [make_text_message(0, str(n)) for n in range(21)]
    messages_df = messages(
        cluster_like,
        {1: ordered_turns, None: tied_turns, 2: [make_text_message(0, "")]},
    )
    records = (
        format_conversations(messages_df, {}, most_events=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    expected_sizes = [
        (None, 10),
        (None, 10),
        (None, 1),
        (1, 10),
        (1, 10),
        (1, 5),
        (2, 1),
    ]
    assert [(record.conv_id, record.n_events) for record in records] == expected_sizes
    contents = [
        message["content"]
        for record in records
        for message in json.loads(record.json)["messages"]
    ]
    assert sorted(map(int, contents[:21])) == list(range(21)) and list(
        map(int, contents[21:46])
    ) == list(range(25))


def test_text_only_conversations_require_no_tool_columns_or_python_udfs(spark):
    text_only_df = messages(spark, {1: [make_text_message(0, "hello")]}).drop(
        "tool_calls", "tool_call_id"
    )
    events_df = link_tool_calls(text_only_df, TOOLS)
    assert [row.json for row in events_df.collect()] == [
        '{"content":"hello","role":"user"}'
    ]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(events_df))
    assert format_conversations(text_only_df.limit(0), TOOLS).collect() == []


def test_sorts_acyclic_calls_topologically(spark):
    rng = Random(2)
    graphs = [
        [call(str(i), *map(str, rng.sample(range(i), min(i, 2)))) for i in range(size)]
        for size in range(15)
    ]
    shuffled = [rng.sample(calls, len(calls)) for calls in graphs]
    df = create_small_dataframe(
        spark, enumerate(shuffled), f"doc_id long, calls {TOOL_CALLS_SCHEMA}"
    )
    for size, sorted_calls in enumerate(
        collect_by_doc_id(
            df.withColumn("calls", sort_calls_topologically(col("calls"))), "calls"
        )
    ):
        ids = [entry.call.id for entry in sorted_calls]
        assert len(set(ids)) == size and not any(entry.stuck for entry in sorted_calls)
        assert all(
            set(entry.call.after or ()) <= set(ids[:index])
            for index, entry in enumerate(sorted_calls)
        )


def test_validates_nested_values_against_json_schema(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "s": {
                "type": "string",
                "minLength": 1,
                "maxLength": 2,
                "pattern": "^[a-z]*$",
            },
            "e": {"enum": ["on", 1, None]},
            "l": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "object", "required": ["k"]},
            },
            "m": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"n": 5.0, "s": "ab", "e": null, "l": [{"k": 0}], "m": {"x": true}}': [],
        '{"n": null, "e": 1.0}': [],
        "[]": ["$: type"],
        '{"x": 1}': ["$.n: required", "$: additionalProperties"],
        '{"n": 0.5, "e": "1"}': ["$.n: type", "$.n: minimum", "$.e: enum"],
        '{"n": 6, "s": "ABC"}': ["$.n: maximum", "$.s: pattern", "$.s: maxLength"],
        '{"n": true, "s": null}': ["$.n: type", "$.s: type"],
        '{"n": 1, "l": [1, {}, {}]}': [
            "$.l: maxItems",
            "$.l[]: type",
            "$.l[].k: required",
        ],
        '{"n": 1, "m": {"x": 0}}': ["$.m.*: type"],
    }
    json_df = create_small_dataframe(
        spark, enumerate(cases), "doc_id long, json string"
    )
    validated_df = json_df.withColumn(
        "broken", find_violations(parse_json("json"), schema)
    )
    assert collect_by_doc_id(validated_df, "broken") == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("json"), {"properties": {"a": {"oneOf": []}}})
