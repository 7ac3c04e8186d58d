"""Conversations with tool use as canonical JSON records, with built-in functions only.

A message has `conv_id`, `turn`, `role` and `text`. It may have `tool_calls`, of the type `CALLS`, where `arguments` is
JSON and `after` lists the ids of the calls whose results a call needs. A message of the role `tool` is the result of
the call that its `tool_call_id` names. Tables without these two columns hold plain conversations.

Nothing is dropped for being faulty. Each fault is named among the `problems`:

- `missing_turn`, `missing_role`
- `unknown_tool`, `malformed_arguments`, and `invalid_arguments` with the rule that is broken
- `cyclic_dependency`, and `unmet_dependency` on a call that is missing or comes later
- `duplicate_call_id`, `unanswered_call`
- `orphan_result`, `duplicate_result`, `result_before_call`
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from loanloom.functions.expressions import aliased_columns
from loanloom.llm.json_schema import Schema, find_violations
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.ordered import OrderedGroups, sum_before
from loanloom.operators.relational import union_by_name

TOOL_CALLS_SCHEMA = (
    "array<struct<id: string, name: string, arguments: string, after: array<string>>>"
)


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], most_events: int = 512
) -> DataFrame:
    """One `json` record `{"messages": [...]}` per `conv_id`, with the events of `link_tool_calls` in their order.

    A conversation of more than `most_events` goes on in further records, numbered by `part`, so that no task holds a
    whole long one. A record also has `n_events`, `n_calls`, its distinct `problems`, and is `valid` if there are none.
    A null `conv_id` is a conversation like any other. Other columns are ignored, and no messages give no records.
    """
    events = materialize(link_tool_calls(messages, tools)).withColumn(
        "conversation", struct("conv_id")
    )
    long = materialize(
        events.groupBy("conversation")
        .count()
        .where(col("count") > most_events)
        .drop("count")
    )
    parted = lookup_join(events, long, "conversation", "left_anti").withColumn(
        "part", lit(0)
    )
    if not long.isEmpty():
        ordered = OrderedGroups.of(
            lookup_join(events, long, "conversation"), ["conv_id"], ["place", "json"]
        )
        numbered = ordered.look(earlier=sum_before("1")).rows()
        parted = parted.unionByName(
            numbered.select(
                *events.columns,
                *aliased_columns(part=f"int(earlier DIV {most_events})"),
            )
        )
    records = parted.groupBy("conv_id", "part").agg(
        *aliased_columns(
            n_events="count(*)",
            n_calls="count_if(kind = 'call')",
            problems="sort_array(array_distinct(flatten(collect_set(problems))))",
            json="""concat('{"messages":[', array_join(sort_array(collect_list((place, json))).json, ','), ']}')""",
        )
    )
    return records.withColumn("valid", size("problems") == 0)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One event for each text, call and result: its `conv_id`, `kind`, canonical `json`, `problems` and `place`.

    Sorted by `place`, a message's text is followed by its calls, each after those that it needs and otherwise as they
    were written, and every call by its result. `tools` has the JSON Schema of each tool's arguments. Canonical JSON has
    sorted keys at every depth, no white space, and no members for null fields of a message.

    Repeated rows count once. Messages of one turn are ordered by a hash of their content, and a null turn comes first.
    Of calls with one id the first gets the results. Null arguments are no arguments, and a null text is empty.
    """
    placed = materialize(_deduplicate_messages(messages))
    calls = _extract_tool_calls(placed)
    results = placed.where("role = 'tool'").withColumn("key", _key(col("tool_call_id")))
    # With one row per id on either side, the hash join has neither a hot key nor a product of repeated ids.
    first_calls = (
        calls.where("id IS NOT NULL")
        .groupBy("key")
        .agg(*aliased_columns(call="min((place, name))"))
    )
    first_results = (
        results.where("tool_call_id IS NOT NULL")
        .groupBy("key")
        .agg(*aliased_columns(answer="min(place)"))
    )
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "key", "full")
    )
    return union_by_name(
        [
            _build_text_events(placed),
            _build_call_events(calls, links, tools),
            _build_result_events(results, links),
        ]
    )


def sort_calls_topologically(calls: Column) -> Column:
    """The calls of one message in topological order (Kahn), each as a `call` and whether it is `stuck`.

    Step by step, all calls go next that wait for none of the others. Those that wait in or behind a cycle come last.
    """

    def state(ordered: Column, waiting: Column) -> Column:
        return struct(ordered.alias("ordered"), waiting.alias("waiting"))

    def release(old: Column, _: Column) -> Column:
        def blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["after"], old["waiting"]["id"]), lit(False)
            )

        free = F.filter(old["waiting"], lambda call: ~blocked(call))
        return state(concat(old["ordered"], free), F.filter(old["waiting"], blocked))

    def marked(some: Column, stuck: bool) -> Column:
        return transform(
            some, lambda call: struct(call.alias("call"), lit(stuck).alias("stuck"))
        )

    def finish(last: Column) -> Column:
        return concat(marked(last["ordered"], False), marked(last["waiting"], True))

    return aggregate(
        calls, state(array().cast(TOOL_CALLS_SCHEMA), calls), release, finish
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    absent = {
        name: lit(None)
        for name in ("tool_calls", "tool_call_id")
        if name not in messages.columns
    }
    typed = aliased_columns(
        role="string(role)",
        text="coalesce(string(text), '')",
        tool_calls=f"coalesce(array_compact(CAST(tool_calls AS {TOOL_CALLS_SCHEMA})), array())",
        tool_call_id="string(tool_call_id)",
    )
    place = "struct(turn, xxhash64(role, text, tool_calls, tool_call_id) AS message, 0 AS step)"
    problems = _collect_validation_errors(
        missing_turn="turn IS NULL", missing_role="role IS NULL"
    )
    distinct = messages.withColumns(absent).select("conv_id", "turn", *typed).distinct()
    return distinct.withColumns({"place": expr(place), "problems": problems})


def _extract_tool_calls(placed: DataFrame) -> DataFrame:
    """Calls take the odd steps of their message, and leave the step after each to its result."""
    numbered = posexplode(sort_calls_topologically(col("tool_calls"))).alias(
        "number", "entry"
    )
    return placed.select("conv_id", "place", "role", "problems", numbered).select(
        "conv_id",
        col("place").withField("step", 2 * col("number") + 1).alias("place"),
        "role",
        "problems",
        "entry.call.*",
        "entry.stuck",
        _key(col("entry.call.id")).alias("key"),
    )


def _build_text_events(placed: DataFrame) -> DataFrame:
    spoken = placed.where(
        "role IS DISTINCT FROM 'tool' AND (text != '' OR size(tool_calls) = 0)"
    )
    return _build_events(
        spoken, "text", _to_canonical_json(content=col("text"), role=col("role"))
    )


def _build_call_events(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    calls = calls.withColumn("at", struct("conv_id", "place"))
    needs = calls.where("NOT stuck").select(
        "at", "conv_id", explode(array_compact("after")).alias("needed")
    )
    needed = lookup_join(
        needs.withColumn("key", _key(col("needed"))), links, "key", "left"
    )
    unmet = (
        needed.where("call IS NULL OR call.place > at.place")
        .select("at", *aliased_columns(unmet="true"))
        .distinct()
    )
    linked = lookup_join(calls, links, "key", "left").join(unmet, "at", "left")

    parsed = linked.withColumn(
        "parsed", try_parse_json(coalesce("arguments", lit("{}")))
    )
    by_tool = (
        when(col("name") == name, find_violations(col("parsed"), schema))
        for name, schema in tools.items()
    )
    checked = parsed.withColumn(
        "broken", coalesce(*by_tool, lit(None).cast("array<string>"))
    )
    problems = _collect_validation_errors(
        unknown_tool="broken IS NULL",
        malformed_arguments="parsed IS NULL",
        cyclic_dependency="stuck",
        unmet_dependency="unmet",
        duplicate_call_id="call.place != place",
        unanswered_call="answer IS NULL",
    )
    invalid = expr(
        "transform(coalesce(broken, array()), rule -> concat('invalid_arguments ', rule))"
    )
    json = _to_canonical_json(
        after=expr("nullif(sort_array(array_distinct(array_compact(after))), array())"),
        arguments=col("parsed"),
        raw_arguments=expr("IF(parsed IS NULL, arguments, NULL)"),
        call_id=col("id"),
        name=col("name"),
        role=col("role"),
    )
    return _build_events(checked, "call", json, problems, invalid)


def _build_result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    problems = _collect_validation_errors(
        orphan_result="call IS NULL",
        duplicate_result="answer != place",
        result_before_call="turn < call.place.turn",
    )
    after_call = col("call.place").withField("step", col("call.place.step") + 1)
    linked = lookup_join(results, links, "key", "left")
    moved = linked.withColumns(
        {"faults": problems, "place": coalesce(after_call, "place")}
    )
    json = _to_canonical_json(
        call_id=col("tool_call_id"),
        content=col("text"),
        name=col("call.name"),
        role=col("role"),
    )
    return _build_events(moved, "result", json, col("faults"))


def _build_events(
    rows: DataFrame, kind: str, json: Column, *problems: Column
) -> DataFrame:
    all_problems = concat("problems", *problems).alias("problems")
    return rows.select(
        "conv_id", "place", lit(kind).alias("kind"), json.alias("json"), all_problems
    )


def _key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id"))


def _collect_validation_errors(**conditions: str) -> Column:
    return array_compact(
        array(*(when(expr(condition), name) for name, condition in conditions.items()))
    )


def _to_canonical_json(**members: Column) -> Column:
    return to_json(
        struct(*(members[name].alias(name) for name in sorted(members))),
        {"ignoreNullFields": "true"},
    )
