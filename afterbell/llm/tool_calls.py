"""Format chat logs with tool calls as canonical JSON transcripts.

Calls are validated and topologically sorted within each message. Hash joins on conversation id and call id then
match each result to its call and resolve each reference, regardless of their position in the log. Long
conversations are numbered in slices and output in parts, so no conversation has to fit in a single task.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm import json_values
from afterbell.llm.documents import materialize
from afterbell.llm.expressions import text_or_empty
from afterbell.llm.tool_schemas import Schema, require_supported_schema, find_violations
from afterbell.operators.joins import null_safe_join
from afterbell.operators.ranking import with_position

_JOIN_KEYS = ["conv_id", "call_id"]
_VALIDATION_SCHEMA = "json string, problems array<string>, calls array<struct<call_id: string, needs: array<string>>>"
_VALIDATION_ARROW_TYPE = pa.struct(
    {
        "json": pa.string(),
        "problems": pa.list_(pa.string()),
        "calls": pa.list_(
            pa.struct({"call_id": pa.string(), "needs": pa.list_(pa.string())})
        ),
    }
)

Schemas = Mapping[str, Schema]


def format_conversations(
    messages: DataFrame, schemas: Schemas, part_messages: int = 512
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``n_linked``, ``problems``, ``valid`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``, ``name`` and JSON
    ``arguments``) and, for the ``tool`` role, the ``tool_call_id`` being answered. ``schemas`` maps each tool to its
    JSON Schema. An argument value of ``{"$result": id}`` declares a dependency on another call. In the transcript, a
    message's calls are in dependency order, and their results follow the message in the same order. Each part holds
    ``part_messages`` input messages, except that results always stay in the same part as their call. A schema with
    an unsupported constraint raises ValueError before any message is read.

    Invalid messages are kept and reported in ``problems``: missing_role, unknown_tool, invalid_json,
    invalid_arguments, cycle, unresolved_reference (no earlier call matches), duplicate_call, unanswered_call,
    orphan_result and duplicate_result. If calls or results share an id, only the first of each is linked.

    Rows are deduplicated. Null text is treated as empty and long text is not truncated. Null turns sort last, and
    ties are broken by a message digest. Rows with a null ``conv_id`` form one conversation, and null call ids are
    never linked. Empty input produces empty output. Other columns are ignored.
    """
    for schema in schemas.values():
        require_supported_schema(schema)
    order_by = [F.asc_nulls_last("turn"), "digest"]
    ordered = materialize(
        with_position(_validate_messages(messages, schemas), order_by, ["conv_id"])
    )
    calls = ordered.select(
        "conv_id", "position", F.posexplode("calls").alias("step", "call")
    )
    calls = calls.select("conv_id", "position", "step", "call.*")
    results = ordered.filter("is_result").select("conv_id", "position", "call_id")

    first_calls = (
        calls.dropna(subset="call_id")
        .groupBy(*_JOIN_KEYS)
        .agg(F.min(F.struct("position", "step")).alias("call"))
    )
    first_results = results.groupBy(*_JOIN_KEYS).agg(F.min("position").alias("answer"))
    links = materialize(_hash_join(first_calls, first_results))

    unresolved = _hash_join(
        calls.select("conv_id", "position", F.explode("needs").alias("call_id")), links
    )
    unresolved = unresolved.filter("call IS NULL OR call.position > position")
    call_problem_sql = """CASE WHEN call != struct(position, step) THEN 'duplicate_call'
        WHEN answer IS NULL THEN 'unanswered_call' END AS problem"""
    call_problems = (
        _hash_join(calls, links)
        .selectExpr("conv_id", "position", call_problem_sql)
        .filter("problem IS NOT NULL")
    )
    call_problems = call_problems.union(
        unresolved.selectExpr("conv_id", "position", "'unresolved_reference'")
    )

    result_problem_sql = "CASE WHEN call IS NULL THEN 'orphan_result' WHEN answer != position THEN 'duplicate_result' END"
    result_entries = _hash_join(ordered.filter("is_result"), links).withColumns(
        {
            "position": F.expr("if(answer = position, call.position, position)"),
            "step": F.expr("if(answer = position, call.step, NULL)"),
            "problems": F.concat("problems", F.array(F.expr(result_problem_sql))),
        }
    )
    entries = result_entries.unionByName(
        ordered.filter("NOT is_result"), allowMissingColumns=True
    )
    entries = entries.unionByName(
        call_problems.withColumn("problems", F.array("problem")),
        allowMissingColumns=True,
    )
    return _build_transcripts(entries, part_messages)


def _hash_join(left: DataFrame, right: DataFrame) -> DataFrame:
    return null_safe_join(left, right.hint("shuffle_hash"), _JOIN_KEYS, "left")


def _build_transcripts(entries: DataFrame, part_messages: int) -> DataFrame:
    entry = F.when(F.col("json").isNotNull(), F.struct("position", "step", "json"))
    parts = entries.groupBy(
        "conv_id", F.expr(f"int((position - 1) DIV {part_messages:d})").alias("part")
    ).agg(
        F.count("json").alias("n_messages"),
        F.coalesce(F.sum(F.array_size("calls")), F.lit(0)).alias("n_calls"),
        F.count("step").alias("n_linked"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.collect_list("problems"))))
        ).alias("problems"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    transcript = F.concat(
        F.lit('{"messages":['), F.array_join(F.col("entries.json"), ","), F.lit("]}")
    )
    return parts.withColumns(
        {"valid": F.size("problems") == 0, "json": transcript}
    ).drop("entries")


def _validate_messages(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Deduplicate messages and return each one's canonical JSON, validation problems and sorted calls."""

    def cast_call_fields(call: Column) -> Column:
        return F.struct(
            *(
                call[name].cast("string").alias(name)
                for name in ("id", "name", "arguments")
            )
        )

    @F.arrow_udf(_VALIDATION_SCHEMA)
    def validate(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_validate_message(schemas, **row) for row in rows.to_pylist()],
            _VALIDATION_ARROW_TYPE,
        )

    role = F.col("role").cast("string").alias("role")
    call_id = F.col("tool_call_id").cast("string").alias("call_id")
    calls = F.transform("tool_calls", cast_call_fields).alias("calls")
    message = F.struct(role, text_or_empty().alias("text"), calls, call_id)
    deduplicated = messages.select(
        "conv_id", "turn", message.alias("message")
    ).distinct()
    validated = deduplicated.select(
        "conv_id",
        "turn",
        F.md5(F.to_json("message")).alias("digest"),
        "message.call_id",
        F.col("message.role").eqNullSafe("tool").alias("is_result"),
        validate("message").alias("checked"),
    )
    return materialize(validated.select("*", "checked.*").drop("checked"))


def _validate_message(
    schemas: Schemas,
    role: str | None,
    text: str,
    calls: list | None,
    call_id: str | None,
) -> dict:
    message = {"role": role, "content": text}
    problems = [] if role else ["missing_role"]
    if role == "tool":
        message["tool_call_id"] = call_id
    calls = calls or []
    for call in calls:
        if call["name"] not in schemas:
            problems.append("unknown_tool")
        try:
            call["arguments"] = json_values.parse(call["arguments"] or "{}")
        except ValueError:
            problems.append("invalid_json")
            continue
        violations = find_violations(call["arguments"], schemas.get(call["name"], True))
        problems.extend(f"invalid_arguments: {violation}" for violation in violations)

    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [json_values.find_references(call["arguments"]) for call in calls]
    order = list(
        _topological_order(
            [
                [index_by_id[ref] for ref in refs if ref in index_by_id]
                for refs in dependencies
            ]
        )
    )
    if len(order) < len(calls):
        problems.append("cycle")
        order += sorted(set(range(len(calls))) - set(order))
    if calls:
        message["tool_calls"] = [calls[index] for index in order]
    external_refs = [
        {
            "call_id": calls[index]["id"],
            "needs": sorted(dependencies[index] - index_by_id.keys()),
        }
        for index in order
    ]
    return {
        "json": json_values.canonical(message),
        "problems": problems,
        "calls": external_refs,
    }


def _topological_order(dependencies: Sequence[Sequence[int]]) -> Iterator[int]:
    """Yield nodes in topological order, breaking ties by index. Nodes in or downstream of a cycle are omitted."""
    sorter = TopologicalSorter(dict(enumerate(dependencies)))
    ready = []
    with suppress(CycleError):
        sorter.prepare()
    while sorter.is_active():
        for node in sorter.get_ready():
            heapq.heappush(ready, node)
        node = heapq.heappop(ready)
        sorter.done(node)
        yield node
