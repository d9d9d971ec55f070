"""Tool calls of chats: linked to their results, ordered, checked and written as canonical JSON.

``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; a call also has
``call_id``, ``tool`` and ``arguments`` (JSON), a result (role ``tool``) the
``call_id`` it answers.  Arguments may use the result of another call of the
chat as ``{"$result": "<call_id>"}``.  ``tools`` has ``tool`` and ``schema``,
a JSON schema; its ``type``, ``enum``, ``properties``, ``required`` and ``items`` are
checked at every depth.  Messages without a ``conv_id`` count as one chat.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyroute.session import checkpoint_root

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
USES = r'"\$result"\s*:\s*"([^"]+)"'


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks and plain letters: equal values give equal strings."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is(value: object, kind: str) -> bool:
    return isinstance(value, KINDS.get(kind, object)) and not (isinstance(value, bool) and kind in ("integer", "number"))


def _mismatch(value: object, rules: dict, name: str) -> str | None:
    """Where a value breaks a JSON schema, or nothing.  A reference to a result fits everywhere."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = rules.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{name} is no {' or '.join(kinds)}"
    if "enum" in rules and canonical(value) not in map(canonical, rules["enum"]):
        return f"{name} is none of the allowed values"
    path = f"{name}." if name else ""
    if isinstance(value, dict) and (not name or "properties" in rules):
        known = rules.get("properties", {})
        wrong = [f"missing {path}{key}" for key in rules.get("required", []) if key not in value]
        wrong += [_mismatch(inner, known[key], path + key) if key in known else f"unexpected {path}{key}" for key, inner in sorted(value.items())]
        return next(filter(None, wrong), None)
    if isinstance(value, list) and isinstance(rules.get("items"), dict):
        return next(filter(None, (_mismatch(inner, rules["items"], f"{name}[{i}]") for i, inner in enumerate(value))), None)
    return None


def problem(arguments: str | None, schema: str | None) -> str | None:
    """What is wrong with a call's arguments, or nothing."""
    if schema is None:
        return "unknown tool"
    try:
        given = json.loads(arguments or "")
    except ValueError:
        return "arguments are no JSON"
    return _mismatch(given, json.loads(schema), "") if isinstance(given, dict) else "arguments are no object"


@F.arrow_udf(StringType())
def problems(arguments: pa.Array, schemas: pa.Array) -> pa.Array:
    return pa.array([problem(a.as_py(), s.as_py()) for a, s in zip(arguments, schemas, strict=True)], pa.string())


@F.arrow_udf(StringType())
def message_json(role: pa.Array, text: pa.Array, call: pa.Array, tool: pa.Array, arguments: pa.Array) -> pa.Array:
    out = []
    for who, said, call_id, name, given in zip(*(x.to_pylist() for x in (role, text, call, tool, arguments)), strict=True):
        message = {"role": who, "content": said}
        if name is not None:
            try:
                given = json.loads(given or "")
            except ValueError:
                pass  # reported as a problem; the message keeps the raw string
            message["tool_call"] = {"id": call_id, "name": name, "arguments": given}
        elif call_id is not None:
            message["tool_call_id"] = call_id
        out.append(canonical(message))
    return pa.array(out, pa.string())


def call_order(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Where the calls of a chat belong: ``after_turn`` and ``depth``, so that a call follows all results it uses.

    ``calls`` has chat, call_id, turn and arguments, ``results`` chat, call_id and turn.  Most
    calls only use results that came before them and stay at their turn, with depth 0.  Only
    calls that use a later result, and those that build on them, are moved, one link of their
    chains a round.  Calls that wait in a circle, or for a result that never comes, have no depth.
    """
    checkpoint_root(calls.sparkSession)
    key = ["chat", "call_id"]
    first = calls.groupBy(*key).agg(F.min("turn").alias("turn"))
    come = results.groupBy(*key).agg(F.min("turn").alias("result_turn")).join(first.withColumnRenamed("turn", "call_turn"), key)
    uses = (calls.select(*key, F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(USES), 1))).alias("used"))
            .distinct().join(first, key)
            .join(come.select("chat", F.col("call_id").alias("used"), "result_turn", "call_turn"), ["chat", "used"], "left").checkpoint())
    early = F.col("turn") <= F.greatest("result_turn", "call_turn")
    moving = uses.where(F.col("result_turn").isNull() | early).select(*key).distinct().checkpoint()
    moved = newly = moving
    while not newly.isEmpty():
        users = uses.join(newly.select("chat", F.col("call_id").alias("used")), ["chat", "used"], "left_semi").select(*key).distinct()
        newly = users.join(moved, key, "left_anti").checkpoint()
        moved = moved.unionByName(newly)
    at = lambda turn, depth: F.struct(turn.alias("after_turn"), depth.alias("depth"))
    start = at(F.col("turn"), F.lit(0))
    placed = first.join(moved, key, "left_anti").select(*key, start.alias("at"))
    if moving.isEmpty():
        return placed.select(*key, "at.*")
    waiting = uses.join(moved, key, "left_semi").checkpoint()
    settled = placed
    while not waiting.isEmpty():
        # a result stands behind its call, or at its own turn if that is later
        known = settled.select("chat", F.col("call_id").alias("used"), F.col("at").alias("call_at"))
        result_at = F.greatest("call_at", at(F.col("result_turn"), F.lit(0)))
        held = waiting.join(known, ["chat", "used"], "left").withColumn("ready", F.when(F.col("result_turn").isNotNull() & F.col("call_at").isNotNull(), result_at))
        ready = (held.groupBy(*key).agg(F.min("turn").alias("turn"), F.max("ready").alias("last"), F.bool_and(F.col("ready").isNotNull()).alias("all"))
                 .where("all").select(*key, F.greatest(start, at(F.col("last.after_turn"), F.col("last.depth") + 1)).alias("at")).checkpoint())
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        waiting = waiting.join(ready, key, "left_anti").checkpoint()
    stuck = waiting.select(*key, "turn").distinct().select(*key, at(F.col("turn"), F.lit(None).cast("int")).alias("at"))
    return settled.unionByName(stuck).select(*key, "at.*")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, with the order that puts results behind their calls and calls behind the results they use.

    ``after_turn``, ``depth``, ``is_result`` and ``turn`` sort a chat.  ``linked`` says whether a
    call has a result, or a result its call (null for other messages); ``problem`` names
    what is wrong, and ``message`` is the canonical JSON.  If a chat repeats a ``call_id``,
    its first call counts; repeated messages keep a row each.
    """
    key = ["chat", "call_id"]
    is_call, is_result = F.col("tool").isNotNull(), F.col("tool").isNull() & F.col("call_id").isNotNull()
    messages = messages.select(F.struct("conv_id").alias("chat"), "conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    calls, results = messages.where(is_call & F.col("call_id").isNotNull()), messages.where(is_result)
    order = call_order(calls, results).withColumnsRenamed({"after_turn": "call_turn", "depth": "call_depth"}).withColumn("called", F.lit(True))
    answered = results.select(*key).distinct().withColumn("answered", F.lit(True))
    rows = (messages.join(order, key, "left").join(answered, key, "left")
            .join(tools.dropDuplicates(["tool"]).select("tool", "schema"), "tool", "left"))
    wrong = F.when(is_call, F.coalesce(F.when(F.col("call_id").isNull(), "call without id"), problems("arguments", "schema"),
                                       F.when(F.col("call_depth").isNull(), "uses a result that never comes")))
    late = is_result & (F.col("turn") > F.col("call_turn"))
    return rows.select(
        "conv_id", "turn", F.when(late, F.col("turn")).otherwise(F.coalesce("call_turn", "turn")).alias("after_turn"),
        F.when(late, 0).when(is_call | is_result, F.col("call_depth")).alias("depth"), is_result.alias("is_result"), "role", "call_id",
        F.when(is_call, F.coalesce("answered", F.lit(False))).when(is_result, F.coalesce("called", F.lit(False))).alias("linked"),
        F.coalesce(wrong, F.when(is_result & F.col("called").isNull(), "result without call")).alias("problem"),
        message_json("role", "text", "call_id", "tool", "arguments").alias("message"))
