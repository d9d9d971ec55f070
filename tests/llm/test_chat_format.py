"""Tool calls of a made-up chat: links, order, checks and canonical JSON."""

from __future__ import annotations

import json

from skyroute.llm.chat_format import canonical, link_tool_calls, problem

SCHEMA = '{"properties":{"q":{"type":"string"},"n":{"type":"integer"}},"required":["q"]}'
MESSAGES = [
    (1, 0, "user", "hi", None, None, None),
    (1, 1, "assistant", "", "b", "find", '{"n": 2, "q": {"$result": "a"}}'),
    (1, 2, "tool", "late", "a", None, None),
    (1, 3, "assistant", None, "a", "find", '{"q":"x"}'),
    (1, 4, "tool", "lost", "zz", None, None),
    (2, 0, "assistant", "", "a", "find", '{"q":{"$result":"b"}}'),
    (2, 1, "assistant", "", "b", "find", '{"q":{"$result":"a"}}'),
    (None, None, None, None, None, None, None),
    (3, 0, "assistant", "", None, "find", "no json"),
    (3, 1, "assistant", "", "c", "other", "{}"),
]
COLUMNS = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"


def test_links_order_and_problems(spark):
    tools = spark.createDataFrame([("find", SCHEMA)], "tool string, schema string")
    rows = link_tool_calls(spark.createDataFrame(MESSAGES, COLUMNS), tools).collect()
    got = {(r.conv_id, r.turn): r for r in rows}
    assert len(rows) == len(MESSAGES)
    assert (got[1, 3].depth, got[1, 1].depth, got[1, 2].after_turn) == (0, 1, 3)
    assert (got[1, 3].linked, got[1, 1].linked, got[1, 2].linked, got[1, 4].linked, got[1, 0].linked) == (True, False, True, False, None)
    assert got[1, 4].problem == "result without call" and got[2, 0].problem == got[2, 1].problem == "uses a result that never comes"
    assert got[3, 0].problem == "call without id" and got[3, 1].problem == "unknown tool" and got[1, 1].problem is None
    assert got[1, 1].message == '{"content":"","role":"assistant","tool_call":{"arguments":{"n":2,"q":{"$result":"a"}},"id":"b","name":"find"}}'
    assert link_tool_calls(spark.createDataFrame([], COLUMNS), tools).count() == 0


def test_order_puts_results_between_their_calls_and_users(spark):
    # A made-up chat, one without an id: calls use later results, in chains and in pairs; other calls stay where they are.
    use = lambda *ids: json.dumps({"q": [{"$result": i} for i in ids]})
    uses = {"a": ["e"], "b": ["a", "c"], "c": [], "d": ["b"], "e": ["f"], "f": [], "g": ["c"], "h": ["b", "g"]}
    rows = [(None, 2 * i, "assistant", "", call, "find", use(*uses[call])) for i, call in enumerate(uses)]
    rows += [(None, 2 * i + 1, "tool", "", call, None, None) for i, call in enumerate(uses)]
    rows += [(None, 30, "assistant", "", "x", "find", use("y")), (None, 31, "tool", "", "x", None, None), (None, 32, "assistant", "", "z", "find", use("x"))]
    tools = spark.createDataFrame([("find", '{"properties":{"q":{"type":["array","null"]}}}')], "tool string, schema string")
    found = link_tool_calls(spark.createDataFrame(rows, COLUMNS), tools).collect()
    order = sorted((r for r in found if r.depth is not None), key=lambda r: (r.after_turn, r.depth, r.is_result, r.turn))
    at = {(r.call_id, r.is_result): i for i, r in enumerate(order)}
    assert all(at[call, False] < at[call, True] for call in uses)
    assert all(at[used, True] < at[call, False] for call, those in uses.items() for used in those)
    assert {r.call_id for r in found if r.problem} == {"x", "z"}
    assert [r.after_turn for r in found if (r.call_id, r.is_result) == ("c", False)] == [4]


def test_nested_schemas():
    rules = json.dumps({"properties": {"mode": {"enum": ["fast", 1]}, "at": {"type": ["string", "null"]}, "to": {
        "type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}, "all": {"type": "array", "items": {"type": "number"}}}})
    good = {"mode": 1, "at": None, "to": {"x": 1}, "all": [1, 2.5, {"$result": "c"}]}
    assert problem(json.dumps(good), rules) is None
    for change, said in (({"mode": "slow"}, "mode is none of the allowed values"), ({"at": 3}, "at is no string or null"), ({"to": {}}, "missing to.x"),
                         ({"to": {"x": "1"}}, "to.x is no integer"), ({"to": {"x": 1, "y": 2}}, "unexpected to.y"), ({"all": [1, "2"]}, "all[1] is no number")):
        assert problem(json.dumps(good | change), rules) == said


def test_checks_and_canonical_form():
    assert problem('{"q":1}', SCHEMA) == "q is no string" and problem('{"q":"a","n":true}', SCHEMA) == "n is no integer"
    assert problem("{}", SCHEMA) == "missing q" and problem('{"q":"a","z":1}', SCHEMA) == "unexpected z" and problem("[1]", SCHEMA) == "arguments are no object"
    value = {"b": [1, {"z": None, "a": "é"}], "a": 1.5}
    assert canonical(value) == canonical(json.loads(canonical(value))) == '{"a":1.5,"b":[1,{"a":"é","z":null}]}'
