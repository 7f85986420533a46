"""Tool calls of chat records that are made up for the test."""

import json
import random

from payrisk.llm import tool_calls
from payrisk.llm.tool_calls import link_tool_calls

MESSAGES = "conv_id long, turn long, role string, text string"
TOOLS = "name string, parameters array<struct<name:string,type:string,required:boolean>>"


def asking(*calls):
    return json.dumps({"tool_calls": [dict(zip(("id", "name", "arguments"), c)) for c in calls]})


def answer(call_id, content):
    return json.dumps({"tool_call_id": call_id, "content": content})


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [
        (1, 0, "assistant", asking(("b", "f", {"y": "2", "x": "$a"}), ("a", "f", {"x": "hi"}))),
        (1, 1, "tool", answer("a", {"b": 1, "a": 2})), (1, 2, "tool", answer("a", "again")),
        (1, 3, "assistant", asking(("c", "g", {}), ("d", "f", {"x": "$e"}), ("e", "f", {"x": "$d"}), ("a", "f", {"x": "$a"}))),
        (1, 4, "tool", answer("a", "new")), (1, 5, "tool", answer("unknown", "lost")),
        (None, 0, "assistant", asking(("a", "f", {"x": ""}))), (None, 1, "tool", answer("a", "nowhere")),
        (2, 0, "assistant", None), (2, 1, "assistant", "no JSON"), (2, None, "assistant", asking((None, "f", [1]))),
        # Prices and quoted text look like references, but no call has such an id.
        (3, 0, "assistant", asking(("p", "f", {"x": "$5", "y": "$5"}), ("q", "f", {"x": 'say "$p', "$p": 1}))),
    ]
    tools = spark.createDataFrame([("f", [("x", "string", True), ("y", "integer", False)])], TOOLS)
    found = {(r.conv_id, r.turn, r.call_id): r for r in link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).collect()}
    assert {k: (r.step, r.n_results, r.errors) for k, r in found.items()} == {
        (1, 0, "a"): (0, 2, []), (1, 0, "b"): (1, 0, ["not integer: y"]), (1, 3, "c"): (0, 0, ["unknown tool"]),
        (1, 3, "d"): (None, 0, []), (1, 3, "e"): (None, 0, []), (1, 3, "a"): (1, 1, []), (None, 0, "a"): (0, 0, []),
        (2, None, None): (0, 0, ["arguments are no object"]), (3, 0, "p"): (0, 0, ["not integer: y"]),
        (3, 0, "q"): (0, 0, ["unknown $p"])}
    assert found[1, 0, "a"].json == '{"arguments":{"x":"hi"},"id":"a","name":"f","result":{"a":2,"b":1}}'
    assert json.loads(found[1, 3, "a"].json)["result"] == "new"


def test_repeated_ids_equal_a_search_of_all_earlier_turns(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "BLOCK_TURNS", 4)
    pick = random.Random(5)
    rows, last, expected = [], {}, {}
    for turn in range(40):
        name = pick.choice("abc")
        if pick.random() < 0.5:
            uses = pick.choice("abc")
            rows.append((1, turn, "assistant", asking((name, "f", {"x": f"${uses}"}))))
            expected[turn] = [0 if uses not in last else expected[last[uses]][0] + 1, 0]
            last[name] = turn
        else:
            rows.append((1, turn, "tool", answer(name, turn)))
            if name in last:
                expected[last[name]][1] += 1
    tools = spark.createDataFrame([("f", [("x", "string", True)])], TOOLS)
    found = link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).collect()
    assert {r.turn: [r.step, r.n_results] for r in found} == expected


def test_no_messages(spark):
    assert link_tool_calls(spark.createDataFrame([], MESSAGES), spark.createDataFrame([], TOOLS)).collect() == []
