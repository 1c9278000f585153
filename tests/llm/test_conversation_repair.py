"""Conversation audits against a plain programme over costs to go.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from keystone.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_audit(turns: str) -> tuple[int, str]:
    """Costs to the end for every turn and state, then the alphabetically first edit that keeps to them."""

    def with_insertions(costs):
        for _ in range(4):
            for (last, role), after in NEXT.items():
                if role != "s":
                    costs[last] = min(costs.get(last, 99), costs.get(after, 99) + 2)
        return costs

    def edits(turn, after):
        yield "D", "", 3
        for (last, role), new in NEXT.items():
            if last == after and turn != "d":
                if role == turn.lower():
                    yield "K", new, int(turn.isupper())
                if role != "s":
                    yield "R", new, 2 + turn.isupper()

    togo = [with_insertions({"": 0, "a": 0})]
    for turn in reversed(turns):
        rest = togo[0]
        togo.insert(0, with_insertions({
            q: min(cost + rest.get(q if e == "D" else new, 99) for e, new, cost in edits(turn, q)) for q in ("", "s", "u", "a")
        }))
    at, last, audit = 0, "", ""
    while at < len(turns) or togo[at][last]:
        options = [("I", new, 0, 2) for (q, role), new in NEXT.items() if q == last and role != "s"]
        if at < len(turns):
            options += [(e, last if e == "D" else new, 1, c) for e, new, c in edits(turns[at], last)]
        edit, last, step, _ = min(o for o in options if o[3] + togo[at + o[2]].get(o[1], 99) == togo[at][last])
        at, audit = at + step, audit + edit
    return togo[0][""], audit


def test_audits_are_cheapest_and_alphabetically_first():
    draw = random.Random(5)
    for _ in range(3_000):
        turns = "".join(draw.choice("suaxSUAXd") for _ in range(draw.randrange(14)))
        cost, edits = repair.cheapest_edits(turns)
        assert (cost, "".join(e for e, _ in edits)) == plain_audit(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(role for _, role in edits))


def test_equal_hashes_of_different_letters_are_told_apart():
    root = repair.Edit()
    a, b = repair.Edit("D", "", root), repair.Edit("K", "u", root)
    b.digest = a.digest
    assert not repair.same_letters(a, b) and repair.comes_first(a, b)


def test_repaired_turns(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Well"),
        (2, 5, "assistant", "Yes!"), (3, 1, "user", " \n"), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, place string")
    audits = {r["conv_id"]: tuple(r)[1:] for r in repair.audit_conversations(turns).collect()}
    assert audits == {
        1: (2, 1, 1, 1, 2, 7, "DKDK"), 2: (0, 0, 0, 0, 0, 2, "IK"), 3: (0, 1, 0, 0, 0, 3, "D"),
    }
    repaired = repair.repair_conversations(turns)
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines == {1: ["user:Hi.", "assistant:Well"], 2: ["user:", "assistant:Yes!"]}
    digests = dict(map(tuple, repair.digest_conversations(repaired).collect()))
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}
    assert repair.audit_conversations(turns.limit(0)).collect() == []
    assert repair.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversation(spark):
    cost, edits = repair.cheapest_edits("us" * 5_000)
    assert (cost, len(edits)) == (10_000, 10_000)
