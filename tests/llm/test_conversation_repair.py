"""Conversation repair against trying all edits, and in small blocks against whole conversations."""

import hashlib
import random
import re

import pytest

from eddy.llm import conversation_repair as cr


def all_edits(turns, most_inserts=3):
    """``(cost, audit, output)`` of every way to edit the turns into a good conversation."""
    out = []

    def go(at, cost, audit, made, inserts):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in made)):
            out.append((cost, audit, made))
        if inserts < most_inserts:
            for role in ("user", "assistant"):
                go(at, cost + 2, audit + "I", [*made, (role, "")], inserts + 1)
        if at < len(turns):
            turn = turns[at]
            go(at + 1, cost + 3, audit + "D", made, inserts)
            if turn.fault not in ("blank", "duplicate"):
                more = cost + (turn.fault == "truncated")
                if turn.role:
                    go(at + 1, more, audit + "K", [*made, (turn.role, turn.text)], inserts)
                for role in ("user", "assistant"):
                    go(at + 1, more + 2, audit + "R", [*made, (role, turn.text)], inserts)

    go(0, 0, "", [], 0)
    return min(out, key=lambda x: x[:2])


def repaired(turns):
    repair = cr.Repair()
    pieces = [p for t in turns for p in repair.add(t)] + list(repair.finish())
    return repair.cost, "".join(repair.audit), [(role, text) for edit, role, text in pieces if edit != "D"]


@pytest.mark.parametrize("block", [1, 2, 256])
def test_edits_are_the_cheapest_of_all(monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK", block)
    rng = random.Random(3)
    for _ in range(150):
        turns = [cr.Turn(rng.choice(["user", "assistant", "system", "tool", ""]), f"t{i}", rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                 for i in range(rng.randrange(5))]
        assert repaired(turns) == all_edits(turns), turns


def test_long_conversations_leave_memory_and_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(5)
    turns = [cr.Turn(rng.choice(["user", "assistant"]), f"t{i}", rng.choice(["", "", "truncated", "blank"])) for i in range(6000)]
    monkeypatch.setattr(cr, "BLOCK", 10 ** 9)
    whole = repaired(turns)
    monkeypatch.setattr(cr, "BLOCK", 100)
    repair, most, pieces = cr.Repair(), 0, []
    for turn in turns:
        pieces += repair.add(turn)
        most = max(most, len(repair.open))
    pieces += repair.finish()
    assert most < 300 and (repair.cost, "".join(repair.audit), [p[1:] for p in pieces if p[0] != "D"]) == whole


def test_report_and_turns_of_odd_rows(spark):
    """Conversations made up for the test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"), (1, 4, "assistant", "Hello"), (1, None, "user", "\t"),
            (2, None, None, None), (3, 5, "assistant", "Yes."), (4, 0, "user", "A?"), (4, 1, "user", "B.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string").repartition(4)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(df).collect()}
    assert got == {1: (2, 1, 1, 1, 2, 7, "DKKKD", sha("system:Be kind.\nuser:Hi!\nassistant:Hello")),
                   2: (0, 1, 0, 0, 0, 3, "D", sha("")),
                   3: (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:Yes.")),
                   4: (0, 0, 0, 0, 1, 2, "KR", sha("user:A?\nassistant:B."))}
    turns = sorted(map(tuple, cr.repaired_turns(df).where("conv_id = 3").collect()))
    assert turns == [(3, 0, "I", "user", ""), (3, 1, "K", "assistant", "Yes.")]
    filled = cr.with_empty_conversations(cr.repair_report(df), spark.createDataFrame([(3,), (8,)], "conv_id long")).collect()
    assert {r.conv_id: tuple(r)[1:] for r in filled}[8] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert cr.repair_report(df.limit(0)).collect() == cr.repaired_turns(df.limit(0)).collect() == []
