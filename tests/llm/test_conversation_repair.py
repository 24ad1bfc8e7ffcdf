"""Repairs against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import random
import re

import pytest

from inflight.llm import conversation_repair
from inflight.llm.conversation_repair import edits, repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, turns int"


def least_audit(turns: str) -> tuple[int, str]:
    """The best of all edits, turn by turn, with at most three insertions in a row."""

    @functools.cache
    def rest(at: int, roles: str, inserted: int) -> tuple[int, str] | None:
        ways = []

        def add(cost, letter, tail):
            if tail:
                ways.append((cost + tail[0], letter + tail[1]))

        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            ways.append((0, ""))
        if at < len(turns):
            turn = turns[at]
            add(3, "D", rest(at + 1, roles, 0))
            if turn != "-":
                extra = turn.isupper()
                for role in "sua":
                    if role == turn.lower():
                        add(extra, "K", step(at + 1, roles, role, 0))
                    if role != "s":
                        add(2 + extra, "R", step(at + 1, roles, role, 0))
        if inserted < 3:
            for role in "ua":
                add(2, "I", step(at, roles, role, inserted + 1))
        return min(ways, default=None)

    def step(at, roles, role, inserted):
        # Only the last role and whether any pair is complete matter for what may follow.
        after = roles + role
        if not re.fullmatch("s?(ua)*u?", after):
            return None
        return rest(at, after if len(after) < 4 else after[:1].replace("u", "") + "ua" + ("u" if after[-1] == "u" else ""), inserted)

    return rest(0, "", 0)


@pytest.mark.parametrize("block", [2, 8, 32])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    cases = ["", "s", "u", "a", "sua", "S", "--", "uauaua", "sss", "x", "aaaa", "ssuu"]
    cases += ["".join(rng.choice("suuuaaaxSUAX-") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    for turns in cases:
        assert edits(turns) == least_audit(turns), turns


def test_long_conversations_take_linear_work():
    rng = random.Random(5)
    turns = "s" + "".join(rng.choice(["ua", "ua", "u", "uA", "-"]) for _ in range(20_000))
    cost, audit = edits(turns)
    assert 0 < cost < len(turns) and len(audit) - audit.count("I") == len(turns)


def test_faults_and_repaired_turns():
    turns = [(None, "system", "Be kind."), (1, "user", "Hi!"), (1, "user", "Hi!"), (4, "user", "and \n"), (5, None, None), (6, "tool", "Done.")]
    found = repair([{"turn": n, "role": role, "text": text} for n, role, text in turns])
    assert {k: found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 4,
    }
    assert (found["cost"], found["audit"]) == least_audit("su-U-x")
    assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in found["turns"]))


def test_tables(spark):
    rows = [
        (1, 2, "assistant", "Fine.", 0), (1, 1, "user", "How are you?", 0), (2, None, None, None, 0), (3, 1, "user", "", 0),
        (None, 1, "user", "No id.", 0), (4, 1, "user", "Again?", 0), (4, 1, "user", "Again?", 0),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[1].audit == "KK" and found[1].cost == 0 and [t.text for t in found[1].turns] == ["How are you?", "Fine."]
    assert found[2].audit == "D" and found[2].gaps == 0 and found[2].turns == []
    assert found[3].blank == 1 and found[4].duplicate == 1 and found[4].audit == least_audit("u-")[1]
    assert len(found) == 5
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
