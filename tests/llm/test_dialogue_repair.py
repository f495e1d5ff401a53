"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from sentimap.llm.dialogue_repair import RepairAutomaton, conversation_hashes, plan_repairs, repaired

SCHEMA = "conv_id long, turn long, role string, text string, word string"


def cheapest(word: str) -> tuple[int, str]:
    """Least cost and first audit over every edit that the grammar allows."""
    then = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(at: int, state: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(word) and state in ("", "a") else []
        steps = [(5, "I", at, r, inserted + 1) for r in then[state] if r != "s" and inserted < 4]
        if at < len(word):
            role, fault = word[at:at + 2]
            steps.append((2, "D", at + 2, state, 0))
            if fault in "-t":
                more = 5 * (fault == "t")
                steps += [(more, "K", at + 2, r, 0) for r in then[state] if r == role]
                steps += [(more + 1, "R", at + 2, r, 0) for r in then[state] if r != "s"]
        for cost, edit, *following in steps:
            after = rest(*following)
            ways.append((cost + after[0], edit + after[1]))
        return min(ways, default=(10**9, "~"))

    return rest(0, "", 0)


def test_edits_equal_a_search_over_all():
    draw, automaton = random.Random(6), RepairAutomaton()
    for _ in range(3000):
        word = "".join(draw.choice("suaua?") + draw.choice("----ttbd") for _ in range(draw.randint(0, 8)))
        assert automaton.edits(word) == cheapest(word), word


def test_endings_share_few_nodes():
    draw, automaton = random.Random(7), RepairAutomaton()
    for _ in range(200):
        automaton.edits("".join(draw.choice("sua?") + draw.choice("-tbd") for _ in range(300)))
    assert len(automaton._costs) < 50


def results(spark, rows):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    plans = plan_repairs(turns)
    out = repaired(turns, plans)
    texts = {}
    for r in sorted(out.collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(out).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    return {r.conv_id: tuple(r)[1:] for r in plans.collect()}, texts


def test_faults_and_repaired_rows(spark):
    plans, texts = results(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"),
        (2, 0, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "assistant", "So."),
        (3, 0, "assistant", "A."), (3, 1, "assistant", "B."),
        (4, None, None, None), (4, 2, "tool", "x"),
        (None, 1, "user", "no id."),
    ])
    assert plans[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert plans[2] == (3, 0, 1, 0, 1, 2, "KKDK")
    assert plans[3] == (0, 0, 0, 0, 1, 1, "RK")
    assert plans[4] == (0, 1, 0, 1, 1, 4, "DD")
    assert plans[None] == (0, 0, 0, 0, 0, 2, "D")
    assert texts == {1: ["user:Hi.", "assistant:Yes!"], 2: ["system:Be kind.", "user:Why?", "assistant:So."],
                     3: ["user:A.", "assistant:B."]}


def test_long_conversation_and_no_rows(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(20_000)]
    plans, texts = results(spark, rows)
    assert plans[1] == (0, 0, 0, 0, 0, 0, "K" * 20_000) and texts[1][-1] == "assistant:19999."
    assert results(spark, []) == ({}, {})
