"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from leaguelake.llm import conversation_repair
from leaguelake.llm.edit_costs import cheapest_edits

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def best_of_all(symbols):
    """Least cost and, of equal ones, first edits: all suffixes from each last role are compared."""
    best = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for symbol in reversed(symbols):
        role, extra = symbol.lower(), 3 * symbol.isupper()

        def handled(last):
            found = [(4 + best[last][0], "D" + best[last][1])]
            if symbol != "-":
                found.append((3 + extra + best[NEXT[last]][0], "R" + best[NEXT[last]][1]))
                if (last, role) in LEGAL:
                    found.append((extra + best[role][0], "K" + best[role][1]))
            return min(found)

        after = {}
        for last in best:
            found, at = [], last
            for inserted in range(4):
                cost, edits = handled(at)
                found.append((3 * inserted + cost, "I" * inserted + edits))
                at = NEXT[at]
            after[last] = min(found)
        best = after
    return best[""]


def test_edits_are_the_cheapest_and_the_first_of_equal_ones(monkeypatch):
    monkeypatch.setattr("leaguelake.llm.edit_costs.SLICE", 5)
    rng = random.Random(4)
    for _ in range(3000):
        symbols = "".join(rng.choice("suaxSUAX-" + "ua" * rng.randint(0, 6)) * rng.choice([1, 1, 1, 4]) for _ in range(rng.randint(0, 9)))
        assert cheapest_edits(symbols) == best_of_all(symbols), symbols


TALKS = {
    1: [(0, "system", "Rules."), (1, "user", "Why?"), (2, "assistant", "So.")],
    2: [(0, "user", "Hello."), (3, "user", "Are you there?"), (4, "assistant", "Yes and"), (4, "assistant", "Yes and"), (9, "assistant", " \t")],
    3: [(None, None, None), (None, "tool", "x.")],
    4: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(60)],
    None: [(0, "assistant", "No number."), (1, "user", "é\n!")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(conv_id, *turn, "mine") for conv_id, talk in TALKS.items() for turn in talk]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)


def test_audits_and_repaired_turns(turns, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 2)
    audits = conversation_repair.audit(turns).cache()
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (6, 1, 1, 1, 3, 14, "KIKKDD"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 0, "K" * 60),
        None: (0, 0, 0, 0, 0, 6, "IKKI"),
    }
    repaired = {}
    for r in conversation_repair.repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for talk in repaired.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in talk))
    assert repaired[1] == [turn[1:] for turn in TALKS[1]] and 3 not in repaired
    assert repaired[None] == [("user", ""), ("assistant", "No number."), ("user", "é\n!"), ("assistant", "")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.repaired_digests(turns, audits).collect()}
    for conv_id in TALKS:
        text = "\n".join(f"{role}:{text}" for role, text in repaired.get(conv_id, []))
        assert digests[conv_id] == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns_give_no_conversations(turns):
    audits = conversation_repair.audit(turns.limit(0))
    assert audits.count() == conversation_repair.repaired_digests(turns.limit(0), audits).count() == 0
