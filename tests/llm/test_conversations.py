"""Conversation repair against a search of all repairs; the turns are made up for the test."""

import random
from functools import lru_cache

import pytest

from shopstream.llm import conversations
from shopstream.llm.conversations import repair_conversations

ROLE = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "-")
        seen.add((role, text))
    return found


def best_repair(turns):
    """Least cost, its least audit text and the turns it gives, by trying every edit everywhere."""
    found = faults(turns)

    @lru_cache(None)
    def rest(k, last, inserted):
        role = "a" if last == "u" else "u"
        ways = [(0, "", ())] if k == len(turns) and last in ("", "a") else []

        def add(cost, letter, turn, following):
            if following:
                ways.append((cost + following[0], letter + following[1], turn + following[2]))

        if inserted < 3:
            add(2, "I", ((ROLE[role], ""),), rest(k, role, inserted + 1))
        if k < len(turns):
            _, old, text = turns[k]
            add(3, "D", (), rest(k + 1, last, 0))
            if found[k] in "-t":
                extra, initial = int(found[k] == "t"), (old or "")[:1]
                if initial == role or (initial == "s" and not last):
                    add(extra, "K", ((old, text),), rest(k + 1, initial, 0))
                add(2 + extra, "R", ((ROLE[role], text),), rest(k + 1, role, 0))
        return min(ways, default=None)

    return rest(0, "", 0)


def check(spark, rows):
    schema = "conv_id long, turn long, role string, text string, place string, rows int"
    repaired = repair_conversations(spark.createDataFrame([(*r, "clash", 1) for r in rows], schema).repartition(5))
    turns = {}
    for r in sorted(repaired.turns.collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    report = {r.conv_id: r for r in repaired.report.collect()}
    by_id = {}
    for conv_id, *turn in rows:
        by_id.setdefault(conv_id, []).append(tuple(turn))
    assert set(report) == set(by_id)
    for conv_id, found in by_id.items():
        found.sort(key=lambda t: [(x is not None, x) for x in t])
        cost, audit, kept = best_repair(found)
        r = report[conv_id]
        assert (r.cost, r.audit, turns.get(conv_id, [])) == (cost, audit, list(kept)), found
        numbers = [t for t, _, _ in found if t is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [faults(found).count(f) for f in "bdt"]
        roles = [(role or "-")[:1] for _, role, _ in found]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


@pytest.mark.parametrize("bits", [1, 9])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    pick = random.Random(bits)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", None, "One more. ", "Well", "Right."]
    rows = [(0, 0, "user", "Fine?"), (0, 1, "assistant", "Fine."), (None, 3, "system", "Be kind."), (None, None, "tool", "7")]
    for conversation in range(1, 60):
        for turn in range(pick.randint(1, 9)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            number = pick.choice([turn, turn, turn, turn + 2, None])
            rows += [(conversation, number, role, pick.choice(texts))] * pick.choice([1, 1, 1, 2])
    check(spark, rows)


def test_long_conversation_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 4)
    roles = [("user", "assistant")[k % 2] if k % 17 else "system" for k in range(140)]
    check(spark, [(1, k, role, f"Turn {k}" + "." * (k % 13 > 0)) for k, role in enumerate(roles)])


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.turns.collect() == repaired.report.collect() == []
