"""Repair of the turn structure of conversations, at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted or inserted.  The
cheapest repair is a lightest derivation.  Its items say "this many turns are dealt
with, and the last role was this one"; an item and what can be done with the next
turn deduce the next item.  Items leave an agenda in the order of their cost and
audit text, so the first derivation of an item that leaves it is the lightest.

Conversations are cut into blocks of turns.  The same agenda finds the lightest way
through every block, and then through the blocks of a conversation, so no task needs
all turns of a long one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: White space that does not count as content.
SPACE = " \t\n\x0b\x0c\r"
#: Logarithm of the turns in a block, at most.
BLOCK_BITS = 9

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2
#: States name the role of the last turn; at the start there is none.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Ways to the end of a conversation from each state: cost and inserted turns.
END = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}

PASSAGES = "array<struct<enter:int,leave:int,cost:bigint,letters:string>>"
TURNS = "array<struct<old:int,role:string>>"
REPAIR = "struct<cost:bigint,audit:string,illegal:bigint,blocks:array<struct<block:bigint,enter:int,letters:string>>>"


class Derivation:
    """How an item was deduced, ordered by cost and, at equal cost, by place and audit text."""

    __slots__ = ("cost", "place", "state", "letters", "parent")

    def __init__(self, cost: int, place: int, state: int, letters: str = "", parent: Derivation | None = None):
        self.cost, self.place, self.state, self.letters, self.parent = cost, place, state, letters, parent

    def __lt__(self, other: Derivation) -> bool:
        if (self.cost, self.place) != (other.cost, other.place):
            return (self.cost, self.place) < (other.cost, other.place)
        less = False
        while self is not other:  # back to the last item they share; the earliest difference decides
            if self.letters != other.letters:
                less = self.letters < other.letters
            self, other = self.parent, other.parent
        return less

    def steps(self) -> list[Derivation]:
        found = [self]
        while found[-1].parent:
            found.append(found[-1].parent)
        return found[-2::-1]


def lightest(passages: list[dict[int, list[tuple[int, int, str]]]], enter: int, goals: int) -> list[Derivation]:
    """The lightest derivations of up to ``goals`` states behind all passages, cheapest first.

    ``passages[k][state]`` lists what can follow: the next state, the cost and the letters.
    """
    agenda, final, found = [Derivation(0, 0, enter)], set(), []
    while agenda and len(found) < goals:
        item = heappop(agenda)
        if (item.place, item.state) in final:
            continue
        final.add((item.place, item.state))
        if item.place == len(passages):
            found.append(item)
            continue
        for state, cost, letters in passages[item.place].get(item.state, ()):
            if (item.place + 1, state) not in final:
                heappush(agenda, Derivation(item.cost + cost, item.place + 1, state, letters, item))
    return found


def next_role(state: int) -> str:
    return "a" if state == USER else "u"


@lru_cache(None)
def turn_passages(initial: str, fault: str) -> dict[int, list[tuple[int, int, str]]]:
    """What can be done with one turn in each state, after up to two inserted turns.

    More insertions lead back to the same state.  Insertions before a deletion are left out:
    after it they cost the same and give an earlier audit text.
    """
    ways = {}
    for enter in range(4):
        ways[enter] = [(enter, DELETE, "D")]
        state, extra = enter, KEEP_TRUNCATED * (fault == "t")
        for inserted in range(3 * (fault not in "bd")):
            role, cost, before = next_role(state), INSERT * inserted + extra, "I" * inserted
            if initial == role or (initial == "s" and state == START):
                ways[enter].append((STATES[initial], cost, before + "K"))
            if initial != role:
                ways[enter].append((STATES[role], cost + REROLE, before + "R"))
            state = STATES[role]
    return ways


@lru_cache(100_000)
def block_passages(initials: str, faults: str) -> list[dict]:
    """The lightest way through a block of turns between every two states."""
    turns = [turn_passages(*turn) for turn in zip(initials, faults)]
    return [
        {"enter": enter, "leave": way.state, "cost": way.cost, "letters": "".join(s.letters for s in way.steps())}
        for enter in range(4)
        for way in lightest(turns, enter, 4)
    ]


def repair(blocks: list[dict]) -> dict:
    """The lightest way through the blocks of a conversation, from no turn to a sound end."""
    passages = []
    for block in blocks:
        passages.append({})
        for p in block["passages"]:
            passages[-1].setdefault(p["enter"], []).append((p["leave"], p["cost"], p["letters"]))
    passages.append({state: [(START, *end)] for state, end in END.items()})
    way = lightest(passages, START, 1)[0]
    steps = way.steps()
    letters = [s.letters for s in steps[:-1]]
    letters[-1] += steps[-1].letters
    initials = "".join(b["initials"] for b in blocks)
    return {
        "cost": way.cost,
        "audit": "".join(letters),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "blocks": [
            {"block": b["block"], "enter": s.parent.state, "letters": x} for b, s, x in zip(blocks, steps, letters)
        ],
    }


def repaired_turns(enter: int, letters: str, initials: str) -> list[dict]:
    """Turns that stay or are new: place of the old turn (from 1; 0: none) and the new role (null: the old one)."""
    turns, state, old = [], enter, 0
    for letter in letters:
        old += letter != "I"
        if letter == "D":
            continue
        role = initials[old - 1] if letter == "K" else next_role(state)
        state = STATES[role]
        new_role = None if letter == "K" else {"u": "user", "a": "assistant"}[role]
        turns.append({"old": 0 if letter == "I" else old, "role": new_role})
    return turns


def passages_of(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([block_passages(*b) for b in zip(initials, faults)], dtype=object)


def repair_of(blocks: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair(b) for b in blocks], columns=["cost", "audit", "illegal", "blocks"])


def turns_after(enter: pd.Series, letters: pd.Series, initials: pd.Series) -> pd.Series:
    return pd.Series([repaired_turns(*b) for b in zip(enter, letters, initials)], dtype=object)


@dataclass
class RepairedConversations:
    """``turns``: id, place (sorts the turns of a conversation), role, text.  ``report``: one row per conversation."""

    turns: DataFrame
    report: DataFrame


def text_fault(text: Column) -> Column:
    """Fault that a text alone shows: b(lank), t(runcated), or - for none."""
    content = F.rtrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    ended = F.right(content, F.lit(1)).isin(".", "!", "?")
    return F.when(content == "", "b").when(~ended, "t").otherwise("-")


def repair_conversations(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> RepairedConversations:
    """Repairs every conversation so that its roles read system (optional), user, assistant, user, assistant ...

    Keeping a turn costs nothing, a new role (user or assistant) 2, a deletion 3 and an inserted empty
    turn 2; a kept turn that does not end in ``.``, ``!`` or ``?`` costs 1 more.  Blank turns and later
    copies of a turn are always deleted.  ``audit`` holds the first letters of the edits in order; of
    equally cheap repairs the one with the least audit text is taken.

    Turns are ordered by number (null first), then role and text.  A null text is blank.  A null role
    is no role, so such a turn needs a new one.  Rows with a null id form one conversation, other
    columns are ignored, and an empty table gives empty results.  Copies are told by their MD5 checksum.

    The report counts missing turn numbers (``gaps``), turns by their first fault, and neighbours whose
    roles do not follow each other (``illegal``).
    """
    rows = conversations.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.col(role_col).alias("role"),
        F.col(text_col).alias("text"),
        F.md5(text_col).alias("digest"),
    )
    numbered = rows.withColumn("tie", F.row_number().over(Window.partitionBy("id", "turn").orderBy("role", "text")))
    marked = numbered.select(
        "id", "turn", "tie", "role", "digest", text_fault(F.col("text")).alias("fault")
    ).withColumn("copy", F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn", "tie")))
    initial = F.left("role", F.lit(1))
    order = ["id", "turn", "tie"]
    placed = marked.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*",
        F.monotonically_increasing_id().alias("at"),
        F.when(initial.isin(*STATES), initial).otherwise("-").alias("initial"),
    )
    mark = F.when((F.col("fault") != "b") & (F.col("copy") > 1), "d").otherwise(F.col("fault"))
    row = F.struct("at", "initial", mark.alias("fault"), "role", "digest")
    blocks = (
        placed.groupBy("id", F.shiftright("at", BLOCK_BITS).alias("block"))
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
            F.count_if((F.col("tie") == 1) & F.col("turn").isNotNull()).alias("turns"),
        )
        .select(
            "*", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults")
        )
        .checkpoint()
    )

    def marks(letter: str) -> Column:
        return F.sum(F.length("faults") - F.length(F.replace(F.col("faults"), F.lit(letter), F.lit(""))))

    ways = blocks.withColumn("passages", F.pandas_udf(passages_of, PASSAGES)("initials", "faults"))
    report = (
        ways.groupBy("id")
        .agg(
            F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
            marks("b").alias("blank"),
            marks("d").alias("duplicate"),
            marks("t").alias("truncated"),
            F.sort_array(F.collect_list(F.struct("block", "initials", "passages"))).alias("blocks"),
        )
        .withColumn("repair", F.pandas_udf(repair_of, REPAIR)("blocks"))
        .drop("blocks")
        .checkpoint()
    )
    edits = report.select("id", F.explode("repair.blocks").alias("edit")).select("id", "edit.*")
    same = edits["id"].eqNullSafe(blocks["id"]) & (edits["block"] == blocks["block"])
    repaired = (
        blocks.join(edits, same)
        .select(blocks["id"], blocks["block"], "rows", F.pandas_udf(turns_after, TURNS)("enter", "letters", "initials").alias("new"))
        .select("id", "block", "rows", F.posexplode("new").alias("n", "new"))
        .select(
            F.col("id").alias("conversation"),
            F.struct("block", "n").alias("place"),
            F.col("new.role").alias("new_role"),
            F.get("rows", F.col("new.old") - 1).alias("old"),
        )
    )
    texts = rows.dropDuplicates(["id", "role", "digest"])
    found = (
        F.col("conversation").eqNullSafe(F.col("id"))
        & F.col("old.role").eqNullSafe(F.col("role"))
        & (F.col("old.digest") == F.col("digest"))
    )
    turns = repaired.join(texts, found, "left").select(
        F.col("conversation").alias(id_col),
        "place",
        F.coalesce("new_role", "old.role").alias(role_col),
        F.coalesce("text", F.lit("")).alias(text_col),
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit"]
    return RepairedConversations(turns, report.select(F.col("id").alias(id_col), *counts))
