"""Conversation repair against a search of all edits. All chat turns here are made up for the test."""

import random
import re
from itertools import product

import numpy as np
import pytest

from tillwise.llm.conversation_repair import conversation_digests, repair_plans, repaired_turns
from tillwise.llm.repair_tables import repair_tables


def least_edits(turns):
    """Cheapest (cost, edits) over every choice of edits; ``turns`` are (initial, fault) pairs."""
    best = {("", ""): 0}  # (roles so far, edits so far): cost
    insert = lambda found: {(r + x, e + "I"): c + 5 for (r, e), c in found.items() for x in "ua"}
    widen = lambda found: found | insert(found) | insert(insert(found))
    legal = lambda found: {k: c for k, c in found.items() if re.fullmatch("s?(ua)*u?", k[0])}
    for initial, fault in turns:
        after = {}
        for (roles, edits), cost in legal(widen(best)).items():
            options = [("D", "", 2)]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [("K", initial or "?", extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
            for letter, role, price in options:
                key = roles + role, edits + letter
                after[key] = min(after.get(key, 99), cost + price)
        best = legal(after)
    return min((cost, edits) for (roles, edits), cost in legal(widen(best)).items() if re.fullmatch("(s?(ua)+)?", roles))


def test_block_tables_find_the_first_of_the_cheapest_repairs():
    faults = [None, "truncated"]
    names = [*product("suax", faults)]
    number = {(role, fault): "suax".index(role) + 4 * (fault is not None) for role, fault in names} | {("u", "blank"): 8}
    rng = random.Random(2)
    cases = [list(c) for n in range(3) for c in product(number, repeat=n)]
    cases += [[rng.choice(list(number)) for _ in range(rng.randint(3, 4))] for _ in range(40)]
    symbols = np.array([number[turn] for case in cases for turn in case])
    cost, edits = repair_tables().repair(symbols, np.cumsum([0] + [len(c) for c in cases]))
    assert list(zip(cost.tolist(), edits)) == [least_edits(c) for c in cases]


CHAT = [
    # a system turn, then one question and answer
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    # an answer is missing, a turn is blank, another repeated, numbers 3 and 4 are gone
    (2, 0, "user", "One."), (2, 1, "user", " \n"), (2, 2, "assistant", "Two."), (2, 5, "assistant", "Two."), (2, 6, "user", "And then."),
    # no numbers, no roles, no texts
    (3, None, None, "What?"), (3, None, "assistant", "cut of"), (4, None, "user", None), (4, 7, None, None),
    (None, 0, "user", "Lost."), (None, 1, "assistant", "Lost too."),
]


@pytest.fixture
def chat(spark):
    return spark.createDataFrame([(*row, i) for i, row in enumerate(CHAT)], "conv_id long, turn int, role string, text string, position int")


def test_plans_and_repaired_turns(chat):
    plans = repair_plans(chat)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 6, "KDKDD"), 3: (0, 0, 0, 1, 1, 4, "DD"),
                   4: (0, 2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repaired_turns(chat, plans)
    rows = sorted((tuple(r) for r in repaired.collect()), key=lambda r: (r[0] or 9, r[1]))
    assert rows == [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello!"),
                    (2, 1, "user", "One."), (2, 2, "assistant", "Two."), (None, 1, "user", "Lost."), (None, 2, "assistant", "Lost too.")]
    assert {r["conv_id"] for r in conversation_digests(repaired).collect()} == {1, 2, None}


def test_a_long_conversation_crosses_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(c, i, "user" if i % 2 else "assistant", f"Turn {i}.") for c in (1, 2, 3) for i in range(c * 40)]
        chat = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        plans = repair_plans(chat)
        assert {r["conv_id"]: r["audit"] for r in plans.collect()} == {c: "D" + "K" * (c * 40 - 2) + "D" for c in (1, 2, 3)}
        assert repaired_turns(chat, plans).count() == 6 * 40 - 6
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_an_empty_table_needs_no_repair(chat):
    plans = repair_plans(chat.limit(0))
    assert plans.collect() == [] and conversation_digests(repaired_turns(chat.limit(0), plans)).collect() == []
