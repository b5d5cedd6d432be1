"""Conversation repair against a search of all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from marketframe.llm.conversation_repair import SYMBOLS, cheapest_repairs, repair_conversations

GOOD = re.compile("(s?(ua)+)?")


def all_repairs(symbols: str):
    """Every way to edit a short sequence, with at most two turns put in at each place."""
    options = []
    for s in symbols:
        more = 5 * s.isupper()
        keep = s.lower() if s.lower() in "sua" else "?"
        options.append([(2, "D", "")] + ([] if s == "x" else [(more, "K", keep), (1 + more, "R", "u"), (1 + more, "R", "a")]))
    puts = [(5 * n, "I" * n, "".join(p)) for n in range(3) for p in itertools.product("ua", repeat=n)]
    for choice in itertools.product(*(x for o in options for x in (puts, o)), puts):
        if GOOD.fullmatch("".join(c[2] for c in choice)):
            yield sum(c[0] for c in choice), "".join(c[1] for c in choice)


def test_equals_the_best_of_all_edits():
    short = ["".join(s) for n in (1, 2) for s in itertools.product(SYMBOLS, repeat=n)]
    short += ["".join(random.Random(i).choices(SYMBOLS, k=3)) for i in range(25)]
    assert cheapest_repairs([s.encode() for s in short]) == [min(all_repairs(s)) for s in short]


def test_long_sequences_by_rules_and_one_by_one():
    rng = random.Random(5)
    long = ["".join(rng.choices("uaUAxs", [9, 9, 1, 1, 1, 1], k=n)) for n in (300, 2000)] + ["ua" * 1500, "u" * 999, "a"]
    together = cheapest_repairs([s.encode() for s in long])
    assert together == [cheapest_repairs([s.encode()])[0] for s in long]
    for s, (_, edits) in zip(long, together, strict=True):
        assert len(edits.replace("I", "")) == len(s)
    assert together[2] == (0, "K" * 3000)


def test_whole_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "What is rain?"), (1, 2, "assistant", "Water."),
        (2, 5, "user", "Hello."), (2, 9, "assistant", "Hi"), (2, 9, "assistant", "Hi"),
        (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "tool", "Me. \n"), (4, 1, "assistant", "So."), (4, 2, "user", "\t"),
    ]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:What is rain?\nassistant:Water.")),
        2: (3, 0, 1, 1, 1, 6, "DDD", sha("")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:Who?\nassistant:Me. \n")),
        4: (0, 1, 0, 0, 0, 4, "DD", sha("")),
    }


@pytest.mark.parametrize("rows", [0, 30_000])
def test_no_rows_and_one_long_conversation(spark, rows):
    turns = spark.range(rows).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    got = repair_conversations(turns).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in got] == [(7, 0, "K" * rows)][:rows]
