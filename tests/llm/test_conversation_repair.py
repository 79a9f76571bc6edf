"""Repairs of conversations; all turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

from contrail.llm.conversation_repair import CUT_OFF, DELETE, INSERT, REROLE, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def every_way(turns, most):
    """All edits of ``turns`` up to a cost that give a legal order, with what they cost."""
    ways = [("", 0, "", 0)]
    while ways:
        audit, cost, roles, at = ways.pop()
        if cost > most or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if at < len(turns):
            ways.append((audit + "D", cost + DELETE, roles, at + 1))
            if turns[at] != "-":
                more = CUT_OFF * turns[at].isupper()
                ways.append((audit + "K", cost + more, roles + turns[at].lower(), at + 1))
                ways += [(audit + "R", cost + REROLE + more, roles + role, at + 1) for role in "ua"]
        ways += [(audit + "I", cost + INSERT, roles + role, at) for role in "ua"]


def test_edits_are_the_first_of_the_cheapest():
    short = ["".join(turns) for size in range(4) for turns in product("suaUAx-", repeat=size)]
    random.seed(1)
    longer = ["".join(random.choices("suauaUA-", k=6)) for _ in range(60)]
    for turns in short + longer:
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == min(every_way(turns, cost)), turns


def test_a_very_long_conversation():
    assert cheapest_edits("s" + "ua" * 20_000 + "u") == (3, "K" * 40_002 + "I")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Good day! "), (1, 5, "assistant", "Yes?"), (1, 2, "assistant", "Good day! "),
        (2, None, None, "x."), (2, None, "user", None),
        (None, 1, "system", "Be brief"), (None, 2, "user", "É."), (None, 3, "assistant", "word " * 100_000 + "."),
    ]
    frame = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {row.conv_id: tuple(row)[1:] for row in repair_conversations(frame, ids).collect()}
    long = "word " * 100_000 + "."
    assert got == {
        1: (2, 0, 1, 0, 2, 7, "KKDIK", sha("user:Hello.\nassistant:Good day! \nuser:\nassistant:Yes?")),
        2: (0, 1, 0, 0, 1, 8, "DD", sha("")),
        None: (0, 0, 0, 1, 0, 3, "KKK", sha(f"system:Be brief\nuser:É.\nassistant:{long}")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert repair_conversations(frame.limit(0)).collect() == []
