"""Repair of conversations: every short pattern against all lists of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from sparkrec.llm.turn_repair import cheapest_edits, conversation_edits, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def by_trying_all(turns: str) -> tuple[int, str]:
    """The best list of edits among all that insert up to two turns at a place."""
    found = []

    def extend(at: int, cost: int, audit: str, roles: str, inserted: int) -> None:
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                extend(at, cost + 2, audit + "I", roles + role, inserted + 1)
        if at < len(turns):
            extend(at + 1, cost + 3, audit + "D", roles, 0)
            if turns[at] != "x":
                late = int(turns[at].isupper())
                extend(at + 1, cost + late, audit + "K", roles + turns[at].lower(), 0)
                for role in "ua":
                    extend(at + 1, cost + 2 + late, audit + "R", roles + role, 0)

    extend(0, 0, "", "", 0)
    return min(found)


def test_edits_match_all_lists_of_edits():
    patterns = ["".join(p) for n in range(4) for p in itertools.product("suaoxU", repeat=n)]
    patterns += ["".join(random.Random(n).choices("suaoxSUAO", k=4)) for n in range(60)]
    for pattern in patterns:
        assert cheapest_edits(pattern) == by_trying_all(pattern), pattern


def test_a_long_conversation_is_repaired():
    cost, audit = cheapest_edits("s" + "ua" * 1000 + "u")
    assert (cost, audit) == (2, "K" * 2002 + "I")


def test_faults_and_repaired_text(spark):
    # Made-up turns: a blank, a repeat, a cut-off text, a gap, an unknown role and null cells.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 1, "assistant", "Yes"), (1, 4, "user", " \n"),
        (2, None, None, None), (2, 3, "tool", "é!"), (3, 5, "system", "Be kind."), (3, 6, "user", "So?\t"), (3, 7, "assistant", "So."),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumnRenamed("text", "body")
    turns = turns.selectExpr("conv_id", "turn", "role", "body", "'clash' as audit", "1 as place")
    every = spark.createDataFrame([(n,) for n in (1, 2, 3, 4)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, every, text="body").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 1, 1, 1, 1, 7, "KKDD", sha("user:Hi.\nassistant:Yes")),
        2: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        3: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:So?\t\nassistant:So.")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_repaired_turns_have_their_roles(spark):
    # Made up: an answer without a question, in a conversation of many short turns.
    rows = [(7, 0, "assistant", "A.")] + [(8, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(3000)]
    turns = spark.createDataFrame(rows, TURNS)
    out = repaired_turns(turns, conversation_edits(turns)).orderBy("conv", "place").collect()
    assert [(r.role, r.text) for r in out if r.conv == 7] == [("user", ""), ("assistant", "A.")]
    assert [r.text for r in out if r.conv == 8] == [f"{n}." for n in range(3000)]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
