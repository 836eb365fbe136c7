"""Conversation repair finds what a search through all edits finds.

All turns are made up for these tests.
"""

import random
import re
from itertools import product

import pytest

from citylens.llm.repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def all_repairs(turns: str, most_inserts: int = 3):
    """(cost, audit) of every way to repair the turns with few inserts, found by trying all."""
    edits = [["D"] if t == "x" else ["D", "K", "Ru", "Ra"] for t in turns]
    gaps = ["", *("".join(p) for n in range(1, most_inserts + 1) for p in product("ua", repeat=n))]
    for inserted in product(gaps, repeat=len(turns) + 1):
        if sum(map(len, inserted)) > most_inserts:
            continue
        for chosen in product(*edits):
            roles, audit, cost = inserted[0], "I" * len(inserted[0]), 3 * len(inserted[0])
            for turn, edit, more in zip(turns, chosen, inserted[1:]):
                stays = edit != "D"
                cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + (3 if stays and turn in "SUA=" else 0) + 3 * len(more)
                roles += (turn.lower().replace("=", "-") if edit == "K" else edit[1:]) + more
                audit += edit[0] + "I" * len(more)
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


@pytest.mark.parametrize("size", range(4))
def test_cheapest_edits_beat_all_others(size):
    rng = random.Random(size)
    for turns in {"".join(rng.choices("suaSUA-=x", k=size)) for _ in range(25)}:
        assert cheapest_edits(turns) == min(all_repairs(turns))[1], turns


def test_long_conversations_are_cut_without_a_change():
    turns = "s" + "ua" * 500 + "uaa" + "ua" * 500
    assert cheapest_edits(turns) == "K" * 1003 + "I" + "K" * 1001


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 1, "user", " \t"), (2, 2, "user", "No end"), (2, 5, None, "What now?"),
        (3, None, "assistant", "First!"), (3, 7, "user", "x" * 300_000 + "."),
        (4, 0, None, None), (None, 2, "user", "Who?"), (None, 4, "assistant", "I."),
    ]
    edits = repair_conversations(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    talks = {}
    for e in sorted(edits, key=lambda e: e["place"]):
        talks.setdefault(e["conv_id"], []).append((e["edit"], e["role"], len(e["text"])))
    assert talks[1] == [("K", "system", 8), ("K", "user", 6), ("D", "user", 6), ("K", "assistant", 4)]
    assert talks[4] == [("D", "", 0)]
    assert talks[None] == [("K", "user", 4), ("K", "assistant", 2)]
    assert talks[3] == [("I", "user", 0), ("K", "assistant", 6), ("K", "user", 300_001), ("I", "assistant", 0)]
    report = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(edits, repair_conversations(
        spark.createDataFrame([], SCHEMA)).schema)).collect()}
    two = report[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (2, 1, 0, 1, 3)
    assert two["cost"] == sum(e["cost"] for e in edits if e["conv_id"] == 2)
    assert (report[3]["gaps"], report[3]["illegal"], report[3]["audit"]) == (0, 0, "IKKI")


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
