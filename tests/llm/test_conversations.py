import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from lapidary.llm import conversations
from lapidary.llm.conversations import Grammar, joined, repair_report, repaired_turns, solved

LEADS = {("0", "s"): "1", ("0", "u"): "2", ("1", "u"): "2", ("3", "u"): "2", ("2", "a"): "3"}


def cheapest(turns: list[tuple[str, bool, int]]) -> tuple[int, str]:
    """Cost and edits by plain recursion over the rest of the conversation; turns are (initial, lost, truncated)."""
    best = {s: (0, "") if s in "03" else (99, "") for s in "0123"}
    for turn in [None, *reversed(turns)]:
        now = {s: (999, "") for s in "0123"} if turn else dict(best)
        for _ in range(4):  # turns put in
            for s in "0123":
                ways = [now[s]]
                for role in "ua":
                    to = LEADS.get((s, role))
                    if to:
                        ways.append((now[to][0] + 2, "I" + now[to][1]))
                        if turn and not turn[1]:
                            ways.append((best[to][0] + 2 + turn[2], "R" + best[to][1]))
                if turn:
                    ways.append((best[s][0] + 3, "D" + best[s][1]))
                    to = LEADS.get((s, turn[0]))
                    if to and not turn[1]:
                        ways.append((best[to][0] + turn[2], "K" + best[to][1]))
                now[s] = min(ways)
        best = now
    return best["0"]


def symbol(turn: tuple[str, bool, int]) -> int:
    return conversations.LOST if turn[1] else "sua?".index(turn[0]) + 4 * turn[2]


def piece(turns, cut=False):
    return {"symbols": bytearray(map(symbol, turns)), "cut": cut, "first_initial": "?", "last_initial": "?"} | dict.fromkeys(conversations.COUNTS, 0)


def test_cheapest_edits_equal_plain_recursion():
    kinds = [(role, False, t) for role in "sua?" for t in (0, 1)] + [("u", True, 0)]
    dice = random.Random(7)
    cases = [list(c) for n in (1, 2, 3) for c in itertools.product(kinds, repeat=n)]
    cases += [dice.choices(kinds, k=dice.randrange(4, 40)) for _ in range(300)] + [[kinds[8]] * 50, [kinds[2], kinds[4]] * 40]
    for case, done in zip(cases, solved([piece(case) for case in cases])):
        found = joined([done])
        assert (found["cost"], found["audit"]) == cheapest(case), case


def test_a_conversation_cut_into_pieces_gives_the_same_edits():
    kinds, dice = [(role, lost, t) for role in "sua?" for lost in (False, True) for t in (0, 1)], random.Random(3)
    for _ in range(200):
        case = dice.choices(kinds, k=12)
        a, b = sorted(dice.sample(range(1, 12), 2))
        found = joined(solved([piece(case[:a]), piece(case[a:b], True), piece(case[b:], True)]))
        assert (found["cost"], found["audit"]) == cheapest(case)


def test_recurring_pairs_share_one_symbol():
    grammar = Grammar()
    grammar.compress([bytes([1, 2] * 512)] * 20)
    assert len(grammar.parts) < 40


# Chat turns made up for the test.
ROWS = [
    (1, 0, "user", "How are you?"), (1, 1, "assistant", "Fine."),
    (2, 0, "system", "Be brief."), (2, 2, "assistant", "Yes."), (2, 2, "assistant", "Yes."), (2, 5, "user", "And then"),
    (3, None, None, "odd."), (3, 7, "user", None), (3, 8, "", "\t"),
    (None, 1, "assistant", "Alone."),
]


def report(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r["conv_id"]: r for r in repair_report(df.withColumn("piece", F.lit(1)).withColumn("copies", F.lit("x"))).collect()}


def test_faults_and_repair_of_small_conversations(spark):
    found = report(spark, ROWS)
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"user:How are you?\nassistant:Fine.").hexdigest()
    assert found[2][1:8] == (3, 0, 1, 1, 2, 8, "KIKDD")
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:\nassistant:Yes.").hexdigest()
    assert found[3][1:8] == (0, 2, 0, 0, 2, 9, "DDD")
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[None][1:8] == (0, 0, 0, 0, 0, 2, "IK")


def test_repaired_turns(spark):
    df = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    rows = repaired_turns(df).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "system", "Be brief.", "K"), (1, "user", "", "I"), (2, "assistant", "Yes.", "K")]


@pytest.mark.parametrize("rows", [[], [(5, 1, "user", "Same.")] * 3000])
def test_empty_table_and_one_turn_repeated(spark, rows):
    found = report(spark, rows)
    assert not rows or found[5][1:7] == (0, 0, 2999, 0, 2999, 2999 * 3 + 2) and found[5]["audit"] == "K" + "D" * 2999 + "I"


def test_one_long_conversation_is_spread_over_tasks(spark):
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000)]
    found = report(spark, rows)[9]
    assert found[1:7] == (0, 0, 0, 0, 0, 0) and found["audit"] == "K" * 20_000
