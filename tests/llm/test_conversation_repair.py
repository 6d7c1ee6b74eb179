"""Conversation repair against a plain search, one turn after the other, on made-up turns."""

from __future__ import annotations

import hashlib
import random

from epipanel.llm.conversation_repair import repair_plans, repair_report, repaired_turns, with_faults
from epipanel.llm.repair_grammar import SYMBOLS, repair_all

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(sequence):
    """Cost and edits by dynamic programming over whole edit strings."""
    def with_inserts(reached):
        for _ in range(4):
            for state, (cost, edits) in list(reached.items()):
                after = NEXT[state, "uuau"[state]]
                reached[after] = min(reached.get(after, (999, "")), (cost + 2, edits + "I"))
        return reached

    reached = with_inserts({0: (0, "")})
    for symbol in sequence:
        options = {}
        for state, (cost, edits) in reached.items():
            steps = [(state, 3, "D")]
            if symbol != "-":
                steps += [(NEXT[state, role], (0 if letter == "K" else 2) + symbol.isupper(), letter)
                          for letter, role in (("K", symbol.lower()), ("R", "u"), ("R", "a"))
                          if (state, role) in NEXT]
            for after, price, letter in steps:
                options.setdefault(after, []).append((cost + price, edits + letter))
        reached = with_inserts({state: min(found) for state, found in options.items()})
    return min(reached[state] for state in (0, 3) if state in reached)


def test_grammar_finds_the_cheapest_edits():
    draw = random.Random(1)
    sequences = ["".join(draw.choice(SYMBOLS) for _ in range(draw.randrange(12))) for _ in range(2000)]
    sequences += ["u" * 50, "ua" * 40, "a" * 33, "-" * 9, "".join(draw.choice("ua-") for _ in range(2000))]
    for sequence, repair in zip(sequences, repair_all(sequences)):
        assert (repair.cost, repair.audit) == cheapest(sequence), sequence


def test_faults_repairs_and_text(spark):
    # Made-up turns: null numbers, a repeated row, a null text, a null role, a null conv_id.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"),
            (1, 4, "user", "Hi."), (1, 5, "user", "Why?"), (1, 5, "user", "Why?"), (1, 6, "assistant", None),
            (2, None, "assistant", "First."), (2, 3, None, "Then!"), (None, 1, "user", "Lone.")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", place string")
    asked = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, asked).collect()}
    assert len(got) == 4
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (1, 1, 2, 1, 2)
    # One free edit each for what stays, 1 for the cut one, 3 for each that goes, 2 for the last answer.
    assert (first.cost, first.audit) == (1 + 9 + 2, "KKKDKDDI")
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello\nuser:Why?\nassistant:"
    assert first.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[2].cost, got[2].audit, got[2].illegal) == (4, "RR", 1)
    assert got[None].audit == "KI" and got[None].gaps == 0
    nothing = got[3]
    assert nothing.cost == 0 and nothing.audit == "" and nothing.repaired_sha256 == hashlib.sha256().hexdigest()


def test_repaired_turns_keep_texts_and_order(spark):
    turns = spark.createDataFrame([(1, n, "user", f"Line {n}.") for n in range(5000)], TURNS)
    faulty = with_faults(turns)
    got = repaired_turns(faulty, repair_plans(faulty)).collect()
    assert [r.step for r in got] == list(range(1, len(got) + 1))
    assert [r.role for r in got] == ["user", "assistant"] * (len(got) // 2)
    assert [r.text for r in got if r.text] == [f"Line {n}." for n in range(5000)]


def test_without_rows(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair_report(turns, turns.select("conv_id")).collect() == []
