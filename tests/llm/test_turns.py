"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from ridelake.llm import turns

TURNS = "conv_id long, turn long, role string, text string, audit string, is_turn string"


def plain_alignment(initials: str, faults: bytes) -> tuple[int, str]:
    """The least (cost, edits) by trying every edit at every turn."""

    @cache
    def rest(turn: int, wanted: str, first: bool, inserts: int) -> tuple[int, str]:
        options = [(0, "")] if turn == len(initials) and wanted == "u" and inserts >= 0 else []

        def edit(cost, letter, *state):
            more = rest(*state)
            options.append((cost + more[0], letter + more[1]))

        other = "a" if wanted == "u" else "u"
        if turn < len(initials):
            edit(2, "D", turn + 1, wanted, first, min(inserts, 0))
        if inserts < 2:
            edit(5, "I", turn, other, False, max(inserts, 0) + 1)
        if turn < len(initials) and faults[turn] < turns.REPEATED:
            cut = 5 * (faults[turn] == turns.CUT)
            same = initials[turn] == wanted
            edit(cut + (not same), "K" if same else "R", turn + 1, other, False, 0)
            if first and initials[turn] == "s":
                # After a system turn at least one pair must follow: -1 says that none has yet.
                edit(cut, "K", turn + 1, "u", False, -1)
        return min(options, default=(10**9, ""))

    return rest(0, "u", True, 0)


@pytest.mark.parametrize("noise", [0.1, 0.5])
def test_alignments_are_the_cheapest(noise):
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 4, 5, 7, 12] * 40 + [90, 300]:
        initials = "".join(rng.choice("usax") if rng.random() < noise else "ua"[i % 2] for i in range(size))
        faults = bytes(rng.choice(range(4)) if rng.random() < noise else 0 for _ in range(size))
        assert turns.align(initials, faults) == plain_alignment(initials, faults)


def test_repaired_conversations(spark):
    # Conversations made up for the test.
    given = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
        2: [(0, "user", "One?"), (2, "user", "Two?"), (3, "assistant", "Yes!"), (3, "assistant", "Yes!")],
        3: [(None, "user", " \n"), (None, None, None), (5, "assistant", "cut off")],
        4: [(0, "system", "Alone.")],
        None: [(0, "user", "Who?"), (1, "assistant", "Me.")],
    }
    rows = [(conv, *turn, "own", "own") for conv, some in given.items() for turn in some]
    table = spark.createDataFrame(rows, TURNS)
    audits = turns.audit_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 1, 0, 2, 4, "DKKD"),
        3: (0, 2, 0, 1, 1, 6, "DDD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    mended = turns.repair_conversations(table, audits).collect()
    assert [(r.role, r.text) for r in mended if r.conv_id == 2] == [("user", "Two?"), ("assistant", "Yes!")]
    assert {r.conv_id for r in mended} == {1, 2, None}

    ids = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in turns.repair_report(table, ids).collect()}
    assert set(report) == {1, 2, 9, None}
    assert report[2].repaired_sha256 == hashlib.sha256(b"user:Two?\nassistant:Yes!").hexdigest()
    assert report[9].audit == "" and report[9].cost == 0 and report[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turns.repair_report(table.limit(0), ids.limit(0)).count() == 0


def test_repairs_are_sound_and_final(spark):
    """Mended conversations follow the pattern and need no further edits, but for inserted turns, which are blank."""
    rng = random.Random(5)
    rows = [
        (conv, turn, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No!", "cut", ""]) + " " * rng.randint(0, 3), "", "")
        for conv in range(60)
        for turn in range(rng.choice([1, 4, 9, 70]))
    ]
    table = spark.createDataFrame(rows, TURNS)
    mended = turns.repair_conversations(table, turns.audit_conversations(table)).collect()
    for conv in range(60):
        order = sorted((r.position, r.role[0]) for r in mended if r.conv_id == conv)
        assert re.fullmatch("(s?(ua)+)?", "".join(role for _, role in order))
