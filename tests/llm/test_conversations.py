"""Conversation repair against a search through all edits."""

import hashlib
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverwise.llm import conversations
from coverwise.llm.conversations import Conversation, repair_report, repaired_conversations

# Chat turns in this file are made up for the tests.
ROLES = ["user", "assistant", "system", "tool", ""]
TEXTS = ["Fine.", "Cut of", "", " \n", "Really?  ", "No! "]
TURN = st.tuples(st.sampled_from(ROLES), st.sampled_from(TEXTS))


def faults(rows):
    found = []
    for at, (role, text) in enumerate(rows):
        solid = text.strip(" \t\n\r\x0b\x0c")
        found.append(1 if not solid else 2 if (role, text) in rows[:at] else 0 if solid[-1] in ".!?" else 3)
    return found


def cheapest(rows):
    """Least cost, then least audit, over all edits with up to two inserts at a place; and the lines they give."""
    marks, best = faults(rows), None
    choices = [["I" * n + edit for n in range(3) for edit in ("D" if mark in (1, 2) else "DKR")] for mark in marks]
    for edits in product(*choices, ["", "I", "II"]):
        cost, lines = 0, []
        for edit, (role, text), mark in zip(edits, [*rows, ("", "")], [*marks, 0]):
            for letter in edit:
                cost += {"I": 5, "D": 2, "K": 0, "R": 1}[letter] + (5 if mark == 3 and letter in "KR" else 0)
                if letter != "D":
                    other = "assistant" if lines and lines[-1][0] == "u" else "user"
                    lines.append((role if letter == "K" else other) + ":" + ("" if letter == "I" else text))
        if re.fullmatch("(s?(ua)+)?", "".join(line[:1] if line[0] != ":" else "-" for line in lines)):
            best = min(best or (cost, "".join(edits), lines), (cost, "".join(edits), lines))
    return best


def read(rows):
    conversation = Conversation("1")
    for turn, ((role, text), fault) in enumerate(zip(rows, faults(rows))):
        conversation.add(str(turn), role, text, fault)
    return conversation


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_edits_are_the_cheapest(rows):
    cost, audit, lines = cheapest(rows)
    (_, gaps, *counts, illegal, got_cost, got_audit, digest), = read(rows).report()
    assert (got_cost, got_audit, gaps) == (cost, audit, 0)
    assert digest == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert counts == [faults(rows).count(kind) for kind in (1, 2, 3)]
    assert illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_spilled_conversations_are_repaired_alike(monkeypatch):
    rows = [(ROLES[i * i % 5], f"Part {i}" + "." * (i % 7)) for i in range(3_000)]
    whole = list(read(rows).report())
    monkeypatch.setattr(conversations, "HELD_BYTES", 100)
    monkeypatch.setattr(conversations, "POINTER_ROWS", 7)
    assert list(read(rows).report()) == whole


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
            (2, 5, "user", "And then"), (2, 4, "user", None), (3, None, None, "Lost."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    rows += [(9, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(20_000)]  # spans many batches
    return spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, fault string")


def test_report(turns):
    got = {row.conv_id: row for row in repair_report(turns).collect()}
    assert got.keys() == {1, 2, 3, 9, None}
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (1, 1, 1, 2, "KKKD")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello.").hexdigest()
    assert (got[2].blank, got[2].truncated, got[2].audit, got[2].repaired_sha256) == (1, 1, "DD", hashlib.sha256(b"").hexdigest())
    assert (got[3].gaps, got[3].audit, got[None].audit) == (0, "D", "KK")
    assert (got[9].cost, got[9].audit) == (0, "K" * 20_000)
    assert repair_report(turns.limit(0)).count() == 0


def test_repaired_turns(turns):
    got = sorted((row.position, row.edit, row.role, row.text) for row in repaired_conversations(turns).where("conv_id = 1").collect())
    assert got == [(0, "K", "system", "Be brief."), (1, "K", "user", "Hi."), (2, "K", "assistant", "Hello.")]
    assert repaired_conversations(turns).where("conv_id = 9").count() == 20_000
