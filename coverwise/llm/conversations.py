"""Find faults in conversations and repair their structure with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Rows are dealt by conversation and sorted by turn; one pass
over them carries the cheapest ways to repair what was read so far, one for each state
that the repaired conversation can be in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Faults of a row; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# States of a repaired conversation: nothing yet, or the role of its last turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT_TURN = {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, KEEP, REROLE = "DKR"
COSTS = {DELETE: 2, KEEP: 0, REROLE: 1}
INSERT_COST, TRUNCATED_COST, MOST_INSERTS = 5, 5, 2
# Whatever follows, one state's repair can be turned into another's for at most this much:
# two turns inserted and one deleted.  Costlier repairs can't win any more.
FAR = INSERT_COST * MOST_INSERTS + COSTS[DELETE]
# All edits that one row can get, with the turns inserted before it.
EDITS = ["I" * n + edit for n in range(MOST_INSERTS + 1) for edit in "DKR"]

# Bytes of a conversation's rows and back pointers held in memory; the rest is spilled.
HELD_BYTES = 1 << 22
POINTER_ROWS = 1 << 16
BATCH_ROWS = 4_096
SPACES = " \t\n\r\x0b\x0c"

REPORT = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv string, position long, edit string, role string, text string"

Paths = tuple[tuple[int, int], ...]


@lru_cache(maxsize=None)
def extend(paths: Paths, initial: str, fault: int) -> tuple[Paths, int, bytes]:
    """Extend the cheapest repairs by one row.

    ``paths`` holds state and cost of each repair, those whose edits come first in
    ASCII order first.  No two of them are alike and none begins another, as all end in
    an edit of the same row; so that order decides between equal costs.  Returns the
    new paths, the cost taken off all of them and a byte for each state: the state
    before (in the low two bits) and the number of the row's edits.
    """
    best: dict[int, tuple] = {}
    for place, (state, cost) in enumerate(paths):
        before = state
        for inserts in range(MOST_INSERTS + 1):
            for edit in "DKR":
                if edit == DELETE:
                    after = before
                elif fault in (BLANK, DUPLICATE):
                    continue
                else:
                    after = AFTER.get(initial, {}).get(before) if edit == KEEP else NEXT_TURN[before]
                if after is None:
                    continue
                total = cost + inserts * INSERT_COST + COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                found = total, place, "I" * inserts + edit, state
                best[after] = min(found, best.get(after, found))
            before = NEXT_TURN[before]
    least = min(found[0] for found in best.values())
    order = sorted((found[1], found[2], state, found[0] - least) for state, found in best.items() if found[0] - least <= FAR)
    pointers = bytes(best[state][3] | EDITS.index(best[state][2]) << 2 if state in best else 0 for state in range(4))
    return tuple((state, cost) for _, _, state, cost in order), least, pointers


def finish(paths: Paths) -> tuple[int, int, int]:
    """State, number of turns to append, and further cost of the cheapest complete repair."""
    missing = {EMPTY: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
    cost, _, state = min((cost + missing[state] * INSERT_COST, place, state) for place, (state, cost) in enumerate(paths))
    return state, missing[state], cost


class Conversation:
    """The rows of one conversation, read in order.

    Rows and back pointers wait for the end of the conversation, which decides about
    them; a giant conversation's are spilled to a file of the task.
    """

    def __init__(self, key: str | None):
        self.key, self.paths, self.cost, self.rows = key, ((EMPTY, 0),), 0, 0
        self.faults, self.illegal, self.last = [0] * 4, 0, None
        self.turns, self.least, self.greatest, self.turn = 0, None, None, None
        self.pointers, self.texts = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: str | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.turn:
            self.turns, self.greatest = self.turns + 1, int(turn)
            self.least = self.greatest if self.least is None else self.least
        self.last, self.turn = initial, turn
        self.faults[fault] += 1
        self.rows += 1
        self.paths, cost, pointers = extend(self.paths, initial, fault)
        self.cost += cost
        self.pointers.write(pointers)
        for value in (role, text):
            data = value.encode("utf-8", "surrogatepass")
            self.texts.write(len(data).to_bytes(4, "little"))
            self.texts.write(data)

    def edits(self) -> tuple[bytearray, int, int]:
        """The edits of each row, the number of turns to append, and the cost of all."""
        state, appended, cost = finish(self.paths)
        chosen = bytearray()
        for end in range(self.rows, 0, -POINTER_ROWS):
            start = max(0, end - POINTER_ROWS)
            self.pointers.seek(4 * start)
            block = self.pointers.read(4 * (end - start))
            for at in range(len(block) - 4, -1, -4):
                pointer = block[at + state]
                chosen.append(pointer >> 2)
                state = pointer & 3
        chosen.reverse()
        return chosen, appended, self.cost + cost

    def _texts(self) -> Iterator[bytes]:
        self.texts.seek(0)
        for _ in range(2 * self.rows):
            yield self.texts.read(int.from_bytes(self.texts.read(4), "little"))

    def repaired(self, edits: bytearray, appended: int) -> Iterator[tuple[str, bytes, bytes]]:
        """Edit, role and text of each turn of the repaired conversation."""
        values, state = self._texts(), EMPTY
        for number in edits:
            role, text = next(values), next(values)
            for edit in EDITS[number]:
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    state = AFTER[role[:1].decode()][state]
                    yield edit, role, text
                    continue
                state = NEXT_TURN[state]
                yield edit, ROLES[state].encode(), b"" if edit == "I" else text
        for _ in range(appended):
            state = NEXT_TURN[state]
            yield "I", ROLES[state].encode(), b""

    def report(self) -> Iterator[tuple]:
        """One row of ``REPORT``."""
        edits, appended, cost = self.edits()
        digest, between = hashlib.sha256(), b""
        for _, role, text in self.repaired(edits, appended):
            digest.update(between + role + b":")
            digest.update(text)
            between = b"\n"
        gaps = self.greatest - self.least + 1 - self.turns if self.turns else 0
        yield (self.key, gaps, *self.faults[1:], self.illegal, cost, "".join(map(EDITS.__getitem__, edits)) + "I" * appended, digest.hexdigest())

    def repaired_turns(self) -> Iterator[tuple]:
        """Rows of ``TURNS``."""
        edits, appended, _ = self.edits()
        for position, (edit, role, text) in enumerate(self.repaired(edits, appended)):
            yield self.key, position, edit, role.decode("utf-8", "surrogatepass"), text.decode("utf-8", "surrogatepass")

    def close(self) -> None:
        self.pointers.close()
        self.texts.close()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Each conversation once its last row is read, however many batches it spans."""
    current = None
    for batch in batches:
        for key, *row in zip(*(batch[name] for name in ("conv", "turn", "role", "text", "fault"))):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = Conversation(key)
            current.add(*row)
    if current is not None:
        yield current


def _stream(rows: DataFrame, results, schema: str) -> DataFrame:
    def run(batches):
        held = []
        for conversation in _conversations(batches):
            for row in results(conversation):
                held.append(row)
                if len(held) >= BATCH_ROWS:
                    yield pd.DataFrame(held, columns=names)
                    held = []
            conversation.close()
        yield pd.DataFrame(held, columns=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInPandas(run, schema)


def _fault(text: Column, copy: Column) -> Column:
    ending = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return (F.when(ending == "", BLANK).when(copy > 1, DUPLICATE).when(ending.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))


def sorted_turns(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``conv, turn, role, text, fault`` dealt by conversation and sorted by turn, nulls first.

    Rows of one turn are sorted by role and text.  Copies within a conversation are
    found by a window over the same deal, so rows move between machines once.
    Conversations and turns are numbers as text: pandas has no whole numbers with gaps.
    """
    role, text = (F.coalesce(turns[name], F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(turns[conv_col].cast("string").alias("conv"), turns["turn"].cast("long").alias("turn"), role, text)
    dealt = rows.repartition("conv")
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    return (dealt.withColumn("fault", _fault(F.col("text"), copy)).sortWithinPartitions("conv", "turn", "role", "text")
            .select("conv", F.col("turn").cast("string").alias("turn"), "role", "text", "fault"))


def _with_key(results: DataFrame, turns: DataFrame, conv_col: str) -> DataFrame:
    return results.select(F.col("conv").cast(turns.schema[conv_col].dataType).alias(conv_col), *results.columns[1:])


def repair_report(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text, for each conversation.

    ``turns`` has ``turn, role, text`` and a column that names the conversation.

    - ``gaps``: turn numbers missing between the least and the greatest.
    - ``blank``, ``duplicate``, ``truncated``: rows whose first fault it is to hold no
      character but ASCII white space, to repeat role and text of an earlier row, or to
      end in none of ``.!?``.
    - ``illegal``: neighbours whose roles can't follow each other.
    - ``cost``, ``audit``: the cheapest edits, one letter each: Keep, Delete, Rerole
      (to user or assistant) or Insert (an empty turn).  Of equal cost, the first in
      ASCII order.  Blank and duplicate rows must go.
    - ``repaired_sha256``: of the repaired ``role:text`` lines.

    Null roles and texts count as empty ones; rows without a conversation form one
    together; an empty table gives an empty result.  A conversation is one task's work,
    in bounded memory.
    """
    return _with_key(_stream(sorted_turns(turns, conv_col), Conversation.report, REPORT), turns, conv_col)


def repaired_conversations(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The turns of every conversation after the edits that ``repair_report`` tells.

    ``position`` counts from 0; ``edit`` says how the turn came about.
    """
    return _with_key(_stream(sorted_turns(turns, conv_col), Conversation.repaired_turns, TURNS), turns, conv_col)
