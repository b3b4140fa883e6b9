"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant's; or it has no turns at all. Turns
are kept, given another role or deleted, and empty ones are inserted:

- keep: 0, or 1 if the text is truncated
- another role (user or assistant): 2, and 1 more if the text is truncated
- delete: 3; blank and repeated turns must go
- insert an empty turn of the user or the assistant: 2

Conversations are streamed in order through a dynamic program whose state is
four costs: what the best edits so far cost if the repaired turns end before
the first turn, after a system, a user or an assistant turn. Equal costs are
settled by the edits' initials, the smaller string first. The way back is one
byte for each state and turn; both it and the waiting turns move to a temporary
file if a conversation is very long.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of one conversation that are held in memory, and turns that are moved at a time.
HELD_BYTES = 16 << 20
BLOCK = 4_096

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: States: no turn yet, after a system, a user and an assistant turn. What each role leads to from each state:
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: A state that costs this much more than the best can't win: five buy any missing turns or a system turn's deletion.
HOPELESS = 9
#: Empty turns that complete a conversation from each state, and the tokens of a step (insertions come first).
ENDINGS = {0: "", 1: INSERT * 2, 2: INSERT, 3: ""}
TOKENS = [KEEP, REROLE, DELETE, INSERT + KEEP, INSERT + REROLE]

EDITS = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string, cost int"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _steps(state: int, role: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """Ways on from a state over one turn: cost, token, next state."""
    yield 3, DELETE, state
    if fault in ("blank", "duplicate"):
        return
    extra = int(fault == "truncated")
    inserted = next(NEXT[r][state] for r in "ua" if state in NEXT[r])
    for before, at, cost in (("", state, extra), (INSERT, inserted, 2 + extra)):
        if at in NEXT.get(role, {}):
            yield cost, before + KEEP, NEXT[role][at]
        for new in "ua":
            if at in NEXT[new]:
                yield cost + 2, before + REROLE, NEXT[new][at]


@lru_cache(maxsize=100_000)
def _advance(costs: tuple, ranks: tuple, role: str, fault: str | None) -> tuple[tuple, tuple, bytes]:
    """Move over one turn.

    ``costs`` are relative to the cheapest state (None: out of reach), and
    ``ranks`` order the states by the initials of their edits. No state's
    initials begin with another's, as each ends with the edit of the same turn,
    so ranks and tokens settle every comparison. Returns the new costs and ranks,
    and for each state the way back to it.
    """
    best: dict[int, tuple] = {}
    for state, cost in enumerate(costs):
        if cost is not None:
            for more, token, to in _steps(state, role, fault):
                way = (cost + more, ranks[state], token, state)
                best[to] = min(best.get(to, way), way)
    least = min(way[0] for way in best.values())
    best = {to: way for to, way in best.items() if way[0] - least < HOPELESS}
    order = sorted(best, key=lambda to: best[to][1:3])
    back = bytes(TOKENS.index(best[s][2]) * 4 + best[s][3] if s in best else 0 for s in range(4))
    return (tuple(best[s][0] - least if s in best else None for s in range(4)),
            tuple(order.index(s) if s in best else None for s in range(4)), back)


class _Conversation:
    """Turns of one conversation and the state of its repair."""

    def __init__(self, conv_id):
        self.conv_id, self.costs, self.ranks = conv_id, (0, None, None, None), (0, None, None, None)
        self.turns, self.back, self.held, self.moved = [], bytearray(), 0, 0
        self.turn_file = self.back_file = None

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        self.costs, self.ranks, back = _advance(self.costs, self.ranks, role[:1] if role[:1] in "sua" else "", fault)
        self.back += back
        self.turns.append((turn, role, text, fault))
        self.held += len(text) + 100
        if self.held > HELD_BYTES:
            self._move()

    def _move(self) -> None:
        if self.turn_file is None:
            self.turn_file, self.back_file = tempfile.TemporaryFile(), tempfile.TemporaryFile()
        for start in range(0, len(self.turns), BLOCK):
            pickle.dump(self.turns[start:start + BLOCK], self.turn_file)
        self.back_file.write(self.back)
        self.moved += len(self.turns)
        self.turns, self.back, self.held = [], bytearray(), 0

    def _trace(self, state: int) -> None:
        """Replace each turn's way back, from the last turn to the first, by the token chosen for it."""
        def walk(back: bytearray, state: int) -> int:
            for at in range(len(back) - 4, -1, -4):
                step = back[at + state]
                back[at], state = step >> 2, step & 3
            return state
        state = walk(self.back, state)
        for end in range(self.moved, 0, -BLOCK):
            start = max(0, end - BLOCK)
            self.back_file.seek(4 * start)
            part = bytearray(self.back_file.read(4 * (end - start)))
            state = walk(part, state)
            self.back_file.seek(4 * start)
            self.back_file.write(part)

    def _chosen(self) -> Iterator[tuple[tuple, str]]:
        """Every turn in order with its token."""
        if self.moved:
            self.turn_file.seek(0)
            self.back_file.seek(0)
            left = self.moved
            while left:
                turns = pickle.load(self.turn_file)
                yield from zip(turns, map(TOKENS.__getitem__, self.back_file.read(4 * len(turns))[::4]))
                left -= len(turns)
        yield from zip(self.turns, map(TOKENS.__getitem__, self.back[::4]))

    def edits(self) -> Iterator[tuple]:
        """The cheapest edits in order, one row of ``EDITS`` each."""
        ends = [(cost + 2 * len(ENDINGS[s]), self.ranks[s], s) for s, cost in enumerate(self.costs) if cost is not None]
        last = min(ends)[2]
        self._trace(last)
        role = lambda state: "assistant" if state == 2 else "user"
        state = 0

        def inserted():
            nonlocal state
            row = (self.conv_id, None, None, None, None, INSERT, role(state), 2)
            state = 3 if state == 2 else 2
            return row
        for (turn, old, text, fault), token in self._chosen():
            if token[0] == INSERT:
                yield inserted()
            edit, new = token[-1], None
            if edit != DELETE:
                new = old if edit == KEEP else role(state)
                state = NEXT[new[0]][state]
            cost = 3 if edit == DELETE else 2 * (edit == REROLE) + (fault == "truncated")
            yield self.conv_id, turn, old, text, fault, edit, new, cost
        for _ in ENDINGS[last]:
            yield inserted()


def _edits(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Edits of all conversations of a task, whose turns arrive in order; the open one is carried from frame to frame."""
    current = None
    for frame in frames:
        columns = [frame[c].tolist() for c in ("known", "conv_id", "turn", "role", "text", "fault")]
        for known, conv_id, turn, role, text, fault in zip(*columns):
            conv_id = conv_id if known else None
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield from current.edits()
                current = _Conversation(conv_id)
            current.add(int(turn) if turn else None, role, text, fault or None)
    if current is not None:
        yield from current.edits()


def _framed(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as data frames of a bounded size."""
    names, waiting, size = [field.split(" ")[0] for field in schema.split(", ")], [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size > HELD_BYTES // 4:
            yield pd.DataFrame(waiting, columns=names, dtype=object)
            waiting, size = [], 0
    yield pd.DataFrame(waiting, columns=names, dtype=object)


class _Summary:
    """Faults of one conversation and a digest of its repaired turns, from its edits in order."""

    def __init__(self, conv_id):
        self.conv_id, self.first, self.last, self.distinct, self.before = conv_id, None, None, 0, None
        self.faults, self.illegal, self.cost, self.audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
        self.digest, self.empty = sha256(), True

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{new_role}:{'' if edit == INSERT else text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    current = None
    for conv_id, *edit in edits:
        if current is None or conv_id != current.conv_id:
            if current is not None:
                yield current.row()
            current = _Summary(conv_id)
        current.add(*edit)
    if current is not None:
        yield current.row()


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns by conversation in order, each with its first fault: blank, duplicate (of an earlier turn) or truncated.

    The copies of a turn are found within the same partitions, so turns are
    shuffled once.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return (turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
            .withColumn("copy", F.row_number().over(copies))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
            .select(F.col("conv_id").isNotNull().alias("known"), F.coalesce("conv_id", F.lit(0)).alias("conv_id"),
                    F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"), "role", "text", fault.alias("fault")))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order.

    ``turns`` has conv_id, turn, role and text. Returns a row for each turn and
    each inserted one: conv_id, turn, role, text, fault (blank, duplicate,
    truncated or null), edit (K, R, D or I), new_role (null if deleted) and cost.
    The repaired conversation is all rows but the deleted ones, with new_role and
    text (null: empty).

    Turns are taken by number, those without one first; equal numbers by role,
    then text. A null role or text counts as one space, which is no role and a
    blank text. Turns without a conv_id form one conversation.
    """
    return _ordered(turns).mapInPandas(lambda frames: _framed(_edits(frames), EDITS), EDITS)


def repair_summary(turns: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost and initials of its cheapest edits, and a digest of the result.

    gaps counts the missing numbers between the first and last turn; blank,
    duplicate and truncated count the turns by their first fault; illegal counts
    neighbours that are not system-user, user-assistant or assistant-user.
    repaired_sha256 is taken over ``role:text`` of the repaired turns, joined by
    line feeds. See ``repair`` for the edits.
    """
    return _ordered(turns).mapInPandas(lambda frames: _framed(_summaries(_edits(frames)), SUMMARY), SUMMARY)
