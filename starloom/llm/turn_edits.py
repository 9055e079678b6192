"""Repair of damaged conversations with the fewest edits.

A sound conversation has at most one system turn, at its start, and then pairs
of a user and an assistant turn; none at all is sound too.  Roles are told apart
by their initial.  Turns are edited one by one:

* keep (``K``, free) and rerole to user or assistant (``R``), both dearer for a
  turn that breaks off without end punctuation,
* delete (``D``), the only edit for blank turns and for repeated ones,
* insert (``I``) an empty user or assistant turn anywhere.

Of equally cheap repairs, the one whose letters come first in the alphabet is
taken, so results do not depend on how rows are stored.

Turns are shuffled by conversation and sorted by turn; dynamic programming over
the four positions a sound conversation can be in then reads them as a stream,
with its state carried over from one Arrow batch to the next.  The state is a few
numbers.  Backpointers take two bytes for each turn; they and the turns wait for
the end of their conversation in blocks, which go to a temporary file of the
task when there are more than a few, so that a giant conversation needs little memory.

Turns without a number come first; turns of equal number are ordered by role and
text.  Null roles and texts are read as a single space.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5
BLOCK_TURNS = 8192
BATCH_ROWS = 4096

# Positions in a sound conversation: nothing yet, after the system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
# Empty turns that complete a conversation.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

EDIT_COLUMNS = "turn long, edit string, role string, text string, fault string, old_role string"
AUDIT_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def edits_from(position: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """``(letters, cost, next position)`` of everything that can be done with a turn."""
    yield "D", DELETE, position
    if fault in ("blank", "duplicate"):
        return
    penalty = BROKEN_OFF if fault == "truncated" else 0
    for letters, cost, before in (("", 0, position), ("I", INSERT, INSERTED[position])):
        for after in FOLLOWS[before]:
            if INITIALS[after] == initial:
                yield letters + "K", cost + penalty, after
            elif after in ROLES:
                yield letters + "R", cost + penalty + REROLE, after


@lru_cache(maxsize=None)
def advance(reached: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple]:
    """Read one turn: the positions reached after it, and how each was reached.

    ``reached`` holds ``(cost above the least, rank)`` for each position, or None.
    Ranks order the cheapest repairs so far by their letters.  Every repair ends
    with the edit of the same turn here, so none is the beginning of another and
    the order cannot change later.  Costs differ by little, so few arguments occur.
    """
    best: list[tuple | None] = [None] * len(reached)
    for position, known in enumerate(reached):
        if known is None:
            continue
        for letters, cost, after in edits_from(position, initial, fault):
            found = known[0] + cost, known[1], letters, position
            if best[after] is None or found < best[after]:
                best[after] = found
    least = min(found[0] for found in best if found)
    order = sorted(found[1:3] for found in best if found)
    after = tuple(found and (found[0] - least, order.index(found[1:3])) for found in best)
    return after, tuple(found and (found[3], found[2]) for found in best)


class Blocks:
    """Lists that wait in a temporary file, but for the last one."""

    def __init__(self):
        self.file, self.places, self.last = None, [], []

    def append(self, item: tuple) -> None:
        if len(self.last) == BLOCK_TURNS:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.tell())
            pickle.dump(self.last, self.file, pickle.HIGHEST_PROTOCOL)
            self.last = []
        self.last.append(item)

    def __iter__(self) -> Iterator[tuple]:
        for place in self.places:
            self.file.seek(place)
            yield from pickle.load(self.file)
        yield from self.last
        if self.file:
            self.file.close()


class Pointers:
    """Backpointers of a conversation, as numbers of the few that occur, read from the end."""

    def __init__(self):
        self.file, self.blocks, self.last, self.numbers = None, 0, array("H"), {}

    def append(self, pointers: tuple) -> None:
        if len(self.last) == BLOCK_TURNS:
            self.file = self.file or tempfile.TemporaryFile()
            self.last.tofile(self.file)
            self.blocks, self.last = self.blocks + 1, array("H")
        self.last.append(self.numbers.setdefault(pointers, len(self.numbers)))

    def path(self, end: int) -> bytearray:
        """The edits that lead to a position at the end, from the last letter to the first."""
        known, letters = list(self.numbers), bytearray()
        for block in range(self.blocks, -1, -1):
            numbers = self.last
            if block < self.blocks:
                numbers = array("H")
                self.file.seek(block * BLOCK_TURNS * numbers.itemsize)
                numbers.fromfile(self.file, BLOCK_TURNS)
            for number in reversed(numbers):
                end, edit = known[number][end]
                letters += edit[::-1].encode()
        if self.file:
            self.file.close()
        return letters


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn."""
    content = text.rstrip(SPACE)
    if not content:
        return "blank"
    if repeated:
        return "duplicate"
    return None if content[-1] in ".!?" else "truncated"


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edited turns of one conversation, from ``(turn, role, text, repeated)`` in order.

    Each is ``(turn, edit, role, text, fault, old role)``.  Deleted turns have no
    new role; inserted ones have neither number nor old role.
    """
    reached, waiting, pointers = ((0, 0), None, None, None), Blocks(), Pointers()
    for turn, role, text, repeated in turns:
        fault = fault_of(text, repeated)
        initial = role[:1] if role[:1] in INITIALS.values() else ""
        reached, found = advance(reached, initial, fault)
        pointers.append(found)
        waiting.append((turn, role, text, fault))
    ends = [(known[0] + INSERT * len(CLOSING[end]), known[1], end) for end, known in enumerate(reached) if known]
    _, _, end = min(ends)
    letters = pointers.path(end)
    letters.reverse()
    letters += CLOSING[end].encode()
    position, rows = START, iter(waiting)
    for letter in letters.decode():
        if letter == "I":
            position = INSERTED[position]
            yield None, letter, ROLES[position], "", None, None
            continue
        turn, role, text, fault = next(rows)
        if letter == "D":
            yield turn, letter, None, text, fault, role
            continue
        kept = letter == "K"
        position = next(p for p in FOLLOWS[position] if (INITIALS[p] == role[:1] if kept else p in ROLES))
        yield turn, letter, role if kept else ROLES[position], text, fault, role


def audit(edited: Iterable[tuple]) -> tuple:
    """The columns :data:`AUDIT_COLUMNS` of one conversation, from its edited turns."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    letters, digest, before, first, last, numbers = bytearray(), hashlib.sha256(), None, None, None, 0
    illegal = cost = written = 0
    for turn, edit, role, text, fault, old_role in edited:
        letters += edit.encode()
        if edit != "I":
            if before is not None and before + old_role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if fault:
                faults[fault] += 1
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            cost += BROKEN_OFF if fault == "truncated" else 0
            digest.update(f"{chr(10) if written else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            written += 1
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, letters.decode(), digest.hexdigest()


def _in_turn_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns with a mark on repeated ones, sorted within their conversation; a row without a turn for each extra id."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")], F.lit(True).alias("present"),
    )
    if conversations is not None:
        nothing = [F.lit(None).cast("long"), F.lit(" "), F.lit(" "), F.lit(False)]
        rows = rows.union(conversations.select("conv_id").distinct().select("conv_id", *nothing))
    # One shuffle by conversation serves the search for repeated turns and the stream.
    equal = Window.partitionBy("conv_id", "present", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(equal) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def _stream(rows: DataFrame, per_conversation: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    """Apply a function over each conversation of sorted rows; a conversation may span any number of batches."""

    def in_order(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            ids, numbers = (batch[name].where(batch[name].notna(), None) for name in ("conv_id", "turn"))
            turns = [None if number is None else int(number) for number in numbers]
            yield from zip(ids, turns, batch["role"], batch["text"], batch["repeated"], batch["present"])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, found = ["conv_id", *(column.split(" ")[0] for column in ddl.split(", "))], []
        for conv_id, turns in groupby(in_order(batches), itemgetter(0)):
            for row in per_conversation(turn[1:5] for turn in turns if turn[5]):
                found.append((conv_id, *row))
                if len(found) == BATCH_ROWS:
                    yield pd.DataFrame(found, columns=names, dtype=object)
                    found = []
        yield pd.DataFrame(found, columns=names, dtype=object)

    # Numbers travel as text, since pandas would turn those of a column with nulls into floats.
    as_text = [F.col(name).cast("string").alias(name) for name in ("conv_id", "turn")]
    found = rows.select(*as_text, "role", "text", "repeated", "present").mapInPandas(apply, f"conv_id string, {ddl}")
    return found.withColumn("conv_id", F.col("conv_id").cast(dict(rows.dtypes)["conv_id"]))


def edit_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted ones, in order within each conversation.

    Columns are ``conv_id`` and :data:`EDIT_COLUMNS`.
    """
    return _stream(_in_turn_order(turns, None), repair, EDIT_COLUMNS)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair and a digest of the result.

    ``conversations`` may name ids that have no turns left; they count as empty
    conversations.
    """

    def one_row(conversation: Iterator[tuple]) -> Iterator[tuple]:
        yield audit(repair(conversation))

    return _stream(_in_turn_order(turns, conversations), one_row, AUDIT_COLUMNS)
