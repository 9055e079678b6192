"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import random
import re

import pytest

from starloom.llm import turn_edits

TURNS = "conv_id long, turn long, role string, text string, turns string"
SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        content = text.strip(" \t\n\v\f\r")
        fault = "blank" if not content else "duplicate" if (role, text) in seen else None
        found.append(fault or (None if content[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least cost, its first letters and the repaired turns, over all edits with at most two insertions in a row."""
    options = [(0, "", ())]
    for (role, text), fault in zip([*turns, (None, None)], [*faults(turns), "end"]):
        inserted = [
            (cost + 5 * len(new), letters + "I" * len(new), kept + tuple((r, "") for r in new))
            for cost, letters, kept in options
            for new in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"))
        ]
        # Only what can still become sound is worth keeping.
        inserted = [o for o in inserted if SOUND.fullmatch("".join(r[:1] for r, _ in o[2]))
                    or re.fullmatch("s?(ua)*u?", "".join(r[:1] for r, _ in o[2]))]
        if fault == "end":
            return min(o for o in inserted if SOUND.fullmatch("".join(r[:1] for r, _ in o[2])))
        options = [(cost + 2, letters + "D", kept) for cost, letters, kept in inserted]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault else 0
            options += [(c + extra, x + "K", k + ((role, text),)) for c, x, k in inserted]
            options += [(c + extra + 1, x + "R", k + ((r, text),)) for c, x, k in inserted for r in ("user", "assistant")]


def random_turns(rng, length):
    texts = ["Fine.", "Why?", "Go on", " \t", "", "Yes!", "So be it. "]
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(length)]


def test_repairs_are_cheapest_and_first_of_equals(spark):
    rng = random.Random(4)
    conversations = [random_turns(rng, rng.randrange(0, 6)) for _ in range(150)]
    rows = [(c, t, *turn, "x") for c, turns in enumerate(conversations) for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.range(len(conversations)).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r for r in turn_edits.audit_conversations(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert len(found) == len(conversations)
    for conv_id, turns in enumerate(conversations):
        cost, letters, kept = cheapest(turns)
        row = found[conv_id]
        assert (row.cost, row.audit) == (cost, letters), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        counted = faults(turns)
        assert [row.blank, row.duplicate, row.truncated] == [counted.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_long_conversations_wait_in_files(spark, monkeypatch):
    rng = random.Random(5)
    turns = [(t, *turn, False) for t, turn in enumerate(random_turns(rng, 500))]
    whole = list(turn_edits.repair(turns))
    monkeypatch.setattr(turn_edits, "BLOCK_TURNS", 7)
    assert list(turn_edits.repair(turns)) == whole
    assert [row[0] for row in whole if row[0] is not None] == list(range(500))


def test_odd_turns(spark):
    rows = [
        (None, None, None, None, "x"), (None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Hello.", "x"),
        (1, None, "user", "A.", "x"), (1, 2**60, "assistant", "B.", "x"), (1, 2**60 + 3, "user", "C.", "x"), (1, 2**60 + 3, "user", "C.", "x"),
        (2, None, "user", "?", "x"),
    ]
    frame = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in turn_edits.audit_conversations(frame).collect()}
    assert (found[None].gaps, found[None].audit, found[None].blank) == (0, "DKK", 1)
    assert (found[1].gaps, found[1].audit, found[1].duplicate) == (2, "KKDD", 1)
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "D", 2)
    edited = turn_edits.edit_turns(frame).where("conv_id = 1").collect()
    assert [(r.turn, r.edit, r.role) for r in edited][:2] == [(None, "K", "user"), (2**60, "K", "assistant")]
    assert turn_edits.edit_turns(frame.limit(0)).count() == turn_edits.audit_conversations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_given_conversation_is_audited(spark, request, folder):
    turns = spark.read.parquet(f"{request.getfixturevalue(folder)}/conversations.parquet")
    found = turn_edits.audit_conversations(turns, turns)
    assert found.count() == turns.select("conv_id").distinct().count()
    roles = turn_edits.edit_turns(turns).where("edit <> 'D'").toPandas().groupby("conv_id", dropna=False).role
    assert all(SOUND.fullmatch("".join(r[:1] for r in names)) for _, names in roles)
