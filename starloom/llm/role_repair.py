"""Chat formatting with minimum-cost repair of the turn order.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, beginning with the user.  Every turn is
written in one of the three roles, at a cost if that is not its own, and joins
what is before it legally, by merging with a turn of the same role, or after an
empty turn inserted between them.  Dynamic programming over the role written
last finds the cheapest repair of the whole conversation.

Long conversations are repaired in stretches of :data:`STRETCH` turn numbers.  For
each stretch, a small matrix holds the least cost from every role before it to
every role at its end; the matrices of a conversation give the roles at the
borders, and each stretch is then repaired between its borders by itself.
Conversations with many turns of equal or no number are cut by position instead.

Turns are ordered by number, then role and text; those without a number come
first, and repeated rows are turns of their own.  Null or unknown roles cost
:data:`UNKNOWN` to label.  Null text is empty.  Rows without a conversation id
form one conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators.materialize import materialize
from starloom.operators.positions import with_global_position

STRETCH = 1024
BATCH_ROWS = 1024
REMEMBERED = 4096  # role sequences whose repair a task keeps
ROLES = ("system", "user", "assistant")
START = len(ROLES)  # nothing written yet
RELABEL, UNKNOWN, MERGE, INSERT = 3.0, 1.0, 1.0, 2.0
FOLLOWS = {(START, 0), (START, 1), (0, 1), (1, 2), (2, 1)}
OPEN, CLOSE = "<|{role}|>\n", "\n<|end|>\n"


def _join(before: int, role: int) -> tuple[float, str, int | None]:
    """Cost and kind of writing ``role`` after ``before``, and the role of an inserted empty turn."""
    if (before, role) in FOLLOWS:
        return 0.0, "turn", None
    if before == role:
        return MERGE, "merge", None
    for between in range(len(ROLES)):
        if (before, between) in FOLLOWS and (between, role) in FOLLOWS:
            return INSERT, "turn", between
    return np.inf, "", None


JOINS = {(before, role): _join(before, role) for before in range(START + 1) for role in range(START)}
JOIN_COSTS = np.array([[JOINS[before, role][0] for role in range(START)] for before in range(START + 1)])


def label_costs(role: str | None) -> np.ndarray:
    """What it costs to write a turn in each role."""
    if role not in ROLES:
        return np.full(len(ROLES), UNKNOWN)
    return np.where(np.arange(len(ROLES)) == ROLES.index(role), 0.0, RELABEL)


@lru_cache(REMEMBERED)
def stretch_costs(roles: tuple[str | None, ...]) -> list[float]:
    """The least cost from each role before a stretch to each role at its end, row by row."""
    costs = np.where(np.eye(START + 1, dtype=bool), 0.0, np.inf)
    for role in roles:
        step = np.full((START + 1, START + 1), np.inf)
        step[:, :START] = JOIN_COSTS + label_costs(role)
        costs = (costs[:, :, None] + step[None]).min(axis=1)
    return costs.ravel().tolist()


def cheapest_path(steps: list[np.ndarray], start: int, end: int | None = None) -> list[int]:
    """The cheapest states after each step from ``start``, ending in ``end`` if given."""
    reached, back = np.where(np.arange(START + 1) == start, 0.0, np.inf), []
    for step in steps:
        total = reached[:, None] + step
        back.append(total.argmin(axis=0))
        reached = total.min(axis=0)
    state = int(reached.argmin()) if end is None else end
    path = []
    for pointers in reversed(back):
        path.append(state)
        state = int(pointers[state])
    return path[::-1]


@lru_cache(REMEMBERED)
def repair(roles: tuple[str | None, ...], start: int = START, end: int | None = None) -> list[tuple[str, str, str | None]]:
    """For each turn: the role it is written in, ``turn`` or ``merge``, and an empty turn to insert before it."""
    steps = []
    for role in roles:
        step = np.full((START + 1, START + 1), np.inf)
        step[:, :START] = JOIN_COSTS + label_costs(role)
        steps.append(step)
    repaired, before = [], start
    for role in cheapest_path(steps, start, end):
        _, kind, between = JOINS[before, role]
        repaired.append((ROLES[role], kind, None if between is None else ROLES[between]))
        before = role
    return repaired


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, BATCH_ROWS)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _costs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(conv, stretch, costs)`` from sorted ``(conv, stretch, turn, role)``."""
    for (conv, stretch), turns in groupby(rows, itemgetter(0, 1)):
        yield conv, stretch, stretch_costs(tuple(role for *_, role in turns))


def _borders(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(conv, stretch, start, end)`` from sorted ``(conv, stretch, costs)``."""
    for conv, stretches in groupby(rows, itemgetter(0)):
        _, numbers, costs = zip(*stretches)
        path = cheapest_path([np.array(c).reshape(START + 1, START + 1) for c in costs], START)
        yield from zip(repeat(conv), numbers, [START, *path], path)


def _render(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rendered turns from sorted ``(conv, stretch, turn, role, text, conv_id, start, end, last)``."""
    for _, turns in groupby(rows, itemgetter(0, 1)):
        _, _, numbers, roles, texts, ids, starts, ends, lasts = zip(*turns)
        plan = repair(roles, starts[0], ends[0])
        for i, (written, kind, between) in enumerate(plan):
            text = texts[i] or ""
            if kind == "merge":
                rendered = f"\n{text}"
            else:
                # A turn is closed where the next one is not merged into it, also across stretches.
                closing = "" if i == 0 and starts[0] == START else CLOSE
                empty = f"{OPEN.format(role=between)}{CLOSE}" if between else ""
                rendered = f"{closing}{empty}{OPEN.format(role=written)}{text}"
            if lasts[0] and i == len(plan) - 1:
                rendered += CLOSE
            yield ids[i], numbers[i], roles[i], written, kind, between, rendered


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    """Apply a function over the rows of each partition, as tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(lambda batches: in_batches(function(rows_of(batches)), schema), ddl)


def cut_by_position(rows: DataFrame) -> DataFrame:
    """The rows, with new stretches for conversations in which one has far more turns than turn numbers."""
    sizes = rows.groupBy("conv", "stretch").count()
    crowded = materialize(sizes.where(F.col("count") > 2 * STRETCH).select("conv").distinct(), "crowded_conversations")
    if crowded.isEmpty():
        return rows
    order = [F.col(name) for name in ("conv", "turn", "role", "text")]
    placed = with_global_position(rows.join(F.broadcast(crowded), "conv", "left_semi"), order, "position")
    firsts = placed.groupBy("conv").agg(F.min("position").alias("first"))
    stretch = F.floor((F.col("position") - F.col("first")) / STRETCH).cast("long")
    cut = placed.join(F.broadcast(firsts), "conv").withColumn("stretch", stretch).select(rows.columns)
    return rows.join(F.broadcast(crowded), "conv", "left_anti").select(rows.columns).union(cut)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each turn: its role as written, what was done and its part of the rendered conversation.

    The parts of a conversation, put together in turn order, are its rendered text.
    """
    order = ["conv", "stretch", "turn", "role", "text"]
    rows = conversations.select(
        "conv_id",
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62))).cast("long").alias("stretch"),
        "turn",
        "role",
        "text",
    )
    rows = cut_by_position(rows)
    turns = rows.select("conv", "stretch", "turn", "role").repartition("conv", "stretch")
    costs = map_rows(
        turns.sortWithinPartitions("conv", "stretch", "turn", "role"), _costs, "conv string, stretch long, costs array<double>"
    )
    borders = map_rows(
        costs.repartition("conv").sortWithinPartitions("conv", "stretch"), _borders, "conv string, stretch long, start int, end int"
    )
    lasts = borders.groupBy("conv").agg(F.max("stretch").alias("last_stretch"))
    known = borders.join(lasts, "conv").withColumn("last", F.col("stretch") == F.col("last_stretch")).drop("last_stretch")
    types = dict(conversations.dtypes)
    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, role string, written_role string, action string, inserted_role string, rendered string"
    placed = rows.join(known, ["conv", "stretch"]).select(*order, "conv_id", "start", "end", "last")
    return map_rows(placed.repartition("conv", "stretch").sortWithinPartitions(*order), _render, schema)
