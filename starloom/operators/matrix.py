"""Overlaps of users' watched titles and sums over them, in blocks of users.

Shared titles of all pairs of users are the product W·Wᵀ of the 0/1 matrix W of
users by watched titles, and co-watch scores are W·Wᵀ·W.  As a self-join, they
would expand a title watched by a third of all users quadratically in one task.
Here each task holds the overlaps of one block of users with all users.  The
titles' viewers stream through it: a first pass counts the overlaps, a second one
sums them for each title.  Of both, only the largest values of a user are kept.
A block has fewer users where there are more in all, so a task's memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.positions import with_global_position

BLOCK_CELLS = 1 << 25  # overlaps that a task holds, 4 bytes each
BLOCK_USERS = 512
ROWS_AT_ONCE = 2048
OVERLAPS, SCORES = 0, 1  # the passes
BEST = "i long, item long, value long"


def dense_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """Map each distinct value of ``key`` to a 0-based index ``name`` (in key order)."""
    keys = df.select(key).distinct()
    return with_global_position(keys, [F.col(key).asc()], name).withColumn(name, F.col(name) - 1)


class Largest:
    """The ``k`` largest positive values of each user of a block, earlier items first among equals."""

    def __init__(self, k: int, users: int):
        self.k = k
        self.values = np.zeros((users, 0), np.int64)
        self.items = np.zeros((users, 0), np.int64)

    def add(self, items: np.ndarray, values: np.ndarray) -> None:
        """Take in ``values``, one row for each item; items come in ascending order."""
        values = np.concatenate([self.values, values.T], axis=1)
        items = np.concatenate([self.items, np.broadcast_to(items, (len(values), len(items)))], axis=1)
        # The place in the lower bits makes all keys differ.
        keys = (-values << 32) + np.arange(values.shape[1])
        if keys.shape[1] > self.k:
            keys = np.partition(keys, self.k - 1, axis=1)[:, : self.k]
        places = np.sort(keys, axis=1) & ((1 << 32) - 1)
        self.values, self.items = (np.take_along_axis(cells, places, axis=1) for cells in (values, items))

    def rows(self, first: int) -> pa.RecordBatch:
        users, ranks = np.nonzero(self.values > 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (users + first, self.items[users, ranks], self.values[users, ranks])],
            names=["i", "item", "value"],
        )


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    edges = column.offsets.to_numpy()
    values = column.values.to_numpy()
    return [values[start:end] for start, end in zip(edges, edges[1:])]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """The rows of one block and pass that follow each other, some at a time."""
    for batch in batches:
        blocks, passes = (batch.column(name).to_numpy() for name in ("block", "pass"))
        starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (passes[1:] != passes[:-1])]) if len(blocks) else []
        for start, end in zip(starts, [*starts[1:], len(blocks)]):
            for at in range(start, end, ROWS_AT_ONCE):
                yield int(blocks[at]), int(passes[at]), batch.slice(at, min(ROWS_AT_ONCE, end - at))


def _of_block(users: np.ndarray, first: int, width: int) -> np.ndarray:
    return users[(users >= first) & (users < first + width)] - first


def _title_scores(overlaps: np.ndarray, rows: pa.RecordBatch, first: int) -> np.ndarray:
    """For each title and user of the block, the overlaps with the title's viewers; 0 for titles on the user's list."""
    width = overlaps.shape[1]
    scores = np.zeros((len(rows), width), np.int64)
    for score, viewers, others in zip(scores, _lists(rows.column("viewers")), _lists(rows.column("others"))):
        for at in range(0, len(viewers), ROWS_AT_ONCE):
            score += overlaps[viewers[at : at + ROWS_AT_ONCE]].sum(axis=0, dtype=np.int32)
        score[_of_block(viewers, first, width)] = 0
        score[_of_block(others, first, width)] = 0
    return scores


def _largest(batches: Iterator[pa.RecordBatch], n_users: int, width: int, k: int, wanted: int) -> Iterator[pa.RecordBatch]:
    current = None

    def result() -> pa.RecordBatch:
        if wanted == OVERLAPS:
            users = np.arange(min(width, n_users - first))
            overlaps[users + first, users] = 0
            for at in range(0, n_users, ROWS_AT_ONCE):
                part = overlaps[at : at + ROWS_AT_ONCE]
                best.add(np.arange(at, at + len(part)), part)
        return best.rows(first)

    for block, step, rows in _runs(batches):
        if block != current:
            if current is not None:
                yield result()
            current, first = block, block * width
            overlaps, best = np.zeros((n_users, width), np.int32), Largest(k, width)
        if step == OVERLAPS:
            for viewers in _lists(rows.column("viewers")):
                overlaps[viewers[:, None], _of_block(viewers, first, width)] += 1
        else:
            best.add(rows.column("animeID").to_numpy(), _title_scores(overlaps, rows, first))
    if current is not None:
        yield result()


def _largest_values(titles: DataFrame, n_users: int, k: int, wanted: int) -> DataFrame:
    width = max(1, min(BLOCK_USERS, BLOCK_CELLS // max(n_users, 1)))
    blocks = -(-n_users // width)
    watched = titles.where(F.size("viewers") > 0)
    own = F.array_distinct(F.transform("viewers", lambda user: F.floor(user / width).cast("int")))
    rows = watched.select(F.explode(own).alias("block"), F.lit(OVERLAPS).alias("pass"), "animeID", "viewers", F.array().cast("array<int>").alias("others"))
    if wanted == SCORES:
        every = F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0))))
        rows = rows.union(watched.select(every.alias("block"), F.lit(SCORES).alias("pass"), "animeID", "viewers", "others"))
    dealt = rows.repartition(max(blocks, 1), "block").sortWithinPartitions("block", "pass", "animeID")
    return dealt.mapInArrow(lambda batches: _largest(batches, n_users, width, k, wanted), BEST)


def largest_overlaps(titles: DataFrame, n_users: int, k: int) -> DataFrame:
    """``(i, item, value)``: the ``k`` other users ``item`` that share most titles with user ``i``, and how many.

    ``titles`` has one row for each title, with the indexes of its ``viewers``.
    Among equals, the users with the smallest indexes are taken.
    """
    return _largest_values(titles, n_users, k, OVERLAPS)


def largest_title_scores(titles: DataFrame, n_users: int, k: int) -> DataFrame:
    """``(i, item, value)``: user ``i``'s ``k`` best titles ``item`` by the titles shared with each of their viewers.

    ``titles`` has one row for each ``animeID``, with the indexes of its ``viewers`` and of the
    ``others`` that list it.  Titles on the user's list are left out; smaller ids win ties.
    """
    return _largest_values(titles, n_users, k, SCORES)
