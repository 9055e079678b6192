"""Near-duplicate passages between documents, found with compact windows.

A document is a sequence of word shingles, and each of several hash functions
gives every shingle a number.  All passages that contain a certain shingle and
none with a smaller number share that shingle as their min-hash; they are the
passages of one compact window.  The windows are the nodes of the Cartesian
tree over the numbers, cut off where a window is shorter than the shortest passage, so there are
about two windows for each passage length of text.

Most min-hashes occur in one document only, so the bare numbers are counted
first and only windows with a shared one go on.  All windows together are several times
as many as those, so they are kept on the executors' disks and only until then.  Short phrases recur by chance.
Two similar passages differ in about one word of fifty, so next to the shared
shingle the words on one side are equal too.  Windows therefore meet in groups
with the same min-hash and the same ten words before it, or after it.

Each window is paired with a window of its group's first document, and then with
one of the next document if its centre is in no passage found so far.  This
settles groups of copies with pairs that grow with the text.  Early documents may
hold only a part of a passage that later ones share, so the windows still left are
compared all with all; these pairs grow with the square of what is left of a group.

Two windows that meet stand for all passages within both of them.  Two documents
are compared where the same passage lies in such pairs of enough hash functions.
There the match is followed from the shared shingle in both directions, always at
the place in the other text that continues it, so phrases that occur again
elsewhere do not end it.

The result has one row for each repeated passage of a document and a document
with a smaller id that holds it too.  The first document with a passage keeps
it: none is reported for it there.  Null and short texts have no passages.  Rows without an
id count as id -1.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from starloom.llm.shingles import STEP, WORDS, mix
from starloom.operators.materialize import materialize
from starloom.session import filtered_joins

WIDTH = 5  # words in a shingle
SHORTEST = 50  # words in a passage
HASHES = 4
SALTS = np.arange(1, HASHES + 1, dtype=np.uint64) * STEP
ENOUGH = 2  # hash functions that must agree
ROUNDS = 2  # partners of a window before all windows left in its group are compared
PERCENT = 80  # similarity of two passages
GAP = 2 * WIDTH  # shingles between matches of one passage: two edited words
SKIPPED, THERE = np.indices((GAP + 1, 2 * GAP + 1)).reshape(2, -1)
DETOURS = np.argsort(np.lexsort((SKIPPED, np.abs(SKIPPED - THERE)))).reshape(GAP + 1, -1)  # their order by shift
ROOM = (SHORTEST - WIDTH + 1) * PERCENT // 100  # shingles that the windows of a passage share, edits allowed for
SPAN = ["place", "before", "after"]
SIDES = ["words_before", "words_after"]
LOWEST_BITS = np.uint64((1 << 20) - 1)
PLACE_BITS = 40  # of the place of a window's centre, packed with the hash function into one number
PLACES = (1 << PLACE_BITS) - 1
BROADCAST_IDS = 4_000_000  # ids up to this number, 32 MB, are sent to every executor
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

WINDOW = StructType(
    [StructField("key", LongType()), StructField("place", LongType())]
    + [StructField(name, IntegerType()) for name in ("before", "after", *SIDES)]
)
PASSAGE = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


def compact_windows(numbers: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(first, centre, last)``: passages within ``[first, last)`` that contain ``centre`` have its number as their smallest.

    The lowest bits are replaced by a hash of the position, so that equal numbers
    are taken in random order, which keeps the tree flat in repetitive text.
    """
    places = mix(np.arange(1, len(numbers) + 1, dtype=np.uint64)) & LOWEST_BITS
    numbers = (numbers & ~LOWEST_BITS) | places
    windows, todo = [], [(0, len(numbers))]
    while todo:
        first, last = todo.pop()
        if last - first < shortest:
            continue
        centre = first + int(numbers[first:last].argmin())
        windows.append((first, centre, last))
        todo += [(first, centre), (centre + 1, last)]
    return windows


def neighbouring_words(shingles: np.ndarray) -> list[np.ndarray]:
    """For each shingle, a number for the two shingles' worth of words before it and one for those after it.

    It is 0 where the text has fewer words on that side.
    """
    before, after = np.zeros((2, len(shingles)), np.int32)
    if len(shingles) > 2 * WIDTH:
        runs = mix(shingles[: -WIDTH] * STEP + shingles[WIDTH:]).astype(np.uint32).view(np.int32)
        before[2 * WIDTH :] = runs[:-WIDTH]
        after[: -2 * WIDTH] = runs[WIDTH:]
    return [before, after]


def text_windows(text: bytes | None) -> list[np.ndarray]:
    """The columns of :data:`WINDOW` for one text."""
    shingles = WORDS.shingles(text, WIDTH)
    sides = neighbouring_words(shingles)
    found = []
    for function, salt in enumerate(SALTS):
        numbers = mix(shingles + salt)
        windows = np.array(compact_windows(numbers, SHORTEST - WIDTH + 1), dtype=np.int64).reshape(-1, 3)
        first, centres, last = windows.T
        reaches = (centres - first).astype(np.int32), (last - centres).astype(np.int32)
        found.append((numbers[centres].view(np.int64), (function << PLACE_BITS) | centres, *reaches, *(side[centres] for side in sides)))
    return [np.concatenate(columns) for columns in zip(*found)]


def window_column(text: Column) -> Column:
    """The compact windows of a text column under all hash functions."""

    def find(texts: pa.Array) -> pa.Array:
        rows = [text_windows(text.as_py()) for text in texts]
        edges = pa.array(np.cumsum([0, *[len(row[0]) for row in rows]]), pa.int32())
        empty = [np.empty(0, kind) for kind in (np.int64, np.int64, *[np.int32] * 4)]
        columns = [np.concatenate(column) for column in zip(empty, *rows)]
        return pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(list(map(pa.array, columns)), names=WINDOW.names))

    return F.arrow_udf(find, ArrayType(WINDOW))(text.cast("binary"))


def exact_run(own: np.ndarray, other: np.ndarray) -> int:
    """How many shingles at the start of both arrays are equal; the parts compared grow with the run."""
    most, at, step = min(len(own), len(other)), 0, 64
    while at < most:
        end = min(at + step, most)
        differs = own[at:end] != other[at:end]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, step = end, 4 * step
    return most


def reach(own: np.ndarray, other: np.ndarray, i: int, j: int, ends: dict[tuple[int, int], tuple[int, int]]) -> tuple[int, int, int]:
    """Where a match from ``own[i]`` and ``other[j]`` on ends in each, and the length of its first exact run.

    After a difference it goes on at the next equal shingles, those with the least shift first.
    ``ends`` remembers where matches end that went on from a difference, so that no stretch is walked twice.
    """
    exact = exact_run(own[i:], other[j:])
    i, j, passed = i + exact, j + exact, []
    while (i, j) not in ends:
        passed.append((i, j))
        equal = own[i : i + GAP + 1, None] == other[None, j : j + 2 * GAP + 1]
        rows, columns = equal.shape
        at = int(np.where(equal, DETOURS[:rows, :columns], DETOURS.size).argmin()) if equal.size else 0
        if not equal.size or not equal.flat[at]:
            ends[i, j] = i, j
            break
        i, j = i + at // columns, j + at % columns
        run = exact_run(own[i:], other[j:])
        i, j = i + run, j + run
    end = ends[i, j]
    ends.update(dict.fromkeys(passed, end))
    return *end, exact


def similar(own: np.ndarray, other: np.ndarray) -> bool:
    mine, theirs = np.unique(own), np.unique(other)
    shared = len(np.intersect1d(mine, theirs, assume_unique=True))
    return 100 * shared >= PERCENT * (len(mine) + len(theirs) - shared)


def similar_passages(own: np.ndarray, other: np.ndarray, matches: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of ``own`` shingles that a passage of ``other`` repeats, around the places in the rows of ``matches``.

    If a match is not similar enough as a whole, its exact run may still be a passage.
    """
    found, verdicts, ends, starts = set(), {}, {}, {}
    left = np.unique(matches, axis=0)
    while len(left):
        i, j = map(int, left[0])
        before, other_before, exact_before = reach(own[::-1], other[::-1], len(own) - 1 - i, len(other) - 1 - j, starts)
        last, other_last, exact_after = reach(own, other, i, j, ends)
        first, other_first = len(own) - before, len(other) - other_before
        shifts = sorted((other_first - first, j - i, other_last - last))
        whole = first, last, other_first, other_last
        if whole not in verdicts:
            verdicts[whole] = last - first >= SHORTEST - WIDTH + 1 and similar(own[first:last], other[other_first:other_last])
        repeated = verdicts[whole]
        if not repeated:
            first, last, shifts = i + 1 - exact_before, i + exact_after, [j - i]
            repeated = last - first >= SHORTEST - WIDTH + 1
        if repeated:
            found.add((first, last))
        # Other matches inside this one lead to the same passage.
        places, shift = left[:, 0], left[:, 1] - left[:, 0]
        inside = (first <= places) & (places < last) & (shifts[0] <= shift) & (shift <= shifts[-1])
        inside[0] = True
        left = left[~inside]
    return sorted(found)


def shingle_column(text: Column) -> Column:
    """The shingles of a text column in text order, as 32-bit numbers."""

    def describe(texts: pa.Array) -> pa.Array:
        rows = (WORDS.shingles(text.as_py(), WIDTH) for text in texts)
        return pa.array([(row >> np.uint64(32)).astype(np.uint32).tobytes() for row in rows], pa.binary())

    return F.arrow_udf(describe, BinaryType())(text.cast("binary"))


def verified_passages(shingles: Column, other: Column, windows: Column) -> Column:
    """Word ranges of a text that repeat a passage of another, both given by :func:`shingle_column`."""

    def verify(own: pa.Array, others: pa.Array, windows: pa.Array) -> pa.Array:
        edges = windows.offsets.to_numpy() - windows.offsets[0].as_py()
        places = np.stack([windows.flatten().field(name).to_numpy() & PLACES for name in ("place", "other_place")], axis=1)
        rows = []
        for mine, theirs, first, last in zip(own, others, edges, edges[1:]):
            both = (np.frombuffer(side.as_buffer(), np.uint32) for side in (mine, theirs))
            rows.append([{"start": start, "end": end + WIDTH - 1} for start, end in similar_passages(*both, places[first:last])])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(verify, ArrayType(PASSAGE))(shingles, other, windows)


def agreeing(places: np.ndarray, before: np.ndarray, after: np.ndarray) -> bool:
    """Whether one passage lies in the common windows of enough hash functions.

    A common window holds the passages that start from its first shingle to :data:`ROOM`
    before its end.  Those of one function are united before functions are counted.
    """
    functions, centres = places >> PLACE_BITS, places & PLACES
    edges = []
    for function in np.unique(functions):
        own = functions == function
        first, last = centres[own] - before[own], centres[own] + after[own] - ROOM
        order = np.argsort(first)
        first, last = first[order], np.maximum.accumulate(last[order])
        gaps = np.flatnonzero(first[1:] > last[:-1])
        edges.append((first[np.r_[0, gaps + 1]], last[np.r_[gaps, len(last) - 1]]))
    starts, ends = (np.sort(np.concatenate(side)) for side in zip(*edges))
    open_at_start = np.arange(1, len(starts) + 1) - np.searchsorted(ends, starts)
    return int(open_at_start.max()) >= ENOUGH


def in_enough_windows(windows: Column) -> Column:
    """:func:`agreeing` for a column of matches between two documents."""

    def check(rows: pa.Array) -> pa.Array:
        edges = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        places, before, after = (rows.flatten().field(name).to_numpy() for name in SPAN)
        return pa.array([agreeing(places[i:j], before[i:j], after[i:j]) for i, j in zip(edges, edges[1:])], pa.bool_())

    return F.arrow_udf(check, BooleanType())(windows)


def passages_of_matches(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, other_id, start, end)`` around pairs of windows with the same min-hash.

    A passage that both documents repeat lies in both windows, around their centres.
    Pairs whose windows have no room for one in common are left before anything is shuffled.
    """
    common = [F.least(name, f"other_{name}").alias(name) for name in ("before", "after")]
    pairs = materialize(
        matches.select("id", "other_id", F.struct("place", "other_place", *common).alias("window"))
        .where(F.col("window.before") + F.col("window.after") >= ROOM)
        .groupBy("id", "other_id").agg(F.collect_set("window").alias("windows"))
        .where(F.size("windows") >= ENOUGH)
        .where(in_enough_windows(F.col("windows"))),
        "passage_pairs",
    )
    ids = materialize(pairs.select("id").union(pairs.select("other_id")).distinct(), "passage_documents")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    wanted = texts.join(ids, "id", "left_semi").select("id", shingle_column(F.col("text")).alias("shingles"))
    wanted = wanted.persist(StorageLevel.DISK_ONLY)
    others = wanted.select(F.col("id").alias("other_id"), F.col("shingles").alias("other_shingles"))
    found = pairs.join(wanted, "id").join(others, "other_id")
    passages = F.explode(verified_passages(F.col("shingles"), F.col("other_shingles"), F.col("windows")))
    verified = materialize(found.select("id", "other_id", passages.alias("p")).select("id", "other_id", "p.*"), "passages")
    wanted.unpersist()
    return verified


def unsettled(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """The windows whose centre is in no passage found for their document."""
    ranges = passages.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    centre = F.col("place").bitwiseAND(PLACES)
    inside = F.exists("ranges", lambda r: (r["start"] <= centre) & (centre <= r["end"] - WIDTH))
    return windows.join(ranges, "id", "left").where(~F.coalesce(inside, F.lit(False))).drop("ranges")


def grouped_windows(texts: DataFrame) -> DataFrame:
    """``(key, id, *SPAN)``: windows whose min-hash two documents share, once for the words on each side of it."""
    windows = texts.select("id", F.explode(window_column(F.col("text"))).alias("w")).select("id", "w.*")
    windows = windows.persist(StorageLevel.DISK_ONLY)
    owners = windows.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    shared = materialize(owners.where("first_id < last_id"), "shared_keys").where("first_id < last_id").select("key")
    sides = F.explode(F.array(*[F.when(F.col(side) != 0, F.xxhash64("key", F.lit(side), side)) for side in SIDES]))
    with filtered_joins(texts.sparkSession):
        grouped = windows.join(shared, "key").select(sides.alias("key"), "id", *SPAN).where("key IS NOT NULL")
        grouped = materialize(grouped, "grouped_windows")
    windows.unpersist()
    return grouped


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, other_id, start, end)``: words ``[start, end)`` of a document repeat a passage of the other one."""
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text")
    windows = grouped_windows(texts).withColumn("partner", F.lit(None).cast("long"))
    found = []
    for _ in range(ROUNDS):
        untried = F.col("partner").isNull() | (F.col("id") > F.col("partner"))
        groups = windows.groupBy("key").agg(
            F.min(F.when(untried, F.struct("id", *SPAN))).alias("head"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        shared = groups.where("first_id < last_id").select(
            "key", F.col("head.id").alias("other_id"), *[F.col(f"head.{name}").alias(f"other_{name}") for name in SPAN]
        )
        grouped = materialize(windows.drop("partner").join(shared, "key"), "shared_windows")
        found.append(passages_of_matches(grouped.where("id > other_id"), texts))
        windows = unsettled(grouped, found[-1]).select("key", "id", *SPAN, F.col("other_id").alias("partner"))
    left = materialize(windows.drop("partner"), "windows_left")
    others = left.select("key", F.col("id").alias("other_id"), *[F.col(name).alias(f"other_{name}") for name in SPAN])
    found.append(passages_of_matches(left.join(others, "key").where("id > other_id"), texts))
    passages = reduce(DataFrame.union, found)
    return passages.select(F.col("id").alias("doc_id"), "other_id", "start", "end").distinct()


def cut_words(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without the words in the ranges and the white space that follows them."""
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(ranges):
        if starts[start] > at:
            kept.append(text[at : starts[start]])
        at = max(at, starts[min(end, len(starts) - 1)])
    return b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that a document with a smaller id keeps.

    A document of which no word is left is removed.  Columns other than the text and
    its length stay as they are, whatever their names.
    """
    ranges = repeated_passages(docs).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [
            None if text is None else text if not cuts else cut_words(text, [(r["start"], r["end"]) for r in cuts])
            for text, cuts in zip(texts.to_pylist(), ranges.to_pylist())
        ]
        return pa.array([row if row is None else row.decode("utf-8", "replace") for row in rows], pa.string())

    own = docs.select(F.struct("*").alias("document"), F.coalesce("doc_id", F.lit(-1)).alias("id"), "text")
    joined = own.join(ranges, "id", "left")
    shortened = F.arrow_udf(cut, StringType())(F.col("text").cast("binary"), F.col("ranges"))
    edited = joined.withColumn("text", F.when(F.col("ranges").isNull(), F.col("text")).otherwise(shortened))
    left = edited.where(F.col("ranges").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns])
