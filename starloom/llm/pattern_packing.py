"""Best-fit packing of token sequences by repeated length patterns.

Documents longer than ``capacity`` are cut into pieces.  Packing looks only at
the histogram of piece lengths, which has at most ``capacity`` entries for any
corpus.  Patterns of up to :data:`PATTERN_DOCS` lengths that fill a sequence
exactly are enumerated, non-negative least squares finds how often to repeat
each so that together they use up the histogram, and the counts are rounded
down.  What remains is packed best fit first: the longest piece opens a
sequence, then the longest piece that still fits follows, and the pattern found
is repeated while its lengths last.

The resulting plan says, for each length, which ranks of its pieces go to which
sequences.  It has a few thousand rows at any scale.  Pieces are ranked within
their length in parallel and find their place by binary search.

Null text counts as empty; an empty document is its final token alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from starloom.operators.materialize import materialize

PATTERN_DOCS = 3
ITERATIONS = 40
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 200
WORD_BYTES = 150  # that a remembered word takes besides its text and ids
REMEMBERED_BYTES = 100_000_000
PIECE = StructType(
    [StructField("piece", IntegerType()), *[StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]]
)
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


class WordTokenizer:
    """A tokenizer that remembers the ids of recurring words.

    Words are cut at ASCII white space, which no token of these tokenizers spans,
    so the ids of a text are those of its words one after another.  Case counts in
    special strings only; all of them have a ``<``.  When too much is remembered,
    the words that came up again since the last time are kept.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()
        self.held = 0

    def learn(self, words: list[bytes]) -> None:
        """Encode some words as one text, and cut its ids where the words start."""
        texts = [word.decode() for word in words]
        encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoding.ids, dtype="<u4").tobytes()
        starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        edges = 4 * np.searchsorted([start for start, _ in encoding.offsets], starts)
        self.remember({word: ids[i:j] for word, i, j in zip(words, edges.tolist(), edges[1:].tolist())})

    def remember(self, words: dict[bytes, bytes]) -> None:
        self.words.update(words)
        self.held += sum(map(len, words)) + sum(map(len, words.values())) + WORD_BYTES * len(words)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of some UTF-8 texts as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED_BYTES:
            kept = {word: self.words[word] for word in self.again}
            self.words, self.again, self.held = {}, set(), 0
            self.remember(kept)
        split = [(text if b"<" in text else text.lower()).split() for text in texts]
        words = set().union(*split)
        new = list(words.difference(self.words))
        self.again |= words.intersection(self.words)
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[at : at + WORDS_AT_ONCE])
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _loaded(name: str) -> WordTokenizer:
    """The tokenizer of a worker, kept for its later tasks."""
    return WordTokenizer(SparkFiles.get(name))


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, checksum)`` of consecutive pieces of at most ``capacity`` ids."""
    width = 4 * capacity
    return [
        (at // width, at // 4, len(part) // 4, zlib.crc32(part))
        for at in range(0, len(ids), width)
        for part in [ids[at : at + width]]
    ]


def token_pieces(spark: SparkSession, text: Column, tokenizer_path: str, final_id: int, capacity: int) -> Column:
    """The pieces of a text column, each document ending with ``final_id``."""
    spark.sparkContext.addFile(tokenizer_path)
    name, final = tokenizer_path.rsplit("/", 1)[-1], np.array([final_id], dtype="<u4").tobytes()

    def cut_texts(texts: pa.Array) -> pa.Array:
        encode, pieces = _loaded(name).encode, []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text or b"" for text in texts[start : start + TEXTS_AT_ONCE].cast(pa.binary()).to_pylist()]
            pieces += [cut_pieces(ids + final, capacity) for ids in encode(some)]
        flat = list(zip(*(piece for row in pieces for piece in row))) or [[]] * len(PIECE)
        types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(flat, types)], names=PIECE.names)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, pieces)]), pa.int32()), values)

    return F.arrow_udf(cut_texts, ArrayType(PIECE))(text)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to :data:`PATTERN_DOCS` present lengths that add up to ``capacity``.

    One row for each pattern, filled up with zeros.  For three lengths, the
    third is what the capacity leaves after every pair.
    """
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    present[0] = True  # an unused slot
    choices = np.concatenate([[0], lengths]).astype(np.int32)
    found = [np.empty((0, PATTERN_DOCS), np.int32)]
    for first in lengths.astype(np.int32):
        second = choices[(choices <= first) & (2 * choices >= capacity - first) & (choices <= capacity - first)]
        second = second[present[capacity - first - second]]
        found.append(np.stack([np.full_like(second, first), second, capacity - first - second], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose total use of each length is closest to the histogram.

    Multiplicative steps keep the counts non-negative and never raise the squared error.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / max(1, patterns.size))
    for _ in range(ITERATIONS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram))
        used[0] = 0
        repeats *= target / (used[patterns].sum(axis=1) + 1e-9)
    return repeats


@dataclass
class PackingPlan:
    """Where the pieces of each length go, by their rank within the length.

    ``keys`` holds ``length << 40 | first rank``, sorted.  Ranks from there on go
    to consecutive sequences from ``sequences`` on, at ``offsets``.
    """

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    total: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (lengths << 40) | ranks
        row = np.searchsorted(self.keys, wanted, side="right") - 1
        return self.sequences[row] + wanted - self.keys[row], self.offsets[row]


def plan_packing(histogram: np.ndarray, capacity: int) -> PackingPlan:
    """Pack a histogram, given as the number of pieces of each length from 0 to ``capacity``."""
    left = histogram.astype(np.int64).copy()
    placed = np.zeros_like(left)
    slots: list[tuple[int, int, int]] = []
    total = 0

    def repeat(pattern: list[int], times: int) -> None:
        nonlocal total
        offset = 0
        for length in pattern:
            slots.append((length << 40 | int(placed[length]), total, offset))
            placed[length] += times
            left[length] -= times
            offset += length
        total += times

    def most(pattern: list[int]) -> int:
        return min(int(left[length]) // pattern.count(length) for length in set(pattern))

    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = full_patterns(lengths, capacity)
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64) if len(patterns) else np.empty(0, np.int64)
        for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            pattern = [int(length) for length in patterns[at] if length]
            times = min(int(repeats[at]), most(pattern))
            if times:
                repeat(pattern, times)
    while left.any():
        pattern, room = [], capacity
        free = left.copy()
        while (fits := np.flatnonzero(free[: room + 1])).size:
            length = int(fits[-1])
            count = min(int(free[length]), room // length)
            pattern += [length] * count
            free[length] = 0 if count == free[length] else free[length] - count
            room -= count * length
        repeat(pattern, most(pattern))
    slots.sort()
    keys, sequences, offsets = np.array(slots, dtype=np.int64).reshape(-1, 3).T
    return PackingPlan(keys, sequences, offsets, total)


def with_rank(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: the position from 0 among the pieces of the same length.

    Each length is dealt into one share per shuffle partition, so that no length
    is ranked in one task, and each share starts where those before it end.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_share").count().select(
        "length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    own = Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_own", F.row_number().over(own) - 1).join(starts, ["length", "_share"])
    return ranked.withColumn("rank", F.col("_start") + F.col("_own")).drop("_share", "_own", "_start")


def pack_documents(docs: DataFrame, tokenizer_path: str, final_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    spark = docs.sparkSession
    cut = docs.select("doc_id", F.explode(token_pieces(spark, F.col("text"), tokenizer_path, final_id, capacity)).alias("p"))
    pieces = materialize(cut.select("doc_id", "p.*"), "token_pieces")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram, capacity)

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = plan.place(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays([pa.array(values) for values in found], names=PLACE.names)

    placed = with_rank(pieces).withColumn("_place", F.arrow_udf(place, PLACE)("length", "rank"))
    return placed.select("doc_id", *PIECE.names, "_place.*")
