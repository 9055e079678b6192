"""Groups of spelling variants: words that differ by one character.

Two words are near when one inserted, deleted or replaced character makes one
into the other.  Then either half of a word is unchanged in the other.  A search
matches that half exactly and goes on across the other half, allowing one error,
once from each end of the word.

The search runs on an FM-index over the vocabulary, with a delimiter after each
word.  All suffixes are sorted, and those that begin with what has been matched
form an interval of ranks; putting one more character in front narrows the
interval with two binary searches.  For matches in the other direction the same
index is built over the reversed words.

No index holds the whole vocabulary.  Words are range-partitioned in the order of
the end that is matched first, so that the words with a given half are neighbours
in one block or a few.  Each block has its own index, and a word is looked up only
in the blocks that can hold its half.  A common half is spread over more blocks; none
of them grows.

A word's standard form is its near word with the most occurrences, if that has far
more than the word itself.  Null and empty words are left out.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from starloom.operators.materialize import materialize, materialize_observed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 50_000
QUERIES = 10_000  # looked up together
DELIMITER = 0
LAST = "\U0010ffff"


def codes_of(words: list[str]) -> np.ndarray:
    """The code points of words, each followed by the delimiter."""
    return np.frombuffer("".join(f"{word}\0" for word in words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


class FmIndex:
    """Suffix ranks of a delimited vocabulary, searched from the end of a pattern to its start."""

    def __init__(self, words: list[str]):
        text = codes_of(words)
        self.words, self.size = len(words), len(text)
        self.alphabet = np.unique(text)  # begins with the delimiter
        symbols = np.searchsorted(self.alphabet, text)
        # Delimiters are told apart by their order, so no comparison goes on into the next word.
        ends = symbols == DELIMITER
        rank = np.where(ends, np.cumsum(ends) - 1, self.words + symbols)
        width = 1
        while True:
            pairs = rank * (2 * self.size) + np.roll(rank, -width)
            order = np.argsort(pairs, kind="stable")
            ordered = pairs[order]
            rank = np.empty_like(order)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank.max() == self.size - 1:
                break
            width *= 2
        self.before = symbols[order - 1]  # the symbol in front of each suffix, by rank
        by_symbol = np.argsort(self.before, kind="stable")
        self.places = self.before[by_symbol] * (self.size + 1) + by_symbol
        word = np.cumsum(ends) - ends
        self.first_of = word[order[by_symbol[: self.words]]]  # words by the rank of the suffix that is all of them

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row of symbols for each word, from its last character to its first, and the lengths.

        Characters that the index lacks get a symbol that matches nothing.
        """
        text = codes_of(words)
        ends = np.flatnonzero(text == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        symbols = np.searchsorted(self.alphabet, text)
        known = self.alphabet[np.minimum(symbols, len(self.alphabet) - 1)] == text
        symbols = np.where(known, symbols, len(self.alphabet))
        columns = np.arange(lengths.max(initial=0) + 1)
        return symbols[np.maximum(ends[:, None] - 1 - columns, 0)], lengths

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after putting a symbol in front of what was matched."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, the letters that occur in front of it: ``(interval, symbol)``."""
        letters = len(self.alphabet)
        size = high - low
        few = np.flatnonzero(size <= letters)
        owner = np.repeat(few, size[few])
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(size[few]) - size[few], size[few])
        found = np.unique(owner * letters + self.before[low[owner] + offset])
        many = np.flatnonzero(size > letters)
        found = np.concatenate([found, (many[:, None] * letters + np.arange(letters)).ravel()])
        found = found[found % letters != DELIMITER]
        return found // letters, found % letters

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` of indexed words with one error in front of the last ``exact`` characters."""
        pattern, lengths = self.symbols(words)
        query = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words)
        for at in range(exact.max(initial=0)):
            on = np.flatnonzero(at < exact[query])
            low[on], high[on] = self.extend(low[on], high[on], pattern[query[on], at])
            kept = low < high
            query, low, high = query[kept], low[kept], high[kept]
        at, wrong = exact[query], np.zeros(len(query), bool)
        found = []
        while len(query):
            done = wrong & (at == lengths[query])
            # Of the suffixes that begin with all of the pattern, those behind a delimiter are whole words.
            first, last = self.extend(low[done], high[done], np.full(done.sum(), DELIMITER))
            whole = first < last
            found.append((query[done][whole], self.first_of[first[whole]]))
            query, low, high, at, wrong = (a[~done] for a in (query, low, high, at, wrong))

            right = np.flatnonzero(~wrong)
            inside = at[right] < lengths[query[right]]
            parent, symbol = self.children(low[right], high[right])
            next_low, next_high = self.extend(low[right][parent], high[right][parent], symbol)
            q, a = query[right][parent], at[right][parent]
            replaced = inside[parent] & (symbol != pattern[q, a])
            skipped = right[inside]
            same = np.flatnonzero(at < lengths[query])
            same_low, same_high = self.extend(low[same], high[same], pattern[query[same], at[same]])
            query, low, high, at, wrong = map(
                np.concatenate,
                (
                    (query[same], q[replaced], q, query[skipped]),
                    (same_low, next_low[replaced], next_low, low[skipped]),
                    (same_high, next_high[replaced], next_high, high[skipped]),
                    (at[same] + 1, a[replaced] + 1, a, at[skipped] + 1),
                    (wrong[same], np.ones(replaced.sum() + len(q) + len(skipped), bool)),
                ),
            )
            kept = low < high
            query, low, high, at, wrong = (x[kept] for x in (query, low, high, at, wrong))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(map(np.concatenate, zip(*found)))


def near_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of a block's queries among its indexed words, all spelled as they are searched."""
    indexed, queries = rows[rows["indexed"]], rows[~rows["indexed"]]
    names, spellings = indexed["spelling"].to_numpy(object), queries["spelling"].to_numpy(object)
    index, exact = FmIndex(list(names)), queries["exact"].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(queries), QUERIES):
        part = slice(start, start + QUERIES)
        query, word = index.near(list(spellings[part]), exact[part])
        found.append((query + start, word))
    query, word = map(np.concatenate, zip(*found))
    counts = indexed["n"].to_numpy()[word], queries["n"].to_numpy()[query]
    return pd.DataFrame({"spelling": spellings[query], "n": counts[1], "near": names[word], "near_n": counts[0]})


def _blocks_of(key: Column, length: Column, starts: list[str]) -> Column:
    """The blocks that may hold keys beginning with the first ``length`` characters of ``key``."""

    def find(keys: pa.Array, lengths: pa.Array) -> pa.Array:
        found = []
        for whole, end in zip(keys.to_pylist(), lengths.to_pylist()):
            half = whole[:end]
            found.append(range(max(0, bisect_right(starts, half) - 1), max(1, bisect_left(starts, half + LAST))))
        return pa.array([list(blocks) for blocks in found], pa.list_(pa.int32()))

    return F.arrow_udf(find, ArrayType(IntegerType()))(key, length)


def _near_from_one_end(vocabulary: DataFrame, blocks: int, backwards: bool) -> DataFrame:
    """``(word, n, near, near_n)`` where the half at one end of the word is unchanged."""
    # The index matches the end of a spelling first, so the other end is found in reversed spellings.
    spelling = F.reverse("word") if backwards else F.col("word")
    words = vocabulary.select(spelling.alias("spelling"), F.reverse(spelling).alias("key"), "n")
    dealt = materialize(words.repartitionByRange(blocks, "key").withColumn("block", F.spark_partition_id()), "vocabulary_blocks")
    # One short string for each block of the vocabulary.
    limits = dealt.groupBy("block").agg(F.min("key").alias("start")).orderBy("start").collect()
    numbers, starts = F.array(*[F.lit(row.block) for row in limits] or [F.lit(0)]), [row.start for row in limits]
    length = F.char_length("spelling")
    half = F.floor(length / 2 if backwards else (length + 1) / 2).cast("int")
    queries = dealt.withColumn("exact", half).withColumn("place", F.explode(_blocks_of(F.col("key"), half, starts)))
    rows = dealt.select("block", "spelling", "n", F.lit(0).alias("exact"), F.lit(True).alias("indexed")).union(
        queries.select(F.element_at(numbers, F.col("place") + 1), "spelling", "n", "exact", F.lit(False))
    )

    found = rows.groupBy("block").applyInPandas(near_in_block, "spelling string, n long, near string, near_n long")
    back = F.reverse if backwards else F.col
    return found.select(back("spelling").alias("word"), "n", back("near").alias("near"), "near_n")


def group_spellings(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of a vocabulary of distinct words with their occurrences ``n``.

    ``form`` is the near word with the most occurrences, the first in code-point
    order among equals, if it has at least ``ratio`` times those of the word.
    ``root`` is where following the forms ends; ``ratio`` is at least 2, so that it does.
    """
    vocabulary, seen = materialize_observed(
        vocabulary.where("word <> ''").select("word", "n"), "vocabulary", words=F.count("*"), most=F.max("n")
    )
    blocks = math.ceil((seen["words"] or 1) / BLOCK_WORDS)
    pairs = _near_from_one_end(vocabulary, blocks, False).union(_near_from_one_end(vocabulary, blocks, True))
    # A word has at most as many near words as there are single edits, so this set is small.
    best = pairs.groupBy("word", "n").agg(F.collect_set(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("near")).select(
        "word", "n", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best"),
    )
    standard = -F.col("best.minus") >= ratio * F.col("n")
    near = materialize(
        best.select("word", "n_near", F.when(standard, F.col("best.near")).alias("form"), F.when(standard, -F.col("best.minus")).alias("form_n")),
        "near_words",
    )
    # Occurrences grow by the ratio with each step, which bounds the length of a chain; each round doubles the steps taken.
    steps = max(1, math.floor(math.log(max(2, seen["most"] or 0), max(2, ratio))) + 1)
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def letter_runs(text: Column, shortest: int) -> Column:
    """The maximal runs of at least ``shortest`` Latin letters in a text, with A to Z in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]{%d,}" % shortest), F.lit(0)), lambda run: F.translate(run, UPPER, LOWER))


def vocabulary_of(words: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """Distinct words of at least ``shortest`` characters with at least ``fewest`` occurrences, from one row for each occurrence."""
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= fewest)
