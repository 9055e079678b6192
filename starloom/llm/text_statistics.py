"""Counts over whole texts that the quality operators share.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return, which is how
``bytes.split`` cuts.  Null text has no words.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words inside ``width``-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(width))))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def duplicate_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    n_lines, n_dup_lines = duplicate_lines(text)
    return (
        len(words),
        len(b"".join(words).translate(None, CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        n_lines,
        n_dup_lines,
        repeated_window_words(words),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _count_texts(texts: pa.Array) -> pa.Array:
    rows = [count_text(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [[] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of the counts of one text column."""
    counts = StructType([StructField(name, LongType()) for name in COUNTS])
    return F.arrow_udf(_count_texts, counts)(text.cast("binary"))


def quality_features(counts: Column) -> list[Column]:
    """Statistics of a text, transformed so that ordinary prose spreads evenly around its centre.

    In order: log of the mean word length, and the square roots of the symbols
    per word, of the shares of repeated lines and of words in repeated
    windows, and of the capitals per character.  A few extra units in each
    denominator keep very short texts near the centre; a text without words
    has the length feature of one-character words and zeros.
    """
    words, chars = counts["n_words"].cast("double"), counts["word_chars"].cast("double")
    return [
        F.log((chars + 5) / (words + 1)),
        F.sqrt(counts["n_symbols"] / (words + 5)),
        F.sqrt(counts["n_dup_lines"] / (counts["n_lines"] + 2.0)),
        F.sqrt(counts["n_repeat_words"] / (words + 5)),
        F.sqrt(counts["n_capitals"] / (chars + 20)),
    ]
