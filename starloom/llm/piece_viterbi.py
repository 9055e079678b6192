"""SentencePiece encoding and decoding with a streaming Viterbi search.

The pieces of a byte-pair model form a lattice over the text: a path is legal
when every two neighbouring pieces are what the model's merges make of the two
together, and exactly one legal path leads to each position.  The search keeps,
for the positions that a piece may still start from, a pointer to the piece
before.  That window is as long as the longest piece.  Once the pointers of all
its positions lead back to one boundary, nothing later can change what lies
before it, and those ids are given out (:meth:`PieceModel.stream`).

In models whose pieces hold the space mark only at their start, a space after
another character is always such a boundary, so texts are cut there and the ids
of recurring words are remembered.

A null text has null ids; an empty text has none.  Characters outside the
vocabulary become byte pieces.  Decoding gives back the text, except that the
space mark itself reads as a space.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
REMEMBERED_WORDS = 1_500_000  # about 350 MB


class PieceModel:
    """The pieces, scores and legal neighbours of one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        ordinary = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.surface = np.array([b""] * len(ids), dtype=object)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        marks_lead = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if marks_lead else "(?s).+")
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: merge the neighbours with the best score, leftmost first, until none merge."""
        parts = list(text)
        while True:
            merges = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not merges:
                return parts
            _, at = min(merges)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def legal(self, left: str, right: str) -> bool:
        """Whether the two pieces may follow each other."""
        if len(self.neighbours) > REMEMBERED_WORDS // 3:
            self.neighbours.clear()
        known = self.neighbours[left, right] = self.merged(left + right) == [left, right]
        return known

    def stream(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """The pieces of a text that arrives character by character, as soon as they are certain."""
        recent = ""  # the text behind the last boundary that was given out
        pieces: list[str | None] = [None]  # the piece that ends at each position of ``recent``
        before = None  # the piece that ended at that boundary
        ids, neighbours = self.ids, self.neighbours
        for character in characters:
            recent += character
            end = len(recent)
            found = None
            # Exactly one piece fits, and most pieces are short.
            for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                previous = pieces[start] if start else before
                if previous is None and start:
                    continue
                piece = recent[start:]
                if piece not in ids and start < end - 1:
                    continue
                if previous is not None:
                    legal = neighbours.get((previous, piece))
                    if not (self.legal(previous, piece) if legal is None else legal):
                        continue
                found = piece
                break
            pieces.append(found)
            if end >= 2 * self.longest:
                boundary = self._converged(pieces)
                if boundary:
                    yield self._path(pieces, boundary)
                    before, recent = pieces[boundary], recent[boundary:]
                    pieces = [None, *pieces[boundary + 1 :]]
        yield self._path(pieces, len(recent))

    def _converged(self, pieces: list[str | None]) -> int:
        """The last boundary on the paths to every position of the window."""
        window = range(max(1, len(pieces) - self.longest), len(pieces))
        open_ends = {end for end in window if pieces[end] is not None}
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(latest - len(pieces[latest]))
        return open_ends.pop() if open_ends else 0

    @staticmethod
    def _path(pieces: list[str | None], end: int) -> list[str]:
        path = []
        while end:
            path.append(pieces[end])
            end -= len(pieces[end])
        return path[::-1]

    def _word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in (piece for part in self.stream(word) for piece in part):
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        parts = []
        for word in self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) > REMEMBERED_WORDS:
                    self.words.clear()
                ids = self.words[word] = self._word_ids(word)
            parts.append(ids)
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        return b"".join(self.surface[ids]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _loaded(name: str) -> PieceModel:
    """The model of a worker, kept for its later tasks."""
    return PieceModel(SparkFiles.get(name))


class PieceCodec:
    """Column functions for one model file, which is sent to every executor."""

    def __init__(self, spark: SparkSession, model_path: str):
        spark.sparkContext.addFile(model_path)
        self.name = model_path.rsplit("/", 1)[-1]

    def encode(self, text: Column) -> Column:
        """The ids of a text column, as an array."""
        name = self.name

        def encode_texts(texts: pa.Array) -> pa.Array:
            model = _loaded(name)
            rows = [None if text is None else model.encode(text) for text in texts.to_pylist()]
            offsets = np.cumsum([0, *[0 if row is None else len(row) for row in rows]], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int32), *[row for row in rows if row is not None]])
            return pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(values), mask=pa.array([row is None for row in rows], pa.bool_())
            )

        return F.arrow_udf(encode_texts, ArrayType(IntegerType()))(text)

    def decode(self, ids: Column) -> Column:
        """The text of a column of ids."""
        name = self.name

        def decode_ids(rows: pa.Array) -> pa.Array:
            model = _loaded(name)
            return pa.array([None if not row.is_valid else model.decode(row.values.to_numpy()) for row in rows], pa.string())

        return F.arrow_udf(decode_ids, StringType())(ids)
