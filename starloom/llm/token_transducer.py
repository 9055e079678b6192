"""Token counts with a tokenizer compiled into a finite-state transducer.

The tokenizers meant here split a text into words with :data:`SPLIT` and merge
the bytes of each word by rank.  Both steps together are one deterministic
machine that reads the text character by character.  Each transition is
annotated with the number of tokens by which the count of the text read so far
changes.  A state holds what later characters may depend on: which tokens may
still grow, and which token stands before each of them.  States and transitions
are compiled when a text first needs them.

White space leads from every state to the initial one.  So the effect of a chunk
of text on any state is known without the text before it: run the characters
before the first white space from that state, add a fixed count, and go on from
the state that the characters after the last white space lead to
(:class:`ChunkMap`).  These maps are associative.  Texts are cut into chunks of
bounded length, each chunk is mapped by itself, and the maps of a text are
composed pairwise, in logarithmically many steps.

A null text counts as an empty one, with no tokens.  Repeated rows are counted
one by one.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from starloom.operators.materialize import materialize

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_END = "</w>"
CHUNK = 1 << 16  # characters
MAX_STATES = 400_000  # about 400 MB; the machine is compiled anew beyond
SPACE = " \t\n\x0b\x0c\r"
EDGES = re.compile(f"([^{SPACE}]*)[{SPACE}](?:(.*)[{SPACE}])?([^{SPACE}]*)", re.DOTALL)
MAP_DDL = "head string, tokens long, tail string"


def normalized(text: str) -> str:
    """A text as these tokenizers read it, but for white space."""
    if not text.isascii():
        # Characters are lower-cased one by one, without the special form of a final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class ChunkMap(NamedTuple):
    """What a chunk does to the state before it.

    ``head`` is read from that state and ``tail`` from the initial state;
    ``tokens`` are counted between them.  A chunk without white space is all
    head, and has no tail.
    """

    head: str
    tokens: int
    tail: str | None


class State(dict):
    """A state's transitions: character to next state and change of the token count."""

    __slots__ = ("machine", "kind", "window", "starts")

    def __init__(self, machine: TokenTransducer, kind: str, window: str, starts: tuple):
        self.machine, self.kind, self.window, self.starts = machine, kind, window, starts

    def __missing__(self, character: str) -> tuple[State, int]:
        step = self[character] = self.machine.compile(self, character)
        return step


class TokenTransducer:
    """The transducer of one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        if splitter["pattern"] != {"Regex": SPLIT} or spec["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} does not split words as this transducer does")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.vocabulary = set(spec["model"]["vocab"])
        bare = {token.removesuffix(WORD_END) or token for token in self.vocabulary}
        self.prefixes = {token[:end] for token in bare for end in range(len(token))}
        self.specials = re.compile("|".join(re.escape(token["content"]) for token in spec["added_tokens"]) or "(?!)")
        self.characters: dict[str, tuple[str, str]] = {}
        self.neighbours: dict[tuple[str | None, str], bool] = {}
        self.states: dict[tuple, State] = {}
        # A start is (length so far, token before it, tokens of the whole text since it).
        self.initial = State(self, "", "", ((0, None, 0),))

    # ------------------------------------------------------------ compilation

    def character(self, character: str) -> tuple[str, str]:
        """The kind of a character (space, letter, number or other) and its bytes as the vocabulary writes them."""
        known = self.characters.get(character)
        if known is None:
            words = self.tokenizer.pre_tokenizer.pre_tokenize_str(character * 2)
            if len(words) != 1:
                kind = "number" if words else "space"
            else:
                kind = "letter" if len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a" + character)) == 1 else "other"
            symbols = "".join(word for word, _ in words)
            known = self.characters[character] = kind, symbols[: len(symbols) // 2]
        return known

    def merged(self, parts: list[str]) -> list[str]:
        """Merge neighbours, those of the lowest rank first."""
        while True:
            ranked = [(self.ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
            if not ranked:
                return parts
            _, at = min(ranked)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def adjacent(self, left: str | None, right: str) -> bool:
        """Whether the tokenizer leaves these two tokens side by side (no ``left``: whether it makes ``right``)."""
        known = self.neighbours.get((left, right))
        if known is None:
            ending = right.endswith(WORD_END) and right != WORD_END
            symbols = list(right.removesuffix(WORD_END) if ending else right)
            if ending:
                symbols[-1] += WORD_END
            before = [] if left is None else [left]
            known = self.merged([*(left or ""), *symbols]) == [*before, right]
            self.neighbours[left, right] = known
        return known

    def grow(self, window: str, starts: tuple, symbol: str) -> tuple[str, tuple, int]:
        """Add one byte to a word: the new window and starts, and the change of the token count.

        Exactly one token can end at each byte next to what stands before it, and
        exactly one can end the word there.
        """
        window += symbol
        inner = ending = None
        for length, before, tokens in starts:
            piece = window[len(window) - 1 - length :]
            if inner is None and piece in self.vocabulary and self.adjacent(before, piece):
                inner = before, piece, tokens
            if ending is None and piece + WORD_END in self.vocabulary and self.adjacent(before, piece + WORD_END):
                ending = 1 - tokens
        # Counts are kept against the text's count if it ended here, so the inner token needs its own.
        _, last, since = inner
        kept = [
            (length + 1, before, tokens + ending)
            for length, before, tokens in starts
            if window[len(window) - 1 - length :] in self.prefixes
        ]
        kept.append((0, last, ending - 1 + since))
        return window[len(window) - kept[0][0] :], tuple(kept), ending

    def compile(self, state: State, character: str) -> tuple[State, int]:
        """The transition of a state for a character."""
        kind, symbols = self.character(character)
        if kind == "space":
            return self.initial, 0
        quoted = state.kind + character if state.kind.startswith("'") else ""
        if quoted in CONTRACTIONS:
            # Its characters were counted as words of their own until now.
            apart = self.run(state.kind)
            whole = "".join(self.character(c)[1] for c in quoted)
            return self.initial, self.reach("other", self.initial, whole)[1] - apart
        runs = {"letter": state.kind == "letter" or len(state.kind) == 2, "other": state.kind in ("other", "'")}
        continued = runs.get(kind, False)
        if character == "'" and not continued:
            kind = "'"
        elif quoted and any(word.startswith(quoted) for word in CONTRACTIONS):
            kind = quoted
        reached, tokens = self.reach(kind, state if continued else self.initial, symbols)
        return (self.initial if kind == "number" else reached), tokens

    def reach(self, kind: str, state: State, symbols: str) -> tuple[State, int]:
        window, starts, total = state.window, state.starts, 0
        for symbol in symbols:
            window, starts, change = self.grow(window, starts, symbol)
            total += change
        key = kind, window, starts
        reached = self.states.get(key)
        if reached is None:
            reached = self.states[key] = State(self, *key)
        return reached, total

    # ------------------------------------------------------------ counting

    def run(self, text: str) -> int:
        """The tokens of a normalized text."""
        state, total = self.initial, 0
        for character in text:
            state, tokens = state[character]
            total += tokens
        return total

    def count(self, text: str) -> int:
        """The tokens of a text, those written out as special strings included."""
        if len(self.states) > MAX_STATES:
            self.states.clear()
            self.initial.clear()
            self.neighbours.clear()
        parts = self.specials.split(text) if "<" in text else [text]
        return len(parts) - 1 + sum(self.run(normalized(part)) for part in parts)

    def chunk_map(self, chunk: str) -> ChunkMap:
        found = EDGES.fullmatch(chunk)
        if found is None:
            return ChunkMap(chunk, 0, None)
        head, inner, tail = found.groups()
        return ChunkMap(head, self.count(inner) if inner else 0, tail)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if first.tail is None:
            return second._replace(head=first.head + second.head)
        if second.tail is None:
            return first._replace(tail=first.tail + second.head)
        between = self.count(first.tail + second.head)
        return ChunkMap(first.head, first.tokens + between + second.tokens, second.tail)

    def total(self, maps: list[ChunkMap]) -> int:
        """The tokens of a text from the maps of its chunks, composed pairwise."""
        while len(maps) > 1:
            pairs = [self.compose(*maps[at : at + 2]) for at in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2 :]
        whole = maps[0]
        return self.count(whole.head) + whole.tokens + self.count(whole.tail or "")


@lru_cache(maxsize=1)
def _loaded(name: str) -> TokenTransducer:
    """The transducer of a worker, kept for its later tasks."""
    return TokenTransducer(SparkFiles.get(name))


def _chunk_maps(chunk: Column, name: str) -> Column:
    def map_chunks(chunks: pa.Array) -> pa.Array:
        machine = _loaded(name)
        maps = [machine.chunk_map(text.as_py()) for text in chunks]
        columns = zip(*maps) if maps else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))], names=ChunkMap._fields
        )

    return F.arrow_udf(map_chunks, StructType.fromDDL(MAP_DDL))(chunk)


def _composed(maps: Column, name: str) -> Column:
    def compose_maps(texts: pa.Array) -> pa.Array:
        machine = _loaded(name)
        return pa.array([machine.total([ChunkMap(m["head"], m["tokens"], m["tail"]) for m in text.as_py()]) for text in texts])

    return F.arrow_udf(compose_maps, LongType())(maps)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row; only ``doc_id`` and ``text`` are read.

    The maps are written once, which also fixes the row numbers that keep the
    chunks of equal rows apart.  Only they are shuffled, not the texts.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    text = F.coalesce(F.col("text"), F.lit(""))
    cuts = F.sequence(F.lit(0), F.floor(F.char_length(text) / CHUNK).cast("int"))
    chunks = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row")).select(
        "row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.posexplode(F.transform(cuts, lambda cut: F.substring(F.col("text"), cut * CHUNK + 1, F.lit(CHUNK)))).alias("place", "chunk"),
    )
    mapped = materialize(chunks.withColumn("map", _chunk_maps(F.col("chunk"), name)).drop("chunk"), "chunk_maps")
    texts = mapped.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("place", "map"))).alias("maps"),
    )
    return texts.select("doc_id", "n_bytes", _composed(F.col("maps.map"), name).alias("n_tokens"))
