"""Toxicity scores from averaged subword vectors and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelled or unseen word shares most of its vector with the words it
resembles.  A window of :data:`WINDOW` words has the mean of its words' vectors, and
a linear softmax turns that into two class probabilities.  A text is as toxic
as its worst window, which keeps one insult visible in a long text.

Vectors and softmax are trained together, on the driver, from at most
``sample`` labelled texts of each class, chosen by a hash of their id.
Each round trains on the worst window of every text under the current model;
the first model compares how often n-grams occur in texts of the two classes.  The scores carry the class shares of all labelled rows.

Null and empty texts, and texts without letters, score as a window without
words.  Without labels of both classes every score is 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
WINDOW = 4
SHORTEST, LONGEST = 3, 6  # n-grams
BUCKETS = 1 << 17
DIMENSIONS = 6
SUPPORT = 3  # texts that must hold an n-gram
DECAY = 1e-5
EPOCHS, RATE = 60, 0.3
REMEMBERED_WORDS = 400_000


def text_words(text: str | None) -> list[str]:
    """The lower-case words of a text; a word repeated in a row counts once."""
    words = WORD.findall((text or "").lower())
    return [word for word, previous in zip(words, [None, *words]) if word != previous]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all words, with their word's position in the list."""
    lengths = np.array([len(word) + 2 for word in words])
    points = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    hashed = np.zeros(len(points), np.uint64)
    ids, owner = [], []
    for size in range(1, LONGEST + 1):
        hashed = hashed[: len(points) - size + 1] * np.uint64(0x100000001B3) + points[size - 1 :]
        if size >= SHORTEST:
            whole = left[: len(hashed)] >= size
            mixed = (hashed[whole] ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            ids.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owner.append(owners[: len(hashed)][whole])
    return np.concatenate(ids), np.concatenate(owner)


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log odds of a window, and the log odds of an empty one."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def word_scores(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                new = list(set(words))
            ids, owner = subwords(new)
            means = np.bincount(owner, self.weights[ids], len(new)) / np.bincount(owner, minlength=len(new))
            self.known.update(zip(new, means.tolist()))
        return np.fromiter(map(self.known.__getitem__, words), float, len(words))

    def windows(self, words: list[str]) -> np.ndarray:
        """The log odds of each window of a text."""
        if not words:
            return np.array([self.bias])
        return np.add.reduceat(self.word_scores(words), np.arange(0, len(words), WINDOW)) / WINDOW + self.bias

    def score(self, text: str | None) -> float:
        odds = self.windows(text_words(text)).max()
        return float(1 / (1 + np.exp(-np.clip(odds, -700, 700))))


class Trainer:
    """Adam steps on n-gram vectors and softmax weights."""

    def __init__(self, used: np.ndarray, seed: int = 7):
        """``used`` marks the n-grams that are trained; the others keep zero vectors."""
        rng = np.random.default_rng(seed)
        self.used = used[:, None]
        self.values = [
            (rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * self.used).astype(np.float32),
            rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32),
            np.zeros(2, np.float32),
        ]
        self.first = [np.zeros_like(value) for value in self.values]
        self.second = [np.zeros_like(value) for value in self.values]
        self.steps = 0

    def fit(self, windows: list[list[str]], labels: np.ndarray, epochs: int, rate: float) -> None:
        """Train on windows of words."""
        vocabulary: dict[str, int] = {"": 0}
        tokens = np.array([vocabulary.setdefault(word, len(vocabulary)) for text in windows for word in text], dtype=int)
        window = np.repeat(np.arange(len(windows)), [len(text) for text in windows])
        ids, owner = subwords(list(vocabulary))
        per_word = np.bincount(owner).astype(np.float32)
        trained = self.used[ids, 0]
        ids, owner = ids[trained], owner[trained]
        target = np.eye(2, dtype=np.float32)[labels]
        balance = (len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2))))[labels, None] / len(labels)
        for _ in range(epochs):
            vectors, weights, bias = self.values
            words = _sums(vectors[ids], owner, len(vocabulary)) / per_word[:, None]
            mean = _sums(words[tokens], window, len(windows)) / WINDOW
            odds = mean @ weights + bias
            share = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (share / share.sum(axis=1, keepdims=True) - target) * balance
            to_word = _sums((error @ weights.T / WINDOW)[window], tokens, len(vocabulary)) / per_word[:, None]
            to_gram = _sums(to_word[owner], ids, BUCKETS) * self.used
            self._step([to_gram + DECAY * vectors, mean.T @ error + DECAY * weights, error.sum(axis=0)], rate)

    def _step(self, gradients: list[np.ndarray], rate: float) -> None:
        self.steps += 1
        for value, first, second, gradient in zip(self.values, self.first, self.second, gradients):
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            size = np.sqrt(second / (1 - 0.999**self.steps)) + 1e-8
            value -= (rate * (first / (1 - 0.9**self.steps)) / size).astype(np.float32)

    def model(self, prior_shift: float = 0.0) -> ToxicityModel:
        vectors, weights, bias = self.values
        return ToxicityModel(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]) + prior_shift)


def _sums(rows: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(groups, column, size) for column in rows.T], axis=1).astype(np.float32)


def class_contrast(texts: list[list[str]], labels: np.ndarray) -> np.ndarray:
    """For each n-gram, the standardised difference of its share of texts in the two classes.

    N-grams of fewer than :data:`SUPPORT` texts say nothing about other texts and get 0.
    """
    found = np.zeros((2, BUCKETS))
    for words, label in zip(texts, labels):
        if words:
            found[label, np.unique(subwords(list(set(words)))[0])] += 1
    sizes = np.maximum(1, np.bincount(labels, minlength=2))[:, None]
    pooled = (found.sum(axis=0) + 1) / (sizes.sum() + 2)
    contrast = (found[1] / sizes[1] - found[0] / sizes[0]) / np.sqrt(pooled * (1 - pooled) * (1 / sizes).sum())
    return np.where(found.sum(axis=0) >= SUPPORT, contrast, 0)


def train(texts: list[str], labels: np.ndarray, share: float, rounds: int = 3) -> ToxicityModel:
    """A model from texts with labels 0 and 1, where label 1 has the given share of all texts."""
    words = [text_words(text) for text in texts]
    contrast = class_contrast(words, labels)
    trainer = Trainer(contrast != 0)
    model = ToxicityModel(contrast, 0.0)
    windows: list[list[str]] = []
    targets: list[int] = []
    for _ in range(rounds):
        # The worst windows of texts of class 0 stay in training, those of class 1 are chosen anew.
        kept = [i for i, target in enumerate(targets) if target == 0]
        windows, targets = [windows[i] for i in kept], [0] * len(kept)
        for text, label in zip(words, labels):
            start = int(model.windows(text).argmax()) * WINDOW
            windows.append(text[start : start + WINDOW])
            targets.append(int(label))
        trainer.fit(windows, np.array(targets), EPOCHS, RATE)
        model = trainer.model()
    # Training weighs both classes alike; the scores should not.
    return trainer.model(float(np.log(share / (1 - share))))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 2500) -> ToxicityModel:
    """Train on up to ``sample`` texts of each class of ``labels`` (``doc_id`` and ``label``)."""
    labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", label)
    counts = {row[0]: row[1] for row in labels.groupBy(label).count().collect()}
    if set(counts) != {0, 1}:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -700.0)
    chosen = [labels.where(F.col(label) == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select("text", label).toPandas()
    if rows[label].nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -700.0)
    return train(rows["text"].tolist(), rows[label].to_numpy(dtype=int), counts[1] / (counts[0] + counts[1]))


def score(model: ToxicityModel, text: Column) -> Column:
    """The toxicity of a text column, 0 to 1."""

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return F.arrow_udf(score_texts, "double")(text)
