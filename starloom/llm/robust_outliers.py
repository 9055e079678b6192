"""Quality rules: reject documents whose statistics lie far from those of their language and source.

Each language and source gets a minimum-covariance-determinant estimate of the
centre and scatter of its documents' statistics: the moments of the share
:data:`CORE` of documents that lie closest together, so that junk neither
moves the centre nor widens the scatter.  A document is rejected when its
squared Mahalanobis distance exceeds ``cutoff``, or by the base rules.

A group's rows are dealt into blocks of about :data:`BLOCK_ROWS`.  Every block
finds its own core by concentration steps and the cores' moments are summed,
so a group of any size is estimated from all of its rows without gathering
them.  :data:`PRIOR_ROWS` rows with the moments of the whole language are added
to each group, which settles groups of few rows.

Null language or source counts as a group of its own.  Null text has no words
and fails the base rules.  Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import gaussian
from starloom.llm.text_statistics import quality_features, text_counts
from starloom.operators.materialize import materialize

SIZE = 5  # features
CORE = 0.6
BLOCK_ROWS = 4096
PRIOR_ROWS = 100.0
STEPS = 30
# Smallest standard deviation of each feature, in the features' own units: what
# a few stray symbols, capitals or repeats in a text of fifty words amount to.
FLOOR = np.array([0.08, 0.12, 0.15, 0.10, 0.05])
CUTOFF = 30.86  # a normal vector of five features exceeds this once in 100,000

GROUP = ["_lang", "_source"]
FEATURES = [f"_f{i}" for i in range(SIZE)]


def base_failed(counts: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them inside repeated three-word windows."""
    return (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )


def core_rows(rows: np.ndarray) -> np.ndarray:
    """The rows that concentration steps settle on, started from medians and deviations."""
    keep = max(1, int(np.ceil(CORE * len(rows))))
    centre = np.median(rows, axis=0)
    spread = 1.5 * np.median(np.abs(rows - centre), axis=0) + FLOOR
    core = np.sort(np.argsort((((rows - centre) / spread) ** 2).sum(axis=1), kind="stable")[:keep])
    for _ in range(STEPS):
        _, centre, covariance = gaussian.unpack(gaussian.pack(rows[core]), SIZE)
        shifted = rows - centre
        distance = (shifted @ np.linalg.inv(covariance + np.diag(FLOOR**2)) * shifted).sum(axis=1)
        closest = np.sort(np.argsort(distance, kind="stable")[:keep])
        if np.array_equal(closest, core):
            break
        core = closest
    return rows[core]


def core_inflation(size: int = SIZE, core: float = CORE) -> float:
    """How much larger a normal vector's covariance is than that of its central share ``core``."""
    radius = np.linspace(0, size + 12 * np.sqrt(size), 200_001)[1:]

    def share_within(freedom: int) -> np.ndarray:
        density = radius ** (freedom / 2 - 1) * np.exp(-radius / 2)
        return np.cumsum(density) / density.sum()

    edge = np.searchsorted(share_within(size), core)
    return float(core / share_within(size + 2)[edge])


def _block_moments(block: pd.DataFrame) -> pd.DataFrame:
    moments = gaussian.pack(core_rows(block[FEATURES].to_numpy()))
    keys = [block[name].iloc[0] for name in GROUP]
    return pd.DataFrame([[*keys, *moments]], columns=[*GROUP, *gaussian.moment_names(SIZE)])


def _shape(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, inflation = gaussian.moment_names(SIZE), core_inflation()
    for groups in batches:
        fitted = []
        for moments in groups[names].to_numpy():
            _, centre, covariance = gaussian.unpack(moments, SIZE)
            fitted.append((centre.tolist(), gaussian.whitening(inflation * covariance + np.diag(FLOOR**2))))
        yield groups[GROUP].assign(centre=[f[0] for f in fitted], whitener=[f[1] for f in fitted])


def with_features(docs: DataFrame) -> DataFrame:
    """Add the counts of the text, the group keys and the features."""
    counted = docs.withColumn("_counts", text_counts(F.col("text")))
    keys = {"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}
    features = dict(zip(FEATURES, quality_features(F.col("_counts"))))
    return counted.withColumns(keys | features)


def fit(featured: DataFrame) -> DataFrame:
    """``(_lang, _source, centre, whitener)`` of every group, from the rows that pass the base rules."""
    rows = featured.where(~base_failed(F.col("_counts"))).select("doc_id", *GROUP, *FEATURES)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_rows") / BLOCK_ROWS))
    dealt = rows.join(rows.groupBy(GROUP).agg(F.count("*").alias("_rows")), GROUP).withColumn(
        "_block", F.pmod(F.xxhash64("doc_id", *FEATURES), blocks)
    )
    names = gaussian.moment_names(SIZE)
    schema = "_lang string, _source string, " + ", ".join(f"{name} double" for name in names)
    # Without this shuffle, Spark would group the blocks where the join left them: a whole group in one task.
    cores = dealt.repartition(*GROUP, "_block").groupBy(*GROUP, "_block").applyInPandas(_block_moments, schema)
    groups = materialize(cores.groupBy(GROUP).agg(*[F.sum(name).alias(name) for name in names]), "outlier_groups")
    prior = groups.groupBy("_lang").agg(*[F.sum(name).alias(f"_all_{name}") for name in names])
    settled = groups.join(prior, "_lang").select(
        *GROUP, *[(F.col(n) + PRIOR_ROWS * F.col(f"_all_{n}") / F.col("_all_m")).alias(n) for n in names]
    )
    return settled.mapInPandas(_shape, "_lang string, _source string, centre array<double>, whitener array<double>")


def with_verdict(featured: DataFrame, groups: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept``; a row whose group has no estimate fails the base rules."""
    size = SIZE * (SIZE + 1) // 2
    distance = gaussian.squared_distance(
        [F.col(name) for name in FEATURES],
        [F.col("centre")[i] for i in range(SIZE)],
        [F.col("whitener")[i] for i in range(size)],
    )
    judged = featured.join(groups, GROUP, "left").withColumns(
        {"base_failed": base_failed(F.col("_counts")), "distance": distance}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)).drop("centre", "whitener")


def judge_documents(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document."""
    featured = materialize(with_features(docs.select("doc_id", "text", "lang", "source")).drop("text"), "text_counts")
    return with_verdict(featured, fit(featured)).select(
        "doc_id",
        *[f"_counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        "distance",
    )


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, whatever the names of these."""
    featured = with_features(docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang", "source"))
    groups = materialize(fit(materialize(featured.select("doc_id", *GROUP, *FEATURES, "_counts"), "text_counts")), "outlier_groups")
    return with_verdict(featured, groups).where("kept").select("document.*")
