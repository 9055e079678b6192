"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables.  All but the last return documents with their own columns.

Most steps hand whole texts to Python.  The stages set the session to send a few
megabytes of them at once; else Spark and Python would each hold all texts of a task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import compact_windows, discriminant, pattern_packing, queries, robust_outliers, signature_tree
from starloom.operators.materialize import materialize

BATCH_BYTES = 1 << 22  # of the texts that Python gets at once

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with the session set for it and for whoever writes its result."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose statistics lie far from those of their language and source."""
    return robust_outliers.keep_ordinary(docs)


@in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier, learned from the labels, scores as poor."""
    return discriminant.keep_good(docs, queries.quality_labels(spark, sf_dir), queries.POSITIVE_SCORE)


@in_small_batches
def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return signature_tree.keep_one_of_each(docs, width=5, percent=80)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document keeps."""
    return compact_windows.remove_repeats(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pattern_packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_outliers),
    ("quality classifier", drop_low_quality),
    ("similar documents", drop_similar_documents),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next reads it."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
