"""The corpus operators applied to whole tables under one folder.

Each function takes the session and the folder that holds the tables
``documents``, ``labels``, ``pages`` and ``conversations`` as Parquet, applies
one operator to its whole table and returns every row of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    compact_windows,
    discriminant,
    multiset_hash,
    pattern_packing,
    piece_viterbi,
    robust_outliers,
    role_repair,
    signature_tree,
    subword_toxicity,
    token_transducer,
    url_rules,
)
from starloom.operators.materialize import materialize

LISTED_RULES = (
    url_rules.ListedRule("allow", "org", "/"),
    url_rules.ListedRule("block", "example.org", "/es/"),
    url_rules.ListedRule("block", "example.org", "/en/1"),
    url_rules.ListedRule("allow", "com", "/fr/"),
    url_rules.ListedRule("block", "com", "/de/"),
)
POSITIVE_SCORE = 0.3
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    return robust_outliers.judge_documents(read_table(spark, root, "documents"))


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels to learn quality from; those of fold 0 of 5 are held out."""
    return read_table(spark, root, "labels").where(fold(F.col("doc_id"), 5) != 0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels of folds 1 to 4 of 5."""
    docs = discriminant.with_counts(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    docs = materialize(docs, "text_counts")
    labels = quality_labels(spark, root)
    densities = discriminant.train(docs, labels)
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), discriminant.score(densities, F.col("counts")).alias("score")
    ).withColumn("predicted", (F.col("score") >= POSITIVE_SCORE).cast("int"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), LISTED_RULES)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return multiset_hash.fingerprint_edits(read_table(spark, root, "documents"))


def passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 50 words that another document holds too."""
    return compact_windows.repeated_passages(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of documents with similar three-word shingles."""
    return signature_tree.similarity_components(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pattern_packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered."""
    return role_repair.format_conversations(read_table(spark, root, "conversations"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives the text back."""
    codec = piece_viterbi.PieceCodec(spark, tokenizer_file("piece_bpe_32k.model"))
    encoded = read_table(spark, root, "documents").select("doc_id", "text", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", codec.decode(F.col("ids")).eqNullSafe(F.col("text")).alias("restored")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of folds 0, 1 and 3 of 4."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), 4) != 2)
    model = subword_toxicity.learn(docs, labels)
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), subword_toxicity.score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= POSITIVE_SCORE).cast("int"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than a context of 2048 tokens."""
    counts = token_transducer.count_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
