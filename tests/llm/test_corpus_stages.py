"""Stages of the corpus pipeline on small documents."""

import random
from pathlib import Path

import corpus_pipeline
import pyarrow as pa
from helpers_llm import documents, prose
from pyspark.sql import functions as F
from starloom.llm import compact_windows, robust_outliers, signature_tree
from starloom.session import checkpoint_root


def test_copy_with_added_words_is_dropped(spark):
    rng = random.Random(13)
    text = prose(rng, 100)
    docs = documents(spark, [text, f"{text} {prose(rng, 20)}", prose(rng, 100)])
    assert {row["doc_id"] for row in corpus_pipeline.drop_similar_documents(spark, docs, "").collect()} == {0, 2}


def test_columns_of_the_caller_keep_their_values(spark):
    rng = random.Random(14)
    text = prose(rng, 90)
    docs = documents(spark, [text, f"{text} end", *[prose(rng, 90) for _ in range(30)], None])
    names = ["kept", "centre", "whitener", "base_failed", "_counts", "_lang", "_id", "id", "ranges", "_ranges", "document", "component_id", "n_words"]
    clashing = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names})
    for stage in (robust_outliers.keep_ordinary, signature_tree.keep_one_of_each, compact_windows.remove_repeats):
        found = stage(clashing)
        assert found.columns == clashing.columns
        rows = found.collect()
        assert len(rows) > 20
        assert all(row[name] == f"{name} {row['doc_id']}" for row in rows for name in names)
        assert all((row["distance"], row["keys"]) == (1.0, "k") for row in rows)


def test_most_planted_passages_are_found(spark):
    """Passages of 50 to 120 words, some with an edited word, in otherwise different documents."""
    rng = random.Random(15)
    texts, planted = [], {}
    for pair in range(60):
        passage = prose(rng, rng.randrange(52, 120)).split(" ")
        for copy in range(2):
            words = list(passage)
            if copy and pair % 2 and len(words) > 80:
                words[len(words) // 2] = "edited"
            before = prose(rng, rng.randrange(10, 150))
            planted[len(texts)] = len(before.split(" ")), len(words)
            texts.append(f"{before} {' '.join(words)} {prose(rng, rng.randrange(10, 150))}")
    found = compact_windows.repeated_passages(documents(spark, texts)).collect()
    assert all(row["other_id"] == row["doc_id"] - 1 and row["doc_id"] % 2 for row in found)
    hits = 0
    for row in found:
        start, length = planted[row["doc_id"]]
        hits += min(row["end"], start + length) - max(row["start"], start) >= 0.8 * length
    assert hits >= 0.9 * 60


def test_python_gets_few_megabytes_of_text_at_once(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)

    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("word "), 4000), "id").alias("text"))
    try:
        kept = corpus_pipeline.cut_repeated_passages(spark, documents(spark, ["a few words"]), "")
        assert kept.count() == 1
        most = texts.select(F.arrow_udf(batch_bytes, "long")("text").alias("n")).agg(F.max("n")).first()[0]
    finally:
        spark.conf.set(key, before)
    assert most < 1.5 * corpus_pipeline.BATCH_BYTES


def test_windows_that_no_other_document_shares_do_not_stay_on_disk(spark):
    rng = random.Random(16)
    texts = [prose(rng, 1000, 100_000) for _ in range(300)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def written() -> int:
        return sum(path.stat().st_size for path in root.rglob("*.parquet"))

    before = written()
    assert compact_windows.repeated_passages(documents(spark, texts)).count() == 0
    assert written() - before < sum(map(len, texts)) / 10
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
