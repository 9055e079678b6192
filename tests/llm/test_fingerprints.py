"""Fingerprints of very long texts."""

from starloom.llm import multiset_hash


def test_likeness_of_texts_with_many_clauses(spark):
    clauses = [f"w{i}," for i in range(80_000)]
    frame = spark.createDataFrame([(" ".join(clauses), " ".join(clauses[:40_000]))], "whole string, half string")
    for name in ("whole", "half"):
        frame = multiset_hash.with_fingerprint(frame, name, f"{name}_hash")
    likeness = frame.select(multiset_hash.likeness(frame["whole_hash"], frame["half_hash"])).first()[0]
    assert abs(likeness - 2 / 3) < 0.2
