"""Exactly-once micro-batch output without deleting anything.

A micro-batch that is re-run after a restart gets the same batch id.  Each run
of a batch writes into a fresh attempt folder and then commits a marker
``_batches/<id>.json`` naming that attempt; the marker name can be taken only
once, so a re-run whose batch already committed does nothing, and readers see
exactly one attempt per batch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.sinks.versioned import _fs, _list_names, _read_text, _write_text


def _marker(folder: str, batch_id: int) -> str:
    return f"{folder}/_batches/{batch_id:020d}.json"


def batch_committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    fs, path, _ = _fs(spark, _marker(folder, batch_id))
    return bool(fs.exists(path))


def new_attempt() -> str:
    return uuid.uuid4().hex


def commit_batch(spark: SparkSession, folder: str, batch_id: int, attempt: str) -> None:
    _write_text(spark, _marker(folder, batch_id), json.dumps({"batch": batch_id, "attempt": attempt}))


def committed_attempts(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(batch id, attempt) of every committed batch, in batch order."""
    names = sorted(n for n in _list_names(spark, f"{folder}/_batches") if n.endswith(".json"))
    out = []
    for name in names:
        record = json.loads(_read_text(spark, f"{folder}/_batches/{name}"))
        out.append((int(record["batch"]), record["attempt"]))
    return out


def read_committed(spark: SparkSession, folder: str, part: str, schema: str) -> DataFrame:
    """Union of ``part`` over all committed attempts (empty with ``schema`` if none)."""
    paths = [f"{folder}/{part}/{attempt}" for _, attempt in committed_attempts(spark, folder)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
