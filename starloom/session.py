"""Session helpers: where jobs put what they write, and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LARGE_ROWS = {
    "spark.sql.parquet.columnarReaderBatchSize": 64,  # rows
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 24,
}
_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
_FILTERED_JOINS = {
    f"{_BLOOM}.enabled": True,
    f"{_BLOOM}.creationSideThreshold": "1t",
    f"{_BLOOM}.applicationSideScanSizeThreshold": 0,
    f"{_BLOOM}.expectedNumItems": 4_000_000,
    f"{_BLOOM}.numBits": 1 << 26,  # 8 MB, whatever the size of the tables
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session's ``spark.checkpoint.dir``.  Only when it is unset
    (a local test session) a private temporary folder is created and
    registered with the context, so that every later ``checkpoint()`` and
    every job output of this session has a home.
    """
    context = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    registered = context.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/starloom/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, object]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, str(value).lower())
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def large_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """For jobs over rows that hold whole files: those run inside read few rows at once and hand few to Python."""
    return _settings(spark, _LARGE_ROWS)


def filtered_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """For joins in which few rows of a large table find a partner: most others are left before the shuffle.

    Spark makes a Bloom filter of the smaller side's keys if that side is a table with a comparison in its filter.
    """
    return _settings(spark, _FILTERED_JOINS)


def local_session(app_name: str = "starloom", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects to run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
