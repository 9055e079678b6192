"""Cut lineage by writing a DataFrame as a table in the shared checkpoint folder.

``DataFrame.checkpoint()`` computes an uncached frame twice (once to count,
once to write) and stores serialized rows.  Writing Parquet into a fresh
folder under ``spark.checkpoint.dir`` computes it once, stores it columnar,
and reading it back with the known schema needs no inference job.  The folder
survives lost executors, so later stages never recompute the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from starloom.session import new_work_dir


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the written table."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, purpose: str, **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize` that also returns aggregate ``metrics`` observed during the write.

    Iterative jobs use this to learn, say, how many rows changed in a round
    without running a second job over the round's output.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    observation = Observation(purpose)
    df.observe(observation, *[value.alias(name) for name, value in metrics.items()]).write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get
