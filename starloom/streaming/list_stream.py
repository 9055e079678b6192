"""Incremental, restartable staging of watch-list page files.

The page table is read as a stream.  Each micro-batch keeps the latest capture
of each path it holds, compares it with the path index built by earlier
batches, and stages only paths that are new or captured later than before.
Entries carry their path and capture time, so the staged table is the entries
whose (path, capture time) is the latest in the index: a re-fetched path
replaces its earlier entries, an equal or earlier capture changes nothing, and
late rows are never dropped.  Batches commit through
:mod:`starloom.streaming.batches`, so a stop and restart stages no file twice
and skips none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import lists
from starloom.schemas import STAGING_ANIME_LIST
from starloom.session import new_work_dir
from starloom.sources.feeds import FEED_SCHEMAS, LIST_PAGES, feed_pattern
from starloom.streaming import batches

INDEX_SCHEMA = "path string, fetched_at timestamp"
STAGED_SCHEMA = "path string, fetched_at timestamp, " + STAGING_ANIME_LIST.ddl
QUARANTINE_SCHEMA = "path string, fetched_at timestamp, entry_index int, reason string"


def page_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The list-page feed as a stream of (path, fetched_at, body) rows."""
    reader = spark.readStream.schema(FEED_SCHEMAS[LIST_PAGES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_pattern(root, LIST_PAGES))


def _process_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    if batches.batch_committed(spark, out, batch_id):
        return
    latest = lists.latest_pages(batch)
    index = batches.read_committed(spark, out, "index", INDEX_SCHEMA).groupBy("path").agg(
        F.max("fetched_at").alias("known_at")
    )
    newer = latest.join(index, "path", "left").where(
        F.col("known_at").isNull() | (F.col("fetched_at") > F.col("known_at"))
    ).drop("known_at")
    attempt = batches.new_attempt()
    classified = lists.classify_pages(newer)
    entries = lists.page_entries(classified)
    newer.select("path", "fetched_at").write.parquet(f"{out}/index/{attempt}")
    entries.where(F.col("entry_problem").isNull()).select(
        "path", "fetched_at", *lists.staged_entry_columns()
    ).write.parquet(f"{out}/staged/{attempt}")
    bad_files = classified.where(F.col("file_problem").isNotNull()).select(
        "path", "fetched_at", F.lit(None).cast("int").alias("entry_index"), F.col("file_problem").alias("reason")
    )
    bad_entries = entries.where(F.col("entry_problem").isNotNull()).select(
        "path", "fetched_at", F.col("entry_index").cast("int"), F.col("entry_problem").alias("reason")
    )
    bad_files.unionByName(bad_entries).write.parquet(f"{out}/quarantine/{attempt}")
    batches.commit_batch(spark, out, batch_id, attempt)


def run_list_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Stage everything available now, then stop; safe to call again after a stop."""
    query = (
        page_stream(spark, root, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, batch_id: _process_batch(spark, out, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def staged_table(spark: SparkSession, out: str) -> DataFrame:
    """The staged entries of the latest capture of every path seen so far."""
    latest = batches.read_committed(spark, out, "index", INDEX_SCHEMA).groupBy("path").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    staged = batches.read_committed(spark, out, "staged", STAGED_SCHEMA)
    return staged.join(latest, ["path", "fetched_at"]).select(*STAGING_ANIME_LIST.columns)


def incremental_list_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the page feed into a fresh staging folder and return the final table."""
    out = new_work_dir(spark, "list_stream")
    run_list_stream(spark, root, out, f"{out}/_checkpoint")
    return staged_table(spark, out)
