"""Streaming monitors of download progress and response outcomes.

Both keep their state in Structured Streaming's checkpointed state store and
never use a watermark to drop rows: a capture arriving however late still
counts in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.json import strict_from_json
from starloom.plans.lists import file_owner_columns
from starloom.session import new_work_dir
from starloom.sources.feeds import FEED_SCHEMAS, LIST_PAGES, RESPONSES, feed_pattern
from starloom.streaming import batches

CAPTURE_SCHEMA = "hour timestamp, path string, fetched_at timestamp, username string, entries int"
PAGE_BODY = "struct<anime:array<struct<mal_id:bigint>>>"


def feed_stream(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed table, stored as one file or as a folder of part files, as a stream."""
    return spark.readStream.schema(FEED_SCHEMAS[feed]).parquet(feed_pattern(root, feed))


def hourly_page_captures(stream: DataFrame) -> DataFrame:
    """Distinct captures of list pages with their hour, owner and entry count.

    ``dropDuplicates`` without a watermark keeps every capture's key in the
    state store, so a repeated or late row is written exactly once.
    """
    pages = stream.select(
        F.window("fetched_at", "1 hour").getField("start").alias("hour"),
        "path", "fetched_at", *file_owner_columns(F.col("path")),
        F.size(strict_from_json(F.col("body"), PAGE_BODY).getField("anime")).alias("entries"),
    ).where("is_page")
    return pages.dropDuplicates(["path", "fetched_at", "entries"]).select(
        "hour", "path", "fetched_at", "username", F.when(F.col("entries") >= 0, F.col("entries")).alias("entries")
    )


def run_page_monitor(spark: SparkSession, root: str, out: str) -> None:
    query = (
        hourly_page_captures(feed_stream(spark, root, LIST_PAGES)).writeStream
        .format("parquet").outputMode("append")
        .option("path", f"{out}/captures")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def page_rollup(spark: SparkSession, out: str) -> DataFrame:
    """Hourly totals; of several captures of a path within an hour the latest counts."""
    captures = spark.read.schema(CAPTURE_SCHEMA).parquet(f"{out}/captures").groupBy("hour", "path").agg(
        F.max_by("entries", F.struct("fetched_at", "entries")).alias("entries"), F.max("username").alias("username")
    )
    return captures.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.count_distinct("username").cast("bigint").alias("owners"),
    )


def page_fetch_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Pages, entries and owners captured per UTC hour, from a checkpointed stream."""
    out = new_work_dir(spark, "page_monitor")
    run_page_monitor(spark, root, out)
    return page_rollup(spark, out)


RESPONSE_COUNTS_SCHEMA = "hour timestamp, kind string, http_status int, responses bigint"


def run_response_monitor(spark: SparkSession, root: str, out: str) -> None:
    """Hourly counts per kind and status; the whole result is committed each batch."""
    counts = feed_stream(spark, root, RESPONSES).groupBy(
        F.window("fetched_at", "1 hour").getField("start").alias("hour"), "kind", "http_status"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("responses"))

    def commit(df: DataFrame, batch_id: int) -> None:
        if batches.batch_committed(spark, out, batch_id):
            return
        attempt = batches.new_attempt()
        df.write.parquet(f"{out}/counts/{attempt}")
        batches.commit_batch(spark, out, batch_id, attempt)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(commit)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def response_rollup(spark: SparkSession, out: str) -> DataFrame:
    attempts = batches.committed_attempts(spark, out)
    if not attempts:
        counts = spark.createDataFrame([], RESPONSE_COUNTS_SCHEMA)
    else:
        counts = spark.read.schema(RESPONSE_COUNTS_SCHEMA).parquet(f"{out}/counts/{attempts[-1][1]}")
    per_kind = Window.partitionBy("hour", "kind")
    errors = F.sum(F.when(F.col("http_status") != 200, F.col("responses")).otherwise(0)).over(per_kind)
    return counts.select(
        "hour", "kind", "http_status", "responses",
        (errors / F.sum("responses").over(per_kind)).cast("double").alias("error_share"),
    )


def response_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Responses per UTC hour, kind and status with the hour's error share."""
    out = new_work_dir(spark, "response_monitor")
    run_response_monitor(spark, root, out)
    return response_rollup(spark, out)
