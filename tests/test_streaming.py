"""Streaming jobs give the batch answer and survive a restart."""

import tempfile

import pytest

from starloom.plans import lists
from starloom.streaming import list_stream, monitors

from helpers import normalized_rows


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_list_stream_matches_batch_and_restarts(spark, request, which):
    root = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="starloom-stream-")
    list_stream.run_list_stream(spark, root, out, f"{out}/_checkpoint")
    first = normalized_rows(list_stream.staged_table(spark, out).collect())
    list_stream.run_list_stream(spark, root, out, f"{out}/_checkpoint")
    again = normalized_rows(list_stream.staged_table(spark, out).collect())
    batch = normalized_rows(lists.staged_entries(spark, root).collect())
    assert first == batch
    assert again == batch


def test_later_capture_replaces_earlier(spark, medium):
    import pyspark.sql.functions as F

    pages = spark.read.parquet(f"{medium}/animelist_json.parquet")
    out = tempfile.mkdtemp(prefix="starloom-stream-")
    list_stream._process_batch(spark, out, pages, 0)
    before = list_stream.staged_table(spark, out).count()
    # Made-up input: every page captured again a day later with an empty list.
    later = pages.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "body", F.lit('{"anime": []}'))
    list_stream._process_batch(spark, out, later, 1)
    list_stream._process_batch(spark, out, pages, 0)  # a re-run of a committed batch changes nothing
    earlier = pages.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY"))
    list_stream._process_batch(spark, out, earlier, 2)  # an earlier capture changes nothing
    assert before > 0
    assert list_stream.staged_table(spark, out).count() == 0


def test_page_monitor_counts_distinct_paths(spark, medium):
    out = tempfile.mkdtemp(prefix="starloom-monitor-")
    monitors.run_page_monitor(spark, medium, out)
    first = normalized_rows(monitors.page_rollup(spark, out).collect())
    monitors.run_page_monitor(spark, medium, out)  # a restart from the checkpoint adds nothing
    rows = monitors.page_rollup(spark, out).collect()
    assert normalized_rows(rows) == first
    pages = lists.page_file_owners(spark, medium).where("is_page").count()
    assert sum(r["pages"] for r in rows) >= pages


def test_streams_read_feeds_of_several_part_files(spark, medium, tmp_path):
    for feed in ("animelist_json", "api_responses"):
        spark.read.parquet(f"{medium}/{feed}.parquet").repartition(5).write.parquet(f"{tmp_path}/{feed}.parquet")
    jobs = (list_stream.incremental_list_stream, monitors.page_fetch_hourly_stream, monitors.response_outcomes_stream)
    for job in jobs:
        expected = normalized_rows(job(spark, medium).collect())
        assert expected
        assert normalized_rows(job(spark, str(tmp_path)).collect()) == expected
