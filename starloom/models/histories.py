"""What accounts list, from the current pages and from the archive of an earlier download.

The accounts of the archive are other people than those of the current pages, even
where a name recurs, so an account is a source and a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.lists import staged_entries
from starloom.sources.feeds import ARCHIVE, read_feed

CURRENT, ARCHIVED = "current", "archive"
ACCOUNT = ["source", "username"]
_FIELDS = ["username", "animeID", "watching_status", "score", "watched_episodes"]


def one_row_per_title(entries: DataFrame, source: str) -> DataFrame:
    """An account's entries for a title as one row: best score, furthest episode and lowest status number."""
    return entries.groupBy(F.lit(source).alias("source"), "username", "animeID").agg(
        F.max(F.when(F.col("score") > 0, F.col("score"))).alias("score"),
        F.max("watched_episodes").alias("watched_episodes"),
        F.min("watching_status").alias("watching_status"),
    )


def histories(spark: SparkSession, root: str) -> DataFrame:
    """``(source, username, animeID, score, watched_episodes, watching_status)`` of all accounts; null if not scored."""
    archived = read_feed(spark, root, ARCHIVE).select(*_FIELDS)
    return one_row_per_title(staged_entries(spark, root).select(*_FIELDS), CURRENT).union(one_row_per_title(archived, ARCHIVED))
