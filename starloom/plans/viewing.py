"""How far viewers get: where they stop in a title, and which sequels they have not started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.catalog import latest_titles, parse_catalog, relations_table, stageable_records
from starloom.plans.fact import JOIN_KEY
from starloom.plans.lists import staged_entries
from starloom.sources.feeds import CATALOG, read_feed


def progress(entries: DataFrame) -> DataFrame:
    """``episode``: the furthest episode of each user and title, null if none is known."""
    return entries.groupBy(*JOIN_KEY).agg(F.max("watched_episodes").alias("episode"))


def retention(entries: DataFrame) -> DataFrame:
    """For each title and episode at which someone stopped: who stopped there and who got that far.

    Viewers are first counted by title and episode, with partial counts in every
    task.  The running sums then see one row for each episode, however many
    viewers a title has.
    """
    stops = progress(entries).where("episode > 0").groupBy("animeID", "episode").agg(F.count("*").alias("stopped"))
    title = Window.partitionBy("animeID")
    reached = F.sum("stopped").over(title.orderBy(F.col("episode").desc()))
    return stops.select(
        "animeID", "episode", "stopped", reached.alias("reached"), (reached / F.sum("stopped").over(title)).alias("reached_share")
    )


def next_in_series(entries: DataFrame, relations: DataFrame) -> DataFrame:
    """``(username, animeID, follows)``: sequels of watched titles that are on none of the user's lists."""
    listed = progress(entries)
    sequels = relations.where("relation = 'Sequel' AND relation_type = 'anime' AND id_relation IS NOT NULL").select(
        "animeID", F.col("id_relation").alias("sequel")
    ).distinct()
    follows = listed.where("episode > 0").join(sequels, "animeID").groupBy("username", F.col("sequel").alias("animeID")).agg(
        F.count("*").alias("follows")
    )
    return follows.join(listed.select(*JOIN_KEY), JOIN_KEY, "left_anti")


# ---------------------------------------------------------------- jobs over a feed root

def episode_retention(spark: SparkSession, root: str) -> DataFrame:
    """Where the viewers of each title stopped."""
    return retention(staged_entries(spark, root))


def unwatched_sequels(spark: SparkSession, root: str) -> DataFrame:
    """Every sequel that continues a title the user watched and that they do not list yet."""
    relations = relations_table(stageable_records(parse_catalog(read_feed(spark, root, CATALOG))))
    titles = latest_titles(spark, root).select("animeID", "title")
    found = next_in_series(staged_entries(spark, root), relations).join(titles, "animeID", "left")
    return found.select("username", "animeID", "title", "follows")
