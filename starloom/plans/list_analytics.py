"""Analyses over collected watch lists and the fact.

Usernames compare exactly, with case.  A user's score for a title is the
largest score among their entries for it; 0 means unscored.  Aggregations are
keyed by ``(username, animeID)`` first, which spreads a user holding a third
of all entries over many partitions, and only then rolled up per title or per
user with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.positions import with_global_position
from starloom.operators.topk import rank_within
from starloom.plans.catalog import company_table, parse_catalog, stageable_records
from starloom.plans.fact import JOIN_KEY, distinct_entries, favorite_pairs
from starloom.plans.lists import staged_entries
from starloom.plans.profiles import staged_favorites, users_dimension
from starloom.sources.feeds import CATALOG, read_feed


def user_title_scores(entries: DataFrame) -> DataFrame:
    """One row per (username, animeID) with the user's best score for it."""
    return entries.groupBy(*JOIN_KEY).agg(F.max("score").alias("best_score"))


def title_stats(entries: DataFrame, favorites: DataFrame) -> DataFrame:
    per_user = user_title_scores(entries).join(favorite_pairs(favorites), JOIN_KEY, "left")
    scored = F.col("best_score") > 0
    return per_user.groupBy("animeID").agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.count_if(scored).cast("bigint").alias("scored_by"),
        F.avg(F.when(scored, F.col("best_score"))).cast("double").alias("mean_score"),
        F.count_if(F.coalesce(F.col("favorite"), F.lit(False))).cast("bigint").alias("favorites"),
    )


def title_stats_from_lists(spark: SparkSession, root: str) -> DataFrame:
    """Members, scorers, mean user score and favourites recomputed from lists."""
    return title_stats(staged_entries(spark, root), staged_favorites(spark, root))


def score_histogram_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Users per (title, score 1..10), each user counted once with their best score."""
    best = user_title_scores(staged_entries(spark, root)).where(F.col("best_score") > 0)
    return best.groupBy("animeID", F.col("best_score").alias("score")).agg(
        F.count(F.lit(1)).cast("bigint").alias("users")
    )


def monthly_watch_starts(spark: SparkSession, root: str) -> DataFrame:
    """Entries, distinct users and distinct titles by month of watch start."""
    entries = staged_entries(spark, root).where(F.col("watch_start_date").isNotNull())
    return entries.groupBy(F.trunc("watch_start_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct("username").cast("bigint").alias("users"),
        F.count_distinct("animeID").cast("bigint").alias("titles"),
    )


def _versions(entries: DataFrame) -> DataFrame:
    """Distinct versions of each (username, animeID), collected map-side."""
    others = [c for c in entries.columns if c not in JOIN_KEY]
    return entries.groupBy(*JOIN_KEY).agg(F.collect_set(F.struct(*others)).alias("versions"))


def duplicate_list_entries(spark: SparkSession, root: str) -> DataFrame:
    """(username, animeID) pairs listed in more than one differing version."""
    versions = _versions(staged_entries(spark, root))
    scores = F.array_distinct(F.filter(F.transform("versions", lambda v: v.score), lambda s: s.isNotNull()))
    return versions.where(F.size("versions") > 1).select(
        *JOIN_KEY,
        F.size("versions").cast("bigint").alias("versions"),
        F.size(scores).cast("bigint").alias("scores"),
    )


def user_list_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: titles, episodes watched, scored titles, mean score, titles per status."""
    versions = _versions(staged_entries(spark, root))
    per_title = versions.select(
        "username", "animeID",
        F.aggregate("versions", F.lit(0).cast("bigint"),
                    lambda acc, v: acc + F.coalesce(v.watched_episodes.cast("bigint"), F.lit(0).cast("bigint"))
                    ).alias("episodes"),
        F.aggregate("versions", F.lit(0).cast("bigint"),
                    lambda acc, v: acc + F.when(v.score > 0, v.score.cast("bigint")).otherwise(0)).alias("score_sum"),
        F.size(F.filter("versions", lambda v: v.score > 0)).alias("score_count"),
        F.array_distinct(F.filter(F.transform("versions", lambda v: v.watching_status),
                                  lambda s: s.isNotNull())).alias("statuses"),
    )
    summary = per_title.groupBy("username").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        F.sum("episodes").cast("bigint").alias("episodes_watched"),
        F.count_if(F.col("score_count") > 0).cast("bigint").alias("scored_titles"),
        F.try_divide(F.sum("score_sum"), F.sum("score_count")).cast("double").alias("mean_score"),
    )
    by_status = per_title.select("username", F.explode("statuses").alias("status")).groupBy(
        "username", "status"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n")).groupBy("username").agg(
        F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("by_status")
    )
    empty = F.create_map().cast("map<int,bigint>")
    return summary.join(by_status, "username", "left").select(
        "username", "titles", "episodes_watched", "scored_titles", "mean_score",
        F.coalesce(F.col("by_status"), empty).alias("by_status"),
    )


# ---------------------------------------------------------------- fact-based analyses

def _genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    staged = stageable_records(parse_catalog(read_feed(spark, root, CATALOG)))
    genres = company_table(staged, "genre", "genre")
    return genres.groupBy("animeID", "genre_id").agg(F.min("genre_name").alias("genre_name"))


def _fact_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (username, animeID) of the fact with whether it is a favourite."""
    pairs = staged_entries(spark, root).select(*JOIN_KEY).distinct()
    favorites = favorite_pairs(staged_favorites(spark, root))
    return pairs.join(favorites, JOIN_KEY, "left").withColumn("favorite", F.coalesce("favorite", F.lit(False)))


def popular_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres by distinct user-title list pairs, with distinct users and favourites."""
    genres = _genre_pairs(spark, root)
    names = genres.groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))
    joined = _fact_pairs(spark, root).join(genres.select("animeID", "genre_id"), "animeID")
    per_genre = joined.groupBy("genre_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct("username").cast("bigint").alias("users"),
        F.count_if("favorite").cast("bigint").alias("favorites"),
    )
    ranked = with_global_position(per_genre.join(names, "genre_id"), [F.col("entries").desc(), F.col("genre_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "genre_id", "genre_name", "entries", "users", "favorites")


def user_favorite_genres(spark: SparkSession, root: str, k: int = 3, username: str | None = None) -> DataFrame:
    """Each user's top ``k`` genres by favourite titles, then listed titles."""
    pairs = _fact_pairs(spark, root)
    if username is not None:
        pairs = pairs.where(F.col("username") == F.lit(username))
    genres = _genre_pairs(spark, root)
    names = genres.groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))
    per_user = pairs.join(genres.select("animeID", "genre_id"), "animeID").groupBy("username", "genre_id").agg(
        F.count_if("favorite").cast("bigint").alias("favorites"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )
    ranked = rank_within(
        per_user, ["username"],
        [F.col("favorites").desc(), F.col("entries").desc(), F.col("genre_id").asc()], k,
    )
    return ranked.join(names, "genre_id").select(
        "username", "rank", "genre_id", "genre_name", "favorites", "entries"
    )


def favorite_title_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Titles by distinct fans, with how many of those fans also list the title."""
    fans = favorite_pairs(staged_favorites(spark, root)).select(*JOIN_KEY)
    listed = distinct_entries(staged_entries(spark, root)).select(*JOIN_KEY).distinct().withColumn(
        "on_list", F.lit(True)
    )
    per_title = fans.join(listed, JOIN_KEY, "left").groupBy("animeID").agg(
        F.count(F.lit(1)).cast("bigint").alias("fans"),
        F.count_if(F.coalesce(F.col("on_list"), F.lit(False))).cast("bigint").alias("on_list_fans"),
    )
    ranked = with_global_position(per_title, [F.col("fans").desc(), F.col("animeID").asc()])
    return ranked.select(F.col("rank").cast("int"), "animeID", "fans", "on_list_fans")


def favorites_not_on_list(spark: SparkSession, root: str) -> DataFrame:
    """Favourite (username, animeID) pairs with no staged entry, and their copies."""
    favorites = staged_favorites(spark, root).where(F.col("animeID").isNotNull())
    copies = favorites.groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    listed = staged_entries(spark, root).select(*JOIN_KEY)
    return copies.join(listed, JOIN_KEY, "left_anti")


def username_case_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """List owners that match a profile username only when case is ignored."""
    list_names = staged_entries(spark, root).select(F.col("username").alias("list_username")).distinct()
    profile_names = users_dimension(spark, root).select(F.col("username").alias("profile_username")).distinct()
    exact = list_names.join(
        profile_names, F.col("list_username") == F.col("profile_username"), "left_semi"
    )
    unmatched = list_names.join(exact, "list_username", "left_anti")
    return unmatched.join(
        profile_names,
        (F.lower("list_username") == F.lower("profile_username"))
        & (F.col("list_username") != F.col("profile_username")),
    ).select("list_username", "profile_username")


def orphan_title_references(spark: SparkSession, root: str) -> DataFrame:
    """Title ids referenced by entries, favourites or relations that no record carries."""
    from starloom.plans.catalog import relations_table

    known = read_feed(spark, root, CATALOG).select(F.col("animeID").cast("bigint").alias("animeID")).distinct()
    list_refs = staged_entries(spark, root).select(
        F.lit("list_entry").alias("source"), "animeID", F.col("username").alias("referrer")
    )
    favorite_refs = staged_favorites(spark, root).where(F.col("animeID").isNotNull()).select(
        F.lit("favorite").alias("source"), "animeID", F.col("username").alias("referrer")
    )
    staged = stageable_records(parse_catalog(read_feed(spark, root, CATALOG)))
    relation_refs = relations_table(staged).where(F.col("relation_type") == "anime").select(
        F.lit("relation").alias("source"), F.col("id_relation").alias("animeID"),
        F.col("animeID").cast("string").alias("referrer"),
    )
    refs = list_refs.unionByName(favorite_refs).unionByName(relation_refs).where(F.col("animeID").isNotNull())
    orphans = refs.join(known, "animeID", "left_anti")
    return orphans.groupBy("source", "animeID").agg(
        F.count(F.lit(1)).cast("bigint").alias("references"),
        F.count_distinct("referrer").cast("bigint").alias("referrers"),
    )
