"""Profile files: the users dimension, favourite titles and the users upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_as_written, instant_as_utc_ntz
from starloom.functions.json import strict_from_json
from starloom.plans.lists import latest_capture
from starloom.schemas import PROFILE_BODY_TYPE, USERS
from starloom.session import new_work_dir
from starloom.sinks import versioned
from starloom.sources.feeds import PROFILES, read_feed

STORED_USERS = USERS.ddl + ", fetched_at timestamp, path string"


def parse_profiles(files: DataFrame) -> DataFrame:
    """Every capture with its parsed body."""
    return files.select("path", "fetched_at", strict_from_json(F.col("body"), PROFILE_BODY_TYPE).alias("profile"))


def with_problem(parsed: DataFrame) -> DataFrame:
    """Parsed profiles with a rejection reason or null."""
    reason = (
        F.when(F.col("profile").isNull(), F.lit("body is not a JSON object"))
        .when(F.col("profile.user_id").isNull(), F.lit("user_id is null"))
        .when(F.col("profile.username").isNull(), F.lit("username is null"))
    )
    return parsed.withColumn("problem", reason)


def classify_profiles(files: DataFrame) -> DataFrame:
    """Latest capture per path, its parsed body and a rejection reason or null."""
    return with_problem(latest_capture(parse_profiles(files)))


def valid_profiles(files: DataFrame) -> DataFrame:
    return classify_profiles(files).where(F.col("problem").isNull())


def user_columns(profile: Column) -> list[Column]:
    return [
        profile.getField("user_id").alias("user_id"),
        profile.getField("username").alias("username"),
        instant_as_utc_ntz(profile.getField("last_online")).alias("last_online"),
        profile.getField("gender").alias("gender"),
        date_as_written(profile.getField("birthday")).alias("birthday"),
        profile.getField("location").alias("location"),
        date_as_written(profile.getField("joined")).alias("joined"),
    ]


def users_table(valid: DataFrame) -> DataFrame:
    return valid.select(*user_columns(F.col("profile")))


def favorites_table(valid: DataFrame, *others: str) -> DataFrame:
    """One row per favourite anime of each valid profile, with ``others`` of its columns; manga and people ignored."""
    return valid.select(
        F.col("profile.username").alias("username"), *others,
        F.explode(F.col("profile.favorites.anime")).alias("favorite"),
    ).select("username", F.col("favorite.mal_id").alias("animeID"), *others)


def profile_quarantine(files: DataFrame) -> DataFrame:
    return classify_profiles(files).where(F.col("problem").isNotNull()).select(
        "path", F.col("problem").alias("reason")
    )


def staged_favorites(spark: SparkSession, root: str) -> DataFrame:
    return favorites_table(valid_profiles(read_feed(spark, root, PROFILES)))


# ---------------------------------------------------------------- jobs over a feed root

def users_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Typed users: one row per valid profile file (latest capture of each path)."""
    return users_table(valid_profiles(read_feed(spark, root, PROFILES)))


def staging_favorite_table(spark: SparkSession, root: str) -> DataFrame:
    return staged_favorites(spark, root)


def latest_profile_per_user(valid: DataFrame) -> DataFrame:
    """The most recently fetched valid profile of each user_id (ties: greatest path).

    A grouped ``max_by`` combines on the map side, so a user fetched many
    times never gathers all their profiles in one task.
    """
    columns = valid.columns
    latest = valid.groupBy(F.col("profile.user_id").alias("_user_id")).agg(
        F.max_by(F.struct(*columns), F.struct("fetched_at", "path")).alias("_latest")
    )
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in columns])


def merge_users(existing: DataFrame, incoming_valid: DataFrame) -> DataFrame:
    """Upsert profiles into a users table keyed by user_id.

    ``existing`` has the users columns plus ``fetched_at`` (and optionally
    ``path``).  A user is replaced only by a strictly later capture; ties on
    time keep the greatest path, so merging is order-independent and a rerun of
    the same input changes nothing.
    """
    incoming = latest_profile_per_user(incoming_valid).select(
        *user_columns(F.col("profile")), "fetched_at", "path"
    )
    current = existing if "path" in existing.columns else existing.withColumn("path", F.lit(None).cast("string"))
    combined = current.select(*incoming.columns).unionByName(incoming)
    columns = combined.columns
    # Ties on time keep the greatest path; a row without a path ranks below any path.
    ordering = F.struct("fetched_at", F.col("path").isNotNull().alias("has_path"), "path")
    latest = combined.groupBy("user_id").agg(F.max_by(F.struct(*columns), ordering).alias("_latest"))
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in columns])


def upsert_users(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Merge profile files into the users table stored at ``target`` and return the table.

    The stored table keeps each capture's time and path, so the same files give
    the same table in any order and any number of runs.
    """
    stored = versioned.current_commit(spark, target)
    if stored is None:
        existing = spark.createDataFrame([], STORED_USERS)
    else:
        existing = spark.read.schema(STORED_USERS).parquet(versioned.table_path(target, stored, USERS.name))
    version, folder = versioned.new_version(target)
    merge_users(existing, valid_profiles(files)).write.mode("errorifexists").parquet(f"{folder}/{USERS.name}")
    versioned.commit(spark, target, version, [USERS.name], "parquet")
    return spark.read.schema(STORED_USERS).parquet(f"{folder}/{USERS.name}").drop("path")


def users_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every profile file into a new users table, one row per user_id."""
    return upsert_users(spark, read_feed(spark, root, PROFILES), new_work_dir(spark, "users"))


def profile_stats_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stated list size of each kept profile against titles collected from its pages."""
    from starloom.plans.lists import staged_entries

    kept = latest_profile_per_user(valid_profiles(read_feed(spark, root, PROFILES))).select(
        F.col("profile.user_id").alias("user_id"),
        F.col("profile.username").alias("username"),
        F.col("profile.anime_stats.total_entries").alias("stated_entries"),
    )
    listed = staged_entries(spark, root).groupBy("username").agg(
        F.count_distinct("animeID").alias("listed_titles")
    )
    joined = kept.join(listed, "username", "left")
    return joined.select(
        "user_id", "username", F.col("stated_entries").cast("bigint"),
        F.coalesce(F.col("listed_titles"), F.lit(0)).cast("bigint").alias("listed_titles"),
    ).withColumn("difference", F.col("listed_titles") - F.col("stated_entries"))
