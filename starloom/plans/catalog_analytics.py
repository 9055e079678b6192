"""Analyses over the catalog: popularity, seasons, genres, companies and changes.

Every analysis values a title by its latest stageable record
(:func:`starloom.plans.catalog.latest_records`), so repeated downloads of one
title count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.topk import rank_within, top_k
from starloom.plans.catalog import (
    PARSED_PREFIX,
    company_table,
    latest_records,
    parse_catalog,
    stageable_records,
)
from starloom.plans.lists import staged_entries
from starloom.schemas import CATALOG_COLUMNS
from starloom.sources.feeds import CATALOG, read_feed


def written_score(score_text: Column) -> Column:
    """The catalog score exactly as written (``7.31`` is exactly 7.31)."""
    return score_text.try_cast("decimal(30,10)")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_records(parse_catalog(read_feed(spark, root, CATALOG))).select(
        F.col("animeID").cast("bigint").alias("animeID"),
        "title", "premiered",
        F.col("members").try_cast("int").alias("members"),
        written_score(F.col("score")).alias("score"),
        PARSED_PREFIX + "producer", PARSED_PREFIX + "licensor",
        PARSED_PREFIX + "studio", PARSED_PREFIX + "genre",
    )


def _by_members() -> list[Column]:
    return [F.col("members").desc_nulls_last(), F.col("animeID").asc()]


def popular_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` titles by member count, ties by smaller animeID, nulls last."""
    titles = _latest(spark, root).select("animeID", "title", "members")
    return top_k(titles, _by_members(), k).select(
        "rank", "animeID", "title", "members"
    )


def popular_titles_by_season(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top ``k`` titles by member count within each premiere season."""
    titles = _latest(spark, root).where(F.col("premiered").isNotNull())
    return rank_within(titles, ["premiered"], _by_members(), k).select(
        "premiered", "rank", "animeID", "title", "members"
    )


def top_titles_per_genre(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` titles by member count within each genre of their latest record."""
    latest = _latest(spark, root)
    per_genre = latest.select(
        "animeID", "title", "members",
        F.explode(F.array_distinct(F.transform(PARSED_PREFIX + "genre", lambda g: g.mal_id))).alias("genre_id"),
    ).where(F.col("genre_id").isNotNull())
    return rank_within(per_genre, ["genre_id"], _by_members(), k).select(
        "genre_id", "rank", "animeID", "title", "members"
    )


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per premiere season: titles, scored titles, mean written score, total members."""
    latest = _latest(spark, root).where(F.col("premiered").isNotNull())
    return latest.groupBy("premiered").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        F.count("score").cast("bigint").alias("scored_titles"),
        F.avg("score").cast("double").alias("mean_score"),
        F.sum("members").cast("bigint").alias("total_members"),
    )


def company_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean score of each producer's, licensor's and studio's titles."""
    latest = _latest(spark, root)
    roles = None
    for role in ("producer", "licensor", "studio"):
        part = latest.select(
            F.lit(role).alias("role"), "animeID", "score",
            F.explode(PARSED_PREFIX + role).alias("element"),
        ).select(
            "role", "animeID", "score",
            F.col("element.mal_id").alias("company_id"), F.col("element.name").alias("company_name"),
        )
        roles = part if roles is None else roles.unionByName(part)
    # Each title once per company: the latest record fixes one score per title.
    per_title = roles.groupBy("role", "company_id", "animeID").agg(
        F.min("company_name").alias("company_name"), F.first("score").alias("score")
    )
    return per_title.groupBy("role", "company_id").agg(
        F.min("company_name").alias("company_name"),
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        F.count("score").cast("bigint").alias("scored_titles"),
        F.avg("score").cast("double").alias("mean_score"),
    ).select("role", F.col("company_id").cast("int"), "company_name", "titles", "scored_titles", "mean_score")


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """For each genre pair, the number of titles carrying both.

    Pairs are formed inside one title's own genre list (a handful of ids), so
    the expansion is bounded by the longest genre list, not by the data.
    """
    staged = stageable_records(parse_catalog(read_feed(spark, root, CATALOG)))
    genres = company_table(staged, "genre", "genre").where(F.col("genre_id").isNotNull())
    per_title = genres.groupBy("animeID").agg(F.array_sort(F.collect_set("genre_id")).alias("ids"))
    pairs = per_title.select(
        "animeID", F.posexplode("ids").alias("i", "genre_a"), "ids"
    ).select(
        "animeID", "genre_a",
        F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("genre_b"),
    )
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).cast("bigint").alias("titles"))


def changed_catalog_records(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose records differ between downloads, with the changed columns.

    A column changed when its minimum and maximum differ or it mixes null and
    non-null: one pass of plain aggregates, no distinct per column.
    """
    rows = read_feed(spark, root, CATALOG)
    compared = [c for c in CATALOG_COLUMNS if c != "animeID"]
    versions = rows.drop("file_name").distinct().groupBy("animeID").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    stats = rows.groupBy("animeID").agg(
        F.count_distinct("file_name").cast("bigint").alias("files"),
        *[
            (
                (F.min(c) != F.max(c))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_changed_{c}")
            for c in compared
        ],
    )
    changed = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f"_changed_{c}"), F.lit(False)), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return versions.where(F.col("versions") >= 2).join(stats, "animeID").select(
        F.col("animeID").cast("bigint"), "versions", "files", F.array_sort(changed).alias("changed_columns")
    )


def catalog_vs_list_score(spark: SparkSession, root: str) -> DataFrame:
    """Latest catalog score of each title against the mean score of its listers."""
    from starloom.plans.list_analytics import user_title_scores

    latest = _latest(spark, root).where(F.col("score").isNotNull()).select(
        "animeID", F.col("score").cast("double").alias("catalog_score")
    )
    scored = user_title_scores(staged_entries(spark, root)).where("best_score > 0")
    stats = scored.groupBy("animeID").agg(F.avg("best_score").alias("mean_score"), F.count("*").alias("scored_by"))
    return latest.join(stats, "animeID").select(
        "animeID", "catalog_score", F.col("mean_score").alias("list_mean"), "scored_by",
        (F.col("mean_score") - F.col("catalog_score")).alias("gap"),
    )
