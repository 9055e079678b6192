"""List-page and profile files read as JSON with fixed schemas.

Each selected file gives one row; a file whose body is not a JSON object of the
expected shape still gives its row, with nulls, so unreadable files are
reported rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.json import strict_from_json
from starloom.schemas import LIST_PAGE_BODY_TYPE, PROFILE_BODY_TYPE
from starloom.sources.files import list_files, read_texts


def read_json_files(spark: SparkSession, root: str, prefix: str, ddl: str, suffix: str = ".json") -> DataFrame:
    """``(path, doc)``: each selected file and its body parsed strictly as ``ddl``."""
    texts = read_texts(root, list_files(spark, root, prefix, suffix))
    return texts.select("path", strict_from_json(F.col("body"), ddl).alias("doc"))


def scan_list_pages(spark: SparkSession, root: str, prefix: str = "animelist/") -> DataFrame:
    """Per page file: its key, the number of list entries and the first title id."""
    docs = read_json_files(spark, root, prefix, LIST_PAGE_BODY_TYPE)
    anime = F.col("doc.anime")
    return docs.select(
        "path",
        F.when(anime.isNotNull(), F.size(anime)).cast("bigint").alias("entries"),
        F.get(anime, 0).getField("mal_id").alias("first_mal_id"),
    )


def scan_profiles(spark: SparkSession, root: str, prefix: str = "users/") -> DataFrame:
    """Per profile file: its key, user id, username and number of favourite anime."""
    docs = read_json_files(spark, root, prefix, PROFILE_BODY_TYPE)
    favorites = F.col("doc.favorites.anime")
    return docs.select(
        "path",
        F.col("doc.user_id").alias("user_id"),
        F.col("doc.username").alias("username"),
        F.when(favorites.isNotNull(), F.size(favorites)).cast("bigint").alias("favorite_anime"),
    )
