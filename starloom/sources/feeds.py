"""The raw feeds as captured tables.

Each feed is one Parquet table under a root folder: ``anime_csv`` (catalog CSV
records), ``animelist_json`` (list-page files: path, fetch time, body),
``user_json`` (profile files), ``api_responses``, ``request_keys`` and
``list_archive`` (typed list entries of an earlier download).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import CATALOG_COLUMNS

CATALOG = "anime_csv"
LIST_PAGES = "animelist_json"
PROFILES = "user_json"
RESPONSES = "api_responses"
REQUEST_KEYS = "request_keys"
ARCHIVE = "list_archive"

# The columns of each captured feed table.
FEED_SCHEMAS = {
    CATALOG: "animeID bigint, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS[1:]) + ", file_name string",
    LIST_PAGES: "path string, fetched_at timestamp, body string",
    PROFILES: "path string, fetched_at timestamp, body string",
    RESPONSES: "request_id bigint, kind string, key string, batch int, page int, http_status int, "
               "fetched_at timestamp, body string",
    REQUEST_KEYS: "seq bigint, kind string, key string",
    ARCHIVE: "entry_id bigint, username string, animeID bigint, watching_status int, score int, "
             "watched_episodes int, watch_start_date date, favorite boolean",
}


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one captured feed table from ``root``."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def feed_pattern(root: str, name: str) -> str:
    """A pattern that matches the feed's path only.

    A file stream takes a plain path as a folder to watch; for a pattern it also
    accepts a single file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
