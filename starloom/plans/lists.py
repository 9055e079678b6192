"""Watch-list pages: file keys to owners, page bodies to staged list entries.

A list page is one JSON file named ``<owner>_<page>.json``; the owner appears
only in the key.  A path captured several times counts once, with its latest
capture.  Files that are not pages, bodies that are not JSON objects with an
``anime`` list, and entries that break the warehouse constraints are
quarantined with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_as_written
from starloom.functions.json import strict_from_json
from starloom.functions.paths import (
    last_segment,
    owner_from_file_name,
    page_from_file_name,
    staged_file_name,
)
from starloom.operators.materialize import materialize_observed
from starloom.schemas import LIST_PAGE_BODY_TYPE, MAX_PRIORITY_CHARS
from starloom.sources.feeds import LIST_PAGES, read_feed

MOST_REPEATED = 500_000  # paths with more than one capture that are sent to every task, about 100 MB

ENTRY_COLUMNS = [
    "username", "animeID", "watching_status", "score", "watched_episodes",
    "is_rewatching", "watch_start_date", "watch_end_date", "days", "priority",
]


def file_owner_columns(path: Column) -> list[Column]:
    """``file_name``, ``username``, ``page`` and ``is_page`` derived from a key."""
    name = last_segment(path)
    username = owner_from_file_name(name)
    page = page_from_file_name(name)
    return [
        staged_file_name(name).alias("file_name"),
        username.alias("username"),
        page.alias("page"),
        (name.endswith(".json") & username.isNotNull() & page.isNotNull()).alias("is_page"),
    ]


def latest_capture(files: DataFrame) -> DataFrame:
    """One row per path: the columns of its latest capture.

    A grouped ``max_by`` combines on the map side, so repeated captures of a
    path never travel through the shuffle more than once per partition.
    """
    others = [c for c in files.columns if c not in ("path", "fetched_at")]
    latest = files.groupBy("path").agg(
        F.max_by(F.struct(*others), "fetched_at").alias("_latest"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return latest.select("path", "fetched_at", *[F.col(f"_latest.{c}").alias(c) for c in others])


def parse_page_files(files: DataFrame, body_type: str = LIST_PAGE_BODY_TYPE) -> DataFrame:
    """Parse each page body where it is read, keeping only the entry fields of ``body_type``.

    Parsing before any shuffle spreads the work over the scan tasks and sends
    the narrow entries, not the whole documents, through the exchange.
    """
    return files.select(
        "path", "fetched_at",
        strict_from_json(F.col("body"), body_type).getField("anime").alias("anime"),
    )


def latest_pages(files: DataFrame) -> DataFrame:
    """The parsed latest capture of every path."""
    return latest_capture(parse_page_files(files))


def superseded_pages(files: DataFrame) -> DataFrame:
    """``(path, place)`` of every path stored more than once: where its latest capture is stored."""
    latest = files.groupBy("path").agg(F.count("*").alias("copies"), F.max(F.struct("fetched_at", "place")).alias("latest"))
    return latest.where("copies > 1").select("path", F.col("latest.place").alias("latest_place"))


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """The parsed latest capture of every path, read without moving page bodies.

    Few pages are stored more than once.  Paths and times alone tell which, and the
    other rows of those paths are left out where the pages are read.  If there are too many
    to send to every task, the latest captures are chosen by a shuffle of the parsed pages.
    """
    files = read_feed(spark, root, LIST_PAGES)
    placed = files.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    repeated, seen = materialize_observed(superseded_pages(placed), "repeated_pages", paths=F.count("*"))
    if seen["paths"] > MOST_REPEATED:
        return latest_pages(files)
    kept = placed.join(F.broadcast(repeated), "path", "left").where("latest_place IS NULL OR latest_place = place")
    return parse_page_files(kept)


def classify_pages(latest: DataFrame) -> DataFrame:
    """Add owner columns and a file-level rejection reason to parsed pages."""
    parsed = latest.select("path", "fetched_at", "anime", *file_owner_columns(F.col("path")))
    reason = (
        F.when(~F.col("is_page"), F.lit("file name is not <owner>_<page>.json with a positive page"))
        .when(F.col("anime").isNull(), F.lit("body is not a JSON object with an anime list"))
    )
    return parsed.withColumn("file_problem", reason)


def entry_problem(entry: Column) -> Column:
    """Why an entry of an accepted page cannot be staged, or null."""
    return (
        F.when(entry.getField("mal_id").isNull(), F.lit("mal_id is null"))
        .when(entry.getField("watching_status").isNull(), F.lit("watching_status is null"))
        .when(entry.getField("is_rewatching").isNull(), F.lit("is_rewatching is null"))
        .when(F.char_length(entry.getField("priority")) > MAX_PRIORITY_CHARS,
              F.lit(f"priority longer than {MAX_PRIORITY_CHARS} characters"))
    )


def page_entries(classified: DataFrame, *others: str) -> DataFrame:
    """Every entry of every accepted page with its position and problem, and ``others`` of the page's columns."""
    return classified.where(F.col("file_problem").isNull()).select(
        "path", "fetched_at", "username", "page", *others,
        F.posexplode("anime").alias("entry_index", "entry"),
    ).withColumn("entry_problem", entry_problem(F.col("entry")))


def staged_entry_columns() -> list[Column]:
    entry = F.col("entry")
    return [
        F.col("username"),
        entry.getField("mal_id").alias("animeID"),
        entry.getField("watching_status").alias("watching_status"),
        entry.getField("score").alias("score"),
        entry.getField("watched_episodes").alias("watched_episodes"),
        entry.getField("is_rewatching").alias("is_rewatching"),
        date_as_written(entry.getField("watch_start_date")).alias("watch_start_date"),
        date_as_written(entry.getField("watch_end_date")).alias("watch_end_date"),
        entry.getField("days").alias("days"),
        entry.getField("priority").alias("priority"),
    ]


def entries_of(classified: DataFrame) -> DataFrame:
    """Staged list entries (the ten ``staging_anime_list`` columns) of classified pages."""
    entries = page_entries(classified)
    return entries.where(F.col("entry_problem").isNull()).select(*staged_entry_columns())


def stage_entries(files: DataFrame) -> DataFrame:
    """Staged list entries from page files."""
    return entries_of(classify_pages(latest_pages(files)))


def quarantine(files: DataFrame) -> DataFrame:
    """Rejected files (``entry_index`` null) and rejected entries of accepted files."""
    return quarantine_of(classify_pages(latest_pages(files)))


def quarantine_of(classified: DataFrame) -> DataFrame:
    bad_files = classified.where(F.col("file_problem").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("entry_index"), F.col("file_problem").alias("reason")
    )
    bad_entries = page_entries(classified).where(F.col("entry_problem").isNotNull()).select(
        "path", F.col("entry_index").cast("int"), F.col("entry_problem").alias("reason")
    )
    return bad_files.unionByName(bad_entries)


def staged_entries(spark: SparkSession, root: str) -> DataFrame:
    """Staged list entries of all captured pages."""
    return entries_of(classify_pages(current_pages(spark, root)))


# ---------------------------------------------------------------- jobs over a feed root

def page_file_owners(spark: SparkSession, root: str) -> DataFrame:
    """File name, owner and page number of each distinct list-page key."""
    paths = read_feed(spark, root, LIST_PAGES).select("path").distinct()
    return paths.select("path", *file_owner_columns(F.col("path"))).select(
        "path", "file_name", "username", "page", "is_page"
    )


def list_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(read_feed(spark, root, LIST_PAGES))


def list_page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per owner: pages present, highest page, missing pages and repeated pages."""
    files = read_feed(spark, root, LIST_PAGES)
    pages = latest_pages(files).select(
        "path", *file_owner_columns(F.col("path")), F.size("anime").alias("entries"),
    ).where("is_page")
    per_page = pages.groupBy("username", "page").agg(
        F.count(F.lit(1)).alias("files"),
        F.max(F.when(F.col("entries") >= 0, F.col("entries"))).alias("entries"),
    )
    summary = per_page.groupBy("username").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page").alias("max_page"),
        F.sum(F.when(F.col("files") > 1, F.col("files")).otherwise(0)).alias("copies"),
        F.max_by("entries", "page").alias("last_page_entries"),
    )
    return summary.select(
        "username",
        F.col("pages").cast("bigint"),
        F.col("max_page").cast("bigint"),
        (F.col("max_page") - F.col("pages")).cast("bigint").alias("missing_pages"),
        F.col("copies").cast("bigint"),
        F.col("last_page_entries").cast("bigint"),
    )
