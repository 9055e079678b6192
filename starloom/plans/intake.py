"""Load downloaded files or captured API responses straight into the warehouse tables.

Both are first put into the form of the captured feeds (catalog records as
text, list-page and profile files with path and body), so they are staged,
quarantined and joined by the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.fact import build_fact
from starloom.plans.responses import flatten_catalog, kept_list_pages, route_errors
from starloom.plans.staging import stage_feeds
from starloom.schemas import ANIME_LIST, CATALOG_COLUMNS
from starloom.session import new_work_dir
from starloom.sources.catalog_csv import read_catalog_csv
from starloom.sources.feeds import RESPONSES, read_feed
from starloom.sources.files import list_files, read_texts

NESTED = ("title_synonyms", "related", "producer", "licensor", "studio", "genre", "opening_theme", "ending_theme")


def load_tables(spark: SparkSession, records: DataFrame, pages: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Write the nine staged tables and the fact into ``folder``; return the fact."""
    staged = stage_feeds(records, pages, profiles, folder)
    fact = build_fact(staged.read(spark, "staging_anime_list"), staged.read(spark, "staging_favorite"))
    fact.select(*ANIME_LIST.columns).write.mode("errorifexists").parquet(staged.path(ANIME_LIST.name))
    return spark.read.schema(ANIME_LIST.ddl).parquet(staged.path(ANIME_LIST.name))


def files_to_warehouse(
    spark: SparkSession, root: str, target: str,
    catalog: str = "catalog/", pages: str = "animelist/", profiles: str = "users/",
) -> DataFrame:
    """Load the files under ``root`` whose keys start with the three prefixes."""

    def documents(prefix: str) -> DataFrame:
        texts = read_texts(root, list_files(spark, root, prefix))
        # A file is there once, so its capture time decides nothing.
        return texts.select("path", F.timestamp_seconds(F.lit(0)).alias("fetched_at"), "body")

    return load_tables(spark, read_catalog_csv(spark, root, catalog), documents(pages), documents(profiles), target)


def catalog_text(responses: DataFrame) -> DataFrame:
    """Catalog responses as records of text cells, like those of the catalog files."""
    flat = flatten_catalog(responses)
    keep_nulls = {"ignoreNullFields": "false"}
    aired = F.to_json(F.struct(F.col("aired_from").alias("from"), F.col("aired_to").alias("to")), keep_nulls)
    cells = {name: F.to_json(name, keep_nulls) if name in NESTED else F.col(name).cast("string")
             for name in CATALOG_COLUMNS if name not in ("aired", "animeID")}
    cells |= {"aired": aired, "animeID": F.col("animeID")}
    source = F.concat(F.lit("response "), F.col("request_id").cast("string"))
    return flat.select(*[cells[name].alias(name) for name in CATALOG_COLUMNS], source.alias("file_name"))


def response_files(responses: DataFrame, folder: str, name: str) -> DataFrame:
    """Responses as files ``<folder>/<batch>/<name>``; of several for one file the latest counts."""
    path = F.concat_ws("/", F.lit(folder), F.col("batch").cast("string"), F.expr(name))
    latest = F.struct("fetched_at", "request_id")
    return responses.groupBy(path.alias("path")).agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("body", latest).alias("body")
    )


def load_responses(spark: SparkSession, responses: DataFrame, target: str) -> DataFrame:
    """Load captured responses; failed ones go to the table ``errors`` beside the others."""
    route_errors(responses).write.mode("errorifexists").parquet(f"{target}/errors")
    pages = response_files(kept_list_pages(responses), "animelist", "concat(key, '_', coalesce(string(page), ''), '.json')")
    users = responses.where((F.col("kind") == "user") & (F.col("http_status") == 200))
    return load_tables(spark, catalog_text(responses), pages, response_files(users, "users", "concat(key, '.json')"), target)


def responses_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """All captured responses into new warehouse tables; returns the fact."""
    return load_responses(spark, read_feed(spark, root, RESPONSES), new_work_dir(spark, "responses_to_warehouse"))
