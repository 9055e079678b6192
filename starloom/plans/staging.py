"""Stage the three feeds into nine tables, counting rows while writing.

Each feed is read and parsed once.  The parsed catalog and the classified
profiles feed several tables, so they are written once before the tables; every
write carries an ``Observation`` that counts its rows as they pass, so the
row ledger needs no second scan.  Quarantined records, files and entries are
written beside the tables with their reasons.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize
from starloom.plans import catalog, lists, profiles
from starloom.schemas import STAGED_TABLES, TABLES_BY_NAME
from starloom.sinks.csv import write_csv
from starloom.sources.feeds import CATALOG, LIST_PAGES, PROFILES, read_feed

CATALOG_TABLES = ("animes", "anime_relations", "producers", "licensors", "studios", "genres")
PROFILE_TABLES = ("users", "staging_favorite")


@dataclass
class StagingResult:
    """Where each staged table went and how many rows it received."""

    folder: str
    fmt: str
    counts: dict[str, int] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def ledger(self, spark: SparkSession, tables=None) -> DataFrame:
        names = tables or [t.name for t in STAGED_TABLES if t.name in self.counts]
        rows = [(name, int(self.counts[name])) for name in names]
        return spark.createDataFrame(rows, "table_name string, staged_rows bigint")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        spec = TABLES_BY_NAME[table]
        if self.fmt == "csv":
            from starloom.sinks.csv import read_csv

            return read_csv(spark, self.path(table), spec.ddl)
        return spark.read.schema(spec.ddl).parquet(self.path(table))


def _write_counted(df: DataFrame, path: str, fmt: str, name: str) -> int:
    observation = Observation(f"staged_{name}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(observed, path)
    else:
        observed.write.mode("errorifexists").parquet(path)
    return int(observation.get["rows"])


def stage_catalog(records: DataFrame, result: StagingResult) -> None:
    parsed = materialize(catalog.parse_catalog(records), "staging")
    catalog.quarantined_records(parsed).write.mode("errorifexists").parquet(
        f"{result.folder}/_quarantine/catalog"
    )
    tables = catalog.catalog_tables(catalog.stageable_records(parsed))
    for name in CATALOG_TABLES:
        result.counts[name] = _write_counted(tables[name], result.path(name), result.fmt, name)


def stage_lists(files: DataFrame, result: StagingResult) -> None:
    classified = materialize(lists.classify_pages(lists.latest_pages(files)), "staging")
    lists.quarantine_of(classified).write.mode("errorifexists").parquet(
        f"{result.folder}/_quarantine/list_pages"
    )
    result.counts["staging_anime_list"] = _write_counted(
        lists.entries_of(classified), result.path("staging_anime_list"), result.fmt, "staging_anime_list"
    )


def stage_profiles(files: DataFrame, result: StagingResult) -> None:
    classified = materialize(profiles.classify_profiles(files), "staging")
    classified.where(F.col("problem").isNotNull()).select("path", F.col("problem").alias("reason")).write.mode(
        "errorifexists"
    ).parquet(f"{result.folder}/_quarantine/profiles")
    valid = classified.where(F.col("problem").isNull())
    result.counts["users"] = _write_counted(profiles.users_table(valid), result.path("users"), result.fmt, "users")
    result.counts["staging_favorite"] = _write_counted(
        profiles.favorites_table(valid), result.path("staging_favorite"), result.fmt, "staging_favorite"
    )


def stage_feeds(records: DataFrame, pages: DataFrame, profile_files: DataFrame, folder: str, fmt: str = "parquet") -> StagingResult:
    """Stage all nine tables from catalog records, list-page files and profile files into ``folder``."""
    result = StagingResult(folder=folder, fmt=fmt)
    stage_catalog(records, result)
    stage_lists(pages, result)
    stage_profiles(profile_files, result)
    return result


def stage_all(spark: SparkSession, root: str, folder: str, fmt: str = "parquet") -> StagingResult:
    """Stage all nine tables from the feeds under ``root`` into ``folder``."""
    feeds = [read_feed(spark, root, name) for name in (CATALOG, LIST_PAGES, PROFILES)]
    return stage_feeds(*feeds, folder, fmt)
