"""Staging jobs and the gated full refresh of the star schema.

The full refresh stages all nine tables into a new version folder, checks them
against the live (currently published) tables, builds the fact, and only then
commits the new version, so the ten tables switch together.  A failed check
raises :class:`PublishRejected` carrying the report and leaves the published
version untouched; a stop at any point leaves at most an uncommitted folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.plans import lists
from starloom.plans.fact import build_fact
from starloom.plans.quality import LIVE_DDL, prepublish_report, valid_key_count
from starloom.plans.staging import (
    CATALOG_TABLES,
    PROFILE_TABLES,
    StagingResult,
    stage_all,
    stage_catalog,
    stage_lists,
    stage_profiles,
)
from starloom.schemas import ALL_TABLES, ANIME_LIST
from starloom.session import new_work_dir
from starloom.sinks import versioned
from starloom.sources.feeds import CATALOG, LIST_PAGES, PROFILES, read_feed

REPORT_DDL = "table_name string, staged_rows bigint, live_rows bigint, loaded_rows bigint, passed boolean"


class PublishRejected(RuntimeError):
    """A pre-publish check failed; ``report`` holds one row per table."""

    def __init__(self, report: list[tuple]):
        failed = [row[0] for row in report if not row[-1]]
        super().__init__(f"publish rejected, failing tables: {failed}; report: {report}")
        self.report = report


def live_counts(spark: SparkSession, publish_root: str) -> DataFrame:
    """Valid-key row counts of the currently published tables (empty if none)."""
    record = versioned.current_commit(spark, publish_root)
    if record is None:
        return spark.createDataFrame([], LIVE_DDL)
    parts = []
    for spec in ALL_TABLES:
        if spec.name not in record["tables"]:
            continue
        df = spark.read.parquet(versioned.table_path(publish_root, record, spec.name))
        counted = valid_key_count(df, spec.name) if spec.name != ANIME_LIST.name else df.agg(
            F.count(F.lit(1)).cast("bigint").alias("valid_rows")
        ).select(F.lit(spec.name).alias("table_name"), "valid_rows")
        parts.append(counted.withColumnRenamed("valid_rows", "live_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_refresh(spark: SparkSession, root: str, publish_root: str) -> DataFrame:
    """Stage, check, reconcile what was written with what was staged, and only then publish all ten tables together."""
    version, folder = versioned.new_version(publish_root)
    staged = stage_all(spark, root, folder, fmt="parquet")
    live = live_counts(spark, publish_root)
    live_rows = {r["table_name"]: r["live_rows"] for r in live.collect()}
    checks = prepublish_report(staged.ledger(spark), live).collect()
    if not all(row["passed"] for row in checks):
        report = [(r["table_name"], r["staged_rows"], r["live_rows"], None, bool(r["passed"])) for r in checks]
        raise PublishRejected(report)

    entries = staged.read(spark, "staging_anime_list")
    fact = build_fact(entries, staged.read(spark, "staging_favorite"))
    observation = Observation("fact_rows")
    fact.observe(observation, F.count(F.lit(1)).alias("rows")).sortWithinPartitions("username", "animeID") \
        .write.mode("errorifexists").parquet(staged.path(ANIME_LIST.name))
    fact_rows = int(observation.get["rows"])
    staged_rows = {**staged.counts, ANIME_LIST.name: fact_rows}
    counts = [
        spark.read.parquet(staged.path(spec.name)).agg(
            F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("loaded_rows")
        )
        for spec in ALL_TABLES
    ]
    loaded = {r["table_name"]: r["loaded_rows"] for r in reduce(DataFrame.union, counts).collect()}
    report = [
        (spec.name, staged_rows[spec.name], live_rows.get(spec.name), loaded[spec.name],
         loaded[spec.name] == staged_rows[spec.name] and loaded[spec.name] > 0)
        for spec in ALL_TABLES
    ]
    if not all(passed for *_, passed in report):
        raise PublishRejected(report)
    versioned.commit(spark, publish_root, version, [spec.name for spec in ALL_TABLES], "parquet",
                     {"staged_rows": staged_rows})
    return spark.createDataFrame(report, REPORT_DDL)


def star_schema_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A gated full refresh into a fresh publish location (a first run)."""
    return full_refresh(spark, root, new_work_dir(spark, "published"))


# ---------------------------------------------------------------- staging jobs

def publish_staged(spark: SparkSession, target: str, stage: Callable[[DataFrame, StagingResult], None],
                   feed: DataFrame, tables: Sequence[str]) -> StagingResult:
    """Stage some tables together; once all are written, they replace those published at ``target``."""
    version, folder = versioned.new_version(target)
    result = StagingResult(folder=folder, fmt="parquet")
    stage(feed, result)
    versioned.commit(spark, target, version, list(tables), "parquet", {"staged_rows": result.counts})
    return result


def catalog_staging(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse the catalog once, replace the six staged tables at ``target``, return their row counts."""
    target = target or new_work_dir(spark, "catalog_staging")
    staged = publish_staged(spark, target, stage_catalog, read_feed(spark, root, CATALOG), CATALOG_TABLES)
    return staged.ledger(spark, list(CATALOG_TABLES))


def profile_staging(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the staged users and favourites tables at ``target``, return their row counts."""
    target = target or new_work_dir(spark, "profile_staging")
    staged = publish_staged(spark, target, stage_profiles, read_feed(spark, root, PROFILES), PROFILE_TABLES)
    return staged.ledger(spark, list(PROFILE_TABLES))


def list_page_staging(spark: SparkSession, root: str) -> DataFrame:
    """Write staging_anime_list (counted while writing) and return its rows."""
    result = StagingResult(folder=new_work_dir(spark, "list_staging"), fmt="parquet")
    stage_lists(read_feed(spark, root, LIST_PAGES), result)
    return result.read(spark, "staging_anime_list")


def staged_row_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of all nine staged tables, counted while they are written."""
    result = stage_all(spark, root, new_work_dir(spark, "ledger"))
    return result.ledger(spark)


def fact_anime_list(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact, write it as a table sorted by its keys, return it."""
    folder = new_work_dir(spark, "fact")
    entries = lists.stage_entries(read_feed(spark, root, LIST_PAGES))
    from starloom.plans.profiles import staged_favorites

    fact = build_fact(entries, staged_favorites(spark, root))
    fact.sortWithinPartitions("username", "animeID").write.mode("errorifexists").parquet(f"{folder}/anime_list")
    return spark.read.schema(ANIME_LIST.ddl).parquet(f"{folder}/anime_list")
