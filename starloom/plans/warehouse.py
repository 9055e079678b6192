"""Load staged CSV folders into typed, bucketed and sorted catalog tables.

Tables are created with their declared types and layout (bucketed by the
distribution key and sorted by the sort key, or only sorted when there is no
distribution key) in a database of their own.  Staged text is matched to the
table by column name, typed by the declared type, repaired where it is not
valid UTF-8, and appended.  Statistics are refreshed after each load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.fact import build_fact
from starloom.plans.quality import reconciliation_report, valid_key_count
from starloom.plans.staging import StagingResult, stage_all
from starloom.schemas import ANIME_LIST, STAGED_TABLES, TABLES_BY_NAME, TableSpec
from starloom.session import new_work_dir
from starloom.sinks.csv import read_csv_bytes
from starloom.functions.text import cast_text, replace_invalid_chars


def create_database(spark: SparkSession, folder: str) -> str:
    name = f"starloom_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")
    return name


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def create_table(spark: SparkSession, database: str, spec: TableSpec, buckets: int) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with declared types and layout."""
    qualified = f"{database}.{spec.name}"
    columns = ", ".join(f"`{name}` {kind}" for name, kind in spec.fields)
    layout = (
        f"CLUSTERED BY (`{spec.dist_key}`) SORTED BY (`{spec.sort_key}`) INTO {buckets} BUCKETS"
        if spec.dist_key else ""
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet {layout}")
    return qualified


def drop_table(spark: SparkSession, database: str, spec: TableSpec) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {database}.{spec.name}")


def typed_from_text(staged_text: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns by name from staged text and type them."""
    schema = T.StructType.fromDDL(spec.ddl)
    return staged_text.select(*[
        cast_text(replace_invalid_chars(F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields
    ])


def load_table(spark: SparkSession, database: str, spec: TableSpec, staged_folder: str, header: bool = True,
               fmt: str = "csv") -> None:
    """Append one staged folder to its table, matching columns by name, or by position if there is no header."""
    if fmt == "csv":
        text = read_csv_bytes(spark, staged_folder, None if header else spec.columns)
    else:
        text = spark.read.format(fmt).load(staged_folder)
        text = text.select(*[F.col(c).cast("string") for c in text.columns])
    insert_rows(typed_from_text(text, spec), database, spec)


def insert_rows(rows: DataFrame, database: str, spec: TableSpec) -> None:
    """Append typed rows in the table's layout.

    Rows are first brought together by bucket, so that each task writes the files of
    a few buckets instead of one for every bucket.  A key with very many rows is
    spread over several tasks.
    """
    laid_out = rows.hint("rebalance", spec.dist_key) if spec.dist_key else rows.sortWithinPartitions(spec.sort_key)
    laid_out.write.insertInto(f"{database}.{spec.name}")


def analyze(spark: SparkSession, database: str, spec: TableSpec) -> None:
    spark.sql(f"ANALYZE TABLE {database}.{spec.name} COMPUTE STATISTICS FOR ALL COLUMNS")


def load_staged(spark: SparkSession, staged: StagingResult, database: str, full_refresh: bool = True) -> None:
    """Create (or recreate) the nine tables and load every staged folder."""
    buckets = _buckets(spark)
    for spec in STAGED_TABLES:
        if full_refresh:
            drop_table(spark, database, spec)
        create_table(spark, database, spec, buckets)
        load_table(spark, database, spec, staged.path(spec.name), fmt=staged.fmt)
        analyze(spark, database, spec)


def loaded_counts(spark: SparkSession, database: str, tables=STAGED_TABLES) -> DataFrame:
    parts = [
        spark.table(f"{database}.{spec.name}").agg(F.count(F.lit(1)).cast("bigint").alias("loaded_rows"))
        .select(F.lit(spec.name).alias("table_name"), "loaded_rows")
        for spec in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_by_position(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Load CSV files without a header line into a new table and return its rows."""
    database = create_database(spark, new_work_dir(spark, "tables"))
    create_table(spark, database, spec, _buckets(spark))
    load_table(spark, database, spec, folder, header=False)
    analyze(spark, database, spec)
    return spark.table(f"{database}.{spec.name}")


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage the feeds as headed CSV, load them into fresh typed tables, count."""
    work = new_work_dir(spark, "warehouse")
    staged = stage_all(spark, root, f"{work}/staged", fmt="csv")
    database = create_database(spark, f"{work}/tables")
    load_staged(spark, staged, database)
    return loaded_counts(spark, database)


def post_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Loaded valid-key counts against staged counts, the fact included."""
    work = new_work_dir(spark, "reconcile")
    staged = stage_all(spark, root, f"{work}/staged", fmt="csv")
    database = create_database(spark, f"{work}/tables")
    load_staged(spark, staged, database)
    fact = build_fact(spark.table(f"{database}.staging_anime_list"), spark.table(f"{database}.staging_favorite"))
    create_table(spark, database, ANIME_LIST, _buckets(spark))
    insert_rows(fact.select(*ANIME_LIST.columns), database, ANIME_LIST)
    analyze(spark, database, ANIME_LIST)

    staged_ledger = staged.ledger(spark)
    distinct_entries = staged.read(spark, "staging_anime_list").distinct().agg(
        F.count(F.lit(1)).cast("bigint").alias("staged_rows")
    ).select(F.lit("anime_list").alias("table_name"), "staged_rows")
    loaded = None
    for spec in STAGED_TABLES:
        part = valid_key_count(spark.table(f"{database}.{spec.name}"), spec.name).withColumnRenamed(
            "valid_rows", "loaded_rows"
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    loaded = loaded.unionByName(loaded_counts(spark, database, [TABLES_BY_NAME["anime_list"]]))
    return reconciliation_report(staged_ledger.unionByName(distinct_entries), loaded)
