"""Data-quality reports and the checks that gate publishing.

Each report is one small aggregate per table (a single pass with
``count_if``), unioned into one DataFrame; only these report rows ever reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize
from starloom.plans import catalog, lists, profiles
from starloom.schemas import (
    ANIMES,
    STAGED_TABLES,
    STAGING_ANIME_LIST,
    STAGING_FAVORITE,
    TABLES_BY_NAME,
    USERS,
)
from starloom.sources.feeds import CATALOG, LIST_PAGES, PROFILES, read_feed

LEDGER_DDL = "table_name string, staged_rows bigint"
LIVE_DDL = "table_name string, live_rows bigint"


def staged_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine staged tables, the catalog parsed once.

    Six tables derive from the parsed catalog; it is written once as a table in
    the checkpoint folder, so report branches read it instead of parsing the
    literal cells again per table.
    """
    staged_catalog = materialize(
        catalog.stageable_records(catalog.parse_catalog(read_feed(spark, root, CATALOG))), "staged_catalog"
    )
    frames = catalog.catalog_tables(staged_catalog)
    frames["staging_anime_list"] = lists.stage_entries(read_feed(spark, root, LIST_PAGES))
    valid = profiles.valid_profiles(read_feed(spark, root, PROFILES))
    frames["users"] = profiles.users_table(valid)
    frames["staging_favorite"] = profiles.favorites_table(valid)
    return {spec.name: frames[spec.name] for spec in STAGED_TABLES}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def valid_key_count(df: DataFrame, table: str) -> DataFrame:
    """One row: the rows of ``df`` whose check keys are all non-null."""
    keys = TABLES_BY_NAME[table].check_keys
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).isNotNull()
    return df.agg(F.count_if(condition).cast("bigint").alias("valid_rows")).select(
        F.lit(table).alias("table_name"), "valid_rows"
    )


def valid_key_counts_of(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([valid_key_count(df, name) for name, df in frames.items()])


def valid_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per staged table, the rows whose check-key columns are all non-null."""
    return valid_key_counts_of(staged_frames(spark, root))


def row_counts_of(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows")).select(
            F.lit(name).alias("table_name"), "staged_rows"
        )
        for name, df in frames.items()
    ])


def _pre_quarantine_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Rows as staging produces them before record- and entry-level quarantine."""
    parsed = catalog.parse_catalog(read_feed(spark, root, CATALOG))
    literals_parse = F.lit(True)
    for name in ("aired", "related", "producer", "licensor", "studio", "genre"):
        literals_parse = literals_parse & F.col(catalog.PARSED_PREFIX + name).isNotNull()
    animes = parsed.where(literals_parse).select(*catalog.typed_title_columns())
    classified = lists.classify_pages(lists.latest_pages(read_feed(spark, root, LIST_PAGES)))
    entries = lists.page_entries(classified).select(*lists.staged_entry_columns())
    objects = profiles.classify_profiles(read_feed(spark, root, PROFILES)).where(F.col("profile").isNotNull())
    users = objects.select(*profiles.user_columns(F.col("profile")))
    favorites = profiles.favorites_table(objects)
    return {"staging_anime_list": entries, "animes": animes, "users": users, "staging_favorite": favorites}


def violation_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule with the number of rows breaking it."""
    parts = []
    for spec in (STAGING_ANIME_LIST, ANIMES, USERS, STAGING_FAVORITE):
        df = frames[spec.name]
        rules = [(column, "not_null", F.col(column).isNull()) for column in spec.not_null]
        rules += [
            (column, f"max_chars_{limit}", F.char_length(column) > limit)
            for column, limit in spec.max_chars
        ]
        counts = df.agg(*[F.count_if(cond).cast("bigint").alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"r{i}").alias("violations"))
            for i, (column, rule, _) in enumerate(rules)
        ]))
        parts.append(counts.select(stacked.alias("v")).select(
            F.lit(spec.name).alias("table_name"), "v.column_name", "v.rule", "v.violations"
        ))
    return _union(parts)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """How many staged rows would break each not-null and text-width rule."""
    return violation_counts(_pre_quarantine_frames(spark, root))


def missing_values(frames: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in frames.items():
        columns = TABLES_BY_NAME[name].columns
        counts = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("_total"),
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(columns)],
        )
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
            for i, c in enumerate(columns)
        ]))
        parts.append(counts.select("_total", stacked.alias("m")).select(
            F.lit(name).alias("table_name"), "m.column_name", F.col("_total").alias("total_rows"),
            "m.null_rows",
            F.when(F.col("_total") > 0, F.col("m.null_rows") / F.col("_total")).alias("null_fraction"),
        ))
    return _union(parts)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share per column of every staged table."""
    return missing_values(staged_frames(spark, root))


def prepublish_report(ledger: DataFrame, live: DataFrame) -> DataFrame:
    """Non-empty and 99%-of-live checks, one row per staged table.

    Exactly 99%, any growth, and an absent or empty live table pass.
    """
    joined = ledger.join(live, "table_name", "left")
    live_rows = F.col("live_rows")
    not_shrunk = live_rows.isNull() | (live_rows == 0) | (F.col("staged_rows") * 100 >= live_rows * 99)
    return joined.select(
        "table_name", "staged_rows", "live_rows",
        F.when(live_rows > 0, F.col("staged_rows").cast("double") / live_rows).alias("ratio"),
        (F.col("staged_rows") > 0).alias("not_empty"),
        not_shrunk.alias("not_shrunk"),
    ).withColumn("passed", F.col("not_empty") & F.col("not_shrunk"))


def prepublish_checks(spark: SparkSession, root: str, live: DataFrame | None = None) -> DataFrame:
    """Pre-publish checks of the staged counts against a caller-supplied live ledger."""
    live = live if live is not None else spark.createDataFrame([], LIVE_DDL)
    return prepublish_report(row_counts_of(staged_frames(spark, root)), live)


def reconciliation_report(staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Loaded counts must equal staged counts exactly and be non-zero."""
    joined = staged.join(loaded, "table_name", "full")
    return joined.select(
        "table_name", "staged_rows", "loaded_rows",
        (F.col("loaded_rows") - F.col("staged_rows")).alias("diff"),
        F.coalesce(
            (F.col("loaded_rows") == F.col("staged_rows")) & (F.col("loaded_rows") > 0), F.lit(False)
        ).alias("passed"),
    )
