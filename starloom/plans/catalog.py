"""Catalog records: parse literal cells once, quarantine bad records, build six tables.

A catalog record is one CSV row of 31 text cells.  Six cells (``aired``,
``related`` and the four company/genre lists) hold Python literals that the
staged tables unnest; a record whose literal does not evaluate, or whose
title is longer than the warehouse accepts, is quarantined with the column and
the reason instead of failing the load or becoming silent nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_as_written
from starloom.functions.literals import parse_python_literal, parse_python_mapping
from starloom.schemas import (
    MAX_TITLE_CHARS,
    STAGED_LITERALS,
    TEXT_LITERALS,
)
from starloom.sources.feeds import CATALOG, read_feed

PARSED_PREFIX = "parsed_"


def _parse_cell(name: str, ddl: str) -> Column:
    if ddl.startswith("map<"):
        return parse_python_mapping(F.col(name), ddl)
    return parse_python_literal(F.col(name), ddl)


def parse_catalog(records: DataFrame, include_text_lists: bool = False) -> DataFrame:
    """Add a parsed column per literal cell and the list of problems of each record.

    ``parsed_<cell>`` holds the typed value; ``problems`` is an array of
    ``(column_name, reason)`` structs, empty for a record that can be staged.
    """
    literals = dict(STAGED_LITERALS)
    if include_text_lists:
        literals.update(TEXT_LITERALS)
    parsed = records.select(
        "*", *[_parse_cell(name, ddl).alias(PARSED_PREFIX + name) for name, ddl in literals.items()]
    )
    checks = [
        F.when(
            F.col(PARSED_PREFIX + name).isNull(),
            F.struct(F.lit(name).alias("column_name"),
                     F.lit(f"{name} is not a Python literal of type {ddl}").alias("reason")),
        )
        for name, ddl in STAGED_LITERALS.items()
    ] + [
        F.when(
            F.char_length(name) > MAX_TITLE_CHARS,
            F.struct(F.lit(name).alias("column_name"),
                     F.concat(F.lit(f"{name} longer than {MAX_TITLE_CHARS} characters: "),
                              F.char_length(name).cast("string")).alias("reason")),
        )
        for name in ("title", "title_english")
    ]
    return parsed.withColumn("problems", F.filter(F.array(*checks), lambda p: p.isNotNull()))


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """One row per quarantined record and offending column."""
    return parsed.select(
        "animeID", "file_name", F.explode("problems").alias("problem")
    ).select(
        F.col("animeID").cast("bigint"), "file_name",
        F.col("problem.column_name").alias("column_name"), F.col("problem.reason").alias("reason"),
    )


def stageable_records(parsed: DataFrame) -> DataFrame:
    """Records with no problem; each one contributes to all six tables."""
    return parsed.where(F.size("problems") == 0)


def typed_title_columns() -> list[Column]:
    """The 17 columns of the ``animes`` table, typed from a parsed record."""
    aired = F.col(PARSED_PREFIX + "aired")
    return [
        F.col("animeID").cast("bigint").alias("animeID"),
        F.col("title"), F.col("title_english"), F.col("type"), F.col("source"),
        F.col("episodes").try_cast("decimal(18,0)").alias("episodes"),
        F.col("status"), F.col("duration"), F.col("rating"),
        F.col("score").try_cast("float").alias("score"),
        F.col("scored_by").try_cast("decimal(18,0)").alias("scored_by"),
        F.col("members").try_cast("int").alias("members"),
        F.col("favorites").try_cast("int").alias("favorites"),
        date_as_written(aired.getField("from")).alias("aired_from"),
        date_as_written(aired.getField("to")).alias("aired_to"),
        F.col("broadcast"), F.col("premiered"),
    ]


def animes_table(staged: DataFrame) -> DataFrame:
    return staged.select(*typed_title_columns())


def relations_table(staged: DataFrame) -> DataFrame:
    """One row per (relation name, target) of each record's relation map."""
    by_relation = staged.select(
        F.col("animeID").cast("bigint").alias("animeID"),
        F.explode(PARSED_PREFIX + "related").alias("relation", "targets"),
    )
    return by_relation.select(
        "animeID", "relation", F.explode("targets").alias("target")
    ).select(
        "animeID", "relation",
        F.col("target.mal_id").alias("id_relation"), F.col("target.type").alias("relation_type"),
    )


def company_table(staged: DataFrame, cell: str, role: str) -> DataFrame:
    """One row per element of a company or genre list: ``<role>_id``, ``<role>_name``."""
    return staged.select(
        F.col("animeID").cast("bigint").alias("animeID"),
        F.explode(PARSED_PREFIX + cell).alias("element"),
    ).select(
        "animeID",
        F.col("element.mal_id").alias(f"{role}_id"),
        F.col("element.name").alias(f"{role}_name"),
    )


def catalog_tables(staged: DataFrame) -> dict[str, DataFrame]:
    """The six staged catalog tables, keyed by table name."""
    return {
        "animes": animes_table(staged),
        "anime_relations": relations_table(staged),
        "producers": company_table(staged, "producer", "producer"),
        "licensors": company_table(staged, "licensor", "licensor"),
        "studios": company_table(staged, "studio", "studio"),
        "genres": company_table(staged, "genre", "genre"),
    }


def file_number(file_name: Column) -> Column:
    """The ``n`` of ``AnimeList_<n>.csv``; later downloads have larger numbers."""
    return F.regexp_extract(file_name, r"(\d+)\.csv$", 1).try_cast("bigint")


def latest_records(parsed: DataFrame) -> DataFrame:
    """One current record per title among the stageable ones.

    The latest record comes from the file with the largest number, then has the
    largest ``members``, then the smallest title.  ``records`` counts all rows
    of the title, quarantined ones included.  A grouped ``min_by`` over an
    ordering key combines on the map side, so a title downloaded many times
    never gathers all its rows in one task.
    """
    members = F.col("members").try_cast("int")
    file_no = file_number(F.col("file_name"))
    ordering = F.struct(
        F.coalesce(-file_no, F.lit(2**62).cast("bigint")).alias("file"),
        F.coalesce(-members.cast("bigint"), F.lit(2**62).cast("bigint")).alias("members"),
        F.col("title").isNull().alias("no_title"),
        F.col("title").alias("title"),
    )
    columns = parsed.columns
    chosen = parsed.groupBy("animeID").agg(
        F.min_by(F.struct(*columns), F.when(F.size("problems") == 0, ordering)).alias("_latest"),
        F.count(F.lit(1)).alias("records"),
    )
    return chosen.where(F.col("_latest").isNotNull()).select(
        *[F.col(f"_latest.{c}").alias(c) for c in columns], "records"
    )


def latest_titles(spark: SparkSession, root: str) -> DataFrame:
    """Latest typed record per title, with its file name and record count."""
    latest = latest_records(parse_catalog(read_feed(spark, root, CATALOG)))
    return latest.select(*typed_title_columns(), "file_name", F.col("records").cast("bigint"))


# ---------------------------------------------------------------- jobs over a feed root

def _staged(spark: SparkSession, root: str) -> DataFrame:
    return stageable_records(parse_catalog(read_feed(spark, root, CATALOG)))


def animes_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Typed title dimension: one row per stageable catalog record."""
    return animes_table(_staged(spark, root))


def anime_relations_dimension(spark: SparkSession, root: str) -> DataFrame:
    return relations_table(_staged(spark, root))


def producers_dimension(spark: SparkSession, root: str) -> DataFrame:
    return company_table(_staged(spark, root), "producer", "producer")


def licensors_dimension(spark: SparkSession, root: str) -> DataFrame:
    return company_table(_staged(spark, root), "licensor", "licensor")


def studios_dimension(spark: SparkSession, root: str) -> DataFrame:
    return company_table(_staged(spark, root), "studio", "studio")


def genres_dimension(spark: SparkSession, root: str) -> DataFrame:
    return company_table(_staged(spark, root), "genre", "genre")


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records that cannot be staged, one row per offending column."""
    return quarantined_records(parse_catalog(read_feed(spark, root, CATALOG)))


def parse_catalog_literals(spark: SparkSession, root: str) -> DataFrame:
    """Typed values of the nine literal cells of every record whose cells all parse."""
    parsed = parse_catalog(read_feed(spark, root, CATALOG), include_text_lists=True)
    literal_cells = list(STAGED_LITERALS) + list(TEXT_LITERALS)
    all_parse = F.lit(True)
    for name in literal_cells:
        all_parse = all_parse & F.col(PARSED_PREFIX + name).isNotNull()
    aired = F.col(PARSED_PREFIX + "aired")
    return parsed.where(all_parse).select(
        F.col("animeID").cast("bigint").alias("animeID"), "file_name",
        aired.getField("from").alias("aired_from_text"),
        aired.getField("to").alias("aired_to_text"),
        *[F.col(PARSED_PREFIX + name).alias(name) for name in literal_cells if name != "aired"],
    )


def latest_title_records(spark: SparkSession, root: str) -> DataFrame:
    return latest_titles(spark, root)



