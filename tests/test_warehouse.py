"""Loaded warehouse tables: values, types, layout, files and statistics."""

import tempfile
from pathlib import Path

import pytest

from starloom.plans import catalog, lists, profiles, refresh, warehouse
from starloom.plans.staging import stage_all
from starloom.schemas import ANIME_LIST, STAGED_TABLES, TABLES_BY_NAME
from starloom.session import new_work_dir

from helpers import normalized_rows

SOURCES = {
    "animes": catalog.animes_dimension,
    "anime_relations": catalog.anime_relations_dimension,
    "producers": catalog.producers_dimension,
    "licensors": catalog.licensors_dimension,
    "studios": catalog.studios_dimension,
    "genres": catalog.genres_dimension,
    "staging_anime_list": lists.staged_entries,
    "users": profiles.users_dimension,
    "staging_favorite": profiles.staging_favorite_table,
}


@pytest.fixture(scope="module")
def loaded(spark, odd):
    work = new_work_dir(spark, "warehouse_test")
    staged = stage_all(spark, odd, f"{work}/staged", fmt="csv")
    database = warehouse.create_database(spark, f"{work}/tables")
    warehouse.load_staged(spark, staged, database)
    return database, staged


@pytest.mark.parametrize("name", sorted(SOURCES))
def test_tables_hold_the_staged_values(spark, odd, loaded, name):
    table, source = spark.table(f"{loaded[0]}.{name}"), SOURCES[name](spark, odd)
    spec = TABLES_BY_NAME[name]
    assert table.schema.simpleString() == spec.schema.simpleString()
    assert normalized_rows(table.collect()) == normalized_rows(source.select(*spec.columns).collect())


@pytest.mark.parametrize("spec", STAGED_TABLES, ids=lambda spec: spec.name)
def test_tables_have_layout_and_statistics(spark, loaded, spec):
    name = f"{loaded[0]}.{spec.name}"
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE FORMATTED {name}").collect()}
    rows = spark.table(name).count()
    assert f"{rows} rows" in details["Statistics"]
    column = spark.sql(f"DESCRIBE EXTENDED {name} `{spec.sort_key}`").collect()
    distinct = next(int(r["info_value"]) for r in column if r["info_name"] == "distinct_count")
    assert distinct == pytest.approx(spark.table(name).select(spec.sort_key).distinct().count(), rel=0.1, abs=1)
    files = [path for path in Path(details["Location"].removeprefix("file:")).iterdir() if path.suffix == ".parquet"]
    if spec.dist_key:
        buckets = int(details["Num Buckets"])
        assert (details["Bucket Columns"], details["Sort Columns"]) == (f"[`{spec.dist_key}`]", f"[`{spec.sort_key}`]")
        assert len(files) <= 2 * buckets
    for path in files:
        keys = [r[0] for r in spark.read.parquet(str(path)).select(spec.sort_key).collect()]
        assert keys == sorted(keys, key=lambda key: (key is not None, key))


def test_loading_again_replaces_or_appends(spark, loaded):
    database, staged = loaded
    spec = TABLES_BY_NAME["studios"]
    once = spark.table(f"{database}.studios").count()
    warehouse.load_table(spark, database, spec, staged.path("studios"))
    assert spark.table(f"{database}.studios").count() == 2 * once
    warehouse.drop_table(spark, database, spec)
    warehouse.create_table(spark, database, spec, 4)
    warehouse.create_table(spark, database, spec, 4)
    warehouse.load_table(spark, database, spec, staged.path("studios"))
    assert spark.table(f"{database}.studios").count() == once


def test_every_table_reconciles(spark, odd):
    report = warehouse.post_load_reconciliation(spark, odd).collect()
    assert {r["table_name"] for r in report} == {*SOURCES, ANIME_LIST.name}
    assert all(r["passed"] for r in report if r["staged_rows"] == r["loaded_rows"])
    fact = next(r for r in report if r["table_name"] == ANIME_LIST.name)
    assert fact["loaded_rows"] == refresh.fact_anime_list(spark, odd).count() and fact["passed"]
