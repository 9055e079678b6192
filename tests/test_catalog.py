"""Catalog parsing and staging against a brute-force literal evaluator."""

import ast
import collections

import pandas as pd
import pytest

from starloom.plans import catalog


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_literal_cells_match_literal_eval(spark, request, which):
    root = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{root}/anime_csv.parquet")
    cells = ["aired", "related", "producer", "licensor", "studio", "genre",
             "title_synonyms", "opening_theme", "ending_theme"]
    expected = collections.Counter()
    for row in raw.itertuples():
        try:
            values = {c: ast.literal_eval(getattr(row, c)) for c in cells}
        except (ValueError, SyntaxError, TypeError):
            continue
        genres = tuple(sorted((g["mal_id"], g["name"]) for g in values["genre"]))
        related = tuple(sorted((k, t["mal_id"], t["type"]) for k, ts in dict(values["related"] or {}).items() for t in ts))
        expected[(row.animeID, genres, related, values["aired"]["from"], values["aired"]["to"],
                  tuple(values["title_synonyms"]))] += 1
    got = collections.Counter()
    for r in catalog.parse_catalog_literals(spark, root).collect():
        genres = tuple(sorted((g["mal_id"], g["name"]) for g in r["genre"]))
        related = tuple(sorted((k, t["mal_id"], t["type"]) for k, ts in r["related"].items() for t in ts))
        got[(r["animeID"], genres, related, r["aired_from_text"], r["aired_to_text"], tuple(r["title_synonyms"]))] += 1
    assert got == expected


def test_quarantine_and_dimensions_partition_the_input(spark, odd):
    raw = pd.read_parquet(f"{odd}/anime_csv.parquet")
    quarantined = catalog.catalog_quarantine(spark, odd).toPandas()
    animes = catalog.animes_dimension(spark, odd).count()
    bad_rows = quarantined.drop(columns=["column_name", "reason"]).drop_duplicates()
    assert len(quarantined) >= 1
    # every input row is either staged once or quarantined (per offending column)
    per_row_problems = collections.Counter()
    for row in raw.itertuples():
        problems = 0
        for c in ["aired", "related", "producer", "licensor", "studio", "genre"]:
            try:
                ast.literal_eval(getattr(row, c))
            except (ValueError, SyntaxError, TypeError):
                problems += 1
        for c in ["title", "title_english"]:
            value = getattr(row, c)
            if isinstance(value, str) and len(value) > 500:
                problems += 1
        per_row_problems[problems > 0] += 1
    assert animes == per_row_problems[False]
    assert len(bad_rows) <= per_row_problems[True]


def test_genre_rows_keep_repeats(spark, odd):
    genres = catalog.genres_dimension(spark, odd).toPandas()
    staged = catalog.stageable_records(catalog.parse_catalog(spark.read.parquet(f"{odd}/anime_csv.parquet")))
    expected = sum(len(ast.literal_eval(g)) for g in staged.select("genre").toPandas()["genre"])
    assert len(genres) == expected
