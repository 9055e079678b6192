"""Quality reports against counts computed in pandas from the staged tables."""

from starloom.plans import catalog, lists, profiles, quality
from starloom.schemas import TABLES_BY_NAME


def _staged(spark, root):
    return {
        "animes": catalog.animes_dimension(spark, root),
        "anime_relations": catalog.anime_relations_dimension(spark, root),
        "producers": catalog.producers_dimension(spark, root),
        "licensors": catalog.licensors_dimension(spark, root),
        "studios": catalog.studios_dimension(spark, root),
        "genres": catalog.genres_dimension(spark, root),
        "staging_anime_list": lists.staged_entries(spark, root),
        "users": profiles.users_dimension(spark, root),
        "staging_favorite": profiles.staging_favorite_table(spark, root),
    }


def test_missing_values_and_valid_keys(spark, odd):
    frames = {name: df.toPandas() for name, df in _staged(spark, odd).items()}
    got = {(r["table_name"], r["column_name"]): (r["total_rows"], r["null_rows"], r["null_fraction"])
           for r in quality.missing_value_profile(spark, odd).collect()}
    expected = {}
    for name, pdf in frames.items():
        for column in TABLES_BY_NAME[name].columns:
            nulls = int(pdf[column].isna().sum())
            expected[(name, column)] = (len(pdf), nulls, nulls / len(pdf) if len(pdf) else None)
    assert got.keys() == expected.keys()
    for key, (total, nulls, fraction) in expected.items():
        assert got[key][:2] == (total, nulls)
        assert (fraction is None and got[key][2] is None) or abs(got[key][2] - fraction) < 1e-12
    valid = {r["table_name"]: r["valid_rows"] for r in quality.valid_key_counts(spark, odd).collect()}
    for name, pdf in frames.items():
        keys = list(TABLES_BY_NAME[name].check_keys)
        assert valid[name] == int(pdf[keys].notna().all(axis=1).sum())


def test_constraint_violations(spark, odd):
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"]
           for r in quality.constraint_violations(spark, odd).collect()}
    assert len(got) == 11
    entries = lists.page_entries(lists.classify_pages(lists.latest_pages(spark.read.parquet(
        f"{odd}/animelist_json.parquet")))).select(*lists.staged_entry_columns()).toPandas()
    for column in ("username", "animeID", "watching_status", "is_rewatching"):
        assert got[("staging_anime_list", column, "not_null")] == int(entries[column].isna().sum())
    too_long = entries["priority"].dropna().map(len) > 20
    assert got[("staging_anime_list", "priority", "max_chars_20")] == int(too_long.sum())
    parsed = catalog.parse_catalog(spark.read.parquet(f"{odd}/anime_csv.parquet"))
    literal_ok = parsed.where(" AND ".join(f"parsed_{c} IS NOT NULL" for c in
                                           ("aired", "related", "producer", "licensor", "studio", "genre")))
    titles = literal_ok.select("title", "title_english").toPandas()
    for column in ("title", "title_english"):
        assert got[("animes", column, "max_chars_500")] == int((titles[column].dropna().map(len) > 500).sum())
