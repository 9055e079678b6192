"""Staging jobs: ledgers, upserts and quarantine against independent computations."""

import json
import re

import pandas as pd
from pyspark.sql import functions as F

from starloom.plans import catalog, lists, profiles, refresh
from starloom.schemas import USERS
from starloom.sources.feeds import PROFILES, read_feed

from helpers import normalized_rows


def test_ledger_matches_dimension_counts(spark, odd):
    ledger = {r["table_name"]: r["staged_rows"] for r in refresh.staged_row_ledger(spark, odd).collect()}
    expected = {
        "animes": catalog.animes_dimension(spark, odd).count(),
        "anime_relations": catalog.anime_relations_dimension(spark, odd).count(),
        "producers": catalog.producers_dimension(spark, odd).count(),
        "licensors": catalog.licensors_dimension(spark, odd).count(),
        "studios": catalog.studios_dimension(spark, odd).count(),
        "genres": catalog.genres_dimension(spark, odd).count(),
        "staging_anime_list": lists.staged_entries(spark, odd).count(),
        "users": profiles.users_dimension(spark, odd).count(),
        "staging_favorite": profiles.staging_favorite_table(spark, odd).count(),
    }
    assert ledger == expected


def test_upsert_is_order_independent_and_idempotent(spark, odd):
    files = read_feed(spark, odd, PROFILES)
    first = files.where(F.col("path") < "users/1/m")
    second = files.where(F.col("path") >= "users/1/m")
    empty = spark.createDataFrame([], USERS.ddl + ", fetched_at timestamp, path string")
    whole = profiles.merge_users(empty, profiles.valid_profiles(files))
    forward = profiles.merge_users(profiles.merge_users(empty, profiles.valid_profiles(first)),
                                   profiles.valid_profiles(second))
    backward = profiles.merge_users(profiles.merge_users(empty, profiles.valid_profiles(second)),
                                    profiles.valid_profiles(first))
    again = profiles.merge_users(whole, profiles.valid_profiles(files))
    expected = normalized_rows(whole.collect())
    assert normalized_rows(forward.collect()) == expected
    assert normalized_rows(backward.collect()) == expected
    assert normalized_rows(again.collect()) == expected
    assert whole.select("user_id").distinct().count() == whole.count()


def test_list_quarantine_matches_brute_force(spark, odd):
    table = pd.read_parquet(f"{odd}/animelist_json.parquet").sort_values("fetched_at")
    latest = table.groupby("path")["body"].last()
    expected = []
    for path, body in latest.items():
        name = path.rsplit("/", 1)[-1]
        stem = name[:-5] if name.endswith(".json") else name
        match = re.fullmatch(r"(.*)_([0-9]+)", stem)
        if not (name.endswith(".json") and match and int(match.group(2)) > 0):
            expected.append((path, None))
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("anime"), list):
            expected.append((path, None))
            continue
        for index, entry in enumerate(doc["anime"]):
            if (entry.get("mal_id") is None or entry.get("watching_status") is None
                    or entry.get("is_rewatching") is None or len(entry.get("priority") or "") > 20):
                expected.append((path, index))
    got = [(r["path"], r["entry_index"]) for r in lists.list_page_quarantine(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
