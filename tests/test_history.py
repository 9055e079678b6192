"""Changes of the fact and profile versions, on captures made up for the tests."""

import datetime
import json
import random

from pyspark.sql import functions as F

from starloom.operators.neighbours import with_previous
from starloom.plans import history, refresh
from starloom.schemas import ANIME_LIST

from helpers import normalized_rows

FILES = "path string, fetched_at timestamp, body string"


def at(day, hour=12):
    return datetime.datetime(2020, 9, day, hour)


def page(*entries):
    return json.dumps({"anime": [{"mal_id": m, "watching_status": 1, "is_rewatching": False, "score": s} for m, s in entries]})


def profile(user_id=7, liked=(), **fields):
    return json.dumps({"user_id": user_id, "username": "ann", "favorites": {"anime": [{"mal_id": m} for m in liked]}, **fields})


def test_changes_by_day(spark):
    pages = [
        ("a/1/ann_1.json", at(1), page((1, 5))),
        ("a/1/ann_1.json", at(3, 1), page((2, 5))),  # replaced on the same day
        ("a/1/ann_1.json", at(3, 2), page((1, 6))),
        ("a/2/ann_1.json", at(2), page((1, 5))),  # the same entry from another file
        ("a/2/ann_1.json", at(6), "broken"),
    ]
    profiles = [("u/ann.json", at(2), profile(liked=[1])), ("u/ann.json", at(5), profile())]
    changes = history.fact_changes(spark.createDataFrame(pages, FILES), spark.createDataFrame(profiles, FILES))
    found = sorted((r.day.day, r.change, r.animeID, r.score, r.favorite) for r in changes.collect())
    assert found == [
        (1, "added", 1, 5, False),
        (2, "added", 1, 5, True), (2, "removed", 1, 5, False),
        (3, "added", 1, 6, True),
        (5, "added", 1, 5, False), (5, "added", 1, 6, False), (5, "removed", 1, 5, True), (5, "removed", 1, 6, True),
        (6, "removed", 1, 5, False),
    ]


def test_changes_lead_to_the_fact(spark, odd):
    changes = history.fact_change_feed(spark, odd).cache()
    middle = changes.agg(F.percentile(F.unix_date("day"), 0.5).cast("int")).first()[0]
    nothing = spark.createDataFrame([], ANIME_LIST.ddl)
    early, late = (changes.where(F.unix_date("day") <= middle), changes.where(F.unix_date("day") > middle))
    fact = history.apply_changes(history.apply_changes(nothing, early), late)
    assert normalized_rows(fact.collect()) == normalized_rows(refresh.fact_anime_list(spark, odd).collect())


def test_returning_to_earlier_values_opens_a_version(spark):
    files = [
        ("u/1.json", at(1), profile(location="here", liked=[3, 1, 3])),
        ("u/1.json", at(2), profile(location="here", liked=[1, 3])),
        ("u/1.json", at(3), profile(location="there")),
        ("u/0.json", at(3), profile(location="nowhere")),  # the same time, a smaller path
        ("u/1.json", at(4), profile(location="here", liked=[1, 3])),
        ("u/1.json", at(5), "{}"),
        ("u/2.json", at(4), profile(user_id=8)),
    ]
    random.Random(1).shuffle(files)
    rows = history.profile_versions(spark.createDataFrame(files + files[:3], FILES)).collect()
    found = sorted((r.user_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.location, r.favorites) for r in rows)
    assert found == [(7, 1, 3, "here", [1, 3]), (7, 3, 4, "there", []), (7, 4, None, "here", [1, 3]), (8, 4, None, None, [])]


def test_previous_rows_of_a_group_that_spans_tasks(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, 1, 1, 1, 2]), i) for i in range(400)]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "g int, i int").repartition(7)
    found = with_previous(frame, ["g"], [F.col("i")], ["i"])
    last, expected = {}, set()
    for group, i in rows:
        expected.add((group, i, last.get(group)))
        last[group] = i
    assert {(r.g, r.i, r.previous and r.previous.i) for r in found.collect()} == expected
    assert with_previous(frame.limit(0), ["g"], [F.col("i")], ["i"]).count() == 0
