"""Co-watch, overlap and MinHash jobs against brute force."""

import collections
import itertools
import random

import pytest

from starloom.operators import matrix
from starloom.plans import lists, similarity


def _watched(entries):
    watched = collections.defaultdict(set)
    listed = collections.defaultdict(set)
    for e in entries:
        listed[e["username"]].add(e["animeID"])
        if e["watched_episodes"] is not None and e["watched_episodes"] > 0:
            watched[e["username"]].add(e["animeID"])
    return watched, listed


def test_recommendations_and_neighbours_match_brute_force(spark, medium):
    watched, listed = _watched(lists.staged_entries(spark, medium).collect())
    co_watch = collections.Counter()
    for titles in watched.values():
        for a in titles:
            for b in titles:
                co_watch[(a, b)] += 1
    by_title = collections.defaultdict(list)
    for (a, b), n in co_watch.items():
        by_title[a].append((b, n))
    expected = []
    for user, titles in watched.items():
        scores = collections.Counter()
        for t in titles:
            for c, n in by_title[t]:
                if c not in listed[user]:
                    scores[c] += n
        for rank, (c, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            expected.append((user, rank, c, s))
    got = [tuple(r) for r in similarity.recommend_titles(spark, medium).collect()]
    assert sorted(got) == sorted(expected)

    expected = []
    for user in watched:
        near = sorted((-len(watched[user] & watched[v]), v) for v in watched if v != user and watched[user] & watched[v])
        for rank, (shared, v) in enumerate(near[:5], 1):
            union = len(watched[user] | watched[v])
            expected.append((user, rank, v, -shared, round(-shared / union, 9)))
    got = [(u, r, v, s, round(j, 9)) for u, r, v, s, j in similarity.user_overlap_neighbors(spark, medium).collect()]
    assert sorted(got) == sorted(expected)


def test_minhash_pairs_recall_and_precision(spark):
    # Made-up watch lists: pairs of users planted at high overlap among random users.
    rng = random.Random(7)
    rows = []
    sets = {}
    for i in range(40):
        base = set(rng.sample(range(1, 400), 40))
        sets[f"user{i:02d}a"] = base
        twin = set(base)
        for t in rng.sample(sorted(base), 4):
            twin.discard(t)
        twin |= set(rng.sample(range(400, 800), 4))
        sets[f"user{i:02d}b"] = twin
    for user, titles in sets.items():
        rows += [(user, t, 1, 0, 3, False, None, None, None, "Low") for t in titles]
    entries = spark.createDataFrame(
        rows, "username string, animeID bigint, watching_status int, score int, watched_episodes int, "
              "is_rewatching boolean, watch_start_date date, watch_end_date date, days bigint, priority string")
    got = {(r["user_a"], r["user_b"]): r["approx_jaccard"] for r in similarity.similar_user_pairs(entries).collect()}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    high = [p for p, j in exact.items() if j >= 0.7]
    assert len(high) >= 40
    assert sum(p in got for p in high) >= 0.95 * len(high)
    assert all(exact[p] >= 0.3 and abs(exact[p] - j) <= 0.1 for p, j in got.items())


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of three users, so that few users need many tasks."""
    monkeypatch.setattr(matrix, "BLOCK_USERS", 3)


def _made_up_lists(spark):
    """Made-up lists of 20 users, one of them with nearly all titles: all titles by user, watched ones by user, and the entries."""
    rng = random.Random(3)
    listed = {f"user{u:02d}": set(rng.sample(range(100, 140), 38 if u == 7 else rng.randint(1, 12))) for u in range(20)}
    watched = {user: {title for title in titles if title % 5} for user, titles in listed.items()}
    rows = [(user, title, int(title in watched[user])) for user, titles in listed.items() for title in titles]
    return listed, watched, spark.createDataFrame(rows, "username string, animeID bigint, watched_episodes int")


def test_recommendations_over_many_blocks(spark, small_blocks):
    listed, watched, entries = _made_up_lists(spark)
    expected = set()
    for user, titles in watched.items():
        scores = collections.Counter()
        for other in watched.values():
            for title in other - listed[user]:
                scores[title] += len(titles & other)
        best = sorted((-score, title) for title, score in scores.items() if score)[:4]
        expected |= {(user, title, -score) for score, title in best}
    got = [tuple(row) for row in similarity.co_watch_candidates(entries, 4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_neighbours_over_many_blocks(spark, small_blocks):
    _, watched, entries = _made_up_lists(spark)
    expected = set()
    for user, titles in watched.items():
        near = sorted((-len(titles & others), other) for other, others in watched.items() if other != user and titles & others)
        expected |= {(user, other, -shared, round(-shared / len(titles | watched[other]), 9)) for shared, other in near[:4]}
    got = [(*row[:3], round(row[3], 9)) for row in similarity.user_overlaps(entries, 4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_page_documents_are_read_few_at_a_time(spark, monkeypatch):
    rows_read, written = [], similarity.materialize
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    monkeypatch.setattr(similarity, "materialize", lambda *job: rows_read.append(int(spark.conf.get(setting))) or written(*job))
    before = spark.conf.get(setting)
    listed, _, entries = _made_up_lists(spark)
    assert similarity.listed_pairs(entries).count() == sum(map(len, listed.values()))
    assert rows_read == [64] and spark.conf.get(setting) == before
