"""Analyses that join lists, favourites and catalog, against plain Python over the raw tables."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from starloom.plans import catalog, catalog_analytics, list_analytics

from raw_tables import raw_catalog, raw_entries, raw_favorites


@pytest.fixture(scope="module", params=["medium", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def title_genres(root):
    genres, names = defaultdict(set), defaultdict(set)
    for row in raw_catalog(root):
        for genre in row["genre"]:
            genres[row["animeID"]].add(genre["mal_id"])
            names[genre["mal_id"]].add(genre["name"])
    return genres, {genre: min(found) for genre, found in names.items()}


def counted_genres(root):
    """``(username, genre)`` counts of listed and of favourite titles."""
    genres, names = title_genres(root)
    favorites, entries, liked = set(raw_favorites(root)), Counter(), Counter()
    for username, title in {(username, entry["mal_id"]) for username, entry in raw_entries(root)}:
        for genre in genres[title]:
            entries[username, genre] += 1
            liked[username, genre] += (username, title) in favorites
    return entries, liked, names


def test_popular_genres(spark, root):
    entries, liked, names = counted_genres(root)
    totals = defaultdict(lambda: [0, 0, 0])
    for (username, genre), n in entries.items():
        totals[genre] = [a + b for a, b in zip(totals[genre], (n, 1, liked[username, genre]))]
    ranked = sorted(totals.items(), key=lambda item: (-item[1][0], item[0]))
    expected = [(rank, genre, names[genre], *counts) for rank, (genre, counts) in enumerate(ranked, 1)]
    assert expected and sorted(map(tuple, list_analytics.popular_genres(spark, root).collect())) == expected


def test_user_favorite_genres(spark, root):
    entries, liked, names = counted_genres(root)
    users = defaultdict(list)
    for (username, genre), n in entries.items():
        users[username].append((-liked[username, genre], -n, genre))
    expected = [
        (username, rank, genre, names[genre], -favorites, -n)
        for username, rows in users.items() for rank, (favorites, n, genre) in enumerate(sorted(rows)[:3], 1)
    ]
    assert expected and sorted(map(tuple, list_analytics.user_favorite_genres(spark, root).collect())) == sorted(expected)


def test_orphan_references(spark, root):
    known = set(pd.read_parquet(f"{root}/anime_csv.parquet")["animeID"])
    references = [("list_entry", entry["mal_id"], username) for username, entry in raw_entries(root)]
    references += [("favorite", title, username) for username, title in raw_favorites(root)]
    for row in raw_catalog(root):
        related = [target for targets in dict(row["related"]).values() for target in targets]
        references += [("relation", t["mal_id"], row["animeID"]) for t in related if t["type"] == "anime"]
    found = defaultdict(list)
    for source, title, referrer in references:
        if title is not None and title not in known:
            found[source, title].append(referrer)
    expected = sorted((*key, len(referrers), len(set(referrers))) for key, referrers in found.items())
    assert sorted(map(tuple, list_analytics.orphan_title_references(spark, root).collect())) == expected


def best_scores(root):
    best = Counter()
    for username, entry in raw_entries(root):
        best[username, entry["mal_id"]] = max(best[username, entry["mal_id"]], entry["score"] or 0)
    return {key: score for key, score in best.items() if score > 0}


def test_catalog_and_list_scores(spark, root):
    scores = defaultdict(list)
    for (_, title), score in best_scores(root).items():
        scores[title].append(score)
    published = {r.animeID: r.score for r in catalog.latest_title_records(spark, root).collect() if r.score is not None}
    found = {r.animeID: r for r in catalog_analytics.catalog_vs_list_score(spark, root).collect()}
    assert found and set(found) == set(scores) & set(published)
    for title, row in found.items():
        mean = sum(scores[title]) / len(scores[title])
        assert row.catalog_score == pytest.approx(published[title], abs=1e-5) and row.scored_by == len(scores[title])
        assert (row.list_mean, row.gap) == pytest.approx((mean, mean - row.catalog_score))
