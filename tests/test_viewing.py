"""Sequels against plain Python, and retention of a title that all watch."""

from collections import defaultdict

from starloom.plans import catalog, lists, viewing

ENTRIES = "username string, animeID bigint, watched_episodes int"
RELATIONS = "animeID bigint, relation string, id_relation bigint, relation_type string"


def test_sequels_match_brute_force(spark, medium):
    entries = lists.staged_entries(spark, medium).select("username", "animeID", "watched_episodes").collect()
    titles = {r.animeID: r.title for r in catalog.latest_title_records(spark, medium).collect()}
    sequels = defaultdict(set)
    for r in catalog.anime_relations_dimension(spark, medium).collect():
        if (r.relation, r.relation_type) == ("Sequel", "anime"):
            sequels[r.animeID].add(r.id_relation)
    listed = {(e.username, e.animeID) for e in entries}
    follows = defaultdict(set)
    for e in entries:
        for sequel in sequels[e.animeID] if (e.watched_episodes or 0) > 0 else ():
            if (e.username, sequel) not in listed:
                follows[e.username, sequel].add(e.animeID)
    assert follows
    found = sorted(map(tuple, viewing.unwatched_sequels(spark, medium).collect()))
    assert found == sorted((u, s, titles.get(s), len(t)) for (u, s), t in follows.items())


def test_odd_relations_and_progress(spark):
    entries = spark.createDataFrame([("a", 1, 0), ("a", 1, 3), ("b", 1, None), ("c", 1, 3), ("c", 1, 3), ("c", 2, 0)], ENTRIES)
    relations = spark.createDataFrame(
        [(1, "Sequel", 2, "anime"), (1, "Sequel", 2, "anime"), (1, "sequel", 3, "anime"), (1, "Sequel", 4, "manga"), (1, "Sequel", None, "anime")],
        RELATIONS,
    )
    assert [tuple(r) for r in viewing.next_in_series(entries, relations).collect()] == [("a", 2, 1)]
    assert [tuple(r) for r in viewing.retention(entries).collect()] == [(1, 3, 2, 2, 1.0)]
    assert viewing.retention(entries.limit(0)).count() == 0


def test_viewers_are_counted_before_the_running_sums(spark):
    rows = spark.range(30_000).selectExpr("concat('u', id) AS username", "1L AS animeID", "cast(id % 12 AS int) AS watched_episodes")
    found = {r.episode: (r.stopped, r.reached) for r in viewing.retention(rows).collect()}
    assert found == {e: (2500, 2500 * (12 - e)) for e in range(1, 12)}
