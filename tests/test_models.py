"""Models against simple guesses on held-out entries, and on small inputs made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.models import dropping, histories, recommender, scores, tastes
from starloom.models.histories import ACCOUNT
from starloom.operators.materialize import materialize

LISTED = "source string, username string, animeID bigint, score int, watched_episodes int, watching_status int"


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def archived(spark, large):
    """Archived histories, with a fifth of each held out."""
    rows = histories.histories(spark, large).where(F.col("source") == histories.ARCHIVED)
    return materialize(rows.withColumn("held_out", F.pmod(F.xxhash64(*ACCOUNT, "animeID"), F.lit(5)) == 0))


def test_recommendations_find_more_held_out_titles_than_popularity(archived):
    known, hidden = archived.where("NOT held_out").drop("held_out"), archived.where("held_out")
    found = materialize(recommender.recommend(known, 10))
    assert found.join(known, [*ACCOUNT, "animeID"], "left_semi").isEmpty()
    assert found.groupBy(*ACCOUNT).count().where("count <> 10").isEmpty()
    popular = known.groupBy("animeID").agg(F.count("*").alias("n")).orderBy(F.desc("n")).limit(300)
    new = known.select(*ACCOUNT).distinct().crossJoin(popular).join(known, [*ACCOUNT, "animeID"], "left_anti")
    best = new.withColumn("rank", F.row_number().over(Window.partitionBy(*ACCOUNT).orderBy(F.desc("n"), "animeID"))).where("rank <= 10")
    hits = [guess.join(hidden, [*ACCOUNT, "animeID"]).count() for guess in (found, best)]
    assert hits[0] > 1.5 * hits[1]


def test_full_lists_and_short_catalogs(spark):
    rows = [("s", "all", t, None, 1, 2) for t in range(12)] + [("s", "one", 3, 9, 1, 2), ("s", None, 4, None, None, 4)]
    found = recommender.recommend(spark.createDataFrame(rows, LISTED), 2).collect()
    assert sorted((r.username, r["rank"]) for r in found) == [("one", 1), ("one", 2)]


def test_predicted_scores_beat_title_means(spark, large, archived):
    known = archived.withColumn("score", F.when(~F.col("held_out"), F.col("score"))).drop("held_out")
    found = scores.predict(known, scores.title_attributes(spark, large))
    means = known.groupBy("animeID").agg(F.avg("score").alias("mean"))
    truth = archived.where("held_out AND score IS NOT NULL").join(found, [*ACCOUNT, "animeID"]).join(means, "animeID")
    error = truth.agg(*[F.sqrt(F.avg((F.col("score") - F.col(c)) ** 2)) for c in ("predicted_score", "mean")]).first()
    assert error[0] < 0.9 * error[1]


def test_own_scores_stay_out_of_the_means(spark):
    """A row's features do not change with its own score."""
    rows = [("s", f"u{i % 5}", i, 1 + i % 10, 1, 2) for i in range(40)]
    titles = spark.createDataFrame([(i, 7.0, [i % 3]) for i in range(40)], "animeID bigint, catalog_score double, genres array<int>")

    def features(score):
        changed = [(*rows[0][:3], score, 1, 2), *rows[1:]]
        row = scores.with_features(spark.createDataFrame(changed, LISTED), titles).where("animeID = 0").first()
        return row.score, row.account_mean, row.title_mean, row.genre_mean

    low, high = features(1), features(10)
    # The mean of all scores, towards which the others are drawn, moves by 9 / 40.
    assert high[0] - low[0] == 9 and all(0 <= b - a <= 9 / 40 for a, b in zip(low[1:], high[1:]))


@pytest.mark.parametrize("folder", ["medium", "large"])
def test_dropped_entries_are_told_apart(spark, request, folder):
    found = dropping.dropped_entry_classifier(spark, request.getfixturevalue(folder)).withColumn("number", F.col("label").cast("double"))
    assert found.where("p_dropped NOT BETWEEN 0 AND 1 OR animeID % 5 <> 0").isEmpty()
    assert BinaryClassificationEvaluator(rawPredictionCol="p_dropped", labelCol="number").evaluate(found) >= 0.8


def test_segments_do_not_depend_on_row_order(spark):
    rng = np.random.default_rng(3)
    kinds = np.array([[9000, 1000, 0], [0, 2000, 8000], [3000, 4000, 3000]])
    points = [("s", f"u{i}", (kinds[i % 3] + rng.integers(-200, 200, 3)).tolist()) for i in range(90)]
    schema = "source string, username string, shares array<bigint>"
    found = []
    for order, tasks in ((points, 1), (points[::-1], 5)):
        placed, centres = tastes.cluster(spark.createDataFrame(order, schema).repartition(tasks), 3)
        found.append((sorted(map(tuple, placed.collect())), centres.tolist()))
    assert found[0] == found[1]
    segments = {}
    for _, username, segment, _ in found[0][0]:
        segments.setdefault(int(username[1:]) % 3, set()).add(segment)
    assert sorted(map(len, segments.values())) == [1, 1, 1] and len(set.union(*segments.values())) == 3
    few = spark.createDataFrame([("s", "a", [1, 2]), ("s", "b", [1, 2])], schema)
    assert {row.segment for row in tastes.cluster(few, 3)[0].collect()} == {0}
    assert tastes.cluster(few.limit(0), 3)[0].count() == 0


def test_every_current_account_has_a_segment(spark, odd):
    assert tastes.user_taste_clusters(spark, odd).where("segment IS NULL OR size(favoured_genres) = 0").isEmpty()
