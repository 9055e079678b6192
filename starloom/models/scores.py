"""The score an account would give a title that it lists without one.

A linear model weighs what is known without that score: how the account scores, how
others score the title, how the account scores titles of the same genres, and the
published score.  While learning, these means must not contain the score to be
predicted.  So the scores are dealt into folds, and each row gets means over the other
folds.  Means over few scores are drawn towards the mean of all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.histories import ACCOUNT, CURRENT, histories
from starloom.operators.materialize import materialize
from starloom.plans.catalog import company_table, latest_records, parse_catalog
from starloom.sources.feeds import CATALOG, read_feed

FOLDS = 5
SMOOTHING = 4.0  # scores that the mean of all counts for
FEATURES = ["account_mean", "title_mean", "genre_mean", "catalog_score"]


def by_fold(scored: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """For each key, the struct ``name`` with the sum and count of scores in every fold."""
    folds = [F.col("fold") == fold for fold in range(FOLDS)]
    return scored.groupBy(*keys).agg(
        F.struct(
            F.array(*[F.sum(F.when(fold, F.col("score")).otherwise(0)) for fold in folds]).alias("sums"),
            F.array(*[F.count_if(fold) for fold in folds]).alias("counts"),
        ).alias(name)
    )


def outside_fold(name: str, overall: float) -> Column:
    """The mean over the folds other than the row's own; over all of them for rows without a fold."""
    def total(values: Column) -> Column:
        own = F.coalesce(F.get(values, F.col("fold")), F.lit(0))
        return F.coalesce(F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b) - own, F.lit(0))

    return (total(F.col(f"{name}.sums")) + SMOOTHING * overall) / (total(F.col(f"{name}.counts")) + SMOOTHING)


def with_features(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Listed titles with the numbers in :data:`FEATURES`.

    ``rows`` has ``source``, ``username``, ``animeID`` and ``score`` (null to be
    predicted); ``titles`` has ``animeID``, ``catalog_score`` and the array ``genres``.
    """
    fold = F.when(F.col("score").isNotNull(), F.pmod(F.xxhash64(*ACCOUNT, "animeID"), F.lit(FOLDS)).cast("int"))
    rows = materialize(rows.withColumn("fold", fold).join(titles, "animeID", "left"), "listed_titles")
    scored = rows.where("score IS NOT NULL")
    overall = scored.agg(F.avg("score")).first()[0] or 0.0
    genres = F.explode("genres").alias("genre")
    liked = by_fold(scored.select(*ACCOUNT, "score", "fold", genres), [*ACCOUNT, "genre"], "by_genre")
    per_genre = rows.select(*ACCOUNT, "animeID", "fold", genres).join(liked, [*ACCOUNT, "genre"], "left")
    genre_means = per_genre.groupBy(*ACCOUNT, "animeID").agg(F.avg(outside_fold("by_genre", overall)).alias("genre_mean"))
    joined = (
        rows.join(genre_means, [*ACCOUNT, "animeID"], "left")
        .join(by_fold(scored, ACCOUNT, "by_account"), ACCOUNT, "left")
        .join(by_fold(scored, ["animeID"], "by_title"), "animeID", "left")
    )
    return joined.select(
        *ACCOUNT, "animeID", F.col("score").cast("double").alias("score"),
        outside_fold("by_account", overall).alias("account_mean"), outside_fold("by_title", overall).alias("title_mean"),
        *[F.coalesce(F.col(name).cast("double"), F.lit(overall)).alias(name) for name in ("genre_mean", "catalog_score")],
    )


def predict(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """``(source, username, animeID, predicted_score)`` of all rows without a score, between 1 and 10."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(materialize(with_features(rows, titles), "score_features"))
    scored = vectors.where("score IS NOT NULL")
    if scored.isEmpty():
        raise ValueError("there is no score to learn from")
    model = LinearRegression(featuresCol="features", labelCol="score", regParam=0.01).fit(scored)
    found = model.transform(vectors.where("score IS NULL"))
    return found.select(*ACCOUNT, "animeID", F.greatest(F.lit(1.0), F.least(F.lit(10.0), "prediction")).alias("predicted_score"))


def title_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Published score and genres of each title's latest record."""
    latest = materialize(latest_records(parse_catalog(read_feed(spark, root, CATALOG))), "latest_records")
    genres = company_table(latest, "genre", "genre").groupBy("animeID").agg(F.collect_set("genre_id").alias("genres"))
    scores = latest.select(F.col("animeID").cast("bigint").alias("animeID"), F.col("score").try_cast("double").alias("catalog_score"))
    return scores.join(genres, "animeID", "left")


def score_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted scores of the unscored titles on the current lists, learned from them and the archive."""
    listed = histories(spark, root)
    wanted = listed.where(F.col("score").isNotNull() | (F.col("source") == CURRENT))
    return predict(wanted, title_attributes(spark, root)).drop("source")
