"""Recommendations from latent factors, learned from what accounts list.

Alternating least squares gives every account and title a short vector, such that
their products are high where the account lists the title.  Factors are
distributed over the cluster by blocks, and so are the sums they are solved from.

The best titles of an account are mostly on its list already.  So for accounts
that have too few new ones among their best, more are scored, until each has
``k`` or no title is left.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.histories import ACCOUNT, CURRENT, histories
from starloom.operators.materialize import materialize
from starloom.operators.positions import with_global_position
from starloom.operators.topk import rank_within
from starloom.session import checkpoint_root

FACTORS, REGULARIZATION, CONFIDENCE, ROUNDS = 16, 0.1, 2.0, 10
DROPPED = 4
SEED = 7


def numbered(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Distinct values of some columns with a number each."""
    return with_global_position(df.select(*columns).distinct(), [F.col(c) for c in columns], name).withColumn(name, F.col(name).cast("int"))


def liking(listed: DataFrame) -> DataFrame:
    """``weight``: how much an entry says that the account likes the title; dropped and badly scored ones say little."""
    weight = F.when((F.col("watching_status") == DROPPED) | (F.col("score") < 5), 0.2).when(F.col("score") >= 8, 2.0).otherwise(1.0)
    return listed.withColumn("weight", weight)


def train(listed: DataFrame) -> tuple[ALSModel, DataFrame]:
    """The model and the numbered entries ``(user, title, source, username, animeID)`` it was trained on."""
    spark = listed.sparkSession
    checkpoint_root(spark)  # long chains of factor updates are cut there
    listed = materialize(listed, "histories")
    users, titles = numbered(listed, ACCOUNT, "user"), numbered(listed, ["animeID"], "title")
    entries = materialize(liking(listed).join(users, ACCOUNT).join(titles, "animeID"), "numbered_histories")
    als = ALS(
        rank=FACTORS, regParam=REGULARIZATION, alpha=CONFIDENCE, maxIter=ROUNDS, implicitPrefs=True, seed=SEED,
        userCol="user", itemCol="title", ratingCol="weight",
    )
    return als.fit(entries), entries


def unlisted(model: ALSModel, entries: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """``(user, title, rating, rank)``: the ``k`` best titles of each of ``users`` that it does not list."""
    titles, scored, parts = model.itemFactors.count(), 8 * k, []
    open_users = materialize(users.select("user").distinct(), "open_users")
    while True:
        best = model.recommendForUserSubset(open_users, min(scored, titles))
        rated = best.select("user", F.explode("recommendations").alias("r")).select("user", "r.title", "r.rating")
        new = rated.join(entries.select("user", "title"), ["user", "title"], "left_anti")
        ranked = materialize(rank_within(new, ["user"], [F.col("rating").desc(), F.col("title")], k), "recommended")
        if scored >= titles:
            parts.append(ranked)
            break
        done = ranked.groupBy("user").agg(F.count("*").alias("n")).where(F.col("n") == k)
        parts.append(ranked.join(done.select("user"), "user", "left_semi"))
        open_users = materialize(open_users.join(done, "user", "left_anti"), "open_users")
        if open_users.isEmpty():
            break
        scored *= 8
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def recommend(listed: DataFrame, k: int = 10, source: str | None = None) -> DataFrame:
    """``(source, username, rank, animeID, rating)`` for all accounts, or those of one source.

    Accounts that list every title get no row, and neither do entries without a username.
    """
    model, entries = train(listed)
    wanted = entries if source is None else entries.where(F.col("source") == source)
    found = unlisted(model, entries, wanted, k)
    users, titles = wanted.select("user", *ACCOUNT).distinct(), entries.select("title", "animeID").distinct()
    return found.join(users, "user").join(titles, "title").select(*ACCOUNT, "rank", "animeID", F.col("rating").cast("double").alias("rating"))


def implicit_feedback_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Ten new titles for each account of the current pages, learned from them and the archive."""
    return recommend(histories(spark, root), source=CURRENT).drop("source")
