"""Co-watch recommendations and user overlap, from the watched-title matrix.

W(u) is the set of titles user u has an entry for with ``watched_episodes > 0``;
usernames compare exactly, with case.  Every user and title counts: nothing is
capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.matrix import dense_index, largest_overlaps, largest_title_scores
from starloom.operators.topk import rank_within
from starloom.plans.lists import staged_entries
from starloom.operators.materialize import materialize
from starloom.session import large_rows


def watched_pairs(entries: DataFrame) -> DataFrame:
    """Distinct (username, animeID) with some entry having watched episodes."""
    return entries.where(F.col("watched_episodes") > 0).select("username", "animeID").distinct()


def listed_pairs(entries: DataFrame) -> DataFrame:
    """Distinct (username, animeID) of all entries with whether any was watched.

    Written once to the session's checkpoint folder: the products below read
    these pairs several times, and the page documents are parsed only once.
    """
    with large_rows(entries.sparkSession):
        return materialize(entries.groupBy("username", "animeID").agg(
            F.bool_or(F.coalesce(F.col("watched_episodes") > 0, F.lit(False))).alias("watched")
        ), "listed_pairs")


def _title_viewers(listed: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Users with watched titles and their index, the users on each title's lists, and the number of users."""
    users = materialize(dense_index(listed.where("watched"), "username", "i"), "user_index")
    user = F.col("i").cast("int")
    titles = listed.join(users, "username").where("animeID IS NOT NULL").groupBy("animeID").agg(
        F.collect_list(F.when(F.col("watched"), user)).alias("viewers"),
        F.collect_list(F.when(~F.col("watched"), user)).alias("others"),
    )
    return users, materialize(titles, "title_viewers"), users.count()


def co_watch_candidates(entries: DataFrame, k: int) -> DataFrame:
    """Each user's best ``k`` unlisted titles by co-watch score.

    score(u, c) = Σ over t in W(u) of the users having both t and c in W, which is
    the sum of the titles that u shares with each viewer of c.
    """
    users, titles, n_users = _title_viewers(listed_pairs(entries))
    return largest_title_scores(titles, n_users, k).join(users, "i").select(
        "username", F.col("item").alias("animeID"), F.col("value").alias("score")
    )


def recommend_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` co-watched titles per user that are not already on their list."""
    candidates = co_watch_candidates(staged_entries(spark, root), k)
    ranked = rank_within(candidates, ["username"], [F.col("score").desc(), F.col("animeID").asc()], k)
    return ranked.select("username", F.col("rank").cast("int"), "animeID", "score")


def user_overlaps(entries: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` most overlapping other users, with shared and Jaccard.

    Users are indexed in name order, so the smaller index breaks ties towards the
    smaller neighbour name.
    """
    listed = listed_pairs(entries)
    users, titles, n_users = _title_viewers(listed)
    sizes = listed.where("watched AND animeID IS NOT NULL").groupBy("username").agg(F.count(F.lit(1)).alias("size"))
    sized = materialize(users.join(sizes, "username"), "user_sizes")
    neighbors = sized.select(F.col("i").alias("item"), F.col("username").alias("neighbor"), F.col("size").alias("neighbor_size"))
    pairs = largest_overlaps(titles, n_users, k).join(sized, "i").join(neighbors, "item")
    shared = F.col("value")
    return pairs.select(
        "username", "neighbor", shared.alias("shared"),
        (shared / (F.col("size") + F.col("neighbor_size") - shared)).cast("double").alias("jaccard"),
    )


def user_overlap_neighbors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each user, the ``k`` other users sharing the most watched titles."""
    overlaps = user_overlaps(staged_entries(spark, root), k)
    ranked = rank_within(
        overlaps, ["username"], [F.col("shared").desc(), F.col("neighbor").asc()], k
    )
    return ranked.select("username", F.col("rank").cast("int"), "neighbor", "shared", "jaccard")


# MinHash banding: BANDS bands of ROWS_PER_BAND hashes.  A pair with Jaccard J
# shares some band with probability 1 - (1 - J**ROWS_PER_BAND) ** BANDS: about
# 0.996 at J = 0.7.  Candidates are then measured exactly.
BANDS = 20
ROWS_PER_BAND = 4
MIN_WATCHED = 20
SIMILAR_JACCARD = 0.5


def minhash_bands(watched: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``(username, band, bucket)``: one bucket per band of each user's MinHash signature.

    Every (user, title) row yields ``bands * rows`` seeded hashes; the minimum
    per (user, hash) is a map-side-combined aggregate, and a band's bucket is
    the hash of its ordered minima.
    """
    hashes = bands * rows
    per_title = watched.select(
        "username",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                                 lambda seed: F.xxhash64(seed, F.col("animeID")))).alias("h", "value"),
    )
    signature = per_title.groupBy("username", "h").agg(F.min("value").alias("value"))
    return signature.groupBy("username", F.floor(F.col("h") / rows).alias("band")).agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("h", "value")))).alias("bucket")
    )


def similar_user_pairs(entries: DataFrame, threshold: float = SIMILAR_JACCARD,
                       min_watched: int = MIN_WATCHED) -> DataFrame:
    """Pairs ``user_a < user_b`` whose watched sets have Jaccard similarity >= ``threshold``.

    Only users sharing a MinHash band bucket are compared, and each candidate's
    similarity is computed exactly from the two watched sets.
    """
    watched = watched_pairs(entries)
    sets = watched.groupBy("username").agg(F.collect_set("animeID").alias("titles")).where(
        F.size("titles") >= min_watched
    )
    eligible = watched.join(sets.select("username"), "username", "left_semi")
    bands = minhash_bands(eligible)
    left = bands.select(F.col("username").alias("user_a"), "band", "bucket")
    right = bands.select(F.col("username").alias("user_b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("user_a") < F.col("user_b")).select(
        "user_a", "user_b"
    ).distinct()
    measured = candidates.join(sets.select(F.col("username").alias("user_a"), F.col("titles").alias("a")), "user_a") \
        .join(sets.select(F.col("username").alias("user_b"), F.col("titles").alias("b")), "user_b")
    jaccard = (F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))).cast("double")
    return measured.select("user_a", "user_b", jaccard.alias("approx_jaccard")).where(
        F.col("approx_jaccard") >= threshold
    )


def approx_similar_users(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users with strongly overlapping watched sets, found without comparing all pairs."""
    return similar_user_pairs(staged_entries(spark, root))
