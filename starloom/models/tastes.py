"""Audience segments: accounts with a similar mix of genres on their lists.

Each account is a point: the share of every genre among the genres of its titles.
K-means moves the centres of the segments to the means of their accounts until no
account changes its segment.  Shares are whole numbers and so are the centres, so all
sums are exact; what would be drawn at random is drawn by a hash of the name.  The same
accounts therefore get the same segments in whatever order rows are stored or added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.histories import ACCOUNT, CURRENT, histories
from starloom.operators.materialize import materialize
from starloom.plans.catalog import company_table, parse_catalog, stageable_records
from starloom.sources.feeds import CATALOG, read_feed

SEGMENTS = 6
ROUNDS = 50
WHOLE = 10_000  # the share of a list with a single genre
TOP_GENRES = 3
NEAREST = "struct<segment: int, distance: bigint>"


def genre_mix(listed: DataFrame, genres: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(source, username, shares)`` from distinct listed titles, and the genre names that the shares belong to.

    There are as many genres as the catalog knows, some dozens.
    """
    names = [row[0] for row in genres.select("genre_name").distinct().orderBy("genre_name").collect()]
    counts = listed.join(genres, "animeID").groupBy(*ACCOUNT, "genre_name").agg(F.count("*").alias("n"))
    mixed = counts.groupBy(*ACCOUNT).agg(F.map_from_entries(F.collect_list(F.struct("genre_name", "n"))).alias("by"), F.sum("n").alias("all"))
    known = F.array(*[F.lit(name) for name in names]) if names else F.array().cast("array<string>")
    share = F.transform(known, lambda name: F.floor(F.coalesce(F.try_element_at("by", name), F.lit(0)) * WHOLE / F.col("all")).cast("bigint"))
    return mixed.select(*ACCOUNT, share.alias("shares")), names


def nearest(shares: Column, centres: np.ndarray) -> Column:
    """The nearest centre (the first among equals) and the squared distance to it."""

    def find(rows: pa.Array) -> pa.Array:
        points = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        distances = np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(distances.argmin(axis=1), pa.int32()), pa.array(distances.min(axis=1), pa.int64())], names=["segment", "distance"]
        )

    return F.arrow_udf(find, NEAREST)(shares)


def first_centres(points: DataFrame, segments: int) -> np.ndarray:
    """Accounts to start from, each drawn with a chance that grows with its squared distance to those before."""
    centres: list[list[int]] = []
    for draw in range(segments):
        # The least of exponential variables with these rates is such a draw.
        uniform = (F.pmod(F.xxhash64(*ACCOUNT, F.lit(draw)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
        rate = nearest(F.col("shares"), np.array(centres)).distance if centres else F.lit(1)
        drawn = points.withColumn("rate", rate).where("rate > 0").agg(
            F.min_by("shares", F.struct(-F.log(uniform) / F.col("rate"), *ACCOUNT)).alias("shares")
        ).first()
        if drawn.shares is None:  # fewer different accounts than segments
            break
        centres.append(drawn.shares)
    return np.array(centres, dtype=np.int64)


def cluster(points: DataFrame, segments: int = SEGMENTS) -> tuple[DataFrame, np.ndarray]:
    """``(source, username, segment, distance)`` of all accounts, and the centres; larger segments have smaller numbers."""
    centres = first_centres(points, segments)
    if not len(centres):
        return points.select(*ACCOUNT, F.lit(0).alias("segment"), F.lit(0).cast("bigint").alias("distance")), centres
    width = centres.shape[1]
    for _ in range(ROUNDS):
        placed = points.select("shares", nearest(F.col("shares"), centres).segment.alias("segment"))
        sums = [F.sum(F.get("shares", F.lit(genre))) for genre in range(width)]
        found = sorted(placed.groupBy("segment").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect())
        moved = np.array([np.array(row.sums) // row.n for row in sorted(found, key=lambda row: (-row.n, row.segment))])
        if np.array_equal(moved, centres):
            break
        centres = moved
    return points.select(*ACCOUNT, nearest(F.col("shares"), centres).alias("near")).select(*ACCOUNT, "near.*"), centres


def user_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Segment, distance to its centre and the segment's favoured genres for each account of the current pages.

    The segments are those of these accounts and the archive's together.
    """
    staged = stageable_records(parse_catalog(read_feed(spark, root, CATALOG)))
    genres = company_table(staged, "genre", "genre").where("genre_name IS NOT NULL").select("animeID", "genre_name").distinct()
    points, names = genre_mix(histories(spark, root).select(*ACCOUNT, "animeID"), materialize(genres, "title_genres"))
    placed, centres = cluster(materialize(points, "genre_shares"))
    usual = centres.mean(axis=0) if len(centres) else centres
    favoured = [[names[genre] for genre in np.argsort(-(centre - usual), kind="stable")[:TOP_GENRES]] for centre in centres]
    labels = F.array(*[F.array(*map(F.lit, genres)) for genres in favoured]) if favoured else F.array(F.array().cast("array<string>"))
    distance = F.sqrt("distance") / WHOLE
    return placed.where(F.col("source") == CURRENT).select("username", "segment", distance.alias("distance"), F.get(labels, F.col("segment")).alias("favoured_genres"))
