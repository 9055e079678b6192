"""The ``anime_list`` fact: distinct staged entries flagged with favourites.

The reference semantics are ``SELECT DISTINCT entries LEFT JOIN favourites``.
Because the flag depends only on ``(username, animeID)``, deduplicating both
sides first gives the same rows without fan-out.  Entries are deduplicated by
grouping on the join key and collecting the set of distinct versions, which
combines on the map side and leaves the result hash-partitioned on the join
key, so the join itself adds no exchange on the large side.  A user holding a
third of all rows is spread over many partitions, because the key includes
the title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.lists import ENTRY_COLUMNS, staged_entries
from starloom.plans.profiles import staged_favorites

JOIN_KEY = ["username", "animeID"]
_VERSION_COLUMNS = [c for c in ENTRY_COLUMNS if c not in JOIN_KEY]


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Distinct staged entries (all ten columns equal, nulls equal)."""
    versions = entries.groupBy(*JOIN_KEY).agg(
        F.collect_set(F.struct(*_VERSION_COLUMNS)).alias("versions")
    )
    return versions.select(*JOIN_KEY, F.explode("versions").alias("v")).select(
        *JOIN_KEY, *[F.col(f"v.{c}").alias(c) for c in _VERSION_COLUMNS]
    ).select(*ENTRY_COLUMNS)


def favorite_pairs(favorites: DataFrame) -> DataFrame:
    """Distinct (username, animeID) favourites with a non-null title."""
    return favorites.where(F.col("animeID").isNotNull()).groupBy(*JOIN_KEY).agg(
        F.lit(True).alias("favorite")
    )


def build_fact(entries: DataFrame, favorites: DataFrame) -> DataFrame:
    """One row per distinct entry; ``favorite`` is true when its owner named the title."""
    joined = distinct_entries(entries).join(favorite_pairs(favorites), JOIN_KEY, "left")
    return joined.select(*ENTRY_COLUMNS, F.coalesce(F.col("favorite"), F.lit(False)).alias("favorite"))


def fact_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    return build_fact(staged_entries(spark, root), staged_favorites(spark, root))
