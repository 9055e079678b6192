"""Top-k operators.

``rank_within`` uses ``row_number() <= k`` over a partitioned window, which
Spark plans with a ``WindowGroupLimit`` before the shuffle: each task keeps
only its local top k per group, so a group holding a third of all rows still
sends at most k rows per task through the exchange.  ``top_k`` is a global
top-k, planned as ``TakeOrderedAndProject``; the rank is assigned after the
limit, on at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by it)."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with their 1-based rank."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
