"""The row before each row of an ordered group, without gathering the group in one task.

``lag`` over a window partitioned by the group moves a group that holds a third
of all rows into one task.  Here the rows are range-partitioned by group and
order together, so a large group spans many tasks.  Each task looks up the
neighbours of its own rows, and its first row takes the last one of the task
before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize


def with_previous(df: DataFrame, groups: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Add the struct ``previous``: ``columns`` of the row before within the group, null for its first row.

    ``order`` must order the rows of a group totally.  Null group keys are equal.
    """
    # The upper bits of the id hold the partition number, the lower 33 bits the place in it.
    ordered = df.orderBy(*groups, *order).withColumn("_id", F.monotonically_increasing_id())
    rows = materialize(ordered, "neighbours").withColumn("_part", F.shiftright("_id", 33))
    seen = F.struct(F.struct(*groups).alias("group"), F.struct(*columns).alias("row"))
    lasts = rows.groupBy("_part").agg(F.max_by(seen, "_id").alias("_before"))
    # One row for each partition: a bounded table, safe to broadcast.
    before = lasts.select("_part", F.lag("_before").over(Window.orderBy("_part")).alias("_before"))
    near = F.coalesce(F.lag(seen).over(Window.partitionBy("_part").orderBy("_id")), "_before")
    joined = rows.join(F.broadcast(before), "_part").withColumn("_near", near)
    same = F.col("_near.group").eqNullSafe(F.struct(*groups))
    return joined.withColumn("previous", F.when(same, F.col("_near.row"))).drop("_id", "_part", "_before", "_near")
