"""Global positions (1-based ranks) over a total order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, the rows are range-partitioned and sorted by the order, each row gets
its position inside its partition, and a per-partition offset (one small
count per partition) turns that into a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    The range-partitioned sort is written once with each row's partition and its
    place there; the partition sizes and the final positions both come from
    that table, so they always belong to the same partitioning.
    ``order`` must be a total order (break ties with a unique column).
    """
    # The upper bits of the id hold the partition number, the lower 33 bits the place in it.
    sorted_rows = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "positions").select(
        "*",
        F.shiftright(F.col("_id"), 33).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition: a bounded table, safe to broadcast.
    positioned = sorted_rows.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(name, (F.col("_local") + F.col("_offset") + 1)).drop(
        "_id", "_part", "_local", "_offset"
    )
