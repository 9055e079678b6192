"""Global positions stay complete and right when the rows carry other columns."""

from pyspark.sql import functions as F

from starloom.operators.positions import with_global_position


def test_positions_of_many_rows(spark):
    rows = spark.range(300_007).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    ranked = with_global_position(rows, [F.desc("id")])
    seen = ranked.agg(F.count("*").alias("rows"), F.count_if(F.col("rank") != 300_007 - F.col("id")).alias("wrong")).first()
    assert (seen["rows"], seen["wrong"]) == (300_007, 0)
