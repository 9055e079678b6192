"""A user who has scored nothing has no mean score."""

from pyspark.sql import functions as F

from starloom.plans import list_analytics


def test_users_without_scores(spark, medium, tmp_path):
    pages = spark.read.parquet(f"{medium}/animelist_json.parquet")
    unscored = F.regexp_replace("body", r'"score": ?[0-9]+,', '"score": 0,')
    pages.withColumn("body", unscored).write.parquet(f"{tmp_path}/animelist_json.parquet")
    summary = list_analytics.user_list_summary(spark, str(tmp_path)).collect()
    assert summary
    assert all((row["scored_titles"], row["mean_score"]) == (0, None) for row in summary)
