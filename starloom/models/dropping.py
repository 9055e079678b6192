"""Which list entries end as dropped, learned from the other fields of the entries.

Dropped titles look like paused or current ones, but for their scores, and like
none of the finished ones.  A random forest finds such combinations of fields.  Its
trees grow together, level by level, from histograms that all tasks add up.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize
from starloom.plans.lists import ENTRY_COLUMNS, classify_pages, latest_capture, page_entries, parse_page_files, staged_entry_columns
from starloom.schemas import LIST_ENTRY_TYPE
from starloom.session import new_work_dir
from starloom.sources.feeds import LIST_PAGES, read_feed

DROPPED = 4
HELD_OUT = 5  # titles whose id is a multiple are scored, not learned from
TREES, DEPTH, SEED = 40, 8, 7
BODY = f"struct<anime:array<{LIST_ENTRY_TYPE[:-1]},total_episodes:int,airing_status:int,tags:string>>>"
EXTRA = ["total_episodes", "airing_status", "tagged"]
FEATURES = {
    "scored": "score > 0",
    "score": "score",
    "watched": "watched_episodes",
    "total": "total_episodes",
    "watched_share": "watched_episodes / nullif(total_episodes, 0)",
    "finished": "watched_episodes >= total_episodes AND total_episodes > 0",
    "begun": "watch_start_date IS NOT NULL",
    "ended": "watch_end_date IS NOT NULL",
    "days": "days",
    "high_priority": "priority = 'High'",
    "low_priority": "priority = 'Low'",
    "again": "is_rewatching",
    "airing_status": "airing_status",
    "tagged": "tagged",
}


def entries_with_details(files: DataFrame) -> DataFrame:
    """Distinct staged entries with what else their pages say about them."""
    pages = classify_pages(latest_capture(parse_page_files(files, BODY)))
    details = [F.col("entry.total_episodes"), F.col("entry.airing_status"), F.col("entry.tags").isNotNull().alias("tagged")]
    staged = page_entries(pages).where(F.col("entry_problem").isNull()).select(*staged_entry_columns(), *details)
    return staged.groupBy(*ENTRY_COLUMNS).agg(*[F.max(name).alias(name) for name in EXTRA])


def with_features(entries: DataFrame) -> DataFrame:
    """Numbers for all features; -1 where a field is empty."""
    numbers = {name: F.coalesce(F.expr(rule).cast("double"), F.lit(-1.0)) for name, rule in FEATURES.items()}
    return entries.select(
        "username", "animeID", (F.col("watching_status") == DROPPED).alias("label"),
        *[number.alias(f"f_{name}") for name, number in numbers.items()],
    )


def train(rows: DataFrame) -> PipelineModel:
    """A forest from labelled feature rows.

    It is stored and read back: a forest fresh from training holds on to its training
    rows and their session, which cannot be sent to the tasks that apply it.
    """
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, labelCol="number", featuresCol="features")
    columns = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    folder = new_work_dir(rows.sparkSession, "dropping_model")
    Pipeline(stages=[columns, forest]).fit(rows.withColumn("number", F.col("label").cast("double"))).save(folder)
    return PipelineModel.load(folder)


def dropped_entry_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The chance of being dropped for every entry of the held-out titles."""
    rows = materialize(with_features(entries_with_details(read_feed(spark, root, LIST_PAGES))), "entry_features")
    held_out = F.col("animeID") % HELD_OUT == 0
    model = train(rows.where(~held_out))
    chance = vector_to_array("probability")
    # A forest that never saw a dropped entry knows a single class.
    return model.transform(rows.where(held_out)).select(
        "username", "animeID", "label", F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0)).alias("p_dropped")
    )
