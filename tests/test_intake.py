"""Files and responses loaded into the warehouse tables, and what the load repairs."""

import json
import tempfile
from collections import defaultdict
from itertools import takewhile
from pathlib import Path

from pyspark.sql import functions as F
from starloom.plans import intake, profiles, refresh
from starloom.plans.lists import latest_capture
from starloom.schemas import CATALOG_COLUMNS
from starloom.sources.catalog_csv import read_catalog_csv
from starloom.sources.feeds import LIST_PAGES, PROFILES, RESPONSES, read_feed

from helpers import normalized_rows


def new_folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="starloom-intake-"))


def test_files_give_the_fact_of_the_feeds(spark, odd):
    root = new_folder()
    for feed in (LIST_PAGES, PROFILES):
        for row in latest_capture(read_feed(spark, odd, feed)).where("path is not null and body is not null").collect():
            target = root / row["path"]
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_text(row["body"], encoding="utf-8", newline="")
    (root / "catalog").mkdir()
    # A made-up record in a hidden file; its cells are no literals, so it is quarantined.
    (root / "catalog" / "_x.csv").write_text(",".join(CATALOG_COLUMNS) + "\r\n" + ",".join(["7"] * len(CATALOG_COLUMNS)) + "\r\n")
    assert [(r["animeID"], r[CATALOG_COLUMNS[-1]], r["file_name"]) for r in read_catalog_csv(spark, str(root), "catalog/").collect()] == [
        (7, "7", "_x.csv")
    ]
    target = f"{new_folder()}/tables"
    loaded = intake.files_to_warehouse(spark, str(root), target)
    assert normalized_rows(loaded.collect()) == normalized_rows(refresh.fact_anime_list(spark, odd).collect())
    assert spark.read.parquet(f"{target}/_quarantine/catalog").where("animeID = 7").count() > 0


def listed_titles(responses) -> set:
    """``(username, title)`` of the valid entries on each account's pages before its first empty or failed one."""
    pages = defaultdict(dict)
    for row in responses.where("kind = 'animelist'").orderBy("fetched_at", "request_id").collect():
        entries = json.loads(row["body"])["anime"] if row["http_status"] == 200 else []
        before = pages[row["key"], row["batch"]].get(row["page"], entries)
        pages[row["key"], row["batch"]][row["page"]] = entries if before else []
    found = set()
    for (key, _), numbered in pages.items():
        for _, entries in takewhile(lambda page: page[1], sorted(numbered.items())):
            found |= {
                (key, e["mal_id"]) for e in entries
                if None not in (e["mal_id"], e["watching_status"], e["is_rewatching"]) and len(e["priority"] or "") <= 20
            }
    return found


def test_responses_fill_the_tables(spark, data_dir):
    responses = read_feed(spark, str(data_dir / "sf0.1"), RESPONSES)
    target = f"{new_folder()}/tables"
    fact = intake.load_responses(spark, responses, target)
    titles = listed_titles(responses)
    assert titles and {(r["username"], r["animeID"]) for r in fact.collect()} == titles
    catalog_responses = responses.where("kind = 'anime' and http_status = 200").count()
    quarantined = spark.read.parquet(f"{target}/_quarantine/catalog").select("file_name").distinct().count()
    assert spark.read.parquet(f"{target}/animes").count() == catalog_responses - quarantined
    assert quarantined < catalog_responses / 10
    assert spark.read.parquet(f"{target}/errors").count() == responses.where("http_status <> 200").count()


def test_stored_users_do_not_depend_on_the_order_of_runs(spark, odd):
    files = read_feed(spark, odd, PROFILES).withColumn("fetched_at", F.lit("2020-10-01").cast("timestamp"))
    files = files.dropDuplicates(["path"])
    halves = [files.where("path < 'users/1/m'"), files.where("path >= 'users/1/m' or path is null")]
    tables = []
    for order in (halves, halves[::-1]):
        target = f"{new_folder()}/users"
        for half in order:
            users = profiles.upsert_users(spark, half, target)
        tables.append(normalized_rows(users.collect()))
    assert tables[0] == tables[1] and tables[0]
