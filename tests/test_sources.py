"""File selection and catalog CSV reading on small files written here."""

import os
import tempfile

import pandas as pd

from starloom.schemas import CATALOG_COLUMNS
from starloom.sources import files
from starloom.sources.catalog_csv import read_catalog_csv
from starloom.sources.files import list_files, read_texts


def _touch(root, key, text="{}"):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_prefix_suffix_includes_hidden_names(spark):
    root = tempfile.mkdtemp(prefix="starloom-files-")
    for key in ["1/a_1.json", "2/_b_1.json", "2/.c_1.json", "errors.csv", "_SUCCESS", "3/deep/x_2.json", "Up/A_1.JSON"]:
        _touch(root, key)
    keys = {r["path"] for r in list_files(spark, root, "", ".json").collect()}
    assert keys == {"1/a_1.json", "2/_b_1.json", "2/.c_1.json", "3/deep/x_2.json"}
    assert {r["path"] for r in list_files(spark, root, "2/", ".json").collect()} == {"2/_b_1.json", "2/.c_1.json"}
    bodies = {r["path"]: r["body"] for r in read_texts(root, list_files(spark, root, "1/", "")).collect()}
    assert bodies == {"1/a_1.json": "{}"}


def test_catalog_csv_dialect(spark):
    root = tempfile.mkdtemp(prefix="starloom-csv-")
    header = ",".join(f" {c} " for c in CATALOG_COLUMNS) + "\r\n"
    values = ["7"] + ["x"] * (len(CATALOG_COLUMNS) - 1)
    title = CATALOG_COLUMNS.index("title")
    english = CATALOG_COLUMNS.index("title_english")
    japanese = CATALOG_COLUMNS.index("title_japanese")
    ending = CATALOG_COLUMNS.index("ending_theme")
    # Made-up record: a title with a comma, a doubled quote and a line break;
    # NA as text, an empty cell, and text at the end of the line.
    values[title] = '"Name, with ""quotes""\nand a line"'
    values[english] = "NA"
    values[japanese] = ""
    values[ending] = "[]"
    with open(os.path.join(root, "AnimeList 1.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write(header + ",".join(values) + "\n")
    rows = read_catalog_csv(spark, root).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["animeID"] == 7
    assert row["title"] == 'Name, with "quotes"\nand a line'
    assert row["title_english"] == "NA" and row["title_japanese"] is None
    assert row["ending_theme"] == "[]" and row["file_name"] == "AnimeList 1.csv"


def test_files_are_read_in_small_chunks(spark):
    root = tempfile.mkdtemp(prefix="starloom-chunks-")
    texts = {f"{i % 3}/{'deep/' * (i % 4)}f{i}.txt": "x" * i for i in range(40)}
    for key, text in texts.items():
        _touch(root, key, text)
    listed = list_files(spark, root)
    assert {r["path"]: r["size"] for r in listed.collect()} == {key: len(text) for key, text in texts.items()}
    frames = list(files._in_chunks([("a", "x" * 30), ("b", "x" * 3), ("c", None), ("d", "x")], ["path", "body"], 5, lambda r: len(r[1] or "")))
    assert [list(frame["path"]) for frame in frames] == [["a"], ["b", "c", "d"]]
    assert {r["path"]: r["body"] for r in read_texts(root, listed).collect()} == texts
    assert read_texts(root, listed).rdd.glom().filter(bool).count() > 1
    assert list_files(spark, root, "no/such/folder").count() == 0
    assert {r["path"] for r in list_files(spark, root, "2/de").collect()} == {key for key in texts if key.startswith("2/de")}


def test_few_bodies_are_held_at_a_time():
    root = tempfile.mkdtemp(prefix="starloom-bodies-")
    keys = [f"{number}.json" for number in range(6)]
    for key in keys:
        _touch(root, key, "x" * 1_500_000)
    frames = list(files._read(root, iter([pd.DataFrame({"path": keys})])))
    assert [path for frame in frames for path in frame["path"]] == keys
    assert max(frame["body"].str.len().sum() for frame in frames) <= 4_500_000
