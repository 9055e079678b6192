"""Select and read files by key prefix and suffix, hidden names included.

Spark's file sources skip every file whose name starts with ``_`` or ``.``,
even when the path is given exactly, yet list files are named after users and
such names are common.  Listing therefore walks the folders itself, level by
level: the folders found on one level are dealt over all tasks, which list what
lies directly in them, so a tree of millions of files is listed in parallel
wherever it branches.  File contents are read by executor tasks as well; neither
names nor contents pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize

ROWS_PER_CHUNK = 10_000
CHARACTERS_PER_CHUNK = 1 << 22
LISTING_SCHEMA = "path string, size bigint, is_folder boolean"
CONTENT_SCHEMA = "path string, body string, readable boolean"


def filesystem_for(root: str):
    """A pyarrow filesystem and base path for ``root`` (local path, ``file:`` or any URI)."""
    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/").rstrip("/")
    if "://" in root:
        filesystem, base = fs.FileSystem.from_uri(root)
        return filesystem, base.rstrip("/")
    return fs.LocalFileSystem(), root.rstrip("/")


def _in_chunks(rows: Iterable[tuple], columns: list[str], most: int, weigh: Callable[[tuple], int] = lambda row: 1) -> Iterator[pd.DataFrame]:
    """Rows as frames whose rows weigh at most ``most`` together, or hold one row."""
    chunk, weight = [], 0
    for row in rows:
        if chunk and weight + weigh(row) > most:
            yield pd.DataFrame(chunk, columns=columns)
            chunk, weight = [], 0
        chunk.append(row)
        weight += weigh(row)
    yield pd.DataFrame(chunk, columns=columns)


def _list_folders(root: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies directly in each folder."""
    from pyarrow import fs

    filesystem, base = filesystem_for(root)

    def entries() -> Iterator[tuple]:
        for batch in batches:
            for folder in batch["path"]:
                for info in filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True)):
                    if info.type in (fs.FileType.File, fs.FileType.Directory):
                        yield info.path[len(base) + 1 :], info.size, info.type == fs.FileType.Directory

    return _in_chunks(entries(), ["path", "size", "is_folder"], ROWS_PER_CHUNK)


def list_files(spark: SparkSession, root: str, prefix: str = "", suffix: str = "") -> DataFrame:
    """Every file under ``root`` whose relative key starts with ``prefix`` and ends with ``suffix``.

    Matching is case-sensitive on the key text; hidden names are included and
    each file appears once.  ``path`` is the key relative to ``root``.
    """
    folders = spark.createDataFrame([(prefix.rpartition("/")[0],)], "path string")
    levels = []
    while True:
        level = materialize(folders.mapInPandas(lambda batches: _list_folders(root, batches), LISTING_SCHEMA), "listing")
        levels.append(level.where("NOT is_folder").select("path", "size"))
        # A folder's key can still begin with the prefix, or the prefix with the folder's.
        below = F.concat("path", F.lit("/"))
        inside = level.where("is_folder").where(below.startswith(prefix) | F.startswith(F.lit(prefix), below)).select("path")
        if inside.isEmpty():
            break
        folders = spread(inside)
    return reduce(DataFrame.union, levels).where(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))


def spread(paths: DataFrame) -> DataFrame:
    """Paths dealt over all tasks: each is few bytes, but stands for a file or folder to be read."""
    return paths.repartition(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def _read(root: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    filesystem, base = filesystem_for(root)

    def files() -> Iterator[tuple]:
        for batch in batches:
            for path in batch["path"]:
                try:
                    with filesystem.open_input_stream(f"{base}/{path}") as stream:
                        yield path, stream.read().decode("utf-8", errors="replace"), True
                except OSError:
                    yield path, None, False

    return _in_chunks(files(), ["path", "body", "readable"], CHARACTERS_PER_CHUNK, lambda file: len(file[1] or "") + 1)


def read_texts(root: str, files: DataFrame) -> DataFrame:
    """``(path, body, readable)`` for each listed file; a task holds the bodies of a few at a time."""
    return spread(files.select("path")).mapInPandas(lambda batches: _read(root, batches), CONTENT_SCHEMA)


def scan_prefix_suffix(spark: SparkSession, root: str, prefix: str = "animelist/", suffix: str = ".json") -> DataFrame:
    """Keys of the files selected by prefix and suffix."""
    return list_files(spark, root, prefix, suffix).select("path")
