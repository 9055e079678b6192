"""Catalog CSV files as the downloader writes them.

The downloader writes the header by hand, padded with spaces (two different
paddings across files) and ended with CRLF, and the rows with a CSV writer
(LF or CRLF endings, minimal quoting, doubled quotes, multi-line cells).  Each
file is streamed by one task, hidden names included, which Spark's own reader
would skip.  Values stay untrimmed text; an empty cell is null, and so is a
cell that a row or the file's header lacks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import CATALOG_COLUMNS
from starloom.sources.files import filesystem_for, list_files, spread

ROWS_PER_BATCH = 1000
LONGEST_CELL = 2**31 - 1


def normalize_header(names: list[str]) -> list[str]:
    """Remove every whitespace character from the column names."""
    return ["".join(name.split()) for name in names]


def _read_records(root: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    filesystem, base = filesystem_for(root)
    csv.field_size_limit(LONGEST_CELL)
    for batch in batches:
        for path in batch["path"]:
            with filesystem.open_input_stream(f"{base}/{path}") as stream:
                lines = csv.reader(io.TextIOWrapper(stream, "utf-8", errors="replace", newline=""))
                names = normalize_header(next(lines, []))
                while rows := list(islice(filter(None, lines), ROWS_PER_BATCH)):
                    records = [{name: cell or None for name, cell in zip(names, row)} for row in rows]
                    yield pd.DataFrame(records, columns=CATALOG_COLUMNS, dtype=object).assign(file_name=path.rsplit("/", 1)[-1])


def read_catalog_csv(spark: SparkSession, root: str, prefix: str = "", suffix: str = ".csv") -> DataFrame:
    """All catalog records of the selected files, as text, with the file name."""
    files = spread(list_files(spark, root, prefix, suffix).select("path"))
    schema = ", ".join(f"{name} string" for name in [*CATALOG_COLUMNS, "file_name"])
    records = files.mapInPandas(lambda it: _read_records(root, it), schema)
    return records.withColumn("animeID", F.col("animeID").try_cast("bigint"))
