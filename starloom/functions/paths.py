"""Column expressions over object keys and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column) -> Column:
    """The file name: the text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def staged_file_name(name: Column) -> Column:
    """The staged CSV name: a final ``.json`` becomes ``.csv``, nothing else changes."""
    return F.regexp_replace(name, r"\.json$", ".csv")


def _stem(name: Column) -> Column:
    return F.regexp_replace(name, r"\.json$", "")


def owner_from_file_name(name: Column) -> Column:
    """The account that owns a list page: the text before the last underscore.

    ``a_b_12.json`` gives ``a_b`` and ``_x_1.json`` gives ``_x``; case,
    hyphens and leading underscores are kept.  A name without an underscore
    has no owner (null).
    """
    stem = _stem(name)
    return F.when(stem.contains("_"), F.regexp_extract(stem, r"^(.*)_[^_]*$", 1))


def page_from_file_name(name: Column) -> Column:
    """The page number after the last underscore, null unless a positive integer."""
    stem = _stem(name)
    digits = F.regexp_extract(stem, r"_([0-9]+)$", 1)
    page = F.when(stem.contains("_") & (digits != ""), digits.try_cast("bigint"))
    return F.when(page > 0, page)
