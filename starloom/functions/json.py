"""Strict JSON parsing for column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_from_json(text: Column, ddl: str, options: dict[str, str] | None = None) -> Column:
    """Parse ``text`` as one JSON value of type ``ddl``, or null.

    ``from_json`` alone is lenient: it ignores trailing garbage and, for a
    struct schema, turns a truncated document into a struct of nulls.  Parsing
    ``[text]`` as an array of ``ddl`` instead makes the whole document count:
    truncation, trailing content, a second value or a value of the wrong shape
    all yield null, and a valid document yields exactly one element.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ddl}>", options or {})
    # Both uses of the parse are evaluated unconditionally (the array and the
    # condition computing the index), so common-subexpression elimination parses
    # once; an index of null (not exactly one value) gives null.
    return F.element_at(wrapped, F.when(F.size(wrapped) == 1, F.lit(1)))
