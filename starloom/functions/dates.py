"""Date and time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_as_written(text: Column) -> Column:
    """The calendar date written at the start of an ISO 8601 text.

    ``2020-01-01T00:30:00+09:00`` gives 2020-01-01: the first ten characters,
    with no time-zone shift.  Null or unreadable text gives null.
    """
    return F.substring(text, 1, 10).try_cast("date")


_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
_OFFSET_PART = r"([+-])(\d{2}):?(\d{2})$"


def instant_as_utc_ntz(text: Column) -> Column:
    """An ISO 8601 instant with an offset, as its UTC wall-clock time.

    The result is a ``timestamp_ntz`` holding UTC.  The offset is applied with
    exact arithmetic on the written local time, so the session time zone plays
    no part.  A trailing ``Z`` or a missing offset means UTC.
    """
    local = F.regexp_extract(text, _LOCAL_PART, 1)
    local_ntz = F.when(local != "", F.replace(local, F.lit(" "), F.lit("T"))).try_cast("timestamp_ntz")
    has_offset = text.rlike(_OFFSET_PART)
    sign = F.when(F.regexp_extract(text, _OFFSET_PART, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, _OFFSET_PART, 2).try_cast("int")
    minutes = F.regexp_extract(text, _OFFSET_PART, 3).try_cast("int")
    offset_seconds = F.when(has_offset, sign * (hours * 3600 + minutes * 60)).otherwise(F.lit(0))
    return F.timestamp_add("SECOND", -offset_seconds, local_ntz)
