"""Text repair and typing applied when staged text is loaded into tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLACEMENT_CHARACTER = "�"


def replace_invalid_chars(text: Column, substitute: str = "^") -> Column:
    """Replace each invalid UTF-8 byte sequence with ``substitute``.

    Valid text passes through untouched.  Invalid text is first repaired with
    ``make_valid_utf8`` (one U+FFFD per bad sequence), then each U+FFFD is
    swapped for the substitute, so ``61 FF 62`` becomes ``a^b``.
    """
    repaired = F.replace(F.make_valid_utf8(text), F.lit(REPLACEMENT_CHARACTER), F.lit(substitute))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def cast_text(text: Column, data_type: T.DataType) -> Column:
    """Type a staged text cell by the declared column type.

    An empty cell is null; ``True``/``False`` become booleans; whole numbers
    written as ``26.0`` are read through a decimal, because a direct cast of
    that text to an integer fails.  Unreadable text becomes null.
    """
    cell = F.when(text != "", text)
    if isinstance(data_type, T.StringType):
        return cell
    if isinstance(data_type, T.BooleanType):
        lowered = F.lower(F.trim(cell))
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.trim(cell).try_cast("decimal(38,10)").try_cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return F.trim(cell).try_cast("decimal(38,10)").try_cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.substring(F.trim(cell), 1, 10).try_cast("date")
    return F.trim(cell).try_cast(data_type)
