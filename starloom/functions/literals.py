"""Python-literal text to typed Spark values, evaluated on the JVM.

Catalog cells hold values written with Python's ``repr``: single- or
double-quoted strings, ``None``/``True``/``False`` and ``\\xNN`` escapes.
That is not JSON, but it is close enough that a few anchored regular
expressions turn it into JSON that Spark's own parser reads:

* ``None``, ``True`` and ``False`` are rewritten only where they stand outside
  a quoted string.  Each pattern is anchored with ``\\G`` so that a match can
  only begin where the previous one ended; the prefix consumes whole quoted
  strings with possessive quantifiers, so the word inside a name such as
  ``'None of these'`` is never touched and the regex never backtracks.
* ``\\xNN`` escapes become ``\\u00NN``; escaped backslashes are skipped as pairs
  so ``\\\\x41`` (a literal backslash followed by ``x41``) stays as it is.
* ``\\'`` is accepted by enabling backslash escapes of any character.

Everything stays inside whole-stage code generation; no Python runs per row.
Strictness comes from :func:`strict_from_json`, which wraps the text in a JSON
array so that a truncated value or trailing garbage parses to null instead of
a silently partial result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.json import strict_from_json

# One quoted Python string, single or double quotes, escapes consumed in pairs.
_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'

# Options for Spark's JSON reader that admit the remaining Python spellings.
LITERAL_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


def _rewrite_bare_word(text: Column, word: str, replacement: str) -> Column:
    first, rest = word[0], word[1:]
    prefix = (
        r"\G((?:[^'\"" + first + r"]++|" + _SINGLE_QUOTED + "|" + _DOUBLE_QUOTED
        + "|" + first + "(?!" + rest + r"))*+)"
    )
    return F.regexp_replace(text, prefix + word, "$1" + replacement)


# A character Python's repr never writes raw (it escapes every control character).
_MARK = "\u0001"


def _decode_long_escapes(text: Column) -> Column:
    """Replace each ``\\UXXXXXXXX`` escape with the character it names.

    JSON has no 8-digit escape.  Real escapes (not an escaped backslash followed
    by ``U``) are marked, the text is split at the marks, and the first eight
    characters after each mark are decoded as one UTF-32 code unit.
    """
    marked = F.regexp_replace(text, r"\G((?:[^\\]++|\\[^U])*+)\\U", "$1" + _MARK)
    parts = F.split(marked, _MARK)
    decoded = F.transform(
        parts,
        lambda part, i: F.when(i == 0, part).otherwise(
            F.concat(F.decode(F.unhex(F.substring(part, 1, 8)), "UTF-32"), F.substring(part, 9, 1 << 30))
        ),
    )
    return F.when(text.contains("\\U"), F.array_join(decoded, "")).otherwise(text)


def python_literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text so that Spark's JSON parser reads it."""
    out = _rewrite_bare_word(text, "None", "null")
    out = _rewrite_bare_word(out, "True", "true")
    out = _rewrite_bare_word(out, "False", "false")
    out = _decode_long_escapes(out)
    # \xNN -> \u00NN, skipping escaped backslashes (\\) as whole pairs.
    return F.regexp_replace(out, r"\G((?:[^\\]++|\\[^x])*+)\\x", r"$1\\u00")


def parse_python_literal(text: Column, ddl: str) -> Column:
    """Evaluate a Python literal cell as the Spark type ``ddl``.

    Returns null when the text is null, is not a complete literal, or does not
    have the expected shape (for example a list where a dict is expected).
    """
    return strict_from_json(python_literal_to_json(text), ddl, LITERAL_JSON_OPTIONS)


def parse_python_mapping(text: Column, ddl: str) -> Column:
    """Like :func:`parse_python_literal` for a dict, where ``[]`` means empty.

    The catalog writes an empty relation mapping either as ``{}`` or ``[]``;
    both give an empty map.
    """
    empty = F.trim(text) == F.lit("[]")
    return F.when(empty, F.create_map().cast(ddl)).otherwise(parse_python_literal(text, ddl))
