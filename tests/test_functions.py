"""Edge cases of the column functions, with small inputs built here."""

import ast

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.dates import date_as_written, instant_as_utc_ntz
from starloom.functions.literals import parse_python_literal, parse_python_mapping
from starloom.functions.paths import owner_from_file_name, page_from_file_name, staged_file_name
from starloom.functions.text import cast_text, replace_invalid_chars
from starloom.schemas import AIRED_TYPE, COMPANY_LIST_TYPE, RELATED_TYPE

AWKWARD_NAMES = ["None", ": None,", 'it\'s "x"', "back\\slash", "no\xa0break", "日本語", "True False", "'", '"']


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "s string").select(column.alias("v")).first()["v"]


def test_company_names_survive_the_literal_parser(spark):
    elements = [{"mal_id": i, "name": name, "type": "anime"} for i, name in enumerate(AWKWARD_NAMES)]
    elements.append({"mal_id": 99, "name": None, "type": "anime"})
    text = repr(elements)
    parsed = _one(spark, text, parse_python_literal(F.col("s"), COMPANY_LIST_TYPE))
    assert [(e["mal_id"], e["name"]) for e in parsed] == [(e["mal_id"], e["name"]) for e in ast.literal_eval(text)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.one_of(st.none(), st.text(max_size=30))), max_size=6))
def test_literal_parser_recovers_any_repr(spark, items):
    text = repr([{"mal_id": i, "name": n} for i, n in items])
    parsed = _one(spark, text, parse_python_literal(F.col("s"), COMPANY_LIST_TYPE))
    assert [(e["mal_id"], e["name"]) for e in parsed] == list(items)


def test_truncated_or_trailing_literals_are_null(spark):
    for text in ["[{'mal_id': 5, 'name': 'abc'}, {'mal_id'", "[{'mal_id': 7, 'name': 'ok'}] trailing", "",
                 "{'from': '2009-09-12T00:00:00+00:00', 'to': '20"]:
        schema = AIRED_TYPE if text.startswith("{") else COMPANY_LIST_TYPE
        assert _one(spark, text, parse_python_literal(F.col("s"), schema)) is None


def test_aired_with_open_end(spark):
    text = "{'from': '2011-04-06T00:00:00+00:00', 'to': None, 'prop': {'from': {'day': 6}}, 'string': 'x'}"
    parsed = _one(spark, text, parse_python_literal(F.col("s"), AIRED_TYPE))
    assert parsed["from"] == "2011-04-06T00:00:00+00:00" and parsed["to"] is None


def test_relations_empty_forms(spark):
    assert _one(spark, "{}", parse_python_mapping(F.col("s"), RELATED_TYPE)) == {}
    assert _one(spark, "[]", parse_python_mapping(F.col("s"), RELATED_TYPE)) == {}
    two = "{'Sequel': [{'mal_id': 2, 'type': 'anime'}, {'mal_id': 3, 'type': 'manga'}], 'Side': [{'mal_id': 4, 'type': 'anime'}]}"
    parsed = _one(spark, two, parse_python_mapping(F.col("s"), RELATED_TYPE))
    assert sum(len(v) for v in parsed.values()) == 3


def test_dates_as_written_ignore_the_offset(spark):
    import datetime

    assert _one(spark, "2020-01-01T00:30:00+09:00", date_as_written(F.col("s"))) == datetime.date(2020, 1, 1)
    assert _one(spark, None, date_as_written(F.col("s"))) is None


def test_instant_to_utc(spark):
    import datetime

    got = _one(spark, "2020-01-01T00:30:00+09:00", instant_as_utc_ntz(F.col("s")))
    assert got == datetime.datetime(2019, 12, 31, 15, 30)
    got = _one(spark, "2020-01-01T00:30:00-05:00", instant_as_utc_ntz(F.col("s")))
    assert got == datetime.datetime(2020, 1, 1, 5, 30)


def test_owner_and_page_from_file_names(spark):
    cases = {"a_b_12.json": ("a_b", 12), "_x_1.json": ("_x", 1), "p+q r_1.json": ("p+q r", 1),
             "bob.json": (None, None), "notes_x.json": ("notes", None), "a_0.json": ("a", None)}
    for name, (owner, page) in cases.items():
        assert _one(spark, name, owner_from_file_name(F.col("s"))) == owner
        assert _one(spark, name, page_from_file_name(F.col("s"))) == page
    assert _one(spark, "a.json.json", staged_file_name(F.col("s"))) == "a.json.csv"


def test_invalid_bytes_become_carets(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "b binary")
    got = df.select(replace_invalid_chars(F.col("b").cast("string")).alias("v")).first()["v"]
    assert got == "a^b"


def test_cast_text(spark):
    from pyspark.sql import types as T

    assert _one(spark, "26.0", cast_text(F.col("s"), T.IntegerType())) == 26
    assert _one(spark, "True", cast_text(F.col("s"), T.BooleanType())) is True
    assert _one(spark, "", cast_text(F.col("s"), T.IntegerType())) is None
    assert _one(spark, "NA", cast_text(F.col("s"), T.StringType())) == "NA"
