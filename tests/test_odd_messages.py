"""Messages and lines at the edge of what decoders and tokenizers accept; all are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from eventide.functions.json import parse_object
from eventide.functions.text import whitespace_tokens, word_tokens
from eventide.functions.time import millis_to_timestamp
from eventide.plans.cells import DECIMAL_TEXT
from eventide.plans.metrics import decimal_text
from eventide.sources.topics import decode_users


def _value(spark, column):
    return spark.range(1).select(column.alias("x")).first()["x"]


@pytest.mark.parametrize("text, accepted", [
    ('{"id":1}', True), (' {"id":{"a":[1]}} \n', True), ('{}', True),
    ('{"id":1,"price":2} {"b":2}', False), ('{"id":1}}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}],[{"b":2}', False), ('{"id":1,"id":2}', False), ("[1]", False), ("", False)])
def test_exactly_one_json_object(spark, text, accepted):
    assert _value(spark, parse_object(F.lit(text)).isNotNull()) is accepted


def test_oversized_integers_leave_other_rows_alone(spark):
    values = ['{"id":1,"username":"a","age":3,"createDate":1772323200000}',
              '{"id":2,"username":"b","age":3,"createDate":1772323200000000000}']
    rows = spark.createDataFrame([(bytearray(v.encode()), i) for i, v in enumerate(values)], "value binary, offset long")
    rows = rows.selectExpr("CAST(NULL AS binary) AS key", "value", "'user' AS topic", "0 AS partition", "offset",
                           "timestamp'2026-03-01' AS timestamp", "0 AS timestampType")
    assert {r["id"] for r in decode_users(rows).select("id", "reason").collect()} == {1, 2}
    assert str(decode_users(rows).filter("id = 1").select("create_date").first()[0]) == "2026-03-01"
    assert _value(spark, millis_to_timestamp(F.lit(2 ** 62))) is None


def test_long_runs_of_separators_are_split_fast(spark):
    began = time.time()
    assert _value(spark, word_tokens(F.lit("-" * 20_000 + "word"))) == ["", "word"]
    assert _value(spark, whitespace_tokens(F.lit("a" + " " * 20_000))) == ["a"]
    assert time.time() - began < 10


@pytest.mark.parametrize("number, text", [(0.0005, "0.0005"), (12345678.0, "12345678.0"), (42.0, "42.0")])
def test_numbers_are_stored_as_decimals(spark, number, text):
    assert _value(spark, decimal_text(F.lit(number))) == text


@pytest.mark.parametrize("text, is_number", [("42.0", True), ("-1e3", True), ("NaN", False), ("1d", False),
                                             ("0x1p3", False), ("Infinity", False)])
def test_only_decimal_text_is_a_number(spark, text, is_number):
    assert _value(spark, F.lit(text).rlike(DECIMAL_TEXT)) is is_number
