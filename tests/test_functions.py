"""Column helpers: exact rounding, time conversion, strict casts, JSON parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import (
    calendar_parts,
    epoch_ms_to_timestamp,
    half_up_ratio,
    minutes_between,
    strict_number,
    text_to_number,
)
from strata.functions.json import json_object_or_null, top_level_text


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 8), (10**12, 7)], "a BIGINT, b BIGINT")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    assert got == [1.01, 0.33, 0.67, 0.63, round(10**12 / 7, 2)]


def test_epoch_ms_keeps_milliseconds_in_any_session_zone(spark):
    df = spark.createDataFrame([(1527835260600,)], "ts BIGINT")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(epoch_ms_to_timestamp("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.datetime(2018, 6, 1, 6, 41, 0, 600000)


def test_calendar_parts_iso_week_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 0),)], "t TIMESTAMP_NTZ")
    r = df.select(*[v.alias(k) for k, v in calendar_parts("t").items()]).first()
    assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == (23, 31, 1, 12, 2018, "1")


def test_minutes_between(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 0, 0), dt.datetime(2018, 1, 1, 0, 4, 30, 500))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    )
    assert df.select(minutes_between("a", "b")).first()[0] == pytest.approx(4.5 + 0.0005 / 60)


def test_strict_number_nulls_blank_and_fails_on_garbage(spark):
    ok = spark.createDataFrame([("39",), ("",), ("  ",), (None,)], "s STRING")
    assert [r[0] for r in ok.select(strict_number("s", "int")).collect()] == [39, None, None, None]
    bad = spark.createDataFrame([("abc",)], "s STRING")
    with pytest.raises(Exception, match="cannot convert"):
        bad.select(strict_number("s", "int")).collect()


# Lines are made up for the test; several are deliberately malformed.
LINES = [
    ('{"a": 1}', True),
    ('  {"a": "x", "b": null}  ', True),
    ('{"a": 1} junk', False),
    ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}] {}', False),
    ('[{"a": 1}]', False),
    ("5", False),
    ('"text"', False),
    ('{"a": 1', False),
    ("", False),
    ('{"s": "brackets ] and } inside"}', True),
    ('{"a": 1, "a": 2}', True),
    ("{'a': 1}", False),
    ('{"a": NaN}', False),
    ('"{}"', False),
    ('{"a": 12d}', False),
]


def test_json_object_detection(spark):
    df = spark.createDataFrame([(line,) for line, _ in LINES], "line STRING")
    got = [r[0] is not None for r in df.select(json_object_or_null("line")).collect()]
    assert got == [ok for _, ok in LINES]


def test_top_level_text_case_handling(spark):
    df = spark.createDataFrame(
        [('{"timeStamp": 5, "user": "u"}',), ('{"timestamp": 6, "timeStamp": 7}',), ('{"x": 1}',)], "line STRING"
    )
    obj = json_object_or_null("line")
    got = df.select(
        top_level_text(obj, "timestamp", ignore_case=True).alias("ci"),
        top_level_text(obj, "timestamp").alias("exact"),
    ).collect()
    assert [(r.ci, r.exact) for r in got] == [("5", None), ("6", "6"), (None, None)]


def test_json_numbers_keep_their_text(spark):
    df = spark.createDataFrame([('{"x": 1.2410000562667847, "n": 1527835260600}',)], "line STRING")
    obj = json_object_or_null("line")
    r = df.select(top_level_text(obj, "x").alias("x"), top_level_text(obj, "n").alias("n")).first()
    assert r.x == "1.2410000562667847" and r.n == "1527835260600"
    assert df.select(F.lit(1)).count() == 1


def test_json_values_keep_their_text(spark):
    line = r'{"a": 1.10, "b": "2.50", "c": -0.5e3, "d": "x \"a\": 7", "e": {"f": 1}, "g": 12345678901234567890, "h": null}'
    found = spark.createDataFrame([(line,)], "line STRING").select(json_object_or_null("line")).first()[0]
    assert found == {
        "a": "1.10", "b": "2.50", "c": "-0.5e3", "d": 'x "a": 7', "e": '{"f":1}', "g": "12345678901234567890", "h": None
    }


def test_only_numbers_are_numbers(spark):
    texts = ["12d", "1f", "NaN", "0x10", "1e3", "-2.0", "+7", " 5 ", ".5", "1.5"]
    table = spark.createDataFrame([(t,) for t in texts], "t STRING")
    both = table.select(text_to_number(F.col("t"), "double"), text_to_number(F.col("t"), "int")).collect()
    assert [r[0] for r in both] == [None] * 4 + [1000.0, -2.0, 7.0, 5.0, 0.5, 1.5]
    assert [r[1] for r in both] == [None] * 4 + [1000, -2, 7, 5, None, None]
