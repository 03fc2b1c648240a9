"""Column functions: surrogate keys, duration parsing, typed text and flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.functions import (
    date_from_text, duration_ms, exceeds, int_from_text, null_if_exceeds, over_threshold, surrogate_key,
    time_of_day_text,
)


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("parts, expected", [
    ((1,), "c4ca4238a0b923820dcc509a6f75849b"),
    ((1, 44, 3), "092bb031b0769d0403ef9adf7d00975a"),
    ((None,), "f14cc5cdce0420f4a5a6b6d9d7b85f39"),
])
def test_surrogate_key(spark, parts, expected):
    cols = [F.lit(p).cast("bigint") for p in parts]
    assert spark.range(1).select(surrogate_key(*cols)).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("1:23.456", 83456), ("1:34:50.616", 5690616), ("26.898", 26898), ("1:23.4", 83400), (" 1:23.45 ", 83450),
    (None, None), ("", None), ("\\N", None), ("abc", None), ("1:23", None), ("1:23.4567", None), ("+1.5", None),
])
def test_duration_ms(spark, text, expected):
    assert one(spark, duration_ms("x"), value=text) == expected


def test_duration_without_padding_reads_fraction_as_whole(spark):
    assert one(spark, duration_ms("x", pad_fraction=False), value="1:23.4") == 83004


def test_typed_text(spark):
    assert one(spark, int_from_text("x", 3), value="044") == 44
    assert one(spark, int_from_text("x", 3), value="1234") is None
    assert one(spark, int_from_text("x", 3), value="") is None
    assert one(spark, int_from_text("x", 3), value="n/a") is None
    assert str(one(spark, date_from_text("x"), value="2020-07-05")) == "2020-07-05"
    assert one(spark, date_from_text("x"), value="2020-13-01") is None
    assert one(spark, time_of_day_text("x"), value="15:10:00") == "15:10:00"
    assert one(spark, time_of_day_text("x"), value="25:00:00") is None


def test_flags(spark):
    rows = spark.createDataFrame([(600000, 9, 58), (600001, 59, 58), (None, 9, None), (None, None, 58)],
                                 "ms bigint, v int, b int").select(
        over_threshold("ms").alias("anomalous"), null_if_exceeds("v", "b").alias("kept"),
        exceeds("v", "b").alias("flag")).collect()
    assert [tuple(r) for r in rows] == [(False, 9, False), (True, None, True), (False, 9, False),
                                        (False, None, False)]


def test_duration_rejects_a_final_line_break(spark):
    rows = spark.createDataFrame([("1:23.456\n",), ("1:23.456",)], "t string").select(duration_ms("t")).collect()
    assert [r[0] for r in rows] == [None, 83456]
