"""Rounding, report text and strict typing of measures."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.functions.measures import double_or_fail, is_valid_long, long_or_fail, measure_text, round_half_up
from adtally.operators.derived import with_average


def _one(spark, values, fn, ddl="v double"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_round_half_up_on_shortest_text(spark):
    values = [0.25, 0.35, 3.4499999999999997, 3456.05, 8.45 * 409, -0.25, -0.04, 1.2345e7, 2.5e16, None, 0.05]
    assert _one(spark, values, round_half_up) == [0.3, 0.4, 3.4, 3456.1, 3456.0, -0.3, 0.0, 12345000.0, 2.5e16, None, 0.1]


def test_measure_text(spark):
    values = [1.2345e7, -0.04, 0.25, None, 6000.0, 1e15 + 0.5]
    assert _one(spark, values, measure_text) == ["12345000.0", "0.0", "0.3", None, "6000.0", "1000000000000000.5"]


def test_negative_zero_never_printed(spark):
    assert _one(spark, [-0.0, -0.01], measure_text) == ["0.0", "0.0"]


def test_long_typing_is_strict(spark):
    good = ["24", "-3", "0024", "9223372036854775807", None]
    assert _one(spark, good, lambda c: long_or_fail(c, "n"), "v string") == [24, -3, 24, 9223372036854775807, None]
    assert _one(spark, [" 24", "+5", "1.0", "", "9223372036854775808", "x"], is_valid_long, "v string") == [False] * 6
    for bad in [" 24", "9223372036854775808", ""]:
        with pytest.raises(PySparkException, match="bad n"):
            _one(spark, [bad], lambda c: long_or_fail(c, "n"), "v string")


def test_double_typing(spark):
    assert _one(spark, ["200", "2.5", "2.51", None], lambda c: double_or_fail(c, "p"), "v string") == [200.0, 2.5, 2.51, None]
    with pytest.raises(PySparkException, match="bad p"):
        _one(spark, ["abc"], lambda c: double_or_fail(c, "p"), "v string")


def test_average_is_null_without_placements(spark):
    df = spark.createDataFrame([("a", "x", 0, 0), ("b", "y", 3, 10)], "siteId string, siteName string, placements bigint, impressions bigint")
    got = {r.siteId: r.averageImpressions for r in with_average(df).collect()}
    assert got["a"] is None
    assert got["b"] == pytest.approx(10 / 3)
