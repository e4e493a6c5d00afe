"""Publication text to UTC instants: every accepted form, the rejected ones, and failure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.functions.timestamps import instant_or_fail, parse_instant, utc_day

UTC = dt.timezone.utc

ACCEPTED = [
    ("2020-11-06", dt.datetime(2020, 11, 6)),
    ("20201106", dt.datetime(2020, 11, 6)),
    ("2020-311", dt.datetime(2020, 11, 6)),
    ("2020-366", dt.datetime(2020, 12, 31)),
    ("2020-11-06+05:00", dt.datetime(2020, 11, 6)),
    ("2020-11-06T1015", dt.datetime(2020, 11, 6, 10, 15)),
    ("2020-11-06T10:15", dt.datetime(2020, 11, 6, 10, 15)),
    ("20201106T101530", dt.datetime(2020, 11, 6, 10, 15, 30)),
    ("20201106T101530Z", dt.datetime(2020, 11, 6, 10, 15, 30)),
    ("2020-11-06T10:15:30", dt.datetime(2020, 11, 6, 10, 15, 30)),
    ("2020-11-06T10:15:30Z", dt.datetime(2020, 11, 6, 10, 15, 30)),
    ("2020-11-06T10:15:30.5Z", dt.datetime(2020, 11, 6, 10, 15, 30, 500000)),
    ("2020-11-06T10:15:30.123456789Z", dt.datetime(2020, 11, 6, 10, 15, 30, 123456)),
    ("2020-11-07T00:00:00.000000001", dt.datetime(2020, 11, 7)),
    ("2020-11-06T10:15+01:00", dt.datetime(2020, 11, 6, 9, 15)),
    ("2020-11-06T10:15:30+00:00", dt.datetime(2020, 11, 6, 10, 15, 30)),
    ("2020-11-06T10:15:30-05:00", dt.datetime(2020, 11, 6, 15, 15, 30)),
    ("2020-11-06T10:15:30+0100", dt.datetime(2020, 11, 6, 9, 15, 30)),
    ("2020-11-06T10:15:30+0530", dt.datetime(2020, 11, 6, 4, 45, 30)),
    ("2020-11-06T10:15:30GMT+1", dt.datetime(2020, 11, 6, 9, 15, 30)),
    ("2020-11-06T10:15GMT+1", dt.datetime(2020, 11, 6, 9, 15)),
    ("2020-11-06T10:15:30GMT+01:00", dt.datetime(2020, 11, 6, 9, 15, 30)),
    ("2020-11-06T10:15:30GMT-3", dt.datetime(2020, 11, 6, 13, 15, 30)),
    ("2020-11-06T10:15:30+01:00[Europe/Madrid]", dt.datetime(2020, 11, 6, 9, 15, 30)),
    ("2020-11-06T10:15:30[Europe/Madrid]", dt.datetime(2020, 11, 6, 9, 15, 30)),
    ("2020-07-06T10:15:30[Europe/Madrid]", dt.datetime(2020, 7, 6, 8, 15, 30)),
    ("2020-11-04T23:00:00-02:00", dt.datetime(2020, 11, 5, 1, 0)),
]

# Texts made up for the test that the grammar must reject.
REJECTED = [
    "2020-02-30",
    "2020-11-06 10:15:30",
    "2020",
    "junk",
    "",
    "2020-11-06T24:00:00Z",
    "2020-11-06T10:15:30+19:00",
    "2021-366",
    "2020-11-06T10:15:30PST",
    " 2020-11-06",
    "2020-11-06T10:15:30Z ",
    "2020-311T10:15:30Europe/Madrid",
]


def _collect(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_accepted_forms(spark):
    got = _collect(spark, [v for v, _ in ACCEPTED], parse_instant)
    for (text, want), value in zip(ACCEPTED, got):
        assert value is not None, text
        assert value.astimezone(UTC).replace(tzinfo=None) == want, text


def test_rejected_forms_are_null(spark):
    got = _collect(spark, REJECTED, parse_instant)
    assert got == [None] * len(REJECTED)


def test_result_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(v,) for v, _ in ACCEPTED], "s string")
        micros = [r[0] for r in df.select(F.unix_micros(parse_instant(F.col("s")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for (text, want), value in zip(ACCEPTED, micros):
        assert value == int(want.replace(tzinfo=UTC).timestamp() * 1_000_000), text


def test_null_stays_null_and_bad_text_fails(spark):
    assert _collect(spark, [None], instant_or_fail) == [None]
    with pytest.raises(PySparkException, match="unparseable"):
        _collect(spark, ["2020-11-06", "2020-02-30"], instant_or_fail)


def test_utc_day(spark):
    got = _collect(spark, ["2020-11-06T23:59:59.999999Z", "2020-11-07T00:30:00+01:00"], lambda c: utc_day(parse_instant(c)))
    assert got == [dt.date(2020, 11, 6), dt.date(2020, 11, 6)]
