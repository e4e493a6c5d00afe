"""Values at the edge of what the reports accept, and files that arrive late or deep."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.functions.measures import double_or_fail
from adtally.functions.timestamps import instant_or_fail, utc_day
from adtally.plans.analytics import exact_double_sum
from adtally.sources.sinks import csv_sink
from adtally.streaming.placements import start_placement_loader


@pytest.mark.parametrize("day", ["1500-06-01", "2300-06-01", "9999-12-31"])
def test_last_microsecond_belongs_to_its_day(spark, day):
    instant = instant_or_fail(F.lit(f"{day}T23:59:59.999999Z"))
    assert spark.range(1).select(utc_day(instant).cast("string")).first()[0] == day


@pytest.mark.parametrize("text", ["NaN", "Infinity", "2.5d", " 2.5 ", "."])
def test_price_that_is_no_number_fails(spark, text):
    with pytest.raises(PySparkException):
        spark.range(1).select(double_or_fail(F.lit(text), "price")).collect()


def test_bare_gmt_is_no_zone(spark):
    with pytest.raises(PySparkException):
        spark.range(1).select(instant_or_fail(F.lit("2020-11-06T10:15GMT"))).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_too_large_for_the_total_fails(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(1e21,), (5.0,)], "v double").select(exact_double_sum(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_loader_reads_old_and_nested_files(spark, scratch):
    def land(name, key, age_days=0):
        path = f"{scratch}/in/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(f"adId,siteId,publishedDate,impressions\n{key},0,2020-11-06,1\n")
        then = time.time() - age_days * 86400
        os.utime(path, (then, then))

    def load():
        start_placement_loader(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()

    land("a.csv", 1)
    load()
    land("b.csv", 2, age_days=10)
    land("day6/c.csv", 3)
    load()
    assert sorted(r.adId for r in spark.read.parquet(f"{scratch}/out").collect()) == ["1", "2", "3"]
