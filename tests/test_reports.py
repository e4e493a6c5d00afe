"""The three reports on small tables built here, including odd rows.

Expected values follow the report rules: a date-only end bound is the start of
that day, keys compare as bytes, repeated dimension rows never multiply facts,
missing prices or impressions count as zero, and rounding is half away from zero
on the value's shortest decimal text.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from adtally.plans import reports
from adtally.schemas import ADS_DDL, PLACEMENTS_DDL, SITES_DDL


# The tables below are made up for the test, with repeated, null and odd keys.


@pytest.fixture
def ads(spark):
    return spark.createDataFrame(
        [
            ("1", "ad_1", 2.5),
            ("1", "ad_1", 2.5),
            ("2", "ad_2", 0.25),
            ("3", "ad_3", 9.0),
            ("10", "ad_10", 200.0),
            ("4", "ad_4", None),
            ("07", "zero prefixed", 5.0),
            ("5", "dup key low", 1.0),
            ("5", "dup key high", 3.0),
        ],
        ADS_DDL,
    )


@pytest.fixture
def sites(spark):
    return spark.createDataFrame(
        [("0", "zeta"), ("1", "alpha"), ("2", "idle"), ("10", "alpha"), ("3", None), ("11", "Moda Portal"), ("11", "moda portal ")],
        SITES_DDL,
    )


@pytest.fixture
def placements(spark):
    return spark.createDataFrame(
        [
            ("1", "0", "2020-11-05T00:00:00+00:00", 10),
            ("1", "0", "2020-11-07T00:00:00+00:00", 20),
            ("1", "1", "2020-11-07T00:00:01+00:00", 5),
            ("2", "0", "2020-11-04T23:00:00-02:00", 1),
            ("10", "10", "20201106", 24),
            ("4", "0", "2020-311", 2),
            ("99", "7", "2020-11-05T00:30:00+01:00", 8),
            ("10", "1", "2020-11-14T00:00:00+00:00", 6),
            ("7", "11", None, None),
            (None, "11", "2020-11-06", 3),
            ("", None, "2020-11-06T12:00:00Z", 4),
            ("5", "0", "2020-11-06T10:15GMT+1", 2),
        ],
        PLACEMENTS_DDL,
    )


def test_published_count_keeps_both_bounds_and_skips_nulls(spark, placements):
    row = reports.published_count(placements).collect()
    assert [tuple(r) for r in row] == [(8, "2020-11-05", "2020-11-07")]


def test_published_count_has_no_row_when_nothing_matches(placements):
    assert reports.published_count(placements, "2019-01-01", "2019-01-31").collect() == []


def test_published_count_fails_on_bad_dates(spark):
    bad = spark.createDataFrame([("1", "0", "2020-02-30", 1)], PLACEMENTS_DDL)
    with pytest.raises(PySparkException, match="unparseable"):
        reports.published_count(bad).collect()


def test_ad_revenue(ads, placements):
    got = [tuple(r) for r in reports.ad_revenue(ads, placements).collect()]
    assert got == [
        ("", 0.0),
        ("07", 0.0),
        ("1", 87.5),
        ("10", 6000.0),
        ("2", 0.3),
        ("3", 0.0),
        ("4", 0.0),
        ("5", 6.0),
        ("7", 0.0),
        ("99", 0.0),
    ]


def test_site_avg_impressions(sites, placements):
    got = [tuple(r) for r in reports.site_avg_impressions(sites, placements).collect()]
    # keys in byte order: 0, 1, 10, 11, 2, 7
    assert got == [
        ("zeta", 7.0),
        ("alpha", 5.5),
        ("alpha", 24.0),
        ("moda portal ", 1.5),
        ("idle", None),
        ("", 8.0),
    ]


def test_reports_do_not_depend_on_partitioning(ads, sites, placements):
    for parts in (1, 3, 7):
        shuffled = placements.repartition(parts)
        assert reports.ad_revenue(ads.repartition(parts), shuffled).collect() == reports.ad_revenue(ads, placements).collect()
        assert reports.site_avg_impressions(sites, shuffled).collect() == reports.site_avg_impressions(sites, placements).collect()


def test_repeated_dimension_rows_do_not_change_results(ads, sites, placements):
    assert reports.ad_revenue(ads.union(ads), placements).collect() == reports.ad_revenue(ads, placements).collect()
    assert reports.site_avg_impressions(sites.union(sites), placements).collect() == reports.site_avg_impressions(sites, placements).collect()


def test_ad_revenue_keys_are_the_union_of_both_inputs(ads, placements):
    keys = {r[0] for r in reports.ad_revenue(ads, placements).collect()}
    priced = {r[0] for r in ads.where("adPrice IS NOT NULL").select("adId").collect()}
    placed = {r[0] for r in placements.where("adId IS NOT NULL").select("adId").collect()}
    assert keys == priced | placed


def test_impression_overflow_fails(spark, ads):
    huge = spark.createDataFrame([("1", "0", "2020-11-06", 2**62), ("1", "0", "2020-11-06", 2**62)], PLACEMENTS_DDL)
    with pytest.raises(PySparkException, match="overflow"):
        reports.ad_revenue(ads, huge).collect()
