"""Data-quality listings over landing lines built here (made-up lines with odd shapes)."""

from __future__ import annotations

from adtally.plans import quality

LINES = [
    ("ads/a.csv", 1, "adId,adName,adPrice"),
    ("ads/a.csv", 2, "5,ad_5,"),
    ("ads/a.csv", 3, "5,ad_5"),
    ("ads/a.csv", 4, "5,ad_5,2.5,x"),
    ("ads/b.csv", 1, "6,ad_6,1.0"),
    ("sites/a.csv", 1, "siteId,siteName"),
    ("sites/a.csv", 2, "6,"),
    ("sites/a.csv", 3, "5,mascotas, S.L."),
    ("siteads/arrived=2020-11-06/a.csv", 1, "adId,siteId,publishedDate,impressions"),
    ("siteads/arrived=2020-11-06/a.csv", 2, ""),
    ("siteads/arrived=2020-11-06/a.csv", 3, "1,0,2020-11-06,"),
    ("siteads/arrived=2020-11-06/a.csv", 4, "1,0,junk"),
    ("siteads/arrived=2020-11-06/a.csv", 5, "1,0,2020-11-06,24,extra"),
    ("siteads/arrived=2020-11-06/a.csv", 6, "1,0,2020-02-30,24"),
    ("siteads/arrived=2020-11-06/a.csv", 7, "1,0,2020-11-06, 24"),
    ("siteads/arrived=2020-11-06/a.csv", 8, "1,0,2020-11-06 10:00,x"),
    ("siteads/arrived=2020-11-06/a.csv", 9, ",,2020-11-06T10:15GMT+1,-3"),
]


def _landing(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_rejected_lines(spark):
    landing = _landing(spark)
    got = {(r[0], r[1], r[3]) for r in quality.rejected_lines(landing, "ads").collect()}
    assert got == {("ads/a.csv", 1, "first_line"), ("ads/a.csv", 2, "short"), ("ads/a.csv", 3, "short"), ("ads/b.csv", 1, "first_line")}
    got = {(r[1], r[3]) for r in quality.rejected_lines(landing, "sites").collect()}
    assert got == {(1, "first_line"), (2, "short")}
    got = {(r[1], r[3]) for r in quality.rejected_lines(landing, "siteads").collect()}
    assert got == {(1, "first_line"), (2, "short"), (3, "short"), (4, "short")}


def test_invalid_placement_values(spark):
    got = {(r[1], r[3]) for r in quality.invalid_placement_values(_landing(spark)).collect()}
    assert got == {(6, "date"), (7, "impressions"), (8, "both")}


def test_arrival_lag_counts(spark):
    import datetime as dt

    lines = [
        ("siteads/arrived=2020-11-07/a.csv", 1, "adId,siteId,publishedDate,impressions"),
        ("siteads/arrived=2020-11-07/a.csv", 2, "1,0,2020-11-06T23:30:00Z,1"),
        ("siteads/arrived=2020-11-07/a.csv", 3, "1,0,2020-11-07T00:30:00+01:00,1"),
        ("siteads/arrived=2020-11-07/a.csv", 4, "1,0,2020-11-01,1"),
        ("siteads/arrived=2020-11-07/a.csv", 5, "1,0,2020-11-07,"),
        ("siteads/loose.csv", 2, "1,0,2020-11-01,1"),
    ]
    landing = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r[0], r[1]): r[2] for r in quality.arrival_lag_counts(landing).collect()}
    assert got == {(dt.date(2020, 11, 7), 1): 2, (dt.date(2020, 11, 7), 6): 1}
