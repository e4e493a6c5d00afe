"""Rankings on small hand-worked tables: ties, missing keys and empty input."""

from __future__ import annotations

from adtally.operators.cleaning import handle_missing
from adtally.plans import monitoring
from adtally.schemas import PLACEMENTS_DDL

ADS = [("a", 0.1), ("a", None), ("b", 0.3)]
PLACEMENTS = [
    ("a", "s1", "2020-11-06", 3),
    ("b", "s2", "2020-11-06", 1),
    ("b", None, "2020-11-07", 1),
    ("c", "s3", "2020-11-08", 9),
    (None, "s4", "2020-11-08", 9),
    ("a", "s1", "20201106", 3),
    ("a", "s3", "2020-11-08", None),
]


def _tables(spark, placements):
    return spark.createDataFrame(ADS, "adId string, adPrice double"), spark.createDataFrame(placements, PLACEMENTS_DDL)


def test_a_site_that_falls_silent_is_listed_for_its_first_silent_day(spark):
    days = [("a", "busy", f"2020-11-{day:02d}", 1) for day in range(1, 15)]
    fading = [("a", "fading", f"2020-11-{day:02d}", 1) for day in range(1, 8) for _ in range(4)] + [("a", "fading", "2020-11-08", 1)] * 3
    young = [("a", "young", "2020-11-01", 1), ("a", "young", "2020-11-07", 1)]
    found = monitoring.site_placement_drops(spark.createDataFrame([*days, *fading, *young], PLACEMENTS_DDL)).orderBy("day").collect()
    # Three of four is just a drop; the week before the 9th has 27 placements.
    assert [(r.siteId, str(r.day), r.placements, r.usual_placements) for r in found] == [
        ("fading", "2020-11-08", 3, 4.0),
        ("fading", "2020-11-09", 0, 27 / 7),
    ]


def test_ads_of_a_site_are_new_gone_or_kept_even_without_impressions(spark):
    ads = spark.createDataFrame([("a", 2.0), ("a", 1.0), ("b", 3.0), ("c", 5.0), ("e", None)], "adId string, adPrice double")
    first, second = "2020-11-01", "2020-11-14T23:59:59"
    rows = [
        ("a", "s", first, None), ("a", "s", second, 4), ("a", "s", second, 4),  # kept, although it had no impressions
        ("b", "s", first, 10), ("c", "s", second, 1), ("d", "s", second, 7),  # gone, new, and new without a price
        ("a", "s", "2020-10-31", 99), ("a", "s", "2020-11-15", 99),  # outside both weeks
        ("e", "t", first, None), ("a", "u", "2020-11-15", 1),
        (None, "s", first, 9), ("a", None, first, 9), ("a", "s", None, 9),
    ]
    found = monitoring.site_revenue_change(ads, spark.createDataFrame(rows, PLACEMENTS_DDL)).orderBy("siteId").collect()
    assert [tuple(r) for r in found] == [("s", 30.0, 21.0, 5.0, -30.0, 16.0), ("t", 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_classes_are_judged_by_what_earlier_ads_earn(spark):
    ads = spark.createDataFrame([("a", 80.0), ("b", 15.0), ("c", 2.5), ("d", 2.5), ("e", None)], "adId string, adPrice double")
    placements = spark.createDataFrame([(ad, "s", None, 1) for ad in "edcba"], PLACEMENTS_DDL)
    rows = monitoring.ad_revenue_classes(ads, placements).orderBy("position").collect()
    assert [(r.adId, r.position, r.cumulative_share, r.revenue_class) for r in rows] == [
        ("a", 1, 0.8, "A"),
        ("b", 2, 0.95, "B"),
        ("c", 3, 0.975, "C"),
        ("d", 4, 1.0, "C"),
    ]


def test_missing_values(spark):
    rows = [("a", "s", None, None), (None, "s", None, 1), ("", "s", None, 2)]
    placements = spark.createDataFrame(rows, PLACEMENTS_DDL)
    found = handle_missing(placements, ["adId", "siteId"], ["impressions"]).collect()
    assert [(r.adId, r.impressions) for r in found] == [("a", 0), ("", 2)]
