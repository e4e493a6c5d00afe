"""Operators and further reports against brute-force Python over generated odd rows.

The rows are made up for the test: small key spaces so keys repeat, a hot key,
zero-prefixed and empty keys, nulls in every nullable column, repeated rows, and
prices that give rounding ties.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from adtally.operators import aggregates as agg
from adtally.operators import derived, joins
from adtally.plans import analytics
from adtally.schemas import ADS_DDL, PLACEMENTS_DDL, SITES_DDL

DATES = [
    ("2020-11-04T23:59:59Z", dt.datetime(2020, 11, 4, 23, 59, 59)),
    ("2020-11-05", dt.datetime(2020, 11, 5)),
    ("2020-11-05T10:00:00+02:00", dt.datetime(2020, 11, 5, 8)),
    ("2020-11-07T23:59:59.999999Z", dt.datetime(2020, 11, 7, 23, 59, 59, 999999)),
    ("2020-11-08T00:30:00+01:00", dt.datetime(2020, 11, 7, 23, 30)),
    ("20201108", dt.datetime(2020, 11, 8)),
    ("2020-313", dt.datetime(2020, 11, 8)),
    ("2020-04-01T12:00:00[Europe/Madrid]", dt.datetime(2020, 4, 1, 10)),
]


def _round1(x: float) -> float:
    value = float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    return 0.0 if value == 0 else value


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(7)
    keys = ["0", "1", "2", "7", "07", "10", "", "3"]
    ads = [(rnd.choice(keys), None, rnd.choice([None, 0.0, 0.25, 1.05, 2.5, 19.99])) for _ in range(40)]
    ads += ads[:5]
    sites = [(rnd.choice(["0", "1", "2", "5"]), rnd.choice([None, "a", "A", "a ", "b#1"])) for _ in range(15)]
    placements = []
    for _ in range(400):
        ad = "7" if rnd.random() < 0.3 else rnd.choice(keys + ["99", None])
        site = "0" if rnd.random() < 0.3 else rnd.choice(["0", "1", "2", "9", None])
        text = rnd.choice(DATES)[0] if rnd.random() > 0.05 else None
        imp = rnd.choice([None, 0, 1, 5, 100, 5_000_000])
        placements.append((ad, site, text, imp))
    placements += placements[:20]
    return (
        (ads, spark.createDataFrame(ads, ADS_DDL)),
        (sites, spark.createDataFrame(sites, SITES_DDL)),
        (placements, spark.createDataFrame(placements, PLACEMENTS_DDL)),
    )


def _prices(ads):
    prices = {}
    for key, _, price in ads:
        if price is not None:
            prices[key] = max(prices.get(key, price), price)
    return prices


def _totals(placements, key_index):
    count, total = defaultdict(int), defaultdict(int)
    for row in placements:
        if row[key_index] is not None:
            count[row[key_index]] += 1
            total[row[key_index]] += row[3] or 0
    return count, total


def test_per_key_steps(data):
    (ads, ads_df), (sites, sites_df), (placements, placements_df) = data
    assert dict(agg.ad_price_per_key(ads_df).collect()) == _prices(ads)
    names = {}
    for key, name in sites:
        if name is not None:
            names[key] = max(names.get(key, name), name)
    assert dict(agg.site_name_per_key(sites_df).collect()) == names
    _, by_ad = _totals(placements, 0)
    assert dict(agg.impressions_by_ad(placements_df).collect()) == dict(by_ad)
    count, by_site = _totals(placements, 1)
    got = {r[0]: (r[1], r[2]) for r in agg.site_impression_stats(placements_df).collect()}
    assert got == {k: (count[k], by_site[k]) for k in count}
    assert agg.count_placements(placements_df).collect()[0][0] == len(placements)
    assert agg.count_placements(placements_df.limit(0)).collect() == []


def test_joins_and_measures(data):
    (ads, ads_df), _, (placements, placements_df) = data
    prices, (_, totals) = _prices(ads), _totals(placements, 0)
    joined = joins.join_ad_prices(agg.ad_price_per_key(ads_df), agg.impressions_by_ad(placements_df))
    rows = derived.round_measure(derived.with_revenue(joined), "revenue", "revenue_text").collect()
    assert {r.adId for r in rows} == set(prices) | set(totals)
    for r in rows:
        exact = prices.get(r.adId, 0.0) * totals.get(r.adId, 0)
        assert (r.adPrice, r.impressions) == (prices.get(r.adId, 0.0), totals.get(r.adId, 0))
        assert r.revenue == _round1(exact)
        assert r.revenue_text == f"{_round1(exact):.1f}"


def test_total_and_site_revenue(data):
    (ads, ads_df), _, (placements, placements_df) = data
    prices, (_, totals) = _prices(ads), _totals(placements, 0)
    expected_total = sum(prices.get(k, 0.0) * totals.get(k, 0) for k in set(prices) | set(totals))
    assert analytics.total_revenue(ads_df, placements_df).collect()[0][0] == pytest.approx(expected_total, rel=1e-12)
    pairs = defaultdict(int)
    for ad, site, _, imp in placements:
        if ad is not None and site is not None:
            pairs[(site, ad)] += imp or 0
    per_site = defaultdict(float)
    for (site, ad), n in pairs.items():
        per_site[site] += prices.get(ad, 0.0) * n
    got = dict(analytics.site_revenue(ads_df, placements_df).collect())
    assert got.keys() == per_site.keys()
    for site, value in per_site.items():
        assert got[site] == pytest.approx(value, rel=1e-12)


def test_days_and_distinct_ads(data):
    _, _, (placements, placements_df) = data
    instant = dict(DATES)
    lo, hi = dt.datetime(2020, 11, 5), dt.datetime(2020, 11, 8)
    in_days = [p for p in placements if p[2] is not None and lo <= instant[p[2]] < hi]
    whole = analytics.published_count_whole_days(placements_df).collect()
    assert [tuple(r) for r in whole] == [(len(in_days), "2020-11-05", "2020-11-07")]
    distinct = {p[0] for p in in_days if p[0] is not None}
    assert analytics.published_distinct_ads(placements_df).collect()[0][0] == len(distinct)
    approx = analytics.approx_published_distinct_ads(placements_df).collect()[0][0]
    assert abs(approx - len(distinct)) <= 0.05 * len(distinct)
    per_day = defaultdict(int)
    for p in placements:
        if p[2] is not None:
            per_day[instant[p[2]].date()] += 1
    assert dict(analytics.daily_published_counts(placements_df).collect()) == dict(per_day)


def test_site_names_pooled(data):
    (_, _), (sites, sites_df), (placements, placements_df) = data
    names = {}
    for key, name in sites:
        names.setdefault(key, None)
        if name is not None:
            names[key] = max(names[key] or name, name)
    count, total = _totals(placements, 1)
    pooled_c, pooled_t = defaultdict(int), defaultdict(int)
    for key in set(names) | set(count):
        label = names.get(key) or ""
        pooled_c[label] += count.get(key, 0)
        pooled_t[label] += total.get(key, 0)
    expected = {k: (_round1(pooled_t[k] / pooled_c[k]) if pooled_c[k] else None) for k in pooled_c}
    assert dict(analytics.avg_impressions_by_site_name(sites_df, placements_df).collect()) == expected


def test_unmatched_and_conflicting_keys(data):
    (ads, ads_df), (sites, sites_df), (placements, placements_df) = data
    known_ads, known_sites = {a[0] for a in ads}, {s[0] for s in sites}
    expected = defaultdict(int)
    for ad, site, _, _ in placements:
        if ad is not None and ad not in known_ads:
            expected[("ad", ad)] += 1
        if site is not None and site not in known_sites:
            expected[("site", site)] += 1
    got = {(r[0], r[1]): r[2] for r in analytics.unmatched_placement_keys(ads_df, sites_df, placements_df).collect()}
    assert got == dict(expected)
    conflicts = {}
    for kind, rows in (("ad", [(a[0], a[2]) for a in ads]), ("site", sites)):
        values, counts = defaultdict(set), defaultdict(int)
        for key, value in rows:
            counts[key] += 1
            if value is not None:
                values[key].add(value)
        conflicts.update({(kind, k): (len(v), counts[k]) for k, v in values.items() if len(v) > 1})
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.conflicting_dimension_keys(ads_df, sites_df).collect()}
    assert got == conflicts


def test_order_by_key_is_byte_order(spark):
    keys = ["2", "10", "1", "100", "0", "1000", "101", "", "é", "Z", "a"]
    df = spark.createDataFrame([(k, k) for k in keys], SITES_DDL)
    got = [r[0] for r in derived.order_by_key(df.repartition(3), "siteId").collect()]
    assert got == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_daily_revenue_top_sites_and_reach(data):
    (ads, ads_df), (sites, sites_df), (placements, placements_df) = data
    instant, prices = dict(DATES), _prices(ads)
    per_day = defaultdict(float)
    pairs = defaultdict(int)
    for ad, _, text, imp in placements:
        if text is not None and ad is not None:
            pairs[(instant[text].date(), ad)] += imp or 0
    for (day, ad), n in pairs.items():
        per_day[day] += prices.get(ad, 0.0) * n
    got = dict(analytics.daily_revenue(ads_df, placements_df).collect())
    assert got.keys() == per_day.keys()
    for day, value in per_day.items():
        assert got[day] == pytest.approx(value, rel=1e-12)

    count, total = _totals(placements, 1)
    names = {}
    for key, name in sites:
        if name is not None:
            names[key] = max(names.get(key, name), name)
    ranked = sorted(count, key=lambda k: (-total[k], k.encode("utf-8")))[:2]
    got = [tuple(r) for r in analytics.top_sites_by_impressions(sites_df, placements_df, top=2).collect()]
    assert got == [(k, names.get(k, ""), count[k], total[k]) for k in ranked]

    reach = defaultdict(set)
    placed = defaultdict(int)
    for ad, site, _, _ in placements:
        if ad is not None and site is not None:
            reach[ad].add(site)
            placed[ad] += 1
    got = {r[0]: (r[1], r[2]) for r in analytics.ad_site_reach(placements_df).collect()}
    assert got == {ad: (len(s), placed[ad]) for ad, s in reach.items()}


def test_date_range_filter_and_normalize(data):
    from adtally.functions.timestamps import instant_or_fail
    from adtally.operators.cleaning import date_range_filter
    from pyspark.sql import functions as F

    _, _, (placements, placements_df) = data
    instant = dict(DATES)
    lo, hi = dt.datetime(2020, 11, 5), dt.datetime(2020, 11, 7)
    expected = sorted(
        (p for p in placements if p[2] is not None and lo <= instant[p[2]] <= hi), key=lambda r: tuple(map(str, r))
    )
    got = sorted((tuple(r) for r in date_range_filter(placements_df, "publishedDate", "2020-11-05", "2020-11-07").collect()), key=lambda r: tuple(map(str, r)))
    assert got == expected
    normalized = placements_df.select("publishedDate", instant_or_fail(F.col("publishedDate")).alias("published")).collect()
    assert len(normalized) == len(placements)
    for text, published in normalized:
        if text is None:
            assert published is None
        else:
            assert published.astimezone(dt.timezone.utc).replace(tzinfo=None) == instant[text]


def test_hourly_published_counts(data):
    _, _, (placements, placements_df) = data
    instant = dict(DATES)
    per_hour = defaultdict(int)
    for p in placements:
        if p[2] is not None:
            per_hour[instant[p[2]].replace(minute=0, second=0, microsecond=0)] += 1
    got = {r[0].astimezone(dt.timezone.utc).replace(tzinfo=None): r[1] for r in analytics.hourly_published_counts(placements_df).collect()}
    assert got == dict(per_hour)


def test_whole_day_bounds_ignore_time_of_day(data):
    _, _, (_, placements_df) = data
    plain = analytics.published_count_whole_days(placements_df).collect()[0][0]
    timed = analytics.published_count_whole_days(placements_df, "2020-11-05T18:00:00+05:00", "2020-11-07T23:00Z").collect()[0][0]
    assert plain == timed


def test_approx_distinct_ads_counts_every_key_and_ignores_repeats(spark):
    rows = [(k, "0", "2020-11-06", 1) for k in ["", "1", "01", "1 ", "7", "07", "x"] * 3]
    df = spark.createDataFrame(rows, PLACEMENTS_DDL)
    exact = analytics.published_distinct_ads(df).collect()[0][0]
    assert exact == 7
    for frame in (df, df.union(df), df.repartition(5), df.orderBy("adId")):
        assert analytics.approx_published_distinct_ads(frame).collect()[0][0] == exact
