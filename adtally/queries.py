"""Runnable queries over a folder of Parquet tables (``ads``, ``sites``, ``siteads``,
``landing_lines``), one function of ``(spark, folder)`` per query.

These are the entry points a scheduler or notebook calls. Each reads the tables it
needs from ``folder`` and returns the result as a DataFrame without running it;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timestamps import instant_or_fail
from adtally.operators import aggregates as agg
from adtally.operators import cleaning, derived, joins
from adtally.plans import analytics, monitoring, quality, reports
from adtally.plans.oracle import instant_sql, round1_sql
from adtally.sources.tables import read_ads, read_landing_lines, read_placements, read_sites


# The three reports.

def published_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.published_count(read_placements(spark, folder))


def ad_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ad_revenue(read_ads(spark, folder), read_placements(spark, folder))


def site_avg_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.site_avg_impressions(read_sites(spark, folder), read_placements(spark, folder))


# The steps the reports are made of, each on the whole table.

def count_placements(spark: SparkSession, folder: str) -> DataFrame:
    return agg.count_placements(read_placements(spark, folder))


def impressions_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    return agg.impressions_by_ad(read_placements(spark, folder))


def site_impression_stats(spark: SparkSession, folder: str) -> DataFrame:
    return agg.site_impression_stats(read_placements(spark, folder))


def ad_price_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return agg.ad_price_per_key(read_ads(spark, folder))


def site_name_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return agg.site_name_per_key(read_sites(spark, folder))


def join_ad_prices(spark: SparkSession, folder: str) -> DataFrame:
    prices = agg.ad_price_per_key(read_ads(spark, folder))
    totals = agg.impressions_by_ad(read_placements(spark, folder))
    return joins.join_ad_prices(prices, totals)


def join_site_names(spark: SparkSession, folder: str) -> DataFrame:
    names = agg.site_name_per_key(read_sites(spark, folder))
    stats = agg.site_impression_stats(read_placements(spark, folder))
    return joins.join_site_names(names, stats)


def with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return derived.with_revenue(join_ad_prices(spark, folder))


def with_average(spark: SparkSession, folder: str) -> DataFrame:
    return derived.with_average(join_site_names(spark, folder))


def round_measure(spark: SparkSession, folder: str) -> DataFrame:
    revenue = with_revenue(spark, folder).select("adId", "revenue")
    return derived.round_measure(revenue, "revenue", "revenue_text")


def order_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return derived.order_by_key(read_sites(spark, folder), "siteId")


def handle_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.handle_missing(
        read_placements(spark, folder), ["adId", "siteId", "publishedDate"], ["impressions"]
    )


def date_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.date_range_filter(read_placements(spark, folder), "publishedDate", "2020-11-05", "2020-11-07")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    placements = read_placements(spark, folder)
    return placements.select("publishedDate", instant_or_fail(F.col("publishedDate")).alias("published"))


# Further reports over the same tables.

def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.total_revenue(read_ads(spark, folder), read_placements(spark, folder))


def published_count_whole_days(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.published_count_whole_days(read_placements(spark, folder))


def published_distinct_ads(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.published_distinct_ads(read_placements(spark, folder))


def approx_published_distinct_ads(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_published_distinct_ads(read_placements(spark, folder))


def avg_impressions_by_site_name(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_impressions_by_site_name(read_sites(spark, folder), read_placements(spark, folder))


def daily_published_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_published_counts(read_placements(spark, folder))


def site_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.site_revenue(read_ads(spark, folder), read_placements(spark, folder))


def unmatched_placement_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unmatched_placement_keys(
        read_ads(spark, folder), read_sites(spark, folder), read_placements(spark, folder)
    )


def conflicting_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.conflicting_dimension_keys(read_ads(spark, folder), read_sites(spark, folder))


def hourly_published_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_published_counts(read_placements(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue(read_ads(spark, folder), read_placements(spark, folder))


def top_sites_by_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_sites_by_impressions(read_sites(spark, folder), read_placements(spark, folder))


def ad_site_reach(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ad_site_reach(read_placements(spark, folder))


# Rankings and spreads.


def inflated_placements(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.inflated_placements(read_ads(spark, folder), read_placements(spark, folder))


def site_placement_drops(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.site_placement_drops(read_placements(spark, folder))


def site_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.site_revenue_change(read_ads(spark, folder), read_placements(spark, folder))


def ad_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.ad_revenue_classes(read_ads(spark, folder), read_placements(spark, folder))


# Data-quality listings over the landing lines.

def rejected_ad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejected_lines(read_landing_lines(spark, folder), "ads")


def rejected_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejected_lines(read_landing_lines(spark, folder), "sites")


def rejected_placement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejected_lines(read_landing_lines(spark, folder), "siteads")


def invalid_placement_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_placement_values(read_landing_lines(spark, folder))


def arrival_lag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_lag_counts(read_landing_lines(spark, folder))


# The same queries stated as DuckDB SQL over views named after the tables, for tests.

COUNT_PLACEMENTS_SQL = "SELECT count(*) AS totalPublishedAds FROM siteads HAVING count(*) > 0"

IMPRESSIONS_BY_AD_SQL = """
SELECT adId, sum(coalesce(impressions, 0)) AS impressions FROM siteads WHERE adId IS NOT NULL GROUP BY adId
"""

SITE_IMPRESSION_STATS_SQL = """
SELECT siteId, count(*) AS placements, sum(coalesce(impressions, 0)) AS impressions
FROM siteads WHERE siteId IS NOT NULL GROUP BY siteId
"""

AD_PRICE_PER_KEY_SQL = "SELECT adId, max(adPrice) AS adPrice FROM ads WHERE adPrice IS NOT NULL GROUP BY adId"

SITE_NAME_PER_KEY_SQL = """
SELECT siteId, max(siteName COLLATE "binary") AS siteName FROM sites WHERE siteName IS NOT NULL GROUP BY siteId
"""

JOIN_AD_PRICES_SQL = f"""
SELECT coalesce(p.adId, t.adId) AS adId, coalesce(p.adPrice, 0.0) AS adPrice, coalesce(t.impressions, 0) AS impressions
FROM ({AD_PRICE_PER_KEY_SQL}) p FULL OUTER JOIN ({IMPRESSIONS_BY_AD_SQL}) t ON p.adId = t.adId
"""

JOIN_SITE_NAMES_SQL = f"""
SELECT coalesce(n.siteId, s.siteId) AS siteId, coalesce(n.siteName, '') AS siteName,
       coalesce(s.placements, 0) AS placements, coalesce(s.impressions, 0) AS impressions
FROM ({SITE_NAME_PER_KEY_SQL}) n FULL OUTER JOIN ({SITE_IMPRESSION_STATS_SQL}) s ON n.siteId = s.siteId
"""

WITH_REVENUE_SQL = f"SELECT *, adPrice * impressions AS revenue FROM ({JOIN_AD_PRICES_SQL})"

WITH_AVERAGE_SQL = f"""
SELECT *, CASE WHEN placements = 0 THEN NULL ELSE impressions::DOUBLE / placements END AS averageImpressions
FROM ({JOIN_SITE_NAMES_SQL})
"""

ORDER_BY_KEY_SQL = 'SELECT siteId, siteName FROM sites ORDER BY siteId COLLATE "binary"'

HANDLE_MISSING_SQL = """
SELECT adId, siteId, publishedDate, coalesce(impressions, 0) AS impressions FROM siteads
WHERE adId IS NOT NULL AND siteId IS NOT NULL AND publishedDate IS NOT NULL
"""

DATE_RANGE_FILTER_SQL = f"""
SELECT adId, siteId, publishedDate, impressions FROM siteads
WHERE {instant_sql('publishedDate')} BETWEEN TIMESTAMP '2020-11-05 00:00:00' AND TIMESTAMP '2020-11-07 00:00:00'
"""

NORMALIZE_TIMESTAMPS_SQL = f"SELECT publishedDate, {instant_sql('publishedDate')} AS published FROM siteads"

ROUND_MEASURE_SQL = f"""
SELECT adId, {round1_sql('revenue')} + 0.0 AS revenue, printf('%.1f', {round1_sql('revenue')} + 0.0) AS revenue_text
FROM ({WITH_REVENUE_SQL})
"""
