"""The three advertising reports, as pure functions from typed DataFrames to a DataFrame.

* :func:`published_count` – how many placements were published in a closed range.
* :func:`ad_revenue` – per ad, its price times its total impressions.
* :func:`site_avg_impressions` – per site, its mean impressions per placement.

Each works on any source with the table columns (Parquet tables, loaded landing
files, a stream's state). Each ``*_SQL`` constant states the same report as DuckDB
SQL over views named ``ads``, ``sites`` and ``siteads``, for tests.

Plan shape at scale: placements are aggregated per key with map-side partial
aggregation (a hot key never reaches one task as raw rows), dimensions are reduced
to one row per key, and the two per-key results meet in a sort-merge full outer
join that reuses the aggregation's hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.aggregates import (
    ad_price_per_key,
    count_placements,
    impressions_by_ad,
    site_impression_stats,
    site_name_per_key,
)
from adtally.operators.cleaning import date_range_filter
from adtally.operators.derived import order_by_key, round_measure, with_average, with_revenue
from adtally.operators.joins import join_ad_prices, join_site_names
from adtally.plans.oracle import instant_sql, round1_sql
from adtally.schemas import REPORT_END, REPORT_START


def published_count(
    placements: DataFrame, start: str = REPORT_START, end: str = REPORT_END, col: str = "publishedDate"
) -> DataFrame:
    """Count placements published from ``start`` to ``end``, both included, echoing the bounds.

    The bounds take the data's text forms; a date-only end is the *start* of that
    day, so ``2020-11-07T00:00:01Z`` is outside a range ending ``2020-11-07``.
    Null dates are skipped and unparseable text fails the job. With no placement in
    range the result has no row at all.
    """
    counted = count_placements(date_range_filter(placements.select(col), col, start, end))
    return counted.select("totalPublishedAds", F.lit(start).alias("dateIni"), F.lit(end).alias("dateEnd"))


def ad_revenue_components(ads: DataFrame, placements: DataFrame) -> DataFrame:
    """Per ad key in either table: price (largest, else 0), total impressions (else 0), revenue."""
    prices = ad_price_per_key(ads.select("adId", "adPrice"))
    totals = impressions_by_ad(placements.select("adId", "impressions"))
    return with_revenue(join_ad_prices(prices, totals))


def ad_revenue_from_totals(ads: DataFrame, totals: DataFrame) -> DataFrame:
    """The revenue report from per-ad impression totals already kept elsewhere (one row per ad)."""
    prices = ad_price_per_key(ads.select("adId", "adPrice"))
    revenue = with_revenue(join_ad_prices(prices, totals)).select("adId", "revenue")
    return order_by_key(round_measure(revenue, "revenue"), "adId")


def ad_revenue(ads: DataFrame, placements: DataFrame) -> DataFrame:
    """Revenue of every ad key found in ``ads`` (with a price) or in placements, by key bytes.

    Revenue is price times total impressions, rounded half away from zero to one
    decimal. An ad without placements, or a placement without a priced ad, earns 0.0.
    """
    revenue = ad_revenue_components(ads, placements).select("adId", "revenue")
    return order_by_key(round_measure(revenue, "revenue"), "adId")


def site_avg_components(sites: DataFrame, placements: DataFrame) -> DataFrame:
    """Per site key in either table: name (greatest, else empty), counters and unrounded mean."""
    names = site_name_per_key(sites.select("siteId", "siteName"))
    stats = site_impression_stats(placements.select("siteId", "impressions"))
    return with_average(join_site_names(names, stats))


def site_avg_impressions(sites: DataFrame, placements: DataFrame) -> DataFrame:
    """Mean impressions per placement of every site key, labelled by name, ordered by key.

    Sites are grouped by id, not by name: two ids with one name give two rows, and
    an id without a name is labelled with the empty string. A site without
    placements has a null average. The key itself is not output.
    """
    avg = site_avg_components(sites, placements)
    ordered = order_by_key(round_measure(avg, "averageImpressions"), "siteId")
    return ordered.select("siteName", "averageImpressions")


PUBLISHED_COUNT_SQL = f"""
SELECT count(*) AS totalPublishedAds, '2020-11-05' AS dateIni, '2020-11-07' AS dateEnd
FROM siteads
WHERE {instant_sql('publishedDate')} BETWEEN TIMESTAMP '2020-11-05 00:00:00' AND TIMESTAMP '2020-11-07 00:00:00'
HAVING count(*) > 0
"""

AD_REVENUE_SQL = f"""
WITH prices AS (SELECT adId, max(adPrice) AS p FROM ads WHERE adPrice IS NOT NULL GROUP BY adId),
     totals AS (SELECT adId, sum(coalesce(impressions, 0)) AS n FROM siteads
                WHERE adId IS NOT NULL GROUP BY adId)
SELECT coalesce(prices.adId, totals.adId) AS adId,
       {round1_sql('coalesce(p, 0.0) * coalesce(n, 0)')} + 0.0 AS revenue
FROM prices FULL OUTER JOIN totals ON prices.adId = totals.adId
ORDER BY adId COLLATE "binary"
"""

SITE_AVG_IMPRESSIONS_SQL = f"""
WITH names AS (SELECT siteId, max(siteName COLLATE "binary") AS nm FROM sites
               WHERE siteName IS NOT NULL GROUP BY siteId),
     stats AS (SELECT siteId, count(*) AS c, sum(coalesce(impressions, 0)) AS s FROM siteads
               WHERE siteId IS NOT NULL GROUP BY siteId)
SELECT coalesce(nm, '') AS siteName,
       {round1_sql('s::DOUBLE / c')} AS averageImpressions
FROM names FULL OUTER JOIN stats ON names.siteId = stats.siteId
ORDER BY coalesce(names.siteId, stats.siteId) COLLATE "binary"
"""
