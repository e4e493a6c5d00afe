"""Reports that extend the three core reports over the same star of tables.

All are plain DataFrame plans: per-key aggregation with map-side partial
aggregation first, then joins of one-row-per-key inputs, so a hot key (the busiest
site, the most shown ad) is reduced before any shuffle and no join can skew.
Floating-point totals are summed as exact decimals, so they do not change with
the number of partitions or the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import round_half_up
from adtally.functions.timestamps import instant_or_fail, utc_day, whole_periods
from adtally.operators.aggregates import ad_price_per_key, exact_sum, site_impression_stats
from adtally.operators.cleaning import in_whole_days
from adtally.plans.oracle import instant_sql, round1_sql
from adtally.plans.reports import ad_revenue_components
from adtally.schemas import REPORT_END, REPORT_START


def exact_double_sum(values: Column) -> Column:
    """Sum of doubles taken as exact decimals, so the total is independent of row order.

    A value or total of 1e20 or more does not fit and fails the job, in ANSI mode or not.
    """
    too_large = F.raise_error(F.lit("revenue too large for an exact total")).cast("decimal(38,18)")
    exact = F.coalesce(values.try_cast("decimal(38,18)"), F.when(values.isNotNull(), too_large))
    total = F.coalesce(F.sum(exact), F.when(F.count(values) > 0, too_large))
    return total.cast("double")


def total_revenue(ads: DataFrame, placements: DataFrame) -> DataFrame:
    """Grand total of every ad's unrounded revenue (price times total impressions)."""
    per_ad = ad_revenue_components(ads, placements)
    return per_ad.agg(F.coalesce(exact_double_sum(F.col("revenue")), F.lit(0.0)).alias("total_revenue"))


def published_count_whole_days(
    placements: DataFrame, first_day: str = REPORT_START, last_day: str = REPORT_END
) -> DataFrame:
    """Placements published on any UTC day from ``first_day`` to ``last_day``, both whole.

    Unlike :func:`adtally.plans.reports.published_count`, the last day is included
    up to its final microsecond. No row when the count is 0.
    """
    instant = instant_or_fail(F.col("publishedDate"))
    counted = (
        placements.select("publishedDate")
        .where(in_whole_days(instant, first_day, last_day))
        .agg(F.count(F.lit(1)).alias("totalPublishedAds"))
        .where(F.col("totalPublishedAds") > 0)
    )
    return counted.select("totalPublishedAds", F.lit(first_day).alias("dateIni"), F.lit(last_day).alias("dateEnd"))


def _ads_published_in_days(placements: DataFrame, first_day: str, last_day: str) -> DataFrame:
    instant = instant_or_fail(F.col("publishedDate"))
    return placements.select("adId", "publishedDate").where(
        in_whole_days(instant, first_day, last_day) & F.col("adId").isNotNull()
    )


def published_distinct_ads(
    placements: DataFrame, first_day: str = REPORT_START, last_day: str = REPORT_END
) -> DataFrame:
    """Exact number of distinct ads with a placement on the given whole UTC days.

    Always one row. The distinct step deduplicates map-side before the shuffle, so
    a hot ad is one row per task.
    """
    ads = _ads_published_in_days(placements, first_day, last_day)
    return ads.agg(F.count_distinct("adId").alias("distinctAds")).select(
        "distinctAds", F.lit(first_day).alias("dateIni"), F.lit(last_day).alias("dateEnd")
    )


def approx_published_distinct_ads(
    placements: DataFrame,
    first_day: str = REPORT_START,
    last_day: str = REPORT_END,
    lg_config_k: int = 14,
    merge_groups: int = 1024,
) -> DataFrame:
    """HyperLogLog estimate of :func:`published_distinct_ads` in fixed memory.

    With 2^14 buckets the relative standard error is about 0.8%, so the estimate
    is within 5% of the exact count with overwhelming probability. Sketches merge
    by taking register maxima, so the estimate does not depend on row order and
    repeated rows do not change it.

    The merge runs in two levels: each scan task's sketch goes to one of
    ``merge_groups`` groups (by the task's partition number), and only the group
    sketches meet in the final step, so no single task receives a sketch from
    every scan task.
    """
    ads = _ads_published_in_days(placements, first_day, last_day)
    grouped = ads.groupBy((F.spark_partition_id() % merge_groups).alias("merge_group"))
    # sketches skip empty strings, and the empty key is an ad: prefix every key
    key = F.concat(F.lit("k"), F.col("adId"))
    sketches = grouped.agg(F.hll_sketch_agg(key, lg_config_k).alias("sketch"))
    estimate = F.round(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).cast("bigint")
    return sketches.agg(F.coalesce(estimate, F.lit(0).cast("bigint")).alias("distinctAds")).select(
        "distinctAds", F.lit(first_day).alias("dateIni"), F.lit(last_day).alias("dateEnd")
    )


def avg_impressions_by_site_name(sites: DataFrame, placements: DataFrame) -> DataFrame:
    """Mean impressions per placement for each site name, pooling all ids with that name.

    Every site id in either table gets its greatest non-null name, or the empty
    string. Names are compared exactly. A name without placements has a null mean.
    """
    names = sites.groupBy("siteId").agg(F.max("siteName").alias("siteName"))
    stats = site_impression_stats(placements.select("siteId", "impressions"))
    labelled = names.join(stats, "siteId", "full").select(
        F.coalesce("siteName", F.lit("")).alias("siteName"),
        F.coalesce("placements", F.lit(0).cast("bigint")).alias("placements"),
        F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
    )
    pooled = labelled.groupBy("siteName").agg(
        F.sum("placements").alias("placements"), exact_sum(F.col("impressions"), "impressions").alias("impressions")
    )
    return pooled.select(
        "siteName",
        round_half_up(F.try_divide("impressions", "placements")).alias("averageImpressions"),
    )


def daily_published_counts(placements: DataFrame) -> DataFrame:
    """Placements per UTC publication day over the whole table; null dates are skipped."""
    instant = instant_or_fail(F.col("publishedDate"))
    return (
        placements.where(F.col("publishedDate").isNotNull())
        .select(utc_day(instant).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("placements"))
    )


def site_revenue(ads: DataFrame, placements: DataFrame) -> DataFrame:
    """Revenue earned on each site: per ad shown there, price times its impressions there.

    Placements are summed per (site, ad) pair first, so the hot site and the hot ad
    reach the price join as one row per pair; the sum per site is exact.
    """
    pairs = (
        placements.where(F.col("siteId").isNotNull() & F.col("adId").isNotNull())
        .groupBy("siteId", "adId")
        .agg(exact_sum(F.col("impressions"), "impressions").alias("impressions"))
    )
    prices = ad_price_per_key(ads.select("adId", "adPrice"))
    priced = pairs.join(prices, "adId", "left").select(
        "siteId", (F.coalesce("adPrice", F.lit(0.0)) * F.col("impressions")).alias("revenue")
    )
    return priced.groupBy("siteId").agg(exact_double_sum(F.col("revenue")).alias("revenue"))


def _unmatched(placements: DataFrame, dimension: DataFrame, key: str, kind: str) -> DataFrame:
    used = placements.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("placements"))
    known = dimension.select(key).distinct()
    return used.join(known, key, "left_anti").select(
        F.lit(kind).alias("kind"), F.col(key).alias("key_value"), "placements"
    )


def unmatched_placement_keys(ads: DataFrame, sites: DataFrame, placements: DataFrame) -> DataFrame:
    """Placement ad and site keys with no row in their dimension, with their placement counts."""
    return _unmatched(placements, ads, "adId", "ad").unionByName(_unmatched(placements, sites, "siteId", "site"))


def _conflicts(dimension: DataFrame, key: str, value: str, kind: str) -> DataFrame:
    per_value = dimension.groupBy(key, value).agg(F.count(F.lit(1)).alias("rows"))
    per_key = per_value.groupBy(key).agg(
        F.count(value).alias("distinct_values"), F.sum("rows").alias("row_count")
    )
    return per_key.where(F.col("distinct_values") > 1).select(
        F.lit(kind).alias("kind"), F.col(key).alias("key_value"), "distinct_values", "row_count"
    )


def conflicting_dimension_keys(ads: DataFrame, sites: DataFrame) -> DataFrame:
    """Ad and site keys whose repeated rows disagree on the price or the name.

    Rows are first collapsed to one per (key, value) map-side, so even a key
    repeated across a third of the table reaches the second step as a few rows.
    """
    return _conflicts(ads, "adId", "adPrice", "ad").unionByName(_conflicts(sites, "siteId", "siteName", "site"))


_WHOLE_DAYS = (
    f"{instant_sql('publishedDate')} >= TIMESTAMP '2020-11-05 00:00:00' "
    f"AND {instant_sql('publishedDate')} < TIMESTAMP '2020-11-08 00:00:00'"
)

TOTAL_REVENUE_SQL = """
WITH prices AS (SELECT adId, max(adPrice) AS p FROM ads WHERE adPrice IS NOT NULL GROUP BY adId),
     totals AS (SELECT adId, sum(coalesce(impressions, 0)) AS n FROM siteads
                WHERE adId IS NOT NULL GROUP BY adId)
SELECT coalesce(sum(coalesce(p, 0.0) * coalesce(n, 0)), 0.0) AS total_revenue
FROM prices FULL OUTER JOIN totals ON prices.adId = totals.adId
"""

PUBLISHED_COUNT_WHOLE_DAYS_SQL = f"""
SELECT count(*) AS totalPublishedAds, '2020-11-05' AS dateIni, '2020-11-07' AS dateEnd
FROM siteads WHERE {_WHOLE_DAYS}
HAVING count(*) > 0
"""

PUBLISHED_DISTINCT_ADS_SQL = f"""
SELECT count(DISTINCT adId) AS distinctAds, '2020-11-05' AS dateIni, '2020-11-07' AS dateEnd
FROM siteads WHERE adId IS NOT NULL AND {_WHOLE_DAYS}
"""

AVG_IMPRESSIONS_BY_SITE_NAME_SQL = f"""
WITH names AS (SELECT siteId, max(siteName COLLATE "binary") AS nm FROM sites GROUP BY siteId),
     stats AS (SELECT siteId, count(*) AS c, sum(coalesce(impressions, 0)) AS s FROM siteads
               WHERE siteId IS NOT NULL GROUP BY siteId),
     labelled AS (SELECT coalesce(nm, '') AS siteName, coalesce(c, 0) AS c, coalesce(s, 0) AS s
                  FROM names FULL OUTER JOIN stats ON names.siteId = stats.siteId)
SELECT siteName, {round1_sql('sum(s)::DOUBLE / nullif(sum(c), 0)')} AS averageImpressions
FROM labelled GROUP BY siteName
"""

DAILY_PUBLISHED_COUNTS_SQL = f"""
SELECT CAST({instant_sql('publishedDate')} AS DATE) AS day, count(*) AS placements
FROM siteads WHERE publishedDate IS NOT NULL GROUP BY 1
"""

SITE_REVENUE_SQL = """
WITH prices AS (SELECT adId, max(adPrice) AS p FROM ads WHERE adPrice IS NOT NULL GROUP BY adId),
     pairs AS (SELECT siteId, adId, sum(coalesce(impressions, 0)) AS n FROM siteads
               WHERE siteId IS NOT NULL AND adId IS NOT NULL GROUP BY siteId, adId)
SELECT siteId, sum(coalesce(p, 0.0) * n) AS revenue
FROM pairs LEFT JOIN prices ON pairs.adId = prices.adId GROUP BY siteId
"""

UNMATCHED_PLACEMENT_KEYS_SQL = """
SELECT 'ad' AS kind, adId AS key_value, count(*) AS placements FROM siteads
WHERE adId IS NOT NULL AND adId NOT IN (SELECT adId FROM ads) GROUP BY adId
UNION ALL
SELECT 'site' AS kind, siteId AS key_value, count(*) AS placements FROM siteads
WHERE siteId IS NOT NULL AND siteId NOT IN (SELECT siteId FROM sites) GROUP BY siteId
"""

CONFLICTING_DIMENSION_KEYS_SQL = """
SELECT 'ad' AS kind, adId AS key_value, count(DISTINCT adPrice) AS distinct_values, count(*) AS row_count
FROM ads GROUP BY adId HAVING count(DISTINCT adPrice) > 1
UNION ALL
SELECT 'site' AS kind, siteId AS key_value, count(DISTINCT siteName) AS distinct_values, count(*) AS row_count
FROM sites GROUP BY siteId HAVING count(DISTINCT siteName) > 1
"""


def daily_revenue(ads: DataFrame, placements: DataFrame) -> DataFrame:
    """Revenue per UTC publication day: for each ad published that day, price × impressions.

    Placements are summed per (day, ad) first, so the price join sees one row per
    pair; an ad's price is its largest non-null price, else 0. Null dates and null
    ad keys are skipped; unparseable dates fail the job.
    """
    instant = instant_or_fail(F.col("publishedDate"))
    pairs = (
        placements.where(F.col("publishedDate").isNotNull() & F.col("adId").isNotNull())
        .select(utc_day(instant).alias("day"), "adId", "impressions")
        .groupBy("day", "adId")
        .agg(exact_sum(F.col("impressions"), "impressions").alias("impressions"))
    )
    prices = ad_price_per_key(ads.select("adId", "adPrice"))
    priced = pairs.join(prices, "adId", "left").select(
        "day", (F.coalesce("adPrice", F.lit(0.0)) * F.col("impressions")).alias("revenue")
    )
    return priced.groupBy("day").agg(exact_double_sum(F.col("revenue")).alias("revenue"))


def top_sites_by_impressions(sites: DataFrame, placements: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` sites by total impressions, with name and placement count, ranked.

    Ties are broken by site key bytes. Only the per-site totals (one row per site)
    reach the final ranking, which keeps ``top`` rows per task before merging.
    """
    stats = site_impression_stats(placements.select("siteId", "impressions"))
    names = sites.where(F.col("siteName").isNotNull()).groupBy("siteId").agg(F.max("siteName").alias("siteName"))
    ranked = stats.join(names, "siteId", "left").orderBy(F.col("impressions").desc(), F.col("siteId")).limit(top)
    return ranked.select(
        "siteId", F.coalesce("siteName", F.lit("")).alias("siteName"), "placements", "impressions"
    )


def ad_site_reach(placements: DataFrame) -> DataFrame:
    """Per ad: the number of distinct sites it was shown on and its number of placements.

    Rows are first collapsed to one per (ad, site) map-side, so an ad shown
    everywhere reaches the second step as one row per site.
    """
    per_pair = (
        placements.where(F.col("adId").isNotNull() & F.col("siteId").isNotNull())
        .groupBy("adId", "siteId")
        .agg(F.count(F.lit(1)).alias("placements"))
    )
    return per_pair.groupBy("adId").agg(F.count(F.lit(1)).alias("sites"), F.sum("placements").alias("placements"))


DAILY_REVENUE_SQL = f"""
WITH prices AS (SELECT adId, max(adPrice) AS p FROM ads WHERE adPrice IS NOT NULL GROUP BY adId),
     pairs AS (SELECT CAST({instant_sql('publishedDate')} AS DATE) AS day, adId, sum(coalesce(impressions, 0)) AS n
               FROM siteads WHERE publishedDate IS NOT NULL AND adId IS NOT NULL GROUP BY 1, 2)
SELECT day, sum(coalesce(p, 0.0) * n) AS revenue
FROM pairs LEFT JOIN prices ON pairs.adId = prices.adId GROUP BY day
"""

TOP_SITES_BY_IMPRESSIONS_SQL = """
WITH stats AS (SELECT siteId, count(*) AS placements, sum(coalesce(impressions, 0)) AS impressions
               FROM siteads WHERE siteId IS NOT NULL GROUP BY siteId),
     names AS (SELECT siteId, max(siteName COLLATE "binary") AS nm FROM sites WHERE siteName IS NOT NULL GROUP BY siteId)
SELECT stats.siteId, coalesce(nm, '') AS siteName, placements, impressions
FROM stats LEFT JOIN names ON stats.siteId = names.siteId
ORDER BY impressions DESC, stats.siteId COLLATE "binary" LIMIT 10
"""

AD_SITE_REACH_SQL = """
SELECT adId, count(DISTINCT siteId) AS sites, count(*) AS placements
FROM siteads WHERE adId IS NOT NULL AND siteId IS NOT NULL GROUP BY adId
"""


def hourly_published_counts(placements: DataFrame) -> DataFrame:
    """Placements per UTC hour of publication over the whole table.

    ``hour`` is the instant the hour starts. Hours are cut from the instant's
    microseconds, so offsets such as +05:30 and the session time zone never shift
    a placement into another hour. Null dates are skipped; unparseable text fails.
    """
    micros_per_hour = 3_600_000_000
    instant = instant_or_fail(F.col("publishedDate"))
    hour = F.timestamp_micros(whole_periods(instant, micros_per_hour) * F.lit(micros_per_hour))
    return (
        placements.where(F.col("publishedDate").isNotNull())
        .select(hour.alias("hour"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("placements"))
    )


HOURLY_PUBLISHED_COUNTS_SQL = f"""
SELECT date_trunc('hour', {instant_sql('publishedDate')}) AS hour, count(*) AS placements
FROM siteads WHERE publishedDate IS NOT NULL GROUP BY 1
"""
