"""Aggregations behind the reports.

Every aggregate here runs with Spark's partial (map-side) aggregation, so a hot
key such as the busiest site is reduced to one row per task before the shuffle.
Aggregates are always taken *before* a join: Catalyst does not move them below a
join, and taking them first keeps repeated dimension rows from multiplying facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_sum(values: Column, what: str) -> Column:
    """Exact 64-bit sum with nulls as 0; a sum past the 64-bit range fails the job.

    ``try_sum`` flags overflow as null whatever the session's ANSI setting, and the
    null is turned into an error instead of a wrapped or missing total.
    """
    total = F.try_sum(F.coalesce(values, F.lit(0).cast("bigint")))
    return F.when(
        total.isNull(), F.raise_error(F.lit(f"64-bit overflow in the sum of {what}")).cast("bigint")
    ).otherwise(total)


def count_placements(df: DataFrame) -> DataFrame:
    """Count every row, repeats and nulls included; no row at all for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("totalPublishedAds")).where(F.col("totalPublishedAds") > 0)


def impressions_by_ad(placements: DataFrame) -> DataFrame:
    """One row per non-null ``adId``: the exact sum of its impressions, nulls as 0."""
    return (
        placements.where(F.col("adId").isNotNull())
        .groupBy("adId")
        .agg(exact_sum(F.col("impressions"), "impressions").alias("impressions"))
    )


def site_impression_stats(placements: DataFrame) -> DataFrame:
    """One row per non-null ``siteId``: its placement count and exact impression sum."""
    return (
        placements.where(F.col("siteId").isNotNull())
        .groupBy("siteId")
        .agg(
            F.count(F.lit(1)).alias("placements"),
            exact_sum(F.col("impressions"), "impressions").alias("impressions"),
        )
    )


def one_row_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key among rows with a non-null ``value``: the largest value.

    Repeated dimension rows may disagree; the largest value is a choice that does
    not depend on row order or on how often a row repeats. Strings compare by
    their UTF-8 bytes.
    """
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(F.max(value).alias(value))


def ad_price_per_key(ads: DataFrame) -> DataFrame:
    """One price per ad key: the largest non-null ``adPrice``."""
    return one_row_per_key(ads, "adId", "adPrice")


def site_name_per_key(sites: DataFrame) -> DataFrame:
    """One name per site key: the greatest non-null ``siteName`` in byte order."""
    return one_row_per_key(sites, "siteId", "siteName")
