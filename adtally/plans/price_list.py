"""Bringing the ad table up to date with a price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.aggregates import one_row_per_key
from adtally.sources.landing import load_ad_files
from adtally.sources.releases import Release, current_release, publish


def price_changes(ads: DataFrame, price_list: DataFrame) -> DataFrame:
    """For each ad of either table its price before and after: ``adId``, ``old_price``, ``new_price``, ``change``.

    ``change`` is ``new`` (not in ``ads``), ``unlisted`` (not in the list, so its price stays), ``same`` or
    ``changed``. Where a key repeats, its price is the largest.
    """

    def prices(table: DataFrame, name: str) -> DataFrame:
        # max passes over nulls, but a key without any price keeps its row.
        return table.groupBy("adId").agg(F.max("adPrice").alias(name), F.lit(True).alias(f"has_{name}"))

    both = prices(ads, "old_price").join(prices(price_list, "listed"), "adId", "full")
    change = (
        F.when(F.col("has_old_price").isNull(), "new")
        .when(F.col("has_listed").isNull(), "unlisted")
        .when(F.col("old_price") == F.col("listed"), "same")
        .otherwise("changed")
    )
    new_price = F.when(F.col("has_listed"), F.col("listed")).otherwise(F.col("old_price"))
    return both.select("adId", "old_price", new_price.alias("new_price"), change.alias("change"))


def merged_ads(ads: DataFrame, price_list: DataFrame, changes: DataFrame) -> DataFrame:
    """The ad table after the merge, one row for each ad: its new price, and its name.

    A name is the greatest of the ad in ``ads``, or in the list if ``ads`` has none.
    """
    names = one_row_per_key(ads, "adId", "adName").withColumnRenamed("adName", "own_name")
    listed = one_row_per_key(price_list, "adId", "adName")
    named = changes.join(names, "adId", "left").join(listed, "adId", "left")
    return named.select("adId", F.coalesce("own_name", "adName").alias("adName"), F.col("new_price").alias("adPrice"))


def merge_price_list_job(spark: SparkSession, root: str, price_list_path: str) -> Release:
    """Publish the ad table below ``root`` with the prices of the landing files in ``price_list_path``.

    The release holds ``ads`` and ``price_changes``, the report of what the merge did. A price that is no
    decimal number fails the job and leaves the tables as they were; so does another job that
    changed them meanwhile. Merging the same list again changes no price and adds no ad.
    """
    release = current_release(spark, root)
    ads, price_list = release.read(spark, "ads"), load_ad_files(spark, price_list_path)
    changes = price_changes(ads, price_list)
    return publish(spark, root, {"ads": merged_ads(ads, price_list, changes), "price_changes": changes}, base=release)
