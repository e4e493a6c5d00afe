"""Full outer equi-joins of per-key dimension values with per-key fact aggregates.

Both inputs hold one row per key, so the join can neither skew nor multiply rows.
They are both hash-partitioned on the key by their own aggregation, so the
sort-merge join adds no exchange of its own. A full outer join cannot broadcast;
adaptive execution still coalesces small partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_ad_prices(prices: DataFrame, totals: DataFrame) -> DataFrame:
    """Every ``adId`` on either side, with its price (else 0.0) and impression total (else 0)."""
    return prices.join(totals, "adId", "full").select(
        "adId",
        F.coalesce("adPrice", F.lit(0.0)).alias("adPrice"),
        F.coalesce("impressions", F.lit(0).cast("bigint")).alias("impressions"),
    )


def join_site_names(names: DataFrame, stats: DataFrame) -> DataFrame:
    """Every ``siteId`` on either side, with its name (else empty) and counters (else 0)."""
    zero = F.lit(0).cast("bigint")
    return names.join(stats, "siteId", "full").select(
        "siteId",
        F.coalesce("siteName", F.lit("")).alias("siteName"),
        F.coalesce("placements", zero).alias("placements"),
        F.coalesce("impressions", zero).alias("impressions"),
    )
