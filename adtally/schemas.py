"""The star of advertising tables: names, column roles and positional layouts.

``ads`` and ``sites`` are dimensions, ``siteads`` is the fact table: one row per
placement, i.e. one ad shown on one site at one time with an impression count.
Keys are text and compare byte for byte, so ``7``, ``07`` and ``7 `` are three keys.
Nothing enforces key uniqueness or foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column order of each table as it appears in the comma-separated landing files.
ADS_LAYOUT = ("adId", "adName", "adPrice")
SITES_LAYOUT = ("siteId", "siteName")
PLACEMENTS_LAYOUT = ("adId", "siteId", "publishedDate", "impressions")

ADS_DDL = "adId STRING, adName STRING, adPrice DOUBLE"
SITES_DDL = "siteId STRING, siteName STRING"
PLACEMENTS_DDL = "adId STRING, siteId STRING, publishedDate STRING, impressions BIGINT"
TYPED_PLACEMENTS_DDL = "adId STRING, siteId STRING, publishedDate TIMESTAMP, impressions BIGINT"

# The report range of the published-placements report, as the reports ship it.
REPORT_START = "2020-11-05"
REPORT_END = "2020-11-07"


@dataclass(frozen=True)
class TableColumns:
    """What the columns of the three tables are called, in the order of their layouts.

    The reports use the layouts' names; the methods give a table these names.
    """

    ads: tuple[str, str, str] = ADS_LAYOUT
    sites: tuple[str, str] = SITES_LAYOUT
    placements: tuple[str, str, str, str] = PLACEMENTS_LAYOUT

    def ads_of(self, table: DataFrame) -> DataFrame:
        return _renamed(table, self.ads, ADS_LAYOUT)

    def sites_of(self, table: DataFrame) -> DataFrame:
        return _renamed(table, self.sites, SITES_LAYOUT)

    def placements_of(self, table: DataFrame) -> DataFrame:
        return _renamed(table, self.placements, PLACEMENTS_LAYOUT)


def _renamed(table: DataFrame, names: tuple[str, ...], layout: tuple[str, ...]) -> DataFrame:
    return table.select(*(F.col(f"`{name}`").alias(role) for name, role in zip(names, layout, strict=True)))
