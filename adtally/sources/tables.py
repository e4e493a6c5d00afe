"""Reading the star tables from a folder of Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Columns are selected by name so
that Parquet column pruning applies, and filters written later in a plan reach
the scan when they are on plain columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.schemas import ADS_LAYOUT, PLACEMENTS_LAYOUT, SITES_LAYOUT


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ads").select(*ADS_LAYOUT)


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites").select(*SITES_LAYOUT)


def read_placements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "siteads").select(*PLACEMENTS_LAYOUT)


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table: one row per line of the raw comma-separated files."""
    return read_table(spark, folder, "landing_lines").select("file_name", "line_no", "line")
