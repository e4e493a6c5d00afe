"""Per-ad revenue kept current by merging placement files one delivery at a time.

Stored below the state folder, as one release (see :mod:`adtally.sources.releases`):

* ``totals`` – impressions and kept lines of each ad;
* ``file_totals`` – the same for each ad within each file, so that a file can be taken back;
* ``files`` – the names of merged and of withdrawn files.

All three change together, so a job that stops has merged a file or has not. Files are known by
their names below the placement folder: one that comes late for a day already merged counts once,
and merging or withdrawing a file again changes nothing. A merge reads new files only, and a
withdrawal reads none. The revenue report is read from the totals and the current ad files, with
the rules of the file-based revenue job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import long_or_fail
from adtally.operators.aggregates import exact_sum
from adtally.plans import reports
from adtally.schemas import PLACEMENTS_LAYOUT
from adtally.sources.landing import csv_scan, name_below, split_fields, typed_ads, with_first_lines_dropped
from adtally.sources.releases import Release, current_release, publish
from adtally.sources.sinks import kept_rows

FILES_AT_ONCE = 10_000
# Deliveries add folders to the tables that only grow; at this many a table is written anew as one.
MOST_FOLDERS = 50

TOTALS = "adId string, impressions bigint, lines bigint"
FILE_TOTALS = f"file_name string, {TOTALS}"
FILES = "file_name string, withdrawn boolean"


def _read(spark: SparkSession, state: Release, table: str, ddl: str) -> DataFrame:
    return state.read(spark, table) if table in state.tables else spark.createDataFrame([], ddl)


def _known_files(spark: SparkSession, state: Release) -> DataFrame:
    """Each merged file once, and whether it was withdrawn."""
    return _read(spark, state, "files", FILES).groupBy("file_name").agg(F.bool_or("withdrawn").alias("withdrawn"))


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    sums = [exact_sum(F.col(name), name).alias(name) for name in ("impressions", "lines")]
    return rows.groupBy(*keys).agg(*sums)


def _file_totals(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    lines = with_first_lines_dropped(spark.read.text(paths))
    fields = F.explode(F.array(split_fields(F.col("line")))).alias("fields")
    kept = lines.select(name_below(spark, root, "file").alias("file_name"), fields).where(F.size("fields") >= len(PLACEMENTS_LAYOUT))
    impressions = long_or_fail(F.get("fields", F.lit(PLACEMENTS_LAYOUT.index("impressions"))), "impressions")
    rows = kept.select("file_name", F.get("fields", F.lit(0)).alias("adId"), impressions.alias("impressions"))
    return _summed(rows.withColumn("lines", F.lit(1).cast("long")), "file_name", "adId")


def _publish(spark: SparkSession, state: Release, totals: DataFrame, grown: dict[str, DataFrame]) -> Release:
    """The new ``totals``, and the tables of ``grown`` with these rows added."""
    tables, added = {"totals": totals}, {}
    for name, rows in grown.items():
        if len(state.tables.get(name, (None, []))[1]) < MOST_FOLDERS:
            added[name] = rows
        else:
            tables[name] = state.read(spark, name).unionByName(rows)
    return publish(spark, state.root, tables, added, base=state)


def merge_new_files(spark: SparkSession, placements_root: str, state_root: str, folders: list[str] | None = None) -> list[str]:
    """Add the files below ``placements_root`` that were never merged; returns their names.

    ``folders``, such as ``arrived=2020-11-06``, narrow the search. A bad number in a kept line fails the
    job; files merged before it stay merged.
    """
    root = placements_root.rstrip("/")
    state = current_release(spark, state_root)
    places = [f"{root}/{folder}" for folder in folders] if folders is not None else [root]
    if not places:
        return []
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(places)
    found = listed.select(name_below(spark, root).alias("file_name"), "path")
    fresh = found.join(_known_files(spark, state), "file_name", "left_anti").orderBy("file_name").collect()
    for first in range(0, len(fresh), FILES_AT_ONCE):
        part = fresh[first : first + FILES_AT_ONCE]
        with kept_rows(_file_totals(spark, root, [row["path"] for row in part]), "file-totals") as new:
            totals = _summed(_read(spark, state, "totals", TOTALS).unionByName(new.drop("file_name")), "adId")
            names = spark.createDataFrame([(row["file_name"], False) for row in part], FILES)
            state = _publish(spark, state, totals, {"file_totals": new, "files": names})
    return [row["file_name"] for row in fresh]


def withdraw_files(spark: SparkSession, state_root: str, which: Column) -> int:
    """Take back the merged files for which ``which`` holds; returns how many.

    ``which`` is a condition on ``file_name``, such as ``F.col("file_name").startswith("arrived=2020-11-06/")``.
    A withdrawn file stays known, so it is not merged again if it still lies in the folder.
    """
    state = current_release(spark, state_root)
    with kept_rows(_known_files(spark, state).where(~F.col("withdrawn") & which), "withdrawn-files") as files:
        count = files.count()
        if count:
            gone = state.read(spark, "file_totals").join(files.select("file_name"), "file_name", "left_semi")
            less = gone.select("adId", (-F.col("impressions")).alias("impressions"), (-F.col("lines")).alias("lines"))
            # An ad that only withdrawn files had is gone, even if its impressions were 0.
            totals = _summed(state.read(spark, "totals").unionByName(less), "adId").where("lines > 0")
            _publish(spark, state, totals, {"files": files.withColumn("withdrawn", F.lit(True))})
    return count


def merge_new_days(spark: SparkSession, placements_root: str, days: list[str], state_root: str) -> list[str]:
    """Merge the new files of the arrival ``days``; returns the days that had any."""
    names = merge_new_files(spark, placements_root, state_root, [f"arrived={day}" for day in sorted(set(days))])
    return sorted({re.match("arrived=([^/]*)/", name)[1] for name in names})


def incremental_ad_revenue(spark: SparkSession, ads_path: str, state_root: str) -> DataFrame:
    """Revenue per ad from the stored totals and the ad files, ordered by key."""
    ads = typed_ads(csv_scan(spark, ads_path))
    totals = _read(spark, current_release(spark, state_root), "totals", TOTALS)
    return reports.ad_revenue_from_totals(ads, totals.select("adId", "impressions"))
