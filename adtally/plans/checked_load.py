"""Loads that set faulty lines or files aside instead of failing, and publish the rest.

Each landing folder is read and parsed once; the parsed lines are staged, and everything
published is made from that copy. Tables appear together, in one release (see
:mod:`adtally.sources.releases`).
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import parse_double, parse_long
from adtally.functions.timestamps import parse_instant, utc_day
from adtally.operators.aggregates import ad_price_per_key, site_name_per_key
from adtally.schemas import ADS_LAYOUT, PLACEMENTS_LAYOUT, SITES_LAYOUT
from adtally.sources.landing import read_numbered_lines, split_fields, with_line_numbers
from adtally.sources.releases import Release, publish
from adtally.sources.sinks import kept_rows

LAYOUTS = {"ads": ADS_LAYOUT, "sites": SITES_LAYOUT, "siteads": PLACEMENTS_LAYOUT}
# Columns whose text must be read as a value. A value that cannot be is null.
_PARSERS = {"adPrice": parse_double, "publishedDate": parse_instant, "impressions": parse_long}
_FAULTS = {"adPrice": "price", "publishedDate": "date", "impressions": "impressions"}


def parsed_lines(spark: SparkSession, path: str, table: str) -> AbstractContextManager[DataFrame]:
    """All lines below ``path``, parsed as rows of ``table``; staged until the block ends.

    Columns: those of the table; ``file_name``, ``block``, ``row`` and ``line`` as
    :func:`read_numbered_lines` gives them; ``first`` (line 1 of its file); ``kept`` (it has enough
    fields); ``reason``, what is wrong with a kept line's values: ``price``, ``date``, ``impressions`` or
    ``both`` of the last two.
    """
    layout = LAYOUTS[table]
    lines = read_numbered_lines(spark, path)
    # A generated column is computed once, however often it is read below.
    fields = lines.select("*", F.explode(F.array(split_fields(F.col("line")))).alias("fields"))
    texts = {name: F.get("fields", F.lit(i)) for i, name in enumerate(layout)}
    first = (F.col("block") == 0) & (F.col("row") == 1) & F.col("line").isNotNull()
    parsed = fields.select(
        "file_name",
        "block",
        "row",
        "line",
        first.alias("first"),
        (F.size("fields") >= len(layout)).alias("kept"),
        *(_PARSERS.get(name, lambda text: text)(text).alias(name) for name, text in texts.items()),
    )
    faults = [F.when(F.col(name).isNull(), _FAULTS[name]) for name in layout if name in _PARSERS]
    reason = F.coalesce(F.when(sum((f.isNotNull().cast("int") for f in faults), F.lit(0)) == 2, "both"), *faults) if faults else F.lit(None)
    checked = parsed.withColumn("reason", F.when(F.col("kept") & ~F.col("first"), reason).cast("string"))
    return kept_rows(checked, f"parsed-{table}")


def _accepted(lines: DataFrame, table: str) -> DataFrame:
    return lines.where("line is not null and kept and not first and reason is null").select(*LAYOUTS[table])


def _set_aside(lines: DataFrame, folder: str) -> DataFrame:
    """``file_name`` (with its folder), ``line_no``, ``line`` and ``reason`` of lines with bad values."""
    bad = lines.where("reason is not null").select("file_name", "block", "row", "line", "reason")
    named = F.concat(F.lit(f"{folder}/"), "file_name").alias("file_name")
    return with_line_numbers(bad, lines).select(named, "line_no", "line", "reason")


def priced_placements(ads: DataFrame, sites: DataFrame, placements: DataFrame) -> DataFrame:
    """Each placement with its UTC ``day``, its ad's price, its site's name and its revenue.

    The price is the largest of the ad, else 0; the name the greatest of the site, else empty.
    """
    priced = placements.join(ad_price_per_key(ads), "adId", "left").join(site_name_per_key(sites), "siteId", "left")
    price = F.coalesce("adPrice", F.lit(0.0))
    return priced.select(
        utc_day(F.col("publishedDate")).alias("day"),
        "adId",
        "siteId",
        F.coalesce("siteName", F.lit("")).alias("siteName"),
        "publishedDate",
        "impressions",
        price.alias("adPrice"),
        (price * F.col("impressions")).alias("revenue"),
    )


def priced_placements_job(spark: SparkSession, ads_path: str, sites_path: str, placements_path: str, root: str) -> Release:
    """Publish the table ``placements``, divided by publication day, from landing folders.

    Kept lines with a bad price, date or number are left out and listed, with file, line number
    and reason, in the table ``set_aside`` of the same release. Short lines are dropped, as in
    every load. Read a day alone with a filter on ``day``: only its folder is opened.
    """
    with (
        parsed_lines(spark, ads_path, "ads") as ads,
        parsed_lines(spark, sites_path, "sites") as sites,
        parsed_lines(spark, placements_path, "siteads") as placements,
    ):
        rows = priced_placements(*(_accepted(x, t) for x, t in ((ads, "ads"), (sites, "sites"), (placements, "siteads"))))
        # Rows of a day go to few tasks, and a day with many rows to several.
        tables = {
            "placements": rows.hint("rebalance", F.col("day")),
            "set_aside": _set_aside(ads, "ads").unionByName(_set_aside(placements, "siteads")),
        }
        return publish(spark, root, tables, divided_by={"placements": "day"})


def file_report(lines: DataFrame, table: str) -> DataFrame:
    """For each file whether it can be loaded: ``file_name``, ``status``, ``kept_lines``, ``skipped_lines``.

    ``no_header``: line 1 is not the table's header, so loading it would lose data. ``bad_value``: a
    later line would make the load fail. All others are ``loaded``.
    """
    header = F.lit(",".join(LAYOUTS[table]))
    later = lines.where("line is not null")
    status = F.when(~F.bool_or(F.col("first") & (F.col("line") == header)), "no_header").when(F.count("reason") > 0, "bad_value")
    return later.groupBy("file_name").agg(
        status.otherwise("loaded").alias("status"),
        F.count_if(F.col("kept") & ~F.col("first")).alias("kept_lines"),
        F.count_if(~F.col("kept") & ~F.col("first")).alias("skipped_lines"),
    )


def release_landing_job(spark: SparkSession, landing_path: str, root: str) -> Release:
    """Publish ``ads``, ``sites`` and ``siteads`` from the sound files of a landing folder, together.

    ``landing_path`` holds the folders ``ads``, ``sites`` and ``siteads``. A file without its header, or
    with a value that a load would fail on, is held back whole. The table ``files`` of the same
    release says what became of each file.
    """
    with (
        parsed_lines(spark, f"{landing_path}/ads", "ads") as ads,
        parsed_lines(spark, f"{landing_path}/sites", "sites") as sites,
        parsed_lines(spark, f"{landing_path}/siteads", "siteads") as placements,
    ):
        tables, reports = {}, None
        for lines, table in ((ads, "ads"), (sites, "sites"), (placements, "siteads")):
            files = file_report(lines, table)
            sound = files.where("status = 'loaded'").select("file_name")
            tables[table] = _accepted(lines.join(sound, "file_name", "left_semi"), table)
            named = files.withColumn("file_name", F.concat(F.lit(f"{table}/"), "file_name"))
            reports = named if reports is None else reports.unionByName(named)
        return publish(spark, root, {**tables, "files": reports})
