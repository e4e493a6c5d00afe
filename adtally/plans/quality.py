"""Data-quality listings over the landing lines, for review before or after a load.

They work on the landing table itself (file name, line number, line text), so a
reviewer sees exactly which line of which file the loads skip or would fail on.
Every check is a per-row expression; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import is_valid_long
from adtally.functions.timestamps import instant_or_fail, parse_instant, utc_day
from adtally.plans.oracle import instant_sql
from adtally.schemas import ADS_LAYOUT, PLACEMENTS_LAYOUT, SITES_LAYOUT
from adtally.sources.landing import split_fields

_WIDTHS = {"ads": len(ADS_LAYOUT), "sites": len(SITES_LAYOUT), "siteads": len(PLACEMENTS_LAYOUT)}


def rejected_lines(landing: DataFrame, folder: str) -> DataFrame:
    """Lines of ``folder`` (``ads``, ``sites`` or ``siteads``) that its load does not keep.

    reason is ``first_line`` for line 1 of a file, whatever it holds, and ``short``
    for a line with fewer fields than the folder's layout once trailing empty
    fields are discarded.
    """
    width = _WIDTHS[folder]
    lines = landing.where(F.col("file_name").startswith(folder + "/"))
    reason = (
        F.when(F.col("line_no") == 1, F.lit("first_line"))
        .when(F.size(split_fields(F.col("line"))) < width, F.lit("short"))
    )
    # exploding the non-null reasons keeps a line only when it has one, computing it once
    kept = F.explode(F.array_compact(F.array(reason))).alias("reason")
    return lines.select("file_name", "line_no", "line", kept)


def invalid_placement_values(landing: DataFrame) -> DataFrame:
    """Kept placement lines whose date or impressions text would make the load fail.

    reason is ``date``, ``impressions`` or ``both``. An empty result means the
    placement load will not fail on values.
    """
    lines = landing.where(F.col("file_name").startswith("siteads/") & (F.col("line_no") > 1))
    # exploding a one-element array makes ``fields`` a generated column, so the
    # checks below read it instead of repeating the split once per reference
    fields = F.explode(F.array(split_fields(F.col("line")))).alias("fields")
    kept = lines.select("file_name", "line_no", "line", fields).where(F.size("fields") >= len(PLACEMENTS_LAYOUT))
    bad_date = parse_instant(F.get(F.col("fields"), 2)).isNull().cast("int")
    bad_count = (~is_valid_long(F.get(F.col("fields"), 3))).cast("int")
    # each check appears once: the reason is looked up from the two flags
    reason = F.element_at(F.array(F.lit(None).cast("string"), F.lit("date"), F.lit("impressions"), F.lit("both")), bad_date + bad_count * 2 + 1)
    return kept.select("file_name", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def _rejected_sql(folder: str) -> str:
    fields = (
        "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] "
        "ELSE string_split(rtrim(line, ','), ',') END"
    )
    return f"""
SELECT file_name, line_no, line, CASE WHEN line_no = 1 THEN 'first_line' ELSE 'short' END AS reason
FROM landing_lines
WHERE file_name LIKE '{folder}/%' AND (line_no = 1 OR len({fields}) < {_WIDTHS[folder]})
"""


REJECTED_AD_LINES_SQL = _rejected_sql("ads")
REJECTED_SITE_LINES_SQL = _rejected_sql("sites")
REJECTED_PLACEMENT_LINES_SQL = _rejected_sql("siteads")


def arrival_lag_counts(landing: DataFrame) -> DataFrame:
    """Kept placement lines per arrival day and lag in days behind their publication day.

    The arrival day is the ``arrived=YYYY-MM-DD`` folder of the line's file, the
    publication day the UTC day of its instant; ``lag_days`` is their difference,
    so late and re-sent placements show up as the rows with a large lag. Lines in
    files outside an arrival folder are not counted; an unparseable date fails.
    """
    lines = landing.where(F.col("file_name").startswith("siteads/") & (F.col("line_no") > 1))
    fields = F.explode(F.array(split_fields(F.col("line")))).alias("fields")
    kept = lines.select("file_name", fields).where(F.size("fields") >= len(PLACEMENTS_LAYOUT))
    arrival = F.try_to_date(F.regexp_extract("file_name", r"arrived=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
    published = utc_day(instant_or_fail(F.get(F.col("fields"), 2)))
    dated = kept.select(arrival.alias("arrival_day"), published.alias("published_day"))
    return (
        dated.where(F.col("arrival_day").isNotNull())
        .groupBy("arrival_day", F.datediff("arrival_day", "published_day").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("placements"))
    )


ARRIVAL_LAG_COUNTS_SQL = f"""
WITH l AS (
  SELECT file_name,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fields
  FROM landing_lines WHERE file_name LIKE 'siteads/%' AND line_no > 1),
kept AS (
  SELECT try_strptime(regexp_extract(file_name, 'arrived=(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1), '%Y-%m-%d')::DATE AS arrival_day,
         CAST({instant_sql('fields[3]')} AS DATE) AS published_day
  FROM l WHERE len(fields) >= 4)
SELECT arrival_day, date_diff('day', published_day, arrival_day) AS lag_days, count(*) AS placements
FROM kept WHERE arrival_day IS NOT NULL GROUP BY 1, 2
"""
