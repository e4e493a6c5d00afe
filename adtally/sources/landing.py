"""Raw comma-separated landing files: reading, splitting, checking and typing lines.

The report inputs arrive as folders of unquoted comma-separated files:
``ads/`` (``adId,adName,adPrice``), ``sites/`` (``siteId,siteName``) and
``siteads/`` (``adId,siteId,publishedDate,impressions``, possibly in
``arrived=YYYY-MM-DD/`` sub-folders). Rules, as the reports have always read them:

* line 1 of every file is skipped, whatever it holds (header or data);
* a line is split at every comma, with no quoting, unescaping or trimming, and
  trailing empty fields are discarded (``a,b,,`` gives ``[a, b]``, a blank line
  gives ``['']``);
* lines with fewer fields than the layout needs are dropped silently, longer ones
  are kept and the extra fields ignored;
* a kept line whose number or date does not parse fails the job.

Spark's CSV reader is not used: it skips blank lines (so "line 1" would shift to
the first non-blank line) and applies quoting rules. Lines are read with the text
source instead; one pass over Arrow batches per partition (no shuffle, no
row-by-row Python) drops each file's first line and splits the rest with Arrow's
vectorized string kernels. Splitting there also makes ``fields`` a plain column:
were it an expression, Catalyst would copy it into every pushed-down filter once
per reference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.measures import double_or_fail, long_or_fail
from adtally.functions.timestamps import instant_or_fail
from adtally.operators.cleaning import drop_incomplete_rows, project_columns
from adtally.schemas import ADS_LAYOUT, PLACEMENTS_LAYOUT, SITES_LAYOUT

LINES_DDL = "file string, line string"
FIELDS_DDL = "fields array<string>"


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` except line 1 of each file: (file, line).

    Sub-folders are read recursively; files whose names start with ``_`` or ``.``
    (commit markers, checksums) are ignored as usual.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return with_first_lines_dropped(raw)


def read_landing_fields(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_landing_folder`, with each line split into ``fields`` (one column)."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return with_first_lines_dropped(raw, split=True)


def with_first_lines_dropped(raw: DataFrame, split: bool = False) -> DataFrame:
    """Drop line 1 of each file from a text-source DataFrame (batch or stream).

    Line 1 is the first row of the split that starts at byte 0 of its file; a
    partition reads its splits one after the other, so it is the row whose file
    differs from the row before it and whose split starts at 0. With ``split`` the
    kept lines are returned as ``fields`` alone, split as :func:`split_fields`
    splits them, so the file path is not sent back for every row. The per-partition function is a closure, so it travels to the workers by
    value and needs only pyarrow there.
    """

    def drop_first_lines(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        def fields_of(lines):
            stripped = pc.utf8_rtrim(lines, characters=",")
            pieces = pc.split_pattern(stripped, pattern=",")
            only_commas = pc.and_(pc.not_equal(lines, ""), pc.equal(stripped, ""))
            empty = pa.array([[]] * len(lines), type=pieces.type)
            return pc.if_else(only_commas, empty, pieces)

        previous = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            files = batch.column("file")
            before = pa.concat_arrays([pa.array([previous], type=files.type), files.slice(0, n - 1)])
            same_file = pc.fill_null(pc.equal(files, before), False)
            first = pc.and_(pc.equal(batch.column("block"), 0), pc.invert(same_file))
            previous = files[n - 1].as_py()
            kept = batch.filter(pc.invert(first))
            if split:
                yield pa.RecordBatch.from_arrays([fields_of(kept.column("line"))], names=["fields"])
            else:
                yield pa.RecordBatch.from_arrays([kept.column("file"), kept.column("line")], names=["file", "line"])

    located = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    return located.mapInArrow(drop_first_lines, FIELDS_DDL if split else LINES_DDL)


def split_fields(line: Column) -> Column:
    """Split at every comma, no quoting or trimming, trailing empty fields discarded.

    A blank line gives ``['']`` and a line of only commas gives ``[]``, as splitting
    a Java string does.
    """
    stripped = F.rtrim(line, F.lit(","))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of header-led files as lists of text fields (``fields``)."""
    return read_landing_fields(spark, path).select("fields")


def placement_fields(fields: DataFrame) -> DataFrame:
    """Kept placement lines as named text columns: adId, siteId, publishedDate, impressions."""
    return project_columns(drop_incomplete_rows(fields, len(PLACEMENTS_LAYOUT)), PLACEMENTS_LAYOUT)


def typed_placements(fields: DataFrame) -> DataFrame:
    """Kept placement lines typed: publication instant in UTC, impressions as a 64-bit integer."""
    text = placement_fields(fields)
    return text.select(
        "adId",
        "siteId",
        instant_or_fail(F.col("publishedDate")).alias("publishedDate"),
        long_or_fail(F.col("impressions"), "impressions").alias("impressions"),
    )


def typed_ads(fields: DataFrame) -> DataFrame:
    """Kept ad lines typed: adId and adName as text, adPrice as a double."""
    text = project_columns(drop_incomplete_rows(fields, len(ADS_LAYOUT)), ADS_LAYOUT)
    return text.select("adId", "adName", double_or_fail(F.col("adPrice"), "adPrice").alias("adPrice"))


def typed_sites(fields: DataFrame) -> DataFrame:
    """Kept site lines: siteId and siteName, both text, unchanged."""
    return project_columns(drop_incomplete_rows(fields, len(SITES_LAYOUT)), SITES_LAYOUT)


def load_placement_files(spark: SparkSession, path: str) -> DataFrame:
    return typed_placements(csv_scan(spark, path))


def load_ad_files(spark: SparkSession, path: str) -> DataFrame:
    return typed_ads(csv_scan(spark, path))


def load_site_files(spark: SparkSession, path: str) -> DataFrame:
    return typed_sites(csv_scan(spark, path))


def cast_measures(spark: SparkSession, ads_path: str) -> DataFrame:
    """Kept ad lines with their price typed as a double: adId, adPrice."""
    return typed_ads(csv_scan(spark, ads_path)).select("adId", "adPrice")


def name_below(spark: SparkSession, root: str, file: str = "_metadata.file_path") -> Column:
    """The name of a row's file below the folder ``root``, as a URI writes it (a blank as ``%20``)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    # Spark may write file:///a where Hadoop writes file:/a.
    start = re.sub(r"^[^/]*:/*", "", path.toUri().toString()).rstrip("/")
    below = F.regexp_replace(F.col(file), r"^[^/]*:/*", "")
    return F.substr(below, F.lit(len(start) + 2))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line below ``path``, first ones too: ``file_name``, ``block``, ``row``, ``line``.

    A large file is read in several blocks; ``row`` counts the lines of one, from 1. Each block
    also gives a row without a line whose ``row`` is its number of lines. :func:`with_line_numbers`
    makes line numbers of them, which costs only as much as the rows that need one.
    """

    def number(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        last, rows = None, 0  # file and block of the line before, and its number there

        def end_of_block():
            return pa.RecordBatch.from_arrays([*(pa.array([x]) for x in (*last, rows)), pa.nulls(1, pa.string())], names=names)

        names = ["file_name", "block", "row", "line"]
        for batch in batches:
            files, blocks = batch.column("file_name"), batch.column("block")
            same = pc.and_(pc.equal(files[1:], files[:-1]), pc.equal(blocks[1:], blocks[:-1]))
            starts = [0, *(np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                here = (files[start].as_py(), blocks[start].as_py())
                if here != last:
                    if last:
                        yield end_of_block()
                    last, rows = here, 0
                part = batch.slice(start, end - start)
                numbers = pa.array(np.arange(rows + 1, rows + 1 + end - start))
                rows += end - start
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), numbers, part.column(2)], names=names)
        if last:
            yield end_of_block()

    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    located = raw.select(
        name_below(spark, path).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    return located.mapInArrow(number, "file_name string, block long, row long, line string")


def with_line_numbers(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` with ``line_no`` in place of ``block`` and ``row``, by the block sizes in ``lines``."""
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.where("line is null").select("file_name", "block", F.sum("row").over(earlier).alias("before"))
    numbered = rows.join(sizes.where("before is not null"), ["file_name", "block"], "left")
    return numbered.withColumn("line_no", F.col("row") + F.coalesce("before", F.lit(0))).drop("block", "row", "before")
