"""Rewriting many small landing files as a few large ones.

Every report opens every placement file, so thousands of small ones cost more than their lines.
Arrival days are rewritten one by one: Spark reads the day's files together and each task writes
what it read, so no line is moved to another task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schemas import PLACEMENTS_LAYOUT
from adtally.sources.landing import name_below, with_first_lines_dropped

FILE_BYTES = 256 << 20
DAY_FOLDER = r"^arrived=(\d{4}-\d{2}-\d{2})/"
RECORD = "_compacted"  # readers of the folder pass over names that start like this
RECORD_DDL = "day string, files long, bytes long, digest long, written long"


def _days(spark: SparkSession, source: str) -> DataFrame:
    """For each arrival day its number of files, their size and a digest of names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    named = files.select(name_below(spark, source).alias("name"), "length", "modificationTime")
    day = F.regexp_extract("name", DAY_FOLDER, 1)
    digest = F.bit_xor(F.xxhash64("name", "length", "modificationTime"))
    totals = (F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), digest.alias("digest"))
    return named.groupBy(day.alias("day")).agg(*totals).where("day <> ''")


def _finished(spark: SparkSession, target: str) -> set[tuple]:
    """Days rewritten before, each as it was when it was last rewritten."""
    try:
        record = spark.read.schema(RECORD_DDL).parquet(f"{target}/{RECORD}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    last = record.groupBy("day").agg(F.max_by(F.struct("files", "bytes", "digest"), "written").alias("last"))
    return {tuple(row) for row in last.select("day", "last.*").collect()}


def compact_placement_files(spark: SparkSession, source: str, target: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the ``arrived=DAY`` folders of ``source`` into ``target``; returns the days rewritten.

    Each day gets files of about ``file_bytes``, every one with a header. Line 1 of the old files is left
    out, since every reader skips it; all other lines are kept as they are, blank and short ones too. The
    old files stay. Files outside of arrival folders are not read.

    A day is recorded once all its lines are written. Run the job again after a stop, or when
    files have come: it rewrites the days that are not recorded or have changed since, each whole. Reports
    should not read ``target`` meanwhile.
    """
    source, target = source.rstrip("/"), target.rstrip("/")
    header = ",".join(PLACEMENTS_LAYOUT)

    def with_header(batches: Iterator) -> Iterator:
        import pyarrow as pa

        yield pa.RecordBatch.from_arrays([pa.array([header])], names=["line"])
        yield from batches

    done = _finished(spark, target)
    rewritten = []
    for day, files, size, digest in sorted(tuple(row) for row in _days(spark, source).collect()):
        if (day, files, size, digest) in done:
            continue
        raw = spark.read.option("recursiveFileLookup", "true").text(f"{source}/arrived={day}")
        lines = with_first_lines_dropped(raw).select("line").coalesce(max(1, -(-size // file_bytes)))
        lines.mapInArrow(with_header, "line string").write.mode("overwrite").text(f"{target}/arrived={day}")
        written = F.unix_micros(F.current_timestamp())
        record = spark.createDataFrame([(day, files, size, digest)], RECORD_DDL.rsplit(",", 1)[0])
        record.withColumn("written", written).coalesce(1).write.mode("append").parquet(f"{target}/{RECORD}")
        rewritten.append(day)
    return rewritten
