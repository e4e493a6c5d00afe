"""Continuous loading of placement files as they land in a watched folder.

A Structured Streaming file source picks up new files; each micro-batch applies the
same rules as the batch load (line 1 of each file skipped, short lines dropped,
values typed, bad values fail) and a Parquet file sink appends the typed rows. The
checkpoint records which files were read and which batches were committed, and
the sink's own log lists only committed files, so after a stop (even partway
through a batch) a restart continues where it left off: no file is read twice and
none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.sources.landing import typed_placements, with_first_lines_dropped

# Age, next to the newest file seen, from which a stream would ignore a new file. Copies can
# keep old timestamps, so it lies far beyond any delay; the driver remembers the names of
# files for that long.
OLDEST_FILE = "3650d"


def placement_file_stream(spark: SparkSession, watched: str, files_per_batch: int = 100) -> DataFrame:
    """Typed placements from files landing anywhere below ``watched``, as a streaming DataFrame.

    Files are read however old their timestamps are: see :data:`OLDEST_FILE`.
    """
    raw = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", OLDEST_FILE)
        .option("recursiveFileLookup", True)
        .load(watched)
    )
    return typed_placements(with_first_lines_dropped(raw, split=True).select("fields"))


def start_placement_loader(
    spark: SparkSession,
    watched: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Append typed placements to the Parquet table at ``table_path`` as files land.

    ``available_now`` processes every file present and stops (a scheduled run);
    otherwise the query keeps watching, one micro-batch per ``interval``.
    """
    writer = (
        placement_file_stream(spark, watched, files_per_batch)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
