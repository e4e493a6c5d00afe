"""Writing report output as comma-separated text.

:func:`csv_sink` replaces an output folder, the way the report files have always been
delivered. It writes through Spark's commit protocol and deletes no folder it was given by
itself: replacing the content is Spark's overwrite mode. Tables are replaced by
:mod:`adtally.sources.releases`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.session import scratch_dir


def csv_sink(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Replace the folder ``path`` with ``df`` as comma-separated text.

    Values are written as they are, spaces kept; a value holding a comma or a
    double quote is wrapped in double quotes with inner quotes doubled; a null
    (and an empty string) is an empty field. Every part file starts with the header
    line. ``single_file`` funnels the rows through one task: use it only for
    results known to be small. Format measures as text first (see
    :func:`adtally.functions.measures.measure_text`) so no exponent is printed.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created itself (never an input or output path)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm_path, True)


@contextmanager
def kept_rows(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written once to shared storage, for several uses until the block ends."""
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)
