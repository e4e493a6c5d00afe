"""Per-key measures: revenue, mean impressions, presentation rounding, key order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import measure_text, round_half_up


def with_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue``: price times the already-summed impressions, once per ad.

    Multiplying after the exact integer sum keeps the result independent of how the
    placements were partitioned, which a sum of per-placement products is not.
    """
    return df.withColumn("revenue", F.col("adPrice") * F.col("impressions"))


def with_average(df: DataFrame) -> DataFrame:
    """Add ``averageImpressions``: impressions over placements, null with no placements."""
    return df.withColumn("averageImpressions", F.try_divide("impressions", "placements"))


def round_measure(df: DataFrame, col: str, text_col: str | None = None, scale: int = 1) -> DataFrame:
    """Round ``col`` half away from zero to ``scale`` decimals; optionally add its report text."""
    out = df.withColumn(col, round_half_up(F.col(col), scale))
    return out.withColumn(text_col, measure_text(F.col(col), scale)) if text_col else out


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by ``key`` as text, byte by byte: 0, 1, 10, 100, 1000, 101, 2.

    A range-partitioned distributed sort. Rows with equal keys may come in any
    order, so the row's position in its input is added as a tie-breaker: the range
    partitioner can then split one key holding a large share of the rows (or many
    exact copies of a row) across several tasks instead of sending it to one.
    """
    position = F.monotonically_increasing_id()
    return df.orderBy(F.col(key).cast("string").asc_nulls_first(), position)
