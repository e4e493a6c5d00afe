"""Row-level steps: width checks, positional projection, missing values, range filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.timestamps import in_instant_range, instant_bound, instant_or_fail, utc_day


def drop_incomplete_rows(df: DataFrame, width: int, fields: str = "fields") -> DataFrame:
    """Keep rows whose field list holds at least ``width`` strings; drop the rest silently.

    Longer rows are kept (extra fields are ignored later). Because trailing empty
    fields were removed when the line was split, a line whose last needed field is
    blank counts as short.
    """
    return df.where(F.size(fields) >= width)


def project_columns(df: DataFrame, layout: Sequence[str], fields: str = "fields") -> DataFrame:
    """Name the first ``len(layout)`` fields of each list by position, as text, unchanged."""
    return df.select(*[F.get(F.col(fields), i).alias(name) for i, name in enumerate(layout)])


def handle_missing(
    df: DataFrame, required: Sequence[str], zero_fill: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in any ``required`` column; read nulls in ``zero_fill`` as 0.

    An empty string is a value, not a missing one.
    """
    kept = df.dropna(how="any", subset=list(required)) if required else df
    return kept.fillna(0, subset=list(zero_fill)) if zero_fill else kept


def in_closed_range(instant: Column, start: str, end: str) -> Column:
    """``instant`` lies between the instants of ``start`` and ``end``, both included.

    The bounds take the same text forms as the data. A date-only end denotes the
    start of that day: with end ``2020-11-07``, ``2020-11-07T00:00:01Z`` is out.
    Pass ``2020-11-07T23:59:59.999999`` to include the whole day.
    """
    return in_instant_range(instant, instant_bound(start), instant_bound(end))


def in_whole_days(instant: Column, first_day: str, last_day: str) -> Column:
    """``instant`` falls on a UTC day from ``first_day`` to ``last_day``, both days whole.

    The bounds are read like the data and cut to their UTC day, so a bound written
    with a time of day still stands for that whole day.
    """
    day = 86_400_000_000
    start = F.timestamp_micros(F.unix_date(utc_day(instant_bound(first_day))).cast("long") * F.lit(day))
    after = F.timestamp_micros((F.unix_date(utc_day(instant_bound(last_day))).cast("long") + 1) * F.lit(day))
    return in_instant_range(instant, start, after, hi_inclusive=False)


def date_range_filter(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Keep rows whose ``col`` text denotes an instant in the closed range; rows are unchanged.

    Rows with a null ``col`` are dropped; any other text that does not parse fails
    the job rather than being skipped.
    """
    return df.where(in_closed_range(instant_or_fail(F.col(col)), start, end))


def whole_days_filter(df: DataFrame, col: str, first_day: str, last_day: str) -> DataFrame:
    """Keep rows whose instant falls on a UTC day from ``first_day`` to ``last_day``, both whole."""
    return df.where(in_whole_days(instant_or_fail(F.col(col)), first_day, last_day))
