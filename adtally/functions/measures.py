"""Typing and presentation of report measures, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 64-bit integer as the reports accept it: an optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"

# A decimal number: digits, perhaps a fraction and an exponent; no padding, suffix or NaN.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def round_half_up(value: Column, scale: int = 1) -> Column:
    """Round a double half away from zero, judging ties on its shortest decimal text.

    The double is read through its decimal text, so 0.25 gives 0.3 and 3456.05
    gives 3456.1 although the nearest binary value lies just below the tie, while
    3.4499999999999997 still gives 3.4. Past 1e15 a double carries no digit below
    the first decimal, so it is returned as it is. Adding 0.0 turns a negative
    zero into 0.0.
    """
    exact = value.cast("string").cast("decimal(38,18)")
    rounded = F.when(F.abs(value) < F.lit(1e15), F.round(exact, scale).cast("double")).otherwise(value)
    return rounded + F.lit(0.0)


def measure_text(value: Column, scale: int = 1) -> Column:
    """Report text of a rounded measure: fixed point, one digit per decimal, no exponent.

    Null stays null, so a CSV writer prints an empty field rather than a letter.
    """
    rounded = round_half_up(value, scale)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{scale}f", rounded))


def parse_long(text: Column) -> Column:
    """Text as a 64-bit integer; null if it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Text as a double; null if it is not a decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def long_or_fail(text: Column, what: str) -> Column:
    """Text as a 64-bit integer; any non-null text that is not one fails the job."""
    failure = F.raise_error(F.concat(F.lit(f"bad {what}: "), text)).cast("bigint")
    return F.coalesce(parse_long(text), F.when(text.isNotNull(), failure))


def double_or_fail(text: Column, what: str) -> Column:
    """Text as a double (``200``, ``2.5``, ``2.51``); text that is not a number fails the job."""
    failure = F.raise_error(F.concat(F.lit(f"bad {what}: "), text)).cast("double")
    return F.coalesce(parse_double(text), F.when(text.isNotNull(), failure))


def is_valid_long(text: Column) -> Column:
    """True when ``text`` would type as a 64-bit integer under :func:`long_or_fail`."""
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))
