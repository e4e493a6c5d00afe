"""Publication instants from mixed date-time text, as JVM-side column expressions.

Placements arrive with their publication time written in many forms. All of them
denote one UTC instant:

* a date: ``yyyy-MM-dd``, ``yyyyMMdd`` or day of year ``yyyy-DDD``;
* optionally ``T`` and a time: ``HH:mm``, ``HHmm``, ``HH:mm:ss`` or ``HHmmss``,
  with a fraction of 1 to 9 digits (cut to microseconds);
* optionally a zone: ``Z``, ``±HH:mm``, ``±HHmm``, ``GMT±H`` or ``GMT±HH:mm``;
* optionally a region in brackets, such as ``[Europe/Madrid]``.

A time without a zone is UTC; a time with only a region uses the region's rules;
when both an offset and a region are given the offset decides. A bare date is
00:00 UTC and any zone written after it is ignored. Any other non-null text fails
the job, because a wrong instant would silently move placements in or out of a
report range.

How: text in the common ISO shape (about nine rows in ten) is checked with one
regular expression and read by Spark's native cast, with ``Z`` appended when no
zone is written. Any other text goes through a chain: one anchored regular
expression checks the full grammar and rewrites the text into a canonical
``<date>T<HH:mm:ss[.f]><zone>`` form, a few small rewrites fill in defaults
(seconds, midnight, UTC) and normalise the zone, and one strict date-time parse
reads the result. Each branch uses every step once, so the expression stays small
inside whole-stage code generation, no work is repeated per row, and the result
never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text forms, as one anchored Java regular expression.
# Groups: 1 date; 2-4 time with colons; 5-7 time without colons; 8 fraction;
# 9 zone; 10 region.
INSTANT_PATTERN = (
    r"^(\d{8}|\d{4}-\d{2}-\d{2}|\d{4}-\d{3})"
    r"(?:T(?:(\d{2}):(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})(\d{2})?)(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}:?\d{2}|GMT[+-]\d{1,2}(?::\d{2})?)?"
    r"(?:\[([A-Za-z][A-Za-z0-9_+\-]*(?:/[A-Za-z0-9_+\-]+)*)\])?$"
)

# Text that matched the grammar is marked with a leading U+0001 and laid out as
# "<date>T<HH>:<mm>:<ss><fraction>|<zone>|<region>"; text that did not match keeps
# no marker, and the final parse requires the marker, so it can never be read.
_MARK = "\u0001"
_CANONICAL = _MARK + "$1T$2$5:$3$6:$4$7$8|$9|$10"

# Rewrites applied in order to the canonical text: (pattern, replacement).
_REWRITES = (
    # compact date 20201106 -> 2020-11-06
    (r"^\x01(\d{4})(\d{2})(\d{2})T", _MARK + "$1-$2-$3T"),
    # bare date: midnight UTC, any zone or region after it ignored
    (r"T::\|.*$", "T00:00:00Z"),
    # time without seconds
    (r"(T\d{2}:\d{2}):(?=[.|])", "$1:00"),
    # GMT+1 -> GMT+01 (one capture group, so "$10" is group 1 then a zero)
    (r"\|GMT([+-])(?=\d[:|])", "|GMT$10"),
    # GMT+01 -> +01:00
    (r"\|GMT([+-]\d{2})\|", "|$1:00|"),
    # GMT+01:00 -> +01:00
    (r"\|GMT", "|"),
    # +0100 -> +01:00
    (r"\|([+-]\d{2})(\d{2})\|", "|$1:$2|"),
    # an offset decides over a region
    (r"\|([^|]+)\|[^|]*$", "$1"),
    # only a region
    (r"\|\|(.+)$", "$1"),
    # no zone at all: UTC
    (r"\|\|$", "Z"),
)

# Strict parse of the canonical text: marker, date (calendar or day of year),
# time, optional fraction, then an offset or a region.
_CANONICAL_FORMAT = "'\u0001'yyyy-[MM-dd][DDD]'T'HH:mm:ss[.SSSSSSSSS][XXX][VV]"

_MICROS_PER_DAY = 86_400_000_000


# The common ISO shape: date, optionally T and a full time with an optional
# fraction and an optional Z, +HH:mm or +HHmm offset (which may be followed by a
# region, ignored since the offset decides). Most rows have it and take a fast
# path through Spark's native cast; only the other forms pay for the rewrite chain.
ISO_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?"
    r"(?:(?:Z|[+-]\d{2}:?\d{2})(?:\[[A-Za-z][A-Za-z0-9_+\-]*(?:/[A-Za-z0-9_+\-]+)*\])?)?)?$"
)


def _iso_instant(text: Column) -> Column:
    """Instant of text already known to have the ISO shape, by Spark's native cast.

    The cast reads the offset itself; a region after an offset is cut off, text
    without a zone is given an explicit ``Z`` (a bare date also ``T00:00:00``), so
    the session time zone never applies.
    """
    body = F.substring_index(text, "[", 1)
    n = F.length(body)
    has_zone = (F.substring(body, -1, 1) == "Z") | (
        (n >= 24) & (F.substring(body, -5, 1).isin("+", "-") | F.substring(body, -6, 1).isin("+", "-"))
    )
    explicit = (
        F.when(n == 10, F.concat(body, F.lit("T00:00:00Z")))
        .when(has_zone, body)
        .otherwise(F.concat(body, F.lit("Z")))
    )
    return explicit.try_cast("timestamp")


def _general_instant(text: Column) -> Column:
    """Instant of any accepted text: rewrite to canonical form, then one strict parse."""
    canonical = F.regexp_replace(text, INSTANT_PATTERN, _CANONICAL)
    for pattern, replacement in _REWRITES:
        canonical = F.regexp_replace(canonical, pattern, replacement)
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))


def parse_instant(text: Column) -> Column:
    """UTC instant (TIMESTAMP) of ``text``; null for null or unaccepted text.

    Use :func:`instant_or_fail` where unaccepted text must stop the job.
    """
    return F.when(text.rlike(ISO_PATTERN), _iso_instant(text)).otherwise(_general_instant(text))


def instant_or_fail(text: Column, what: str = "publication instant") -> Column:
    """Like :func:`parse_instant`, but a non-null text that does not parse fails the job."""
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text)).cast("timestamp")
    return F.coalesce(parse_instant(text), F.when(text.isNotNull(), failure))


def instant_bound(text: str) -> Column:
    """A range bound given as text in the data's forms; Catalyst folds it to a constant."""
    return instant_or_fail(F.lit(text), "range bound")


def in_instant_range(instant: Column, lo: Column, hi: Column, hi_inclusive: bool = True) -> Column:
    """``lo <= instant <= hi`` (or ``< hi``), with ``instant`` referenced only once.

    A range test written as two comparisons would carry the whole parse twice into
    a pushed-down filter; comparing the distance from the centre of the range keeps
    one reference. ``lo`` and ``hi`` are constant bounds (see :func:`instant_bound`).
    """
    lo_us = F.unix_micros(lo)
    hi_us = F.unix_micros(hi) - F.lit(0 if hi_inclusive else 1)
    centred = F.unix_micros(instant) * 2 - (lo_us + hi_us)
    return F.abs(centred) <= hi_us - lo_us


def utc_day(instant: Column) -> Column:
    """The UTC calendar day (DATE) of an instant, whatever the session time zone."""
    return F.date_from_unix_date(whole_periods(instant, _MICROS_PER_DAY).cast("int"))


# Days added before dividing, so that every instant from year 1 on is positive: integer
# division then rounds down, and no digit is lost as it would be in a double.
_SHIFT_DAYS = 800_000


def whole_periods(instant: Column, micros: int) -> Column:
    """Whole periods (a day, or a part that divides it) from 1970 to ``instant``, rounded down."""
    shift = _SHIFT_DAYS * _MICROS_PER_DAY
    return F.call_function("div", F.unix_micros(instant) + F.lit(shift), F.lit(micros)) - F.lit(shift // micros)
