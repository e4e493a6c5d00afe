"""Round trip: any instant written in any accepted form parses back to that instant."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.functions.timestamps import parse_instant

UTC = dt.timezone.utc
REGIONS = ["Europe/Madrid", "America/Sao_Paulo", "Asia/Kolkata", "UTC"]


def _offset_text(minutes: int, style: str) -> str:
    sign = "-" if minutes < 0 else "+"
    h, m = divmod(abs(minutes), 60)
    if style == "colon":
        return f"{sign}{h:02d}:{m:02d}"
    if style == "compact":
        return f"{sign}{h:02d}{m:02d}"
    return f"GMT{sign}{h}" if m == 0 else f"GMT{sign}{h:02d}:{m:02d}"


@st.composite
def written_instants(draw):
    """(text, expected UTC instant) pairs in every accepted form."""
    instant = draw(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))).replace(
        tzinfo=UTC
    )
    zone = draw(st.sampled_from(["none", "Z", "offset", "region", "offset+region"]))
    offset_minutes = draw(st.sampled_from([-720, -300, -180, 0, 60, 330, 345, 600, 840]))
    style = draw(st.sampled_from(["colon", "compact", "gmt"]))
    if zone in ("offset", "offset+region"):
        local = instant.astimezone(dt.timezone(dt.timedelta(minutes=offset_minutes)))
    elif zone == "region":
        region = draw(st.sampled_from(REGIONS))
        local = instant.astimezone(ZoneInfo(region))
        if local.fold or local.replace(fold=1).utcoffset() != local.utcoffset():
            # a wall-clock time that occurs twice in the region is not written without an offset
            zone, local = "Z", instant.astimezone(UTC)
    else:
        local = instant.astimezone(UTC)
    date_form = draw(st.sampled_from(["%Y-%m-%d", "%Y%m%d", "doy"]))
    date = f"{local.year:04d}-{local.timetuple().tm_yday:03d}" if date_form == "doy" else local.strftime(date_form)
    time_form = draw(st.sampled_from(["%H:%M:%S", "%H%M%S", "%H:%M", "%H%M"]))
    time = local.strftime(time_form)
    fraction = ""
    if "S" in time_form:
        digits = draw(st.sampled_from([0, 1, 3, 6, 9]))
        if digits:
            fraction = "." + f"{local.microsecond:06d}{draw(st.integers(0, 999)):03d}"[:digits]
        expected = instant.replace(microsecond=int((fraction[1:] + "000000")[:6]) if fraction else 0)
    else:
        expected = instant.replace(second=0, microsecond=0)
    text = f"{date}T{time}{fraction}"
    if zone == "Z":
        text += "Z"
    elif zone == "offset":
        text += _offset_text(offset_minutes, style)
    elif zone == "region":
        text += f"[{region}]"
    elif zone == "offset+region":
        text += _offset_text(offset_minutes, "colon") + "[Europe/Madrid]"
    return text, expected


@settings(
    max_examples=5,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(written_instants(), min_size=40, max_size=40))
def test_written_instants_parse_back(spark, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant(F.col("s")))).collect()]
    for (text, expected), micros in zip(cases, got):
        want = int((expected - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
        assert micros == want, (text, expected)
