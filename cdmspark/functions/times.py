"""Parsing of the compact and 12-hour time stamps found in the extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITE_SPACE, col_of, strip_ws

# Open bounds of a validity period.
OPEN_START = _dt.date(1900, 1, 1)
OPEN_END = _dt.date(2099, 12, 31)

# A text of which ``#000000`` marks the end. The digits that it lacks are taken from behind the mark.
_END = rf"(?:{WHITE_SPACE}*#(?=000000$))"
_TIMES = (rf"^{WHITE_SPACE}*(?:([0-9]{{4}})([0-9]{{2}})([0-9]{{2}}){_END}?([0-9]{{2}})([0-9]{{2}}){_END}?([0-9]{{2}})"
          rf"|([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}}) ([0-9]{{2}}):([0-9]{{2}})(?::|{_END})([0-9]{{2}}))"
          rf"(?:{_END}?0*)$")
_DIGITS8 = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def parse_compact_time(c: Column | str) -> Column:
    """Parse a time stamp into ``timestamp_ntz``; anything unusable gives null.

    Accepted, after removing surrounding white space: ``yyyyMMdd`` (midnight), ``yyyyMMddHHmm``,
    ``yyyyMMddHHmmss``, ``yyyy-MM-dd HH:mm`` and ``yyyy-MM-dd HH:mm:ss``. The value must name a real
    calendar time, so hour 90 or 30 February give null. A 12-digit value is never read with a seconds
    field. One regular expression writes the parts apart, and the cast checks the calendar: that is
    little code, so Spark compiles stages that parse many columns, filters included.
    """
    marked = F.concat(col_of(c), F.lit("#000000"))
    return F.regexp_replace(marked, _TIMES, "$1$7-$2$8-$3$9 $4$10:$5$11:$6$12").try_cast("timestamp_ntz")


def parse_compact_date(c: Column | str) -> Column:
    """The calendar date of :func:`parse_compact_time`."""
    return F.to_date(parse_compact_time(c))


def parse_split_time(day: Column | str, clock: Column | str) -> Column:
    """A date column and a time-of-day column (``HHmm`` or ``HHmmss``, surrounding white space
    allowed) as one ``timestamp_ntz``; null unless both are valid."""
    clock = strip_ws(col_of(clock))
    date = F.date_format(parse_compact_date(day), "yyyyMMdd")
    return parse_compact_time(F.when(clock.rlike("^([0-9]{4}|[0-9]{6})$"), F.concat(date, clock)))


def parse_day(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text (surrounding white space allowed) as a date, else null."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(_DIGITS8), F.regexp_replace(s, _DIGITS8, "$1-$2-$3")).try_cast("date")


def midnight(d: Column | str) -> Column:
    """A date as a ``timestamp_ntz`` at midnight."""
    return F.to_timestamp_ntz(col_of(d))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 on the clock that ``ts`` was read from, in any session time zone."""
    ts = col_of(ts)
    seconds = (F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("long") + F.hour(ts) * 3_600
               + F.minute(ts) * 60)
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def null_far_future(ts: Column | str, first_bad_year: int = 2999) -> Column:
    """Sentinel ends such as 2999-12-31 mean "still open": turn them into null."""
    ts = col_of(ts)
    return F.when(F.year(ts) < first_bad_year, ts)


def open_start(d: Column | str) -> Column:
    return F.coalesce(col_of(d), F.lit(OPEN_START))


def open_end(d: Column | str) -> Column:
    """Missing or past-2099 end bounds become 2099-12-31."""
    d = col_of(d)
    return F.when(d.isNull() | (d > F.lit(OPEN_END)), F.lit(OPEN_END)).otherwise(d)


def parse_meridiem_time(c: Column | str) -> Column:
    """Parse 12-hour stamps marked 오전/오후 or AM/PM, before or after the clock time.

    Examples: ``2021-03-04 오후 1:05:00``, ``2021-03-04 1:05:00 PM``, ``2021/03/04 AM 09:15``.
    Noon is 12 PM and midnight 12 AM. Returns ``timestamp_ntz`` or null.
    """
    s = strip_ws(col_of(c))
    marker = F.regexp_extract(s, r"(오전|오후|AM|PM|am|pm)", 1)
    pm = marker.isin("오후", "PM", "pm")
    am = marker.isin("오전", "AM", "am")
    parts = F.regexp_extract_all(
        s, F.lit(r"([0-9]+)"), F.lit(1)
    )
    y = F.get(parts, 0).cast("int")
    mo = F.get(parts, 1).cast("int")
    dd = F.get(parts, 2).cast("int")
    h12 = F.get(parts, 3).cast("int")
    mi = F.coalesce(F.get(parts, 4).cast("int"), F.lit(0))
    se = F.coalesce(F.get(parts, 5).cast("int"), F.lit(0))
    hour = F.when(pm & (h12 < 12), h12 + 12).when(am & (h12 == 12), F.lit(0)).otherwise(h12)
    ok = (
        (am | pm)
        & (F.size(parts) >= 5)
        & (F.size(parts) <= 6)
        & (F.length(F.get(parts, 0)) == 4)
        & h12.between(1, 12)
        & (se < 60)
    )
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, dd, hour, mi, se))


def month_of(ts: Column | str) -> Column:
    """``yyyy-MM`` period text of a time."""
    return F.date_format(col_of(ts), "yyyy-MM")


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Date, clock time, year, month, day and month period of a time."""
    ts = col_of(ts)
    return {
        "date": F.to_date(ts),
        "time": F.date_format(ts, "HH:mm:ss"),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "period": month_of(ts),
    }
