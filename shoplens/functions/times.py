"""Parsing of the shop's zone-less ISO-8601 time text.

The exports hold times as text such as ``2026-07-01T10:00:00``. Some rows
carry other layouts (``07/01/2026 10:00``, ``yyyy/MM/dd``), words, empty text
or impossible dates. Only text of the ISO layout is a time; everything else
reads as null and never raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then T or a space and HH:mm:ss, with an optional fraction.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# The same, where the time of day may also be left out.
DATE_OR_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, date_only_ok: bool = True) -> Column:
    """Text to TIMESTAMP_NTZ, null unless the text has the ISO layout and names a real instant.

    ``date_only_ok`` also accepts a bare ``yyyy-MM-dd`` (midnight).
    """
    c = _col(c)
    pattern = DATE_OR_DATETIME_PATTERN if date_only_ok else DATETIME_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def in_days(c: Column | str, first: str | None = None, last: str | None = None) -> Column:
    """True for every time text of the days ``first`` to ``last`` (``yyyy-MM-dd``, both included).

    It compares plain text, so that Parquet can skip row groups by it. Text that is no time can pass as well.
    """
    c, inside = _col(c), F.lit(True)
    if first is not None:
        inside = inside & (c >= first)
    if last is not None:
        # "~" sorts after everything that can follow the day.
        inside = inside & (c <= last + "~")
    return inside


def month_of(ts: Column | str) -> Column:
    """``yyyy-MM`` of a parsed time; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a parsed time; null stays null."""
    return F.date_format(_col(ts), "yyyyMMdd")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a zone-less time, read as UTC."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH), _col(ts))


def as_event_time(ts: Column | str) -> Column:
    """A zone-less time as a TIMESTAMP on the UTC axis, independent of the session zone.

    Event-time watermarks need TIMESTAMP rather than TIMESTAMP_NTZ.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts)))


def iso_text(ts: Column | str) -> Column:
    """A parsed time written back as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")
