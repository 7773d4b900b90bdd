"""Event-time text and partition values.

Payload times are text ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of
a second, in UTC. Anything else (NULL, empty, ``10:010:00``) has no event
time, so a partition value derived from it is NULL rather than an error.
Sessions run in UTC (``changeflow.session.ensure_utc``), so the parsed
timestamp and every formatted value are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text layout: seconds with up to nine optional fraction digits.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c: str | Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Parse event-time text to a timestamp; NULL when it does not match."""
    text = _col(c)
    if pattern == EVENT_TIME_PATTERN:
        text = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"), text)
    return F.try_to_timestamp(text, F.lit(pattern))


def format_partition(ts: Column, fmt: str) -> Column:
    """A string partition value of a timestamp in a date pattern."""
    return F.date_format(ts, fmt)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with the fraction kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
