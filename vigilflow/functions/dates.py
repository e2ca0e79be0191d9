"""Date readings of the free-text event date and of arrival timestamps.

Two readings exist on purpose. The regulator deadline uses a strict reading of
the first ten characters; the monthly trend uses a lenient reading that accepts
month-only dates and trailing times. Both are explicit patterns, so they do not
depend on the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilflow.functions.text import strip_ws

_STRICT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The date part of a lenient event date: yyyy, yyyy-M or yyyy-M-d, then 'T', a space or the end.
_LENIENT_HEAD = r"^([0-9]{4}(?:-[0-9]{1,2}){0,2})(?:[T ]|$)"
_MICROS_PER_DAY = 86_400_000_000


def deadline_base_date(event_date: Column) -> Column:
    """The event date as read for the regulator deadline, or null.

    The first ten characters must be a real calendar date written yyyy-M-d
    (one- or two-digit month and day) with nothing else.
    """
    head = F.substring(event_date, 1, 10)
    return F.when(head.rlike(_STRICT), head.try_cast("date"))


def lenient_month_start(event_date: Column) -> Column:
    """First day of the event's month under the lenient reading, or null.

    After trimming whitespace, accepts yyyy, yyyy-M or yyyy-M-d (a missing part
    means 1), optionally followed by 'T' or a space and any text. The full date
    must exist, so 2023-02-30 has no month.
    """
    # One chain, each step used once: conditional branches would evaluate a
    # shared regex again. A cast reads missing months and days as 1.
    head = F.nullif(F.regexp_extract(strip_ws(event_date), _LENIENT_HEAD, 1), F.lit(""))
    return F.trunc(head.try_cast("date"), "month")


def month_of(date: Column) -> Column:
    """``yyyy-MM`` of a date column."""
    return F.date_format(date, "yyyy-MM")


def year_month(event_date: Column) -> Column:
    """``yyyy-MM`` of the event date under the lenient reading, or null."""
    return month_of(lenient_month_start(event_date))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return month_of(utc_date(ts))
