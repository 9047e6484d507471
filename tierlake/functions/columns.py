"""Column expressions that do not depend on the session time zone.

Document dates arrive as text in UTC.  Parsing uses a zone-offset pattern and
calendar math uses epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted document time text: ISO-8601 date and time separated by 'T' or a
# space, an optional fraction of up to six digits, and a literal 'Z'.
ISO_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
_PARSE_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]X"

MICROS_PER_DAY = 86_400_000_000

# Version time given to a document that has neither an update nor a creation time.
UNDATED_VERSION = _dt.datetime(1901, 1, 1, tzinfo=_dt.timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; any other text, '' included, gives NULL."""
    t = _col(text)
    return F.when(
        t.rlike(ISO_UTC_TEXT),
        F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit(_PARSE_PATTERN)),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_timestamp_literal(value) -> Column | None:
    """A timestamp literal from a date, a datetime or ISO text, read as UTC.

    ``None`` stays ``None`` (an open bound).  A date, or text holding only a
    date, means 00:00:00 of that day.
    """
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        text = value.strip().replace("T", " ").rstrip("Z")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def closed_range(ts: Column | str, start=None, end=None) -> Column:
    """``start <= ts <= end`` with ``None`` as an open bound; NULL times are outside."""
    t = _col(ts)
    cond = t.isNotNull()
    lo, hi = utc_timestamp_literal(start), utc_timestamp_literal(end)
    if lo is not None:
        cond = cond & (t >= lo)
    if hi is not None:
        cond = cond & (t <= hi)
    return cond


def version_time(updated: Column | str = "updated_at_date",
                 created: Column | str = "created_at_date") -> Column:
    """Version of a document row: update time, else creation time, else 1901-01-01."""
    return F.coalesce(_col(updated), _col(created), utc_timestamp_literal(UNDATED_VERSION))


def display_text(description: Column | str = "translations_description",
                 title: Column | str = "translations_title") -> Column:
    """The description, or the title when the description is NULL or ''; no trimming."""
    d = _col(description)
    return F.when(d.isNull() | (d == F.lit("")), _col(title)).otherwise(d)


def dollars(cents: Column | str) -> Column:
    """Integer cents as a double number of dollars."""
    return _col(cents).cast("double") / F.lit(100.0)
