"""Date and time helpers: archive-day labels, UTC midnights, ISO weeks, ISO-8601 text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' or space, hh:mm:ss, optional fraction, optional 'Z'
# or a +hh:mm / +hhmm / +hh offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_ZONE_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def label_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by zero-padded year, month and day labels."""
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def utc_midnight(date: Column) -> Column:
    """Midnight UTC of a date as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(86400))


def day_labels(date: Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day labels of a date."""
    return (
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_week_keys(date: Column) -> tuple[Column, Column]:
    """ISO-8601 week-based year (four digits) and two-digit ISO week of a date."""
    week_year = F.lpad(F.extract(F.lit("YEAROFWEEK"), date).cast("string"), 4, "0")
    week = F.lpad(F.weekofyear(date).cast("string"), 2, "0")
    return week_year, week


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; text without a zone is read as UTC; bad text is null."""
    has_zone = text.rlike(_ZONE_PATTERN)
    normalized = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def resolve_date(value: str | _dt.date | None, lookback_days: int = 0) -> _dt.date:
    """A job's target date: the value given, else today's UTC date less ``lookback_days``."""
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).date() - _dt.timedelta(days=lookback_days)
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_labels(d: _dt.date) -> tuple[str, str, str]:
    """Zero-padded (year, month, day) labels of a Python date."""
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"


def end_of_day(d: _dt.date) -> _dt.datetime:
    """The last microsecond of a UTC day, for inclusive ``time <= day`` cuts."""
    return _dt.datetime(d.year, d.month, d.day, 23, 59, 59, 999999, tzinfo=_dt.timezone.utc)
