"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d?-\d\d?\z"
_SLASHED_DATE = rf"\A(\d\d)/(\d\d)/({_YEAR})\z"
_SLASHED_TIME = rf"\A(\d\d?)/(\d\d?)/({_YEAR})(?= \d\d?:\d\d?:\d\d?\z)"


def parse_date(text: Column, day_first: bool = True) -> Column:
    """Parse ``31/01/2024`` or ``2024-1-31``. Return null for other formats and invalid dates."""
    iso = F.when(text.rlike(_ISO_DATE), text).otherwise(
        _to_iso_date_order(text, _SLASHED_DATE, day_first)
    )
    return iso.try_cast("date")


def parse_timestamp(text: Column, day_first: bool = True) -> Column:
    """Parse ``31/01/2024 17:05:00``, with optional leading zeros. Return null if invalid."""
    return _to_iso_date_order(text, _SLASHED_TIME, day_first).try_cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return F.lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    microseconds = (end - start).cast("decimal(20,6)") * 1_000_000
    return microseconds.cast("double") / 3.6e9


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``moment``."""
    elapsed = seconds_between(timestamp(datetime.min), moment)
    return F.floor(elapsed / width.total_seconds())


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def _to_iso_date_order(text: Column, pattern: str, day_first: bool) -> Column:
    """Rewrite a slash-separated date in ISO order. Return null if ``pattern`` does not match."""
    iso = F.regexp_replace(text, pattern, "$3-$2-$1" if day_first else "$3-$1-$2")
    return F.when(text.rlike(pattern), iso)
