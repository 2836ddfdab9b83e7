"""Time windows and calendar features. Timestamps are TIMESTAMP_NTZ, so the session time zone never affects results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar feature -> SQL function that extracts it from a timestamp. Weekdays start at Monday = 0.
CALENDAR_FEATURES = {
    "admit_hour": "hour",
    "admit_weekday": "weekday",
    "admit_month": "month",
}
WEEKEND_DAYS = (5, 6)
NIGHT_HOURS = (23, 0, 1, 2, 3, 4, 5, 6)

# Matches a date, optionally followed by a space or a T and the time of day.
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_MICROS_PER_HOUR = 3_600_000_000


def hours_interval(hours: float) -> Column:
    """Return an interval literal for the given number of hours."""
    return F.expr(f"INTERVAL {round(hours * _MICROS_PER_HOUR)} MICROSECONDS")


def interval_to_units(interval: Column, unit: Column) -> Column:
    """Return the number of whole units in an interval, truncated toward zero."""
    return F.call_function("div", interval, unit)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed minutes from start to end, truncated toward zero."""
    return interval_to_units(end - start, F.expr("INTERVAL 1 MINUTE"))


def time_bucket(timestamp: Column, interval: Column) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return interval_to_units(
        timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), interval
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to seconds since the Unix epoch."""
    return _epoch_micros(timestamp) / 1e6


def ntz_to_instant(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC regardless of the session time zone."""
    return F.timestamp_micros(_epoch_micros(timestamp))


def instant_to_ntz(instant: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC. This is the inverse of ``ntz_to_instant``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(instant)


def in_time_window(timestamp: Column, start: Column, end: Column) -> Column:
    """Return whether a timestamp is in the window (start, end]. A null timestamp yields false."""
    return F.coalesce((timestamp > start) & (timestamp <= end), F.lit(False))


def parse_timestamp(text: Column) -> Column:
    """The time in a text such as ``2024-03-05 14:07:00``; null for any other form and for impossible dates."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, weekday and month from an admission timestamp."""
    return {
        name: F.call_function(sql_function, timestamp)
        for name, sql_function in CALENDAR_FEATURES.items()
    }


def off_hours_flags(timestamp: Column) -> dict[str, Column]:
    """Flag timestamps that fall on a weekend or at night, when ward staffing is lower."""
    return {
        "is_weekend": F.weekday(timestamp).isin(*WEEKEND_DAYS),
        "is_night": F.hour(timestamp).isin(*NIGHT_HOURS),
    }


def _epoch_micros(timestamp: Column) -> Column:
    return interval_to_units(timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))
