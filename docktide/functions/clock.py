"""Wall-clock timestamp expressions that are independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert ``timestamp_ntz`` values to the session time zone, which
shifts timestamps that fall in a daylight saving time (DST) transition. This module avoids those functions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept a bare year, a time zone suffix or the year 0.
TRIP_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
WEATHER_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def parse_time(text: Column, pattern: str = TRIP_TIME_PATTERN) -> Column:
    """Parse a timestamp, returning null if the text does not match ``pattern`` or is not a valid date and time."""
    return F.when(text.cast("string").rlike(pattern), text.try_cast("timestamp_ntz"))


def time_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in minutes, with sub-second precision."""
    microseconds = F.rint((end - start).cast("decimal(18, 6)").cast("double") * 1e6)
    return microseconds / 6e7


def whole_hours_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval hour").cast("long")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    return timestamp + F.expr("INTERVAL 1 HOUR") * hours


def combine_date_and_hour(date: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after midnight on ``date``."""
    return add_hours(date.cast("timestamp_ntz"), hour)


def floor_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return combine_date_and_hour(timestamp.cast("date"), F.hour(timestamp))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_key(timestamp: Column) -> Column:
    """Format the month as ``yyyyMM``."""
    date = timestamp.cast("date")
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def parse_month_key(key: Column) -> Column:
    """Parse a ``yyyyMM`` key into the first day of that month."""
    return F.make_date(
        F.substring(key, 1, 4).cast("int"), F.substring(key, 5, 2).cast("int"), F.lit(1)
    )
