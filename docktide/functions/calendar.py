"""Calendar features derived from wall-clock timestamps. Weeks start on Monday, which is day 0."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")


def day_of_week(timestamp: Column) -> Column:
    return F.weekday(timestamp.cast("date"))


def day_name(day: Column) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), day)


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 otherwise (including null)."""
    return F.when(day >= SATURDAY, 1).otherwise(0)


def day_type(timestamp: Column) -> Column:
    """Classify a timestamp as ``weekend`` or ``weekday``."""
    return F.when(day_of_week(timestamp) >= SATURDAY, "weekend").otherwise("weekday")


def cyclical_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that the end of the cycle is adjacent to its start."""
    angle = value * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)


def cyclical_encodings(hour: Column, day: Column) -> dict[str, Column]:
    """Return the sine and cosine encodings of hour of day and day of week, keyed by column name."""
    hour_sin, hour_cos = cyclical_encode(hour, 24)
    day_sin, day_cos = cyclical_encode(day, 7)
    return {
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "day_sin": day_sin,
        "day_cos": day_cos,
    }


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return all calendar columns of a panel, keyed by column name."""
    hour = F.hour(timestamp)
    day = day_of_week(timestamp)
    columns = {
        "date": timestamp.cast("date"),
        "hour": hour,
        "day_of_week": day,
        "is_weekend": weekend_flag(day),
    }
    return columns | cyclical_encodings(hour, day)
