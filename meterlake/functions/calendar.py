"""Calendar features and period flags as column expressions.

Weekday numbering is Monday = 0 (Spark's ``weekday``; ``dayofweek`` would
give Monday = 2).  Ranges that cross midnight are an OR of two bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LUNCH_HOURS = (12, 14)            # library lunch window, inclusive
CAFETERIA_LUNCH_HOURS = (11, 14)  # cafeteria variant
NIGHT_FROM, NIGHT_TO = 18, 6      # night: hour >= 18 or < 6
SLEEP_FROM, SLEEP_TO = 23, 6      # sleep: hour >= 23 or < 6
SUNRISE, SUNSET = 7, 18           # dark: hour < sunrise or >= sunset


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts) -> Column:
    return F.hour(_c(ts))


def weekday_of(ts) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    return (weekday_of(ts) >= 5).cast("int")


def is_lunch(ts, hours: tuple[int, int] = LUNCH_HOURS) -> Column:
    """Weekday and hour within ``hours`` (inclusive)."""
    return ((weekday_of(ts) < 5) & hour_of(ts).between(hours[0], hours[1])).cast("int")


def in_wrapped_range(hour: Column, start: int, end: int) -> Column:
    """hour >= start or hour < end, for ranges that cross midnight."""
    return ((hour >= start) | (hour < end)).cast("int")


def is_night(ts) -> Column:
    return in_wrapped_range(hour_of(ts), NIGHT_FROM, NIGHT_TO)


def is_sleep(ts) -> Column:
    return in_wrapped_range(hour_of(ts), SLEEP_FROM, SLEEP_TO)


def is_dark(ts, sunrise: int = SUNRISE, sunset: int = SUNSET) -> Column:
    h = hour_of(ts)
    return ((h < sunrise) | (h >= sunset)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def with_period_flags(df, ts: str = "ts", lunch_hours: tuple[int, int] = LUNCH_HOURS,
                      sunrise: int = SUNRISE, sunset: int = SUNSET):
    """Add hour, weekday, is_weekend, is_lunch, is_night, is_sleep, is_dark."""
    return df.withColumns({
        "hour": hour_of(ts),
        "weekday": weekday_of(ts),
        "is_weekend": is_weekend(ts),
        "is_lunch": is_lunch(ts, lunch_hours),
        "is_night": is_night(ts),
        "is_sleep": is_sleep(ts),
        "is_dark": is_dark(ts, sunrise, sunset),
    })
