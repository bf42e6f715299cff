"""Wall-clock date and time arithmetic.

Arithmetic uses `timestamp_ntz` throughout, with no intermediate time-zone-aware values, so results do not depend
on the session time zone. Demand is metered by *hour ending*: hour 24 ends at the next midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    extract,
    hour,
    lit,
    minute,
    month,
    timestamp_add,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_micros,
    weekday,
    when,
)

# Default run date. Jobs never read the system clock.
DEFAULT_AS_OF = dt.date(2025, 7, 15)
HISTORY_YEARS = 3

EPOCH = dt.datetime(1970, 1, 1)


def recent_years(as_of: dt.date, n_years: int = HISTORY_YEARS) -> range:
    """Return the last `n_years` calendar years, up to and including the year of `as_of`."""
    return range(as_of.year - n_years + 1, as_of.year + 1)


def in_years(date_col: Column, years: range) -> Column:
    """Check whether a date falls in `years`, using a range predicate that can be pushed down to Parquet scans."""
    return date_col.between(dt.date(years[0], 1, 1), dt.date(years[-1], 12, 31))


def timestamp_ntz_literal(ts: dt.datetime) -> Column:
    """Build a `timestamp_ntz` literal; `F.lit` alone would interpret `ts` in the system time zone."""
    return lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def add_hours(ts: Column | str, hours: Column | str) -> Column:
    return timestamp_add("HOUR", hours, ts)


def hour_end(date_col: str = "delivery_date", hour_col: str = "hour_ending") -> Column:
    """Return the timestamp `hour_col` hours after the start of `date_col`."""
    return add_hours(col(date_col).cast("timestamp_ntz"), hour_col)


def hour_ending(ts: Column | str, midnight_hour: int = 24) -> Column:
    """Return the hour-ending number for `ts`, mapping midnight to `midnight_hour`."""
    return when(hour(ts) == 0, midnight_hour).otherwise(hour(ts))


def is_on_the_hour(ts: str) -> Column:
    return (minute(ts) == 0) & (extract(lit("SECOND"), ts) == 0)


def day_start_hour(date_col: Column | str = "delivery_date") -> Column:
    """Return the start of the day in hours since the Unix epoch, the integer time axis used by grids and models."""
    return unix_date(date_col).cast("bigint") * 24


def epoch_hour(ts: str) -> Column:
    """Convert `ts` to whole hours since the Unix epoch."""
    return day_start_hour(to_date(ts)) + hour(ts)


def from_epoch_hour(hours: Column | str) -> Column:
    return add_hours(timestamp_ntz_literal(EPOCH), hours)


def from_unix_seconds(seconds: Column | str) -> Column:
    """Convert Unix seconds to a `timestamp_ntz` in UTC."""
    return timestamp_add("SECOND", seconds, timestamp_ntz_literal(EPOCH))


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), timestamp_ntz_literal(EPOCH))


def from_utc_ntz(ts: str) -> Column:
    """Convert a `timestamp_ntz` in UTC to a time-zone-aware timestamp, the only type that watermarks accept."""
    seconds = (col(ts) - timestamp_ntz_literal(EPOCH)).cast("decimal(18, 6)")
    return timestamp_seconds(seconds)


def calendar_features(date_col: str) -> dict[str, Column]:
    """Extract the month, weekday (Monday is 0) and day of month from a date or timestamp."""
    return {
        "month": month(date_col),
        "weekday": weekday(date_col),
        "day_of_month": dayofmonth(date_col),
    }
