"""Expressions over *hour arrays*: a day's 24 hourly values in order, with nulls for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    when,
)

HOURS_PER_DAY = 24
# Labels for the 24 elements: demand uses hour ending (1-24), weather uses clock hour (0-23).
HOURS_ENDING = range(1, HOURS_PER_DAY + 1)
CLOCK_HOURS = range(HOURS_PER_DAY)


def hour_mask(hour_expr: str) -> Column:
    """Aggregate a day's distinct hours into a bitmask; the SQL expression `hour_expr` gives each row's bit index."""
    return expr(f"bit_or(shiftleft(1, {hour_expr}))")


def hours_or_blank(hours: str) -> Column:
    """Return the hour array, or 24 nulls if it is null, as for an unmatched day in an outer join."""
    return coalesce(hours, array_repeat(lit(None).cast("double"), HOURS_PER_DAY))


def known_hours(hours: str) -> Column:
    return array_size(array_compact(hours))


def last_non_null_index(hours: str) -> Column:
    """Return the index of the last non-null element, or null if there is none."""
    return array_max(
        transform(hours, lambda value, index: when(value.isNotNull(), index))
    )


def hours_mean(hours: str, includes_max: bool = False) -> Column:
    """Return the mean of the non-null values; `includes_max` counts the maximum twice to match legacy features."""
    total = expr(
        f"aggregate({hours}, 0D, (total, value) -> total + coalesce(value, 0D))"
    )
    count = known_hours(hours)
    min_value = array_min(hours)
    max_value = array_max(hours)
    mean = (
        (total + max_value) / (count + 1) if includes_max else try_divide(total, count)
    )
    # Clamp to [min, max]: floating-point error could push the mean of a constant day just outside that range.
    return least(greatest(mean, min_value), max_value)


def hours_statistics(prefix: str, mean_includes_max: bool = False) -> dict[str, Column]:
    """Compute the `<prefix>_max`, `_mean` and `_min` columns from the `<prefix>_hours` array."""
    hours = f"{prefix}_hours"
    return {
        f"{prefix}_max": array_max(hours),
        f"{prefix}_mean": hours_mean(hours, mean_includes_max),
        f"{prefix}_min": array_min(hours),
    }


def hour_columns(prefix: str, labels: range) -> dict[str, Column]:
    """Expand the `<prefix>_hours` array into 24 columns named `<prefix>_<label>`."""
    return {
        f"{prefix}_{label}": expr(f"get({prefix}_hours, {index})")
        for index, label in enumerate(labels)
    }
