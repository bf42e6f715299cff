"""Time series operators: gap filling, forecast horizon numbering and latest-record deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    when,
)


def interpolate_linear(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Sequence[str],
    until: int | None = None,
) -> DataFrame:
    """Linearly interpolate each measure onto a dense grid. Rows must be unique by `keys` and integer `position_col`.

    The grid runs from a key's first point to `until`, or to its last point by default. Gaps are interpolated
    between the nearest non-null values; leading nulls stay null and trailing nulls are forward-filled.
    `n_filled` counts the imputed measures in each row.

    Both neighbours come from one pass over one sort, and each row is then exploded up to the next row's position,
    so the grid is never shuffled or joined.
    """
    position_window = Window.partitionBy(*keys).orderBy(position_col)
    running_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    grid_end = col(position_col) if until is None else lit(until)
    neighbours = {
        "stretch_end": coalesce(lead(position_col).over(position_window) - 1, grid_end)
    }
    for name in measures:
        observation_sql = f"if({name} IS NULL, NULL, named_struct('at', {position_col}, 'value', {name}))"
        neighbours[f"{name}_before"] = expr(
            f"last({observation_sql}) IGNORE NULLS"
        ).over(running_window)
        neighbours[f"{name}_after"] = expr(
            f"lead({observation_sql}) IGNORE NULLS"
        ).over(position_window)
    n_filled = sum(
        when(col(f"{name}_before.at") < col(position_col), 1).otherwise(0)
        for name in measures
    )
    return (
        df.withColumns(neighbours)
        .withColumn(position_col, explode(sequence(position_col, "stretch_end")))
        .withColumns(
            {name: _interpolate_measure(name, col(position_col)) for name in measures}
        )
        .withColumn("n_filled", n_filled)
        .drop(*neighbours)
    )


def _interpolate_measure(measure: str, position: Column) -> Column:
    before = col(f"{measure}_before")
    after = col(f"{measure}_after")
    delta = (
        (after["value"] - before["value"])
        * (position - before["at"])
        / (after["at"] - before["at"])
    )
    return before["value"] + coalesce(delta, lit(0.0))


def fill_missing_dates(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a row of nulls for every date missing between a key's first and last `date_col`."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    value_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    return (
        daily_df.withColumn(
            "n_missing", coalesce(datediff(next_date, date_col) - 1, lit(0))
        )
        .withColumn("offset", explode(sequence(lit(0), "n_missing")))
        .select(
            *keys,
            date_add(date_col, "offset").alias(date_col),
            *(when(col("offset") == 0, col(name)).alias(name) for name in value_cols),
        )
    )


def with_horizon_step(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add `step`, the 1-based position of each row in its key's forecast horizon."""
    return df.withColumn(
        "step", row_number().over(Window.partitionBy(key).orderBy(order_by))
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by` values.

    Spark applies the window group limit before the shuffle, so a hot key shuffles only one row per task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("recency", row_number().over(recency_window))
        .filter("recency = 1")
        .drop("recency")
    )
