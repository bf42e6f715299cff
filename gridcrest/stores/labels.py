"""Persistent store of daily peaks and their top-day labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from gridcrest.functions.clock import in_years
from gridcrest.operators.peaks import daily_peaks, label_top_days
from gridcrest.operators.profiles import SERIES_DAY, filter_demand_readings
from gridcrest.session import checkpoint
from gridcrest.stores.incremental import RevisedTable, Touched

_SERIES_YEAR = ["series_id", "year"]


class PeakLabelStore:
    """Stores peak labels and recomputes them per series-year, since they depend only on that series and year."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "series_id bigint, year int, delivery_date date, peak_demand double, label int"
        self._table = RevisedTable(spark, path, schema, SERIES_DAY)

    def seed(self, history: DataFrame) -> None:
        """Initialize the store with labels computed from `history`, unless it already exists."""
        if self._table.is_new():
            self._table.add(label_top_days(_daily_peaks_with_year(history)))

    def update(self, history: DataFrame, updates: DataFrame) -> DataFrame:
        """Recompute the series-years affected by `updates` from `history`, which must already include those rows.

        Writes and returns only the days that are new or whose peak or label changed.
        """
        affected_keys = Touched.by(
            filter_demand_readings(updates), SERIES_DAY
        ).whole_years(*_SERIES_YEAR)
        years = sorted({day.year for day in affected_keys.days})
        year_filter = (
            in_years(col("delivery_date"), range(years[0], years[-1] + 1))
            if years
            else lit(False)
        )
        hourly_demand = affected_keys.select(
            history.filter(year_filter).withColumn("year", year("delivery_date"))
        )
        changes = checkpoint(
            _prefix_state_columns(
                label_top_days(_daily_peaks_with_year(hourly_demand)), "new"
            )
            .join(
                _prefix_state_columns(self._table.read(affected_keys), "old"),
                list(SERIES_DAY),
                "left",
            )
            .filter("NOT (old_peak <=> new_peak AND old_label <=> new_label)")
            .select(*SERIES_DAY, "old_peak", "new_peak", "old_label", "new_label")
        )
        if not changes.isEmpty():
            updated_labels = changes.withColumnsRenamed(
                {"new_peak": "peak_demand", "new_label": "label"}
            )
            self._table.add(updated_labels.withColumn("year", year("delivery_date")))
        return changes

    def read(self) -> DataFrame:
        return self._table.read().drop("year")


def _daily_peaks_with_year(history: DataFrame) -> DataFrame:
    return daily_peaks(history).select(
        *SERIES_DAY, year("delivery_date").alias("year"), "peak_demand"
    )


def _prefix_state_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        *SERIES_DAY,
        col("peak_demand").alias(f"{prefix}_peak"),
        col("label").alias(f"{prefix}_label"),
    )
