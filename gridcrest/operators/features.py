"""Feature tables for the classifiers. Training and scoring share one schema to keep their features consistent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, isnotnull, lit, posexplode, split

from gridcrest.functions.clock import calendar_features, hour_ending
from gridcrest.functions.hour_arrays import (
    CLOCK_HOURS,
    HOURS_ENDING,
    HOURS_PER_DAY,
    hours_or_blank,
    hours_statistics,
)
from gridcrest.operators.forecasts import (
    get_latest_documents,
    get_latest_responses,
    interpolate_hourly_weather,
)
from gridcrest.operators.joins import join_salted, join_station_days, with_station_id
from gridcrest.operators.peaks import (
    TOP_DAYS,
    label_top_days,
    midnight_band_label,
    peak_band_label,
    with_band_centre,
    with_midnight_labels,
)
from gridcrest.operators.profiles import (
    DEMAND_MEASURES,
    FORECAST_WEATHER,
    HOURLY_MEASURES,
    SERIES_DAY,
    WEATHER_MEASURES,
    demand_days,
    filter_demand_readings,
    pivot_forecast_days,
    unpivot_reported_hours,
    pivot_weather_by_hour_ending,
    weather_days,
)
from gridcrest.sources.forecast_xml import forecast_entries
from gridcrest.sources.tables import accepted


def profile_columns(*prefixes: str) -> list[str]:
    """Return the column names of each measure's hour array, max, mean and min."""
    return [
        f"{prefix}_{suffix}"
        for prefix in prefixes
        for suffix in ("hours", "max", "mean", "min")
    ]


def feature_expressions(columns: Sequence[str]) -> dict[str, str]:
    """Map the name of each feature in `columns` to the SQL expression that extracts it."""
    features = {}
    for column in columns:
        prefix = column.removesuffix("_hours")
        if prefix == column:
            features[column] = column
        else:
            hours = HOURS_ENDING if prefix == "demand" else CLOCK_HOURS
            features.update(
                {
                    f"{prefix}_{hour}": f"get({column}, {index})"
                    for index, hour in enumerate(hours)
                }
            )
    return features


# Daily tables store the 111 features in these 19 columns; four of them are hour arrays.
DAILY_COLUMNS = (
    *profile_columns("demand"),
    "month",
    "weekday",
    "day_of_month",
    *profile_columns(*FORECAST_WEATHER),
)
_DAILY_EXPRESSIONS = feature_expressions(DAILY_COLUMNS)
DAILY_FEATURES = tuple(_DAILY_EXPRESSIONS)
HOURLY_FEATURES = (
    "hour_ending",
    *DEMAND_MEASURES,
    "month",
    "day_of_month",
    *WEATHER_MEASURES,
    "weekday",
)


def daily_training_rows(
    demand: DataFrame,
    weather: DataFrame,
    series: DataFrame,
    mean_includes_max: bool = False,
    peaks: int = TOP_DAYS,
) -> DataFrame:
    """Build one labelled row of daily features per series and day with demand data. Missing weather stays null."""
    station_days = weather_days(weather, mean_includes_max=mean_includes_max)
    return label_day_profiles(
        demand_days(filter_demand_readings(demand)),
        station_days,
        series,
        mean_includes_max,
        peaks,
    )


def label_day_profiles(
    days: DataFrame,
    station_days: DataFrame,
    series: DataFrame,
    mean_includes_max: bool = False,
    peaks: int = TOP_DAYS,
) -> DataFrame:
    """Build the same rows as `daily_training_rows` from demand and weather already aggregated by day."""
    days = days.withColumns(hours_statistics("demand", mean_includes_max))
    labelled = label_top_days(with_station_id(days, series), peak="demand_max", k=peaks)
    joined = join_station_days(labelled, station_days)
    return _complete_daily_features(joined).select(*SERIES_DAY, *DAILY_COLUMNS, "label")


def daily_scoring_rows(
    documents: DataFrame,
    responses: DataFrame,
    series: DataFrame,
    stations: DataFrame | None,
    roll_hour_24: bool = False,
    mean_includes_max: bool = False,
) -> DataFrame:
    """Build daily features for the forecast horizon from the latest parsed demand and weather forecasts.

    If `stations` is None, weather timestamps stay in UTC. This and the two flags reproduce the legacy features.
    """
    hourly_weather = interpolate_hourly_weather(
        get_latest_responses(responses), stations
    )
    station_days = weather_days(
        hourly_weather, ["response_id", "station_id"], "ts_local", mean_includes_max
    )
    weather = join_salted(
        series.select("series_id", "station_id"),
        station_days,
        ["station_id"],
        salt_from="series_id",
    )
    rows = join_forecast_horizon(
        weather,
        get_latest_documents(documents),
        "series_id",
        roll_hour_24,
        mean_includes_max,
    )
    return rows.select(*SERIES_DAY, *DAILY_COLUMNS)


def join_forecast_horizon(
    weather: DataFrame,
    documents: DataFrame,
    key: str,
    roll_hour_24: bool = False,
    mean_includes_max: bool = False,
) -> DataFrame:
    """Join daily weather forecasts to the demand forecasts in the parsed `documents`, on `key` and date."""
    entries = accepted(forecast_entries(documents))
    if roll_hour_24:
        entries = entries.withColumn("delivery_date", col("rolled_date"))
    return join_forecast_days(
        weather,
        pivot_forecast_days(entries, [key], "entry_no"),
        [key],
        mean_includes_max,
    )


def join_forecast_days(
    weather: DataFrame,
    demand: DataFrame,
    keys: Sequence[str],
    mean_includes_max: bool = False,
) -> DataFrame:
    """Left-join daily `demand` forecasts onto daily `weather` forecasts, on `keys` and date.

    Weather forecasts cover fewer days than demand forecasts, so the horizon is the days with a pressure forecast.
    """
    demand = demand.withColumns(hours_statistics("demand", mean_includes_max))
    horizon = weather.filter(isnotnull("press_max")).withColumnRenamed(
        "reading_date", "delivery_date"
    )
    return _complete_daily_features(
        horizon.join(demand, [*keys, "delivery_date"], "left")
    )


def _complete_daily_features(days: DataFrame) -> DataFrame:
    arrays = {
        name: hours_or_blank(name) for name in DAILY_COLUMNS if name.endswith("_hours")
    }
    return days.withColumns({**arrays, **calendar_features("delivery_date")})


def flatten_daily_features(rows: DataFrame) -> DataFrame:
    """Flatten the daily feature columns into 111 scalar columns, one per feature."""
    other_columns = [name for name in rows.columns if name not in DAILY_COLUMNS]
    return rows.selectExpr(
        *other_columns,
        *(f"{sql} AS {name}" for name, sql in _DAILY_EXPRESSIONS.items()),
    )


def stack_daily_features(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per series, day and feature, with `feature_no` (its `DAILY_FEATURES` index) and `value`."""
    arrays = [
        name if name.endswith("_hours") else f"array(double({name}))"
        for name in DAILY_COLUMNS
    ]
    values = expr(f"concat({', '.join(arrays)})")
    return rows.select(*SERIES_DAY, posexplode(values).alias("feature_no", "value"))


def fill_missing_features(
    feature_stats: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Replace `feature_no` with the `feature` name and add rows for missing features, with `count_columns` set to 0."""
    names = posexplode(split(lit(",".join(DAILY_FEATURES)), ",")).alias(
        "feature_no", "feature"
    )
    features = feature_stats.sparkSession.range(1, numPartitions=1).select(names)
    return (
        features.join(feature_stats, "feature_no", "left")
        .drop("feature_no")
        .fillna(0, count_columns)
    )


def build_daily_measures(
    demand: DataFrame,
    weather: DataFrame,
    series: DataFrame,
    peaks: int = TOP_DAYS,
    midnight_labels: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build one row per series and delivery date, with hour arrays of both demand measures and hour-ending weather.

    Top days are marked in `band_centre` here, while the rows are still narrow and partitioned by series. If
    `midnight_labels` is set, the hours with legacy labels are also marked, in `midnight_mask`. Demand and weather
    that are co-partitioned by the `within` columns keep them, and are aggregated and joined without a shuffle.
    """
    days = with_band_centre(
        with_station_id(demand_days(demand, DEMAND_MEASURES, within), series), peaks
    )
    band_columns = ["band_centre"]
    if midnight_labels:
        days = with_midnight_labels(days, demand)
        band_columns = [*band_columns, "midnight_mask"]
    joined = join_station_days(
        days, pivot_weather_by_hour_ending(weather, within), within=within
    )
    arrays = [
        hours_or_blank(f"{name}_hours").alias(f"{name}_hours")
        for name in HOURLY_MEASURES
    ]
    return joined.select(*SERIES_DAY, "hour_mask", *band_columns, *arrays, *within)


def hourly_training_rows(
    days: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `build_daily_measures` output to one feature row per reported hour, labelled 1 in a top day's peak band.

    If `days` was built with `midnight_labels`, those labels are used instead. `extra_columns` are passed through.
    """
    label = (
        midnight_band_label() if "midnight_mask" in days.columns else peak_band_label()
    )
    # Derive the date of `ts` directly to avoid the cost of converting to and from a timestamp for every hour.
    end_date = date_add(
        "delivery_date", (col("hour_ending") == HOURS_PER_DAY).cast("int")
    )
    hours = unpivot_reported_hours(days, HOURLY_MEASURES).withColumn(
        "ends_on", end_date
    )
    columns = [
        "series_id",
        "ts",
        *HOURLY_FEATURES,
        label.alias("label"),
        *extra_columns,
    ]
    return hours.withColumns(calendar_features("ends_on")).select(columns)


def hourly_scoring_rows(forecast: DataFrame, midnight_hour: int = 24) -> DataFrame:
    """Build hourly features from a forecast of the six measures. Legacy scoring encodes midnight as hour 0."""
    calendar = {
        "hour_ending": hour_ending("ts", midnight_hour),
        **calendar_features("ts"),
    }
    other_columns = [name for name in forecast.columns if name not in HOURLY_FEATURES]
    return forecast.withColumns(calendar).select(*other_columns, *HOURLY_FEATURES)
