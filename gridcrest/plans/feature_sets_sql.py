"""DuckDB reference queries for the feature jobs."""

from gridcrest.plans.common_sql import (
    VALID_HOUR_ROWS_SQL,
    DEMAND_READINGS_SQL,
    LABELLED_HOURS_SQL,
    RANKED_DAYS_SQL,
    SERIES_HOURS_SQL,
    WEATHER_PREFIXES,
    hour_list_sql,
    profile,
    weather_lists_sql,
)
from gridcrest.plans.ingest_sql import CURRENT_ENTRIES_SQL, CURRENT_WEATHER_FORECAST_SQL


def _features_sql(legacy: bool) -> str:
    return f"""series_id, delivery_date, {profile("demand", legacy=legacy)}, month(delivery_date)::INT AS month,
        (isodow(delivery_date) - 1)::INT AS weekday, day(delivery_date)::INT AS day_of_month,
        {profile(*WEATHER_PREFIXES, legacy=legacy)}"""


def _training_set_sql(legacy: bool) -> str:
    return f"""
    WITH demand_days AS (
        SELECT series_id, delivery_date, {hour_list_sql("avg(demand)", "hour_ending", range(1, 25))} AS demand_hours
        FROM ({DEMAND_READINGS_SQL}) GROUP BY ALL
    ), weather_days AS (
        SELECT station_id, ts::DATE AS delivery_date, {weather_lists_sql("ts")} FROM weather_history GROUP BY ALL
    )
    SELECT {_features_sql(legacy)}, label FROM (
        FROM demand_days JOIN ({RANKED_DAYS_SQL}) USING (series_id, delivery_date)
        LEFT JOIN demand_series USING (series_id) LEFT JOIN weather_days USING (station_id, delivery_date)) days
    """


def _scoring_set_sql(legacy: bool) -> str:
    date_col, ts_col = (
        ("rolled_date", "ts_utc") if legacy else ("delivery_date", "ts_local")
    )
    return f"""
    WITH demand_days AS (
        SELECT series_id, {date_col} AS delivery_date,
               {hour_list_sql("arg_min(demand, entry_no)", "hour_ending", range(1, 25))} AS demand_hours
        FROM ({CURRENT_ENTRIES_SQL}) GROUP BY 1, 2
    ), weather_days AS (
        SELECT station_id, {ts_col}::DATE AS delivery_date, {weather_lists_sql(ts_col)}
        FROM ({CURRENT_WEATHER_FORECAST_SQL}) GROUP BY 1, 2 HAVING count(pressure) > 0
    )
    SELECT {_features_sql(legacy)} FROM (
        FROM demand_series JOIN weather_days USING (station_id)
        LEFT JOIN demand_days USING (series_id, delivery_date)) days
    """


def _hourly_set_sql(label_expr: str) -> str:
    return f"""
    SELECT series_id, ts, hour_ending, market_demand, demand, month(ts)::INT AS month, day(ts)::INT AS day_of_month,
           temperature, dew_point, humidity, pressure, (isodow(ts) - 1)::INT AS weekday, {label_expr} AS label
    FROM ({SERIES_HOURS_SQL})
    """


_MIDNIGHT_LABEL = f"""(hour(ts) IN (0, 21, 22, 23) AND (series_id, ts::DATE) IN (
    SELECT (series_id, calendar_date) FROM (
        SELECT series_id, ts::DATE AS calendar_date, max(demand) AS peak
        FROM ({VALID_HOUR_ROWS_SQL}) WHERE demand IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY series_id, year(calendar_date) ORDER BY peak DESC, calendar_date) <= 5
))::INT"""

DAILY_TRAINING_SET_SQL = _training_set_sql(legacy=False)
DAILY_TRAINING_SET_LEGACY_SQL = _training_set_sql(legacy=True)
DAILY_SCORING_SET_SQL = _scoring_set_sql(legacy=False)
DAILY_SCORING_SET_LEGACY_SQL = _scoring_set_sql(legacy=True)
HOURLY_TRAINING_SET_SQL = _hourly_set_sql("label")
HOURLY_TRAINING_SET_LEGACY_SQL = _hourly_set_sql(_MIDNIGHT_LABEL)

PEAK_BAND_ANCHORS_SQL = f"""
SELECT * FROM (
    SELECT series_id, ts, hour_ending, label AS peak_label, {_MIDNIGHT_LABEL} AS midnight_label
    FROM ({LABELLED_HOURS_SQL}))
WHERE peak_label + midnight_label > 0
"""

CLASS_BALANCE_SQL = f"""
SELECT *, negatives / nullif(positives, 0) AS series_weight,
       sum(negatives) OVER pool / nullif(sum(positives) OVER pool, 0) AS pooled_weight
FROM (
    SELECT grain, series_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM (SELECT 'daily' AS grain, series_id, label FROM ({RANKED_DAYS_SQL})
          UNION ALL SELECT 'hourly', series_id, label FROM ({LABELLED_HOURS_SQL}))
    GROUP BY ALL)
WINDOW pool AS (PARTITION BY grain)
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT series_id, delivery_date, label,
       (ntile(10) OVER (PARTITION BY series_id, label ORDER BY delivery_date) - 1)::INT AS fold
FROM ({RANKED_DAYS_SQL})
"""
