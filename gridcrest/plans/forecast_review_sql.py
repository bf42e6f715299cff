"""DuckDB reference queries for the forecast review jobs."""

from gridcrest.plans.common_sql import (
    DEMAND_HOURS_SQL,
    ISSUE_HOURS_SQL,
    RANKED_DAYS_SQL,
    STATION_TIMES_SQL,
    threshold_at_issue_sql,
)
from gridcrest.plans.ingest_sql import (
    CURRENT_ENTRIES_SQL,
    CURRENT_WEATHER_FORECAST_SQL,
    HOURLY_WEATHER_FORECAST_SQL,
)

_ERROR_METRICS = "count(*) AS n_hours, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"

_ISSUE_PEAKS = f"""
SELECT series_id, delivery_date, issue_date, max(demand) AS peak_demand,
       first(hour_ending ORDER BY demand DESC, hour_ending) AS peak_hour
FROM ({ISSUE_HOURS_SQL}) GROUP BY ALL
"""

FORECAST_HORIZON_MAX_SQL = f"""
SELECT series_id, document_id, response_id, demand_max, temp_max, hum_max, press_max FROM demand_series
LEFT JOIN (
    SELECT series_id, document_id, list_max(list(demand ORDER BY entry_no)[:120]) AS demand_max
    FROM ({CURRENT_ENTRIES_SQL}) GROUP BY ALL) USING (series_id)
LEFT JOIN (
    SELECT station_id, response_id, max(temperature) AS temp_max, max(humidity) AS hum_max, max(pressure) AS press_max
    FROM ({CURRENT_WEATHER_FORECAST_SQL}) GROUP BY ALL) USING (station_id)
"""

FORECAST_HORIZON_HOURS_SQL = f"""
SELECT series_id, 'demand' AS metric, row_number() OVER (PARTITION BY series_id ORDER BY entry_no)::INT AS step,
       ts, demand AS value
FROM ({CURRENT_ENTRIES_SQL}) JOIN demand_series USING (series_id) QUALIFY step <= 120
UNION ALL
SELECT series_id, metric, step, ts_local, value FROM demand_series JOIN (
    FROM ({CURRENT_WEATHER_FORECAST_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (temperature, humidity, pressure))
) USING (station_id)
"""

FORECAST_REVISIONS_SQL = f"""
SELECT *, lag(issue_date) OVER issues AS previous_issue, peak_demand - lag(peak_demand) OVER issues AS peak_change,
       peak_hour - lag(peak_hour) OVER issues AS hour_shift
FROM ({_ISSUE_PEAKS}) WINDOW issues AS (PARTITION BY series_id, delivery_date ORDER BY issue_date)
"""

DEMAND_FORECAST_ACCURACY_SQL = f"""
SELECT series_id, lead_days, {_ERROR_METRICS}, sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS wape FROM (
    SELECT series_id, lead_days, f.demand - a.demand AS miss, a.demand AS actual
    FROM ({ISSUE_HOURS_SQL}) f JOIN ({DEMAND_HOURS_SQL}) a USING (series_id, delivery_date, hour_ending))
WHERE miss IS NOT NULL GROUP BY ALL
"""

FORECAST_AS_OF_DAY_BEFORE_SQL = f"""
SELECT series_id, delivery_date, hour_ending, issue_date, lead_days, f.demand AS forecast, a.demand AS actual
FROM ({ISSUE_HOURS_SQL}) f LEFT JOIN ({DEMAND_HOURS_SQL}) a USING (series_id, delivery_date, hour_ending)
WHERE issue_date < delivery_date
QUALIFY row_number() OVER (PARTITION BY series_id, delivery_date, hour_ending ORDER BY issue_date DESC) = 1
"""

PEAK_CALL_BACKTEST_SQL = f"""
WITH days AS ({RANKED_DAYS_SQL}), cases AS (
    SELECT (f.delivery_date - issue_date)::INT AS lead_days, a.label = 1 AS is_top,
           abs(f.peak_hour - a.peak_hour) <= 3 AS in_band,
           coalesce(f.peak_demand > {threshold_at_issue_sql("f")}, true) AS is_called
    FROM ({_ISSUE_PEAKS}) f JOIN days a USING (series_id, delivery_date)
)
SELECT lead_days, count(*) AS n_cases, count(*) FILTER (is_called AND is_top) AS hits,
       count(*) FILTER (is_called AND NOT is_top) AS false_alarms, count(*) FILTER (NOT is_called AND is_top) AS misses,
       count(*) FILTER (is_called AND is_top AND in_band) AS band_hits
FROM cases GROUP BY ALL
"""

_UNPIVOT_METRICS = "UNPIVOT (value FOR metric IN (temperature, humidity, pressure))"

WEATHER_FORECAST_ACCURACY_SQL = f"""
SELECT station_id, metric, lead_day, {_ERROR_METRICS} FROM (
    SELECT f.station_id, f.metric, ((step - 1) // 24 + 1)::INT AS lead_day, f.value - a.value AS miss
    FROM (FROM ({HOURLY_WEATHER_FORECAST_SQL}) {_UNPIVOT_METRICS}) f JOIN (FROM ({STATION_TIMES_SQL}) {_UNPIVOT_METRICS}) a
      ON a.station_id = f.station_id AND a.ts = f.ts_local AND a.metric = f.metric)
GROUP BY ALL
"""
