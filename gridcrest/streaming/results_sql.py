"""Reference batch queries in DuckDB SQL that define the expected final result of each streaming job."""

from gridcrest.plans.common_sql import (
    VALID_HOUR_ROWS_SQL,
    DEMAND_READINGS_SQL,
    RANKED_DAYS_SQL,
    ZONE_HOURS_SQL,
    threshold_at_issue_sql,
)
from gridcrest.plans.ingest_sql import (
    DEMAND_LINES_SQL,
    VALID_ENTRIES_SQL,
    HOURLY_WEATHER_FORECAST_SQL,
)

STREAM_DEMAND_FILES_SQL = f"""
SELECT series_id, delivery_date, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
       count(DISTINCT hour_ending)::INT AS n_hours, sum(demand) AS demand_sum, max(demand) AS demand_max
FROM ({DEMAND_LINES_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_DEMAND_UPSERT_SQL = f"""
SELECT series_id, delivery_date, hour_ending, market_demand, demand, loaded_at,
       min(loaded_at) OVER (PARTITION BY series_id, ts) AS first_loaded_at
FROM ({DEMAND_READINGS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY series_id, ts ORDER BY loaded_at DESC, demand DESC, market_demand DESC NULLS LAST) = 1
"""

STREAM_DAILY_DEMAND_SQL = f"""
SELECT series_id, delivery_date, count(*) AS n_readings,
       count(*) FILTER (loaded_at >= delivery_date + INTERVAL 48 HOUR) AS n_late,
       max(demand) AS demand_max, avg(demand) AS demand_mean, min(demand) AS demand_min
FROM (SELECT DISTINCT * FROM ({DEMAND_READINGS_SQL})) GROUP BY ALL
"""

STREAM_TOP_DAYS_SQL = f"""
SELECT series_id, peak_year, peak_rank, delivery_date, peak_hour, peak_demand
FROM ({RANKED_DAYS_SQL.replace("demand_history", f"({STREAM_DEMAND_UPSERT_SQL})")}) WHERE peak_rank <= 5
"""

STREAM_ZONE_LOAD_SQL = (
    f"SELECT zone_id, ts, zone_demand, n_series FROM ({ZONE_HOURS_SQL})"
)

STREAM_DEMAND_WEATHER_JOIN_SQL = f"""
SELECT series_id, d.ts, demand, d.loaded_at AS demand_loaded_at, w.loaded_at AS weather_loaded_at, temperature, humidity
FROM ({VALID_HOUR_ROWS_SQL}) d
LEFT JOIN demand_series s USING (series_id)
LEFT JOIN weather_history w ON w.station_id = s.station_id AND w.ts = d.ts
 AND w.loaded_at BETWEEN d.loaded_at - INTERVAL 72 HOUR AND d.loaded_at + INTERVAL 72 HOUR
"""

STREAM_STATION_OUTAGES_SQL = """
WITH readings AS (
    SELECT station_id, ts, ts - lag(ts) OVER (PARTITION BY station_id ORDER BY ts) >= INTERVAL 3 HOUR AS starts_run
    FROM weather_history WHERE ts IS NOT NULL AND temperature IS NOT NULL
), runs AS (
    SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings
    FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY station_id ORDER BY ts) AS run_no FROM readings)
    GROUP BY station_id, run_no
)
SELECT *, (epoch_us(first_ts) - epoch_us(lag(last_ts) OVER (PARTITION BY station_id ORDER BY first_ts)))
          // 60000000 AS outage_minutes
FROM runs
"""

STREAM_LATEST_DEMAND_FORECAST_SQL = f"""
SELECT series_id, delivery_date, hour_ending, demand, issue_date, document_id FROM ({VALID_ENTRIES_SQL})
QUALIFY row_number() OVER (
    PARTITION BY series_id, ts ORDER BY issue_date DESC, fetched_at DESC, document_id DESC, entry_no) = 1
"""

STREAM_LATEST_WEATHER_FORECAST_SQL = f"""
SELECT h.station_id, ts_utc, response_id, step, temperature, humidity, pressure,
       count(*) OVER (PARTITION BY h.station_id, ts_utc) AS n_responses
FROM ({HOURLY_WEATHER_FORECAST_SQL}) h JOIN weather_responses USING (response_id)
QUALIFY row_number() OVER (PARTITION BY h.station_id, ts_utc ORDER BY fetched_at DESC, response_id DESC) = 1
"""

_DOCUMENT_PEAKS = f"""
SELECT document_id, delivery_date, series_id, issue_date, max(demand) AS forecast_peak,
       first(hour_ending ORDER BY demand DESC, hour_ending) AS peak_hour
FROM (FROM ({VALID_ENTRIES_SQL}) QUALIFY row_number() OVER (PARTITION BY document_id, ts ORDER BY entry_no) = 1)
GROUP BY ALL
"""

STREAM_PEAK_ALERTS_SQL = f"""
WITH days AS ({RANKED_DAYS_SQL})
SELECT * FROM (SELECT *, {threshold_at_issue_sql("f")} AS peak_to_beat FROM ({_DOCUMENT_PEAKS}) f)
WHERE delivery_date - issue_date BETWEEN 0 AND 5 AND coalesce(forecast_peak > peak_to_beat, true)
"""

# The columns of the live outlook that don't come from the model.
LIVE_OUTLOOK_INPUTS_SQL = f"""
WITH hours AS ({HOURLY_WEATHER_FORECAST_SQL}), peaks AS ({_DOCUMENT_PEAKS}), pairs AS (
    SELECT document_id, series_id, first(response_id ORDER BY r.fetched_at DESC, response_id DESC) AS response_id
    FROM forecast_documents d JOIN demand_series USING (series_id) JOIN weather_responses r USING (station_id)
    WHERE r.fetched_at <= d.fetched_at AND response_id IN (SELECT response_id FROM hours)
      AND document_id IN (SELECT document_id FROM peaks)
    GROUP BY ALL
), weather_days AS (
    SELECT response_id, ts_local::DATE AS delivery_date, max(temperature) AS temp_max
    FROM hours GROUP BY ALL HAVING count(pressure) > 0
)
SELECT document_id, delivery_date, pairs.series_id, response_id, forecast_peak AS demand_max, temp_max
FROM pairs JOIN weather_days USING (response_id) LEFT JOIN peaks USING (document_id, delivery_date)
"""
