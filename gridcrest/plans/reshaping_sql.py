"""DuckDB SQL reference queries for the reshaping jobs."""

from gridcrest.plans.common_sql import (
    VALID_HOUR_ROWS_SQL,
    DEMAND_HOURS_SQL,
    ISSUE_HOURS_SQL,
    SERIES_HOURS_SQL,
    STATION_TIMES_SQL,
    WEATHER_PREFIXES,
    profile,
    weather_lists_sql,
)
from gridcrest.plans.ingest_sql import interpolate_sql

_WEATHER = ("temperature", "dew_point", "humidity", "pressure")
_HOUR_COLUMNS = ", ".join(
    f"max(demand) FILTER (hour_ending = {hour}) AS demand_{hour}"
    for hour in range(1, 25)
)
_STATISTICS = (
    "max(demand) AS demand_max, avg(demand) AS demand_mean, min(demand) AS demand_min"
)

DEMAND_DAY_PROFILES_SQL = f"""
SELECT series_id, delivery_date, {_HOUR_COLUMNS}, {_STATISTICS}, count(*)::INT AS n_hours,
       (sum(demand) + max(demand)) / (count(*) + 1) AS legacy_mean
FROM ({DEMAND_HOURS_SQL}) WHERE demand IS NOT NULL GROUP BY ALL
"""

FORECAST_DAY_PROFILES_SQL = f"""
SELECT series_id, issue_date, delivery_date, lead_days, {_HOUR_COLUMNS}, {_STATISTICS}
FROM ({ISSUE_HOURS_SQL}) GROUP BY ALL
"""

WEATHER_DAY_PROFILES_SQL = f"""
SELECT station_id, reading_date, {profile(*WEATHER_PREFIXES)} FROM (
    SELECT station_id, ts::DATE AS reading_date, {weather_lists_sql("ts")} FROM weather_history
    WHERE ts IS NOT NULL AND coalesce(temperature, humidity, pressure) IS NOT NULL GROUP BY ALL) days
"""

DEMAND_WITH_READINGS_SQL = f"""
SELECT series_id, d.ts, hour_ending, market_demand, demand, s.station_id, w.ts IS NOT NULL AS matched,
       w.* EXCLUDE (station_id, ts, loaded_at)
FROM ({VALID_HOUR_ROWS_SQL}) d
LEFT JOIN demand_series s USING (series_id)
LEFT JOIN weather_history w ON w.station_id = s.station_id AND w.ts = d.ts
"""

JOIN_HOURLY_WEATHER_SQL = f"""
SELECT series_id, ts, hour_ending, market_demand, demand, station_id, matched, {", ".join(_WEATHER)}, conditions
FROM ({DEMAND_WITH_READINGS_SQL})
"""

RESAMPLE_DAILY_MAX_SQL = f"""
WITH counts AS (SELECT series_id, ts::DATE AS calendar_date, count(*) AS n FROM ({VALID_HOUR_ROWS_SQL}) GROUP BY ALL),
calendar AS (
    SELECT series_id,
           unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM counts GROUP BY series_id
), maxima AS (
    SELECT series_id, ts::DATE AS calendar_date, max(market_demand) AS market_demand_max, max(demand) AS demand_max,
           max(temperature) AS temperature_max, max(humidity) AS humidity_max
    FROM ({DEMAND_WITH_READINGS_SQL}) GROUP BY ALL
)
SELECT series_id, calendar_date, coalesce(n, 0) AS n_rows, market_demand_max, demand_max, temperature_max, humidity_max
FROM calendar LEFT JOIN counts USING (series_id, calendar_date) LEFT JOIN maxima USING (series_id, calendar_date)
"""

UNPIVOT_SERIES_SQL = f"""
SELECT series_id, metric, ts AS ds, y FROM ({SERIES_HOURS_SQL})
UNPIVOT INCLUDE NULLS (y FOR metric IN (market_demand, demand, {", ".join(_WEATHER)}))
"""

INTERPOLATE_WEATHER_GAPS_SQL = f"""
WITH hours AS (SELECT * FROM ({STATION_TIMES_SQL}) WHERE ts = date_trunc('hour', ts)),
grid AS (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hours GROUP BY 1),
filled AS (
    SELECT *, {", ".join(f"{interpolate_sql(name, 'station_id', 'epoch(ts)')} AS new_{name}" for name in _WEATHER)}
    FROM grid LEFT JOIN hours USING (station_id, ts)
)
SELECT station_id, ts, {", ".join(f"new_{name} AS {name}" for name in _WEATHER)},
       {" + ".join(f"(filled.{name} IS NULL AND new_{name} IS NOT NULL)::INT" for name in _WEATHER)} AS n_filled
FROM filled
"""
