"""DuckDB SQL reference queries for the data quality checks."""

from gridcrest.plans.common_sql import (
    DEMAND_READINGS_SQL,
    STATION_TIMES_SQL,
    WEATHER_PREFIXES,
)
from gridcrest.plans.feature_sets_sql import (
    DAILY_SCORING_SET_SQL,
    DAILY_TRAINING_SET_SQL,
)
from gridcrest.plans.ingest_sql import (
    DOCUMENT_BLOCKS_SQL,
    DOCUMENT_ENTRIES_SQL,
    LOAD_SERVICE_HISTORY_SQL,
    WEATHER_TEXT_SQL,
    parse_decimal_sql,
)
from gridcrest.plans.reshaping_sql import DEMAND_WITH_READINGS_SQL
from gridcrest.sources.schemas import STATION_COLUMNS

QUARANTINE_DEMAND_ROWS_SQL = """
WITH checked AS (
    SELECT *, CASE WHEN delivery_date IS NULL THEN 'no_date'
                   WHEN coalesce(hour_ending, 0) NOT BETWEEN 1 AND 24 THEN 'bad_hour'
                   WHEN series_id NOT IN (SELECT series_id FROM demand_series) THEN 'unknown_series'
                   WHEN demand IS NULL THEN 'no_demand' END AS fault
    FROM demand_history
), judged AS (
    SELECT series_id, coalesce(fault, CASE
        WHEN row_number() OVER latest = 1 THEN 'clean'
        WHEN demand = first_value(demand) OVER latest
         AND market_demand IS NOT DISTINCT FROM first_value(market_demand) OVER latest THEN 'repeat'
        ELSE 'superseded' END) AS verdict
    FROM checked
    WINDOW latest AS (PARTITION BY series_id, delivery_date, hour_ending, fault
                      ORDER BY loaded_at DESC, demand DESC, market_demand DESC NULLS LAST)
)
SELECT series_id, verdict, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share
FROM judged GROUP BY 1, 2
"""

DEMAND_GAPS_SQL = f"""
SELECT series_id, previous + INTERVAL 1 HOUR AS first_missing, ts - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', previous, ts) - 1 AS n_hours
FROM (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS previous FROM ({DEMAND_READINGS_SQL}))
WHERE n_hours > 0
"""

HISTORY_YEAR_BOUNDS_SQL = f"""
SELECT series_id, series_id IN (SELECT series_id FROM demand_series) AS is_listed,
       min(year(delivery_date))::INT AS first_year, max(year(delivery_date))::INT AS last_year,
       count(DISTINCT year(delivery_date))::INT AS n_years, count(DISTINCT delivery_date) AS n_days,
       count(DISTINCT delivery_date) FILTER (year(delivery_date) BETWEEN 2023 AND 2025) AS window_days
FROM (SELECT series_id FROM demand_series UNION SELECT series_id FROM demand_history)
LEFT JOIN ({DEMAND_READINGS_SQL}) USING (series_id) GROUP BY series_id
"""

_PROFILED_COLUMNS = ("market_demand", "demand", *STATION_COLUMNS)

SPARSE_COLUMN_FILTER_SQL = f"""
SELECT column_name, n_rows, n_null, n_null / nullif(n_rows, 0) AS null_fraction,
       coalesce(null_fraction < 0.8, false) AS kept
FROM (SELECT count(*) AS n_rows, {", ".join(f"count(*) - count({name}) AS {name}" for name in _PROFILED_COLUMNS)}
      FROM ({DEMAND_WITH_READINGS_SQL}))
UNPIVOT (n_null FOR column_name IN ({", ".join(_PROFILED_COLUMNS)}))
"""

AUDIT_FORECAST_DOCUMENTS_SQL = f"""
WITH counts AS (
    SELECT d.document_id, d.series_id, d.issue_date, d.fetched_at, n_blocks, count(ts)::INT AS good_entries,
           (count(entry_no) - count(ts))::INT AS bad_entries, count(DISTINCT ts)::INT AS n_hours
    FROM forecast_documents d
    LEFT JOIN (SELECT document_id, len(blocks)::INT AS n_blocks FROM ({DOCUMENT_BLOCKS_SQL})) USING (document_id)
    LEFT JOIN ({DOCUMENT_ENTRIES_SQL}) USING (document_id) GROUP BY ALL
)
SELECT document_id, series_id,
       CASE WHEN n_blocks IS NULL THEN 'unreadable' WHEN good_entries = 0 THEN 'empty'
            WHEN n_hours = 840 THEN 'complete' ELSE 'incomplete' END AS status,
       coalesce(n_blocks, 0) AS n_blocks, good_entries, bad_entries, n_hours,
       good_entries > 0 AND row_number() OVER (
           PARTITION BY series_id, good_entries > 0 ORDER BY issue_date DESC, fetched_at DESC, document_id DESC
       ) = 1 AS is_current
FROM counts
"""


def _preamble_value_sql(label: str) -> str:
    pattern = f"""'"{label}","((?:[^"]|"")*)"'"""
    line = f"arg_min(line, line_no) FILTER (line_no < header_line AND regexp_full_match(line, {pattern}))"
    return f"""nullif(replace(regexp_extract({line}, {pattern}, 1), '""', '"'), '')"""


WEATHER_FILE_HEADERS_SQL = f"""
SELECT file_id, station_id, p.* EXCLUDE (file_id),
       CASE WHEN header_line IS NOT NULL AND s.station_name IS NOT NULL THEN NOT coalesce(
           p.station_name <> s.station_name OR abs(p.latitude - s.latitude) > 0.005
           OR abs(p.longitude - s.longitude) > 0.005 OR abs(p.elevation - s.elevation) > 0.005, false)
       END AS matches_list
FROM weather_files JOIN (
    SELECT file_id, header_line, {_preamble_value_sql("Station Name")} AS station_name,
           {_preamble_value_sql("Current Station Operator")} AS operator,
           {parse_decimal_sql(_preamble_value_sql("Latitude"))} AS latitude, {parse_decimal_sql(_preamble_value_sql("Longitude"))} AS longitude,
           {parse_decimal_sql(_preamble_value_sql("Elevation"))} AS elevation
    FROM ({WEATHER_TEXT_SQL}) GROUP BY 1, 2) p USING (file_id)
LEFT JOIN weather_stations s USING (station_id)
"""

WEATHER_MONTH_COVERAGE_SQL = """
WITH due AS (
    SELECT station_id, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-07-15', INTERVAL 1 HOUR)) AS ts
    FROM weather_stations
), months AS (
    SELECT station_id, date_trunc('month', ts)::DATE AS report_month, count(*)::INT AS expected_hours,
           count(known)::INT AS known_hours
    FROM due
    LEFT JOIN (SELECT DISTINCT station_id, ts, true AS known FROM weather_history WHERE temperature IS NOT NULL)
    USING (station_id, ts) GROUP BY ALL
)
SELECT *, (SELECT count(*)::INT FROM weather_files f
           WHERE f.station_id = m.station_id AND date_trunc('month', f.report_month) = m.report_month) AS n_files,
       CASE known_hours WHEN 0 THEN 'missing' WHEN expected_hours THEN 'complete' ELSE 'incomplete' END AS status
FROM months m
"""

DEMAND_YEAR_COVERAGE_SQL = f"""
WITH due AS (
    SELECT series_id, unnest(range(DATE '2023-01-01', DATE '2025-07-15', INTERVAL 1 DAY))::DATE AS delivery_date
    FROM demand_series
), years AS (
    SELECT series_id, year(delivery_date)::INT AS report_year,
           count(DISTINCT delivery_date)::INT * 24 AS expected_hours, count(DISTINCT ts)::INT AS known_hours
    FROM due LEFT JOIN ({DEMAND_READINGS_SQL}) USING (series_id, delivery_date) GROUP BY ALL
)
SELECT *, (SELECT count(*)::INT FROM demand_files f
           WHERE f.series_id = y.series_id AND f.report_year = y.report_year) AS n_files,
       CASE known_hours WHEN 0 THEN 'missing' WHEN expected_hours THEN 'complete' ELSE 'incomplete' END AS status
FROM years y
"""

WEATHER_CLOCK_CHECK_SQL = f"""
SELECT s.station_id, shift_hours::INT AS shift_hours, count(*) AS n_pairs, avg(abs(service - temperature)) AS mae,
       coalesce(shift_hours = utc_offset_hours, false) AS is_listed_offset
FROM (SELECT *, unnest(range(-12, 13)) AS shift_hours FROM (
    SELECT station_id, ts_utc, avg(temperature) AS service FROM ({LOAD_SERVICE_HISTORY_SQL}) GROUP BY ALL)) s
JOIN ({STATION_TIMES_SQL}) own ON own.station_id = s.station_id AND own.ts = ts_utc + to_hours(shift_hours)
LEFT JOIN weather_stations listed ON listed.station_id = s.station_id
WHERE service IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
"""

_FEATURE_VALUES = {
    **{f"demand_{hour}": f"demand_hours[{hour}]" for hour in range(1, 25)},
    **{
        f"{prefix}_{hour}": f"{prefix}_hours[{hour + 1}]"
        for prefix in WEATHER_PREFIXES
        for hour in range(24)
    },
    **{
        f"{p}_{stat}": f"{p}_{stat}"
        for p in ("demand", *WEATHER_PREFIXES)
        for stat in ("max", "mean", "min")
    },
    **{name: name for name in ("month", "weekday", "day_of_month")},
}


def _feature_values_sql(daily_sql: str) -> str:
    return f"""
    SELECT series_id, unnest({list(_FEATURE_VALUES)}) AS feature,
           unnest([{", ".join(_FEATURE_VALUES.values())}]) AS value
    FROM ({daily_sql})"""


TRAINING_VALUES_SQL = _feature_values_sql(DAILY_TRAINING_SET_SQL)

SCORING_RANGE_CHECK_SQL = f"""
SELECT feature, count(series_id) FILTER (value IS NULL) AS n_missing,
       count(value) FILTER (lowest IS NULL) AS n_no_history,
       count(*) FILTER (value < lowest - 1e-6) AS n_below, count(*) FILTER (value > highest + 1e-6) AS n_above,
       count(*) FILTER (value BETWEEN lowest - 1e-6 AND highest + 1e-6) AS n_inside
FROM (SELECT unnest({list(_FEATURE_VALUES)}) AS feature)
LEFT JOIN ({_feature_values_sql(DAILY_SCORING_SET_SQL)}) USING (feature)
LEFT JOIN (SELECT series_id, feature, min(value) AS lowest, max(value) AS highest
           FROM ({TRAINING_VALUES_SQL}) GROUP BY ALL)
USING (series_id, feature) GROUP BY feature
"""
