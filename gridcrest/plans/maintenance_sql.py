"""DuckDB SQL equivalents of the maintenance jobs."""

from gridcrest.plans.common_sql import (
    VALID_HOUR_ROWS_SQL,
    DEMAND_READINGS_SQL,
    RANKED_DAYS_SQL,
)
from gridcrest.plans.ingest_sql import (
    DEMAND_LINES_SQL,
    VALID_ENTRIES_SQL,
    RECENT_DEMAND_LINES_SQL,
    RECENT_WEATHER_LINES_SQL,
    WEATHER_LINES_SQL,
)

REFRESH_DEMAND_HISTORY_SQL = f"""
WITH fresh AS (
    SELECT series_id, report_year AS delivery_year, file_id, delivery_date, demand FROM ({RECENT_DEMAND_LINES_SQL})
    WHERE year(delivery_date) = report_year
      AND file_id IN (SELECT file_id FROM demand_files WHERE ends_with(body, chr(10)))
    QUALIFY rank() OVER (PARTITION BY series_id, report_year ORDER BY fetched_at DESC, file_id DESC) = 1
), kept AS (
    SELECT series_id, year(delivery_date)::INT AS delivery_year, NULL AS file_id, delivery_date, demand
    FROM ({VALID_HOUR_ROWS_SQL}) WHERE year(delivery_date) BETWEEN 2023 AND 2025
)
SELECT series_id, delivery_year, file_id, count(*) AS n_rows, sum(demand) AS demand_sum,
       min(delivery_date) AS first_date, max(delivery_date) AS last_date
FROM (FROM fresh UNION ALL FROM kept ANTI JOIN fresh USING (series_id, delivery_year)) GROUP BY ALL
"""

MERGE_DEMAND_DOWNLOADS_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY updated_at DESC, demand DESC, market_demand DESC NULLS LAST) AS place FROM (
        SELECT series_id, delivery_date, hour_ending, market_demand, demand, loaded_at AS updated_at, true AS was_stored
        FROM ({DEMAND_READINGS_SQL})
        UNION ALL
        SELECT series_id, delivery_date, hour_ending, market_demand, demand, fetched_at, false
        FROM ({RECENT_DEMAND_LINES_SQL}) WHERE demand IS NOT NULL)
), earlier AS (
    SELECT DISTINCT ON (series_id, delivery_date, hour_ending) * FROM versions WHERE was_stored ORDER BY place
), latest AS (
    SELECT DISTINCT ON (series_id, delivery_date, hour_ending) * FROM versions ORDER BY place
)
SELECT latest.* EXCLUDE (was_stored, place),
       CASE WHEN earlier.place IS NULL THEN 'inserted'
            WHEN latest.demand <> earlier.demand OR latest.market_demand IS DISTINCT FROM earlier.market_demand
            THEN 'updated' ELSE 'unchanged' END AS change
FROM latest LEFT JOIN earlier USING (series_id, delivery_date, hour_ending)
"""

_LATEST_MEASURES = ", ".join(
    f"first({name} ORDER BY known_at DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("temperature", "dew_point", "humidity", "pressure")
)

MERGE_WEATHER_DOWNLOADS_SQL = f"""
SELECT station_id, ts, {_LATEST_MEASURES}, max(known_at) AS updated_at, count(loaded_at) = 0 AS is_new
FROM (SELECT *, loaded_at AS known_at FROM weather_history
      UNION ALL BY NAME SELECT *, fetched_at AS known_at FROM ({RECENT_WEATHER_LINES_SQL}))
WHERE ts IS NOT NULL AND coalesce(temperature, dew_point, humidity, pressure) IS NOT NULL
GROUP BY station_id, ts
"""

ARCHIVE_FORECAST_ISSUES_SQL = f"""
WITH fresh AS (
    SELECT * FROM ({VALID_ENTRIES_SQL})
    QUALIFY rank() OVER (PARTITION BY series_id, issue_date ORDER BY fetched_at DESC, document_id DESC) = 1
), kept AS (SELECT DISTINCT * FROM demand_forecasts ANTI JOIN fresh USING (series_id, issue_date))
SELECT series_id, issue_date, strftime(issue_date, 'forecast_%Y%m%d.csv') AS archive_name, document_id,
       count(*) AS n_lines, min(delivery_date) AS first_date, max(delivery_date) AS last_date,
       sum(demand) AS demand_sum
FROM (FROM fresh UNION ALL BY NAME FROM kept) GROUP BY ALL
"""


def _ledger_sql(source: str, lines_sql: str) -> str:
    return f"""
    SELECT '{source}' AS source, file_id, fetched_at::DATE AS batch_date, strlen(body) AS n_bytes,
           coalesce(good, 0) AS good_lines, coalesce(bad, 0) AS bad_lines, first_ts, last_ts,
           CASE WHEN good_lines = 0 THEN 'empty' WHEN ends_with(body, chr(10)) THEN 'loaded' ELSE 'cut_off'
           END AS status
    FROM {source}_files LEFT JOIN (
        SELECT file_id, count(ts) AS good, count(*) - count(ts) AS bad, min(ts) AS first_ts, max(ts) AS last_ts
        FROM ({lines_sql}) GROUP BY ALL) USING (file_id)"""


RESUME_FILE_LOAD_SQL = f"{_ledger_sql('demand', DEMAND_LINES_SQL)} UNION ALL {_ledger_sql('weather', WEATHER_LINES_SQL)}"
LOAD_NEW_FILES_SQL = RESUME_FILE_LOAD_SQL

_PREVIOUS_RANKED_DAYS = RANKED_DAYS_SQL.replace(
    "demand_history", "(FROM demand_history WHERE loaded_at < '2025-06-15')"
)

UPDATE_PEAK_LABELS_SQL = f"""
SELECT series_id, delivery_date, o.peak_demand AS old_peak, n.peak_demand AS new_peak,
       o.label AS old_label, n.label AS new_label
FROM ({RANKED_DAYS_SQL}) n LEFT JOIN ({_PREVIOUS_RANKED_DAYS}) o USING (series_id, delivery_date)
WHERE old_peak IS DISTINCT FROM new_peak OR old_label <> new_label
"""
