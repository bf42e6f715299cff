"""DuckDB SQL equivalents of the ingestion jobs. XML is parsed with regexes, so only simple markup is supported."""

from gridcrest.plans.common_sql import WEATHER_PREFIXES
from gridcrest.sources.schemas import STATION_COLUMNS, STATION_MEASURES


def cast_if_matches_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def parse_decimal_sql(expr: str) -> str:
    return cast_if_matches_sql(expr, r"-?\d+(\.\d+)?", "DOUBLE")


def interpolate_sql(name: str, partition_by: str, order_by: str) -> str:
    """Build SQL that linearly interpolates nulls in column `name` and forward-fills trailing nulls."""
    non_null_position = f"CASE WHEN {name} IS NOT NULL THEN {order_by} END"
    before, after = (
        f"IGNORE NULLS) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {direction})"
        for direction in ("ASC", "DESC")
    )
    v0 = f"last_value({name} {before}"
    t0 = f"last_value({non_null_position} {before}"
    v1 = f"last_value({name} {after}"
    t1 = f"last_value({non_null_position} {after}"
    return f"coalesce({name}, {v0} + ({v1} - {v0}) * ({order_by} - {t0}) / ({t1} - {t0}), {v0})"


def _parse_date_sql(expr: str) -> str:
    return cast_if_matches_sql(expr, r"\d{4}-\d\d-\d\d", "DATE")


def _parse_hour_sql(expr: str) -> str:
    return cast_if_matches_sql(expr, r"\d+", "INT")


def _lines(files_table: str) -> str:
    return rf"""
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT * EXCLUDE (body), regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines FROM {files_table})"""


def _xml_element_sql(xml: str, name: str) -> str:
    return rf"regexp_extract({xml}, '(?s)<{name}>\s*(.*?)\s*</{name}>', 1)"


def _xml_elements_sql(xml: str, name: str) -> str:
    return f"regexp_extract_all({xml}, '(?s)<{name}>(.*?)</{name}>', 1)"


def _station_field_sql(name: str) -> str:
    field = f"fields[{STATION_COLUMNS.index(name) + 6}]"
    value = (
        parse_decimal_sql(field)
        if name in STATION_MEASURES
        else f"""replace(nullif(nullif({field}, ''), 'NA'), '""', '"')"""
    )
    return f"{value} AS {name}"


def _json_number_sql(
    path: str, json_types: str = "'BIGINT', 'UBIGINT', 'DOUBLE'"
) -> str:
    return f"CASE WHEN json_type(item, '$.{path}') IN ({json_types}) THEN try_cast(item ->> '$.{path}' AS DOUBLE) END"


DEMAND_LINES_SQL = f"""
SELECT *, CASE WHEN hour_ending BETWEEN 1 AND 24 THEN delivery_date + to_hours(hour_ending) END AS ts FROM (
    SELECT *, {_parse_date_sql("trim(fields[1])")} AS delivery_date, {_parse_hour_sql("trim(fields[2])")} AS hour_ending,
           {parse_decimal_sql("trim(fields[3])")} AS market_demand, {parse_decimal_sql("trim(fields[4])")} AS demand
    FROM (SELECT *, string_split(line, ',') AS fields FROM ({_lines("demand_files")}))
    WHERE line_no > 4 AND trim(line) <> '')
"""

RECENT_DEMAND_LINES_SQL = f"""
SELECT * FROM ({DEMAND_LINES_SQL}) WHERE ts IS NOT NULL AND report_year BETWEEN 2023 AND 2025
"""

LOAD_DEMAND_FILES_SQL = f"""
SELECT file_id, line_no, series_id, delivery_date, hour_ending, ts, market_demand, demand
FROM ({RECENT_DEMAND_LINES_SQL})
"""

WEATHER_TEXT_SQL = f"""
SELECT *, min(line_no) FILTER (starts_with(line, '"Date/Time"')) OVER (PARTITION BY file_id) AS header_line
FROM ({_lines("weather_files")})
"""

WEATHER_LINES_SQL = rf"""
SELECT file_id, line_no, station_id, report_month, fetched_at,
       {cast_if_matches_sql("fields[1]", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d", "TIMESTAMP")} AS ts,
       {", ".join(map(_station_field_sql, STATION_COLUMNS))}
FROM (SELECT *, regexp_extract_all(line, '"((?:[^"]|"")*)"(?:,|$)', 1) AS fields FROM ({WEATHER_TEXT_SQL}))
WHERE line_no > header_line AND trim(line) <> ''
"""

RECENT_WEATHER_LINES_SQL = f"""
SELECT * FROM ({WEATHER_LINES_SQL}) WHERE ts IS NOT NULL AND year(report_month) BETWEEN 2023 AND 2025
"""

LOAD_WEATHER_FILES_SQL = (
    f"SELECT * EXCLUDE (report_month, fetched_at) FROM ({RECENT_WEATHER_LINES_SQL})"
)

DOCUMENT_BLOCKS_SQL = rf"""
SELECT * EXCLUDE (body), {_xml_elements_sql("body", "ZonalDemands")} AS blocks FROM forecast_documents
WHERE regexp_full_match(body, '(?s)(<\?xml[^>]*>)?\s*<Document[\s>].*</Document>\s*')
"""

DOCUMENT_ENTRIES_SQL = rf"""
WITH blocks AS (
    SELECT * EXCLUDE (blocks), unnest(blocks) AS block, generate_subscripts(blocks, 1) AS block_no
    FROM ({DOCUMENT_BLOCKS_SQL})
), days AS (
    SELECT * EXCLUDE (block), {_parse_date_sql(_xml_element_sql("block", "DeliveryDate"))} AS delivery_date,
           {_xml_elements_sql(_xml_element_sql(_xml_element_sql("block", "ZonalDemand"), "Total"), "Demand")} AS entries
    FROM blocks WHERE block_no <= 35
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY block_no, place)::INT AS entry_no,
           {_parse_hour_sql(_xml_element_sql("entry", "DeliveryHour"))} AS hour_ending,
           {cast_if_matches_sql(_xml_element_sql("entry", "EnergyMW"), r"-?\d+", "DOUBLE")} AS demand
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM days)
)
SELECT *, CASE WHEN hour_ending BETWEEN 1 AND 24 AND demand IS NOT NULL
               THEN delivery_date + to_hours(hour_ending) END AS ts
FROM entries
"""

VALID_ENTRIES_SQL = f"""
SELECT document_id, entry_no, series_id, issue_date, delivery_date, hour_ending, ts, ts::DATE AS rolled_date,
       demand, fetched_at
FROM ({DOCUMENT_ENTRIES_SQL}) WHERE ts IS NOT NULL
"""

LOAD_DEMAND_FORECAST_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({VALID_ENTRIES_SQL})"

CURRENT_ENTRIES_SQL = f"""
SELECT * FROM ({VALID_ENTRIES_SQL})
QUALIFY rank() OVER (PARTITION BY series_id ORDER BY issue_date DESC, fetched_at DESC, document_id DESC) = 1
"""

WEATHER_SAMPLES_SQL = f"""
SELECT *, make_timestamp(dt::BIGINT * 1000000) AS ts_utc FROM (
    SELECT response_id, sample_no, station_id, kind, fetched_at, {_json_number_sql("dt", "'BIGINT', 'UBIGINT'")} AS dt,
           {_json_number_sql("main.temp")} AS temperature, {_json_number_sql("main.humidity")} AS humidity,
           {_json_number_sql("main.pressure")} AS pressure_hpa
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS sample_no
        FROM (SELECT * EXCLUDE (body), json_extract(CASE WHEN json_valid(body) THEN body END, '$.list[*]') AS items
              FROM weather_responses)))
WHERE dt BETWEEN 0 AND 9999999999
"""

LOAD_SERVICE_HISTORY_SQL = f"""
SELECT response_id, sample_no, station_id, ts_utc, temperature, humidity, pressure_hpa
FROM ({WEATHER_SAMPLES_SQL}) WHERE kind = 'history' AND year(ts_utc) BETWEEN 2022 AND 2025
"""

HOURLY_WEATHER_FORECAST_SQL = f"""
WITH samples AS (SELECT * FROM ({WEATHER_SAMPLES_SQL}) WHERE kind = 'forecast'),
grid AS (
    SELECT response_id, station_id, step::INT AS step, first_ts + to_hours(step - 1) AS ts_utc
    FROM (SELECT *, unnest(range(1, 121)) AS step
          FROM (SELECT response_id, station_id, arg_min(ts_utc, sample_no) AS first_ts FROM samples GROUP BY ALL))
), points AS (
    SELECT response_id, ts_utc, avg(temperature) AS temperature, avg(humidity) AS humidity,
           avg(pressure_hpa / 10) AS pressure
    FROM samples GROUP BY ALL
)
SELECT response_id, step, station_id, ts_utc, ts_utc + to_hours(coalesce(utc_offset_hours, 0)) AS ts_local,
       {", ".join(f"{interpolate_sql(name, 'response_id', 'step')} AS {name}" for name in WEATHER_PREFIXES.values())}
FROM grid LEFT JOIN points USING (response_id, ts_utc) LEFT JOIN weather_stations USING (station_id)
"""

CURRENT_WEATHER_FORECAST_SQL = f"""
SELECT h.* FROM ({HOURLY_WEATHER_FORECAST_SQL}) h JOIN weather_responses USING (response_id)
QUALIFY rank() OVER (PARTITION BY h.station_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def _file_audit_sql(
    source: str, owner_column: str, report_year_expr: str, lines_sql: str
) -> str:
    return f"""
    SELECT '{source}' AS source, file_id, {owner_column} AS owner_id, fetched_at, stated_year::INT AS report_year, file_name,
           CASE WHEN NOT is_wanted THEN 'outside' WHEN good > 0 THEN 'loaded' ELSE 'quarantined' END AS status,
           CASE WHEN NOT is_wanted THEN 'other_report_year' WHEN good > 0 THEN NULL
                WHEN bad > 0 THEN 'no_good_lines' ELSE 'no_data_lines' END AS reason,
           coalesce(good, 0) * is_wanted::INT AS kept_lines, 0::BIGINT AS outside_lines,
           coalesce(bad, 0) * is_wanted::INT AS bad_lines
    FROM (SELECT *, {report_year_expr} AS stated_year, stated_year BETWEEN 2023 AND 2025 AS is_wanted FROM {source}_files)
    LEFT JOIN (SELECT file_id, count(ts) AS good, count(*) - count(ts) AS bad FROM ({lines_sql}) GROUP BY ALL)
    USING (file_id)"""


ACCOUNT_HISTORY_FILES_SQL = f"""
{_file_audit_sql("demand", "series_id", "report_year", DEMAND_LINES_SQL)}
UNION ALL {_file_audit_sql("weather", "station_id", "year(report_month)", WEATHER_LINES_SQL)}
"""
