"""Explicit input schemas. Schema inference is avoided so that malformed data can't change a column's type."""

# Measurement columns of a station file, in file order. Each is followed by its quality flag.
STATION_MEASURES = (
    "temperature",
    "dew_point",
    "humidity",
    "wind_dir",
    "wind_speed",
    "visibility",
    "pressure",
    "humidex",
    "wind_chill",
)
STATION_COLUMNS = (
    *(name for m in STATION_MEASURES for name in (m, f"{m}_flag")),
    "conditions",
)
STATION_FIELDS = ", ".join(
    f"{name} {'double' if name in STATION_MEASURES else 'string'}"
    for name in STATION_COLUMNS
)

GRID_ZONES_SCHEMA = "zone_id bigint, zone_name string"
WEATHER_STATIONS_SCHEMA = (
    "station_id bigint, station_name string, utc_offset_hours int, "
    "latitude double, longitude double, elevation double"
)
DEMAND_SERIES_SCHEMA = (
    "series_id bigint, zone_id bigint, station_id bigint, series_name string"
)
DEMAND_HISTORY_SCHEMA = (
    "series_id bigint, zone_id bigint, delivery_date date, hour_ending int, "
    "market_demand double, demand double, loaded_at timestamp_ntz"
)
WEATHER_HISTORY_SCHEMA = (
    f"station_id bigint, ts timestamp_ntz, {STATION_FIELDS}, loaded_at timestamp_ntz"
)
DEMAND_FORECASTS_SCHEMA = "series_id bigint, issue_date date, line_no int, delivery_date date, hour_ending int, demand double"

# Downloads: one row per fetched file. The first column is its ID and `body` holds its full text.
DEMAND_FILES_SCHEMA = (
    "file_id bigint, series_id bigint, report_year int, "
    "file_name string, fetched_at timestamp_ntz, body string"
)
WEATHER_FILES_SCHEMA = (
    "file_id bigint, station_id bigint, report_month date, "
    "file_name string, fetched_at timestamp_ntz, body string"
)
FORECAST_DOCUMENTS_SCHEMA = "document_id bigint, series_id bigint, issue_date date, fetched_at timestamp_ntz, body string"
WEATHER_RESPONSES_SCHEMA = "response_id bigint, station_id bigint, kind string, fetched_at timestamp_ntz, body string"

# Flat folders: a mapping of series and stations to folders, and an optional log of file IDs and fetch times by path.
REGIONS_SCHEMA = (
    "series_id bigint, station_id bigint, demand_folder string, weather_folder string"
)
DOWNLOAD_LOG_SCHEMA = (
    "source string, path string, file_id bigint, fetched_at timestamp_ntz"
)
