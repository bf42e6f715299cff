"""Definitions shared by the `*_sql` modules.

Those modules restate the jobs beside them in the plainest possible DuckDB SQL, with no regard for speed.
They serve as executable specifications: the tests run both and compare the rows. Nothing else uses them.
"""

VALID_HOUR_ROWS_SQL = """
SELECT *, delivery_date + to_hours(hour_ending) AS ts
FROM demand_history WHERE delivery_date IS NOT NULL AND hour_ending BETWEEN 1 AND 24
"""

DEMAND_READINGS_SQL = f"SELECT * FROM ({VALID_HOUR_ROWS_SQL}) WHERE demand IS NOT NULL"

DEMAND_HOURS_SQL = f"""
SELECT series_id, delivery_date, hour_ending, ts, avg(market_demand) AS market_demand, avg(demand) AS demand
FROM ({VALID_HOUR_ROWS_SQL}) GROUP BY ALL
"""

RANKED_DAYS_SQL = f"""
SELECT *, (peak_rank <= 5)::INT AS label FROM (
    SELECT *, year(delivery_date)::INT AS peak_year, row_number() OVER (
        PARTITION BY series_id, year(delivery_date) ORDER BY peak_demand DESC, delivery_date)::INT AS peak_rank
    FROM (
        SELECT series_id, delivery_date, max(demand) AS peak_demand, count(*)::INT AS n_hours,
               first(hour_ending ORDER BY demand DESC, hour_ending) AS peak_hour
        FROM ({DEMAND_HOURS_SQL}) WHERE demand IS NOT NULL GROUP BY ALL))
"""

LABELLED_HOURS_SQL = f"""
SELECT h.*, coalesce(d.label = 1 AND abs(hour_ending - peak_hour) <= 3, false)::INT AS label
FROM ({DEMAND_HOURS_SQL}) h LEFT JOIN ({RANKED_DAYS_SQL}) d USING (series_id, delivery_date)
"""

STATION_TIMES_SQL = """
SELECT station_id, ts, avg(temperature) AS temperature, avg(dew_point) AS dew_point,
       avg(humidity) AS humidity, avg(pressure) AS pressure
FROM weather_history WHERE ts IS NOT NULL GROUP BY ALL
"""

SERIES_HOURS_SQL = f"""
SELECT h.*, temperature, dew_point, humidity, pressure
FROM ({LABELLED_HOURS_SQL}) h
LEFT JOIN demand_series s USING (series_id)
LEFT JOIN ({STATION_TIMES_SQL}) w ON w.station_id = s.station_id AND w.ts = h.ts
"""

SERIES_MAX_TEMPERATURE_SQL = """
SELECT series_id, ts::DATE AS delivery_date, max(temperature) AS heat
FROM weather_history JOIN demand_series USING (station_id) WHERE temperature IS NOT NULL GROUP BY ALL
"""

ISSUE_HOURS_SQL = """
SELECT series_id, issue_date, delivery_date, hour_ending, (delivery_date - issue_date)::INT AS lead_days,
       arg_min(demand, line_no) AS demand
FROM demand_forecasts
WHERE delivery_date IS NOT NULL AND hour_ending BETWEEN 1 AND 24 AND demand IS NOT NULL GROUP BY ALL
"""

ZONE_SERIES_HOURS_SQL = f"""
SELECT * FROM ({DEMAND_READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY zone_id, series_id, ts ORDER BY loaded_at DESC, demand DESC) = 1
"""

ZONE_HOURS_SQL = f"""
SELECT zone_id, delivery_date, hour_ending, ts, sum(demand) AS zone_demand, count(*) AS n_series
FROM ({ZONE_SERIES_HOURS_SQL}) GROUP BY ALL
"""

WEATHER_PREFIXES = {"temp": "temperature", "hum": "humidity", "press": "pressure"}


def hour_list_sql(aggregate: str, hour: str, hours: range) -> str:
    """The list of `aggregate` over the rows of each of `hours`."""
    return (
        "["
        + ", ".join(f"{aggregate} FILTER ({hour} = {value})" for value in hours)
        + "]"
    )


def weather_lists_sql(ts: str) -> str:
    """The three weather hour lists, by the clock hour of `ts`."""
    return ", ".join(
        f"{hour_list_sql(f'avg({name})', f'hour({ts})', range(24))} AS {prefix}_hours"
        for prefix, name in WEATHER_PREFIXES.items()
    )


def profile(*prefixes: str, legacy: bool = False) -> str:
    """For each prefix, its hour list, padded if absent, and its maximum, mean and minimum."""
    columns = []
    for prefix in prefixes:
        hours = f"days.{prefix}_hours"
        legacy_mean = (
            f"(list_sum({hours}) + list_max({hours})) / (list_count({hours}) + 1)"
        )
        mean = legacy_mean if legacy else f"list_avg({hours})"
        columns += [
            f"coalesce({hours}, list_resize([]::DOUBLE[], 24)) AS {prefix}_hours",
            f"list_max({hours}) AS {prefix}_max, {mean} AS {prefix}_mean, list_min({hours}) AS {prefix}_min",
        ]
    return ", ".join(columns)


def threshold_at_issue_sql(forecast: str) -> str:
    """The fifth highest peak in the table `days` that was known at the issue of the row `forecast`."""
    return f"""(
        SELECT list(known.peak_demand ORDER BY known.peak_demand DESC)[5] FROM days known
        WHERE known.series_id = {forecast}.series_id AND known.peak_year = year({forecast}.delivery_date)
          AND known.delivery_date < {forecast}.issue_date)"""
