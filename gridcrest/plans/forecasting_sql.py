"""DuckDB reference queries for the model-free forecasting jobs."""

from gridcrest.plans.common_sql import DEMAND_HOURS_SQL, SERIES_HOURS_SQL
from gridcrest.plans.reshaping_sql import UNPIVOT_SERIES_SQL

LAST_DAY_REPEAT_FORECAST_SQL = f"""
WITH hours AS ({DEMAND_HOURS_SQL}), coming AS (
    SELECT *, anchor + to_hours(step) AS ts FROM (
        SELECT series_id, max(ts) AS anchor, unnest(range(1, 25))::INT AS step
        FROM hours WHERE market_demand IS NOT NULL GROUP BY series_id)
)
SELECT c.series_id, c.ts, step, coalesce(nullif(hour(c.ts), 0), 24)::INT AS hour_ending,
       max(h.ts) AS source_ts, arg_max(demand, h.ts) AS demand
FROM coming c LEFT JOIN (FROM hours WHERE demand IS NOT NULL) h
  ON h.series_id = c.series_id AND hour(h.ts) = hour(c.ts) AND h.ts <= anchor
GROUP BY 1, 2, 3
"""

LINEAR_TRENDS_SQL = f"""
SELECT series_id, metric, count(*) AS n_hours, min(ds) AS first_ts, max(ds) AS last_ts, avg(y) AS mean_value,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope_per_day,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS end_value
FROM (SELECT *, (epoch(ds) - epoch(max(ds) OVER (PARTITION BY series_id, metric))) / 86400 AS x
      FROM ({UNPIVOT_SERIES_SQL}) WHERE y IS NOT NULL)
GROUP BY 1, 2
"""

SEASONAL_PARTIAL_SUMS_SQL = f"""
SELECT series_id, metric, year(delivery_date)::INT AS year, count(DISTINCT delivery_date)::INT AS n_days,
       count(*) AS n_hours, avg(y) AS mean_value, max(abs(y)) AS largest,
       avg(y * sin(2 * pi() * hour_ending / 24)) AS daily_sine,
       avg(y * cos(2 * pi() * hour_ending / 24)) AS daily_cosine
FROM (UNPIVOT ({SERIES_HOURS_SQL}) ON market_demand, demand, temperature, dew_point, humidity, pressure
      INTO NAME metric VALUE y)
GROUP BY 1, 2, 3
"""
