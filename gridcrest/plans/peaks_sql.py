"""DuckDB SQL equivalents of the peak reports."""

from gridcrest.plans.common_sql import (
    RANKED_DAYS_SQL,
    SERIES_MAX_TEMPERATURE_SQL,
    ZONE_HOURS_SQL,
    ZONE_SERIES_HOURS_SQL,
)

TOP_DAYS_PER_YEAR_SQL = f"""
SELECT series_id, peak_year, peak_rank, delivery_date, peak_hour, peak_demand, n_hours
FROM ({RANKED_DAYS_SQL}) WHERE peak_rank <= 5
"""

RUNNING_PEAK_THRESHOLD_SQL = f"""
SELECT series_id, delivery_date, peak_demand, list_reverse_sort(earlier_peaks)[5] AS peak_to_beat,
       coalesce(peak_demand > peak_to_beat, true) AS entered, label = 1 AS stayed
FROM (
    SELECT *, list(peak_demand) OVER (PARTITION BY series_id, peak_year ORDER BY delivery_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_peaks
    FROM ({RANKED_DAYS_SQL}))
"""

PEAK_TIMING_SQL = f"""
SELECT dimension, bucket::INT AS bucket, count(*) AS n_days, sum(label)::BIGINT AS n_top_days, avg(label) AS top_rate
FROM (SELECT label, month(delivery_date) AS month, isodow(delivery_date) - 1 AS weekday, peak_hour
      FROM ({RANKED_DAYS_SQL}))
UNPIVOT (bucket FOR dimension IN (month, weekday, peak_hour)) GROUP BY ALL
"""

TEMPERATURE_RESPONSE_SQL = f"""
SELECT series_id, (floor(heat / 2) * 2)::INT AS temp_bin, count(*) AS n_days, sum(label)::BIGINT AS n_top_days,
       avg(peak_demand) AS mean_peak, median(peak_demand) AS median_peak, max(peak_demand) AS max_peak
FROM ({RANKED_DAYS_SQL}) JOIN ({SERIES_MAX_TEMPERATURE_SQL}) USING (series_id, delivery_date) GROUP BY ALL
"""

ZONE_PEAK_HOURS_SQL = f"""
SELECT zone_id, year(delivery_date)::INT AS peak_year, row_number() OVER (
           PARTITION BY zone_id, year(delivery_date) ORDER BY zone_demand DESC, delivery_date)::INT AS peak_rank,
       zone_name, delivery_date, hour_ending AS peak_hour, zone_demand, n_series
FROM (FROM ({ZONE_HOURS_SQL})
      QUALIFY row_number() OVER (PARTITION BY zone_id, delivery_date ORDER BY zone_demand DESC, hour_ending) = 1)
LEFT JOIN grid_zones USING (zone_id)
QUALIFY peak_rank <= 5
"""

SERIES_PEAK_SHARES_SQL = f"""
SELECT *, coincident_demand / nullif(sum(coincident_demand) OVER (PARTITION BY zone_id, peak_year), 0) AS share FROM (
    SELECT h.zone_id, year(h.delivery_date)::INT AS peak_year, series_id, count(peak_rank)::INT AS n_peak_hours,
           coalesce(sum(demand) FILTER (peak_rank IS NOT NULL), 0) AS coincident_demand
    FROM ({ZONE_SERIES_HOURS_SQL}) h LEFT JOIN ({ZONE_PEAK_HOURS_SQL}) p
      ON p.zone_id = h.zone_id AND p.delivery_date = h.delivery_date AND peak_hour = hour_ending
    GROUP BY 1, 2, 3)
"""
