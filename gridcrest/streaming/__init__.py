"""Structured Streaming jobs.

The job classes in these modules consume live streams. The functions exported here take `(spark, data_dir)`,
replay a stored table through one of those jobs, and return its final result.
"""

from gridcrest.streaming.demand import (
    stream_daily_demand,
    stream_demand_files,
    stream_demand_upsert,
    stream_top_days,
    stream_zone_load,
)
from gridcrest.streaming.forecasts import (
    stream_latest_demand_forecast,
    stream_latest_weather_forecast,
    stream_peak_alerts,
)
from gridcrest.streaming.outages import stream_station_outages
from gridcrest.streaming.watched_folder import reconcile_demand_files
from gridcrest.streaming.weather_join import stream_demand_weather_join

__all__ = [
    "reconcile_demand_files",
    "stream_daily_demand",
    "stream_demand_files",
    "stream_demand_upsert",
    "stream_demand_weather_join",
    "stream_latest_demand_forecast",
    "stream_latest_weather_forecast",
    "stream_peak_alerts",
    "stream_station_outages",
    "stream_top_days",
    "stream_zone_load",
]
