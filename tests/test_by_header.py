"""Tests for unioning files by header column name. All file contents are synthetic."""

import csv
import datetime as dt
import random

import pytest

from gridcrest import plans
from gridcrest.plans.ingest_sql import DEMAND_LINES_SQL, WEATHER_LINES_SQL
from gridcrest.sources.schemas import STATION_COLUMNS
from tests.comparison import assert_matches_sql


def test_load_by_header_matches_positional_load_for_standard_layout(spark, small_dir):
    df = plans.load_files_by_header(spark, small_dir)
    demand_sql = (
        f"series_id AS owner_id, market_demand, demand FROM ({DEMAND_LINES_SQL})"
    )
    weather_sql = f"station_id AS owner_id, {', '.join(STATION_COLUMNS)} FROM ({WEATHER_LINES_SQL})"
    for source, sql in {"demand": demand_sql, "weather": weather_sql}.items():
        assert_matches_sql(
            df.filter(f"source = '{source}'"),
            f"SELECT file_id, ts, {sql} WHERE ts IS NOT NULL",
            small_dir,
        )
