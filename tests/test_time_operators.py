"""Test timestamp arithmetic, interpolation, as-of joins, demand profiles and peak labels."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, unix_seconds

from gridcrest import plans
from gridcrest.functions import clock
from gridcrest.operators.joins import join_as_of
from gridcrest.operators.quality import drop_sparse_columns
from gridcrest.operators.timeseries import interpolate_linear
from tests.samples import at, date_range, make_demand_row

DAY = dt.date(2025, 3, 9)


@pytest.mark.parametrize(
    "moment",
    [
        dt.datetime(2025, 3, 9, 2),
        dt.datetime(2024, 11, 3, 1),
        dt.datetime(1969, 1, 1, 23),
    ],
)
def test_timestamp_conversions_ignore_dst(spark, moment):
    seconds = int(moment.replace(tzinfo=dt.UTC).timestamp())
    df = (
        spark.range(1)
        .select(clock.timestamp_ntz_literal(moment).alias("ts"))
        .select(
            clock.epoch_hour("ts"),
            unix_seconds(clock.from_utc_ntz("ts")),
            clock.from_epoch_hour(clock.epoch_hour("ts")),
            clock.from_unix_seconds(lit(seconds)),
            clock.to_utc_ntz(clock.from_utc_ntz("ts")),
        )
    )
    assert tuple(df.first()) == (seconds // 3600, seconds, moment, moment, moment)


def test_interpolation_matches_pandas(spark):
    rng = random.Random(1)
    points = [
        (key, position, rng.choice([None, rng.uniform(-9, 9)]), None)
        for key in range(30)
        for position in rng.sample(range(40), rng.randint(1, 12))
    ]
    df = spark.createDataFrame(
        points, "key int, position int, value double, never double"
    )
    interpolated_pdf = interpolate_linear(
        df, ["key"], "position", ["value", "never"], until=45
    ).toPandas()
    assert interpolated_pdf["key"].nunique() == 30
    for key, group in interpolated_pdf.sort_values("position").groupby("key"):
        observed = pd.Series(
            {position: value for k, position, value, _ in points if k == key},
            dtype=float,
        )
        reindexed = observed.reindex(range(observed.index.min(), 46))
        assert list(group["position"]) == list(reindexed.index)
        np.testing.assert_allclose(group["value"], reindexed.interpolate(), atol=1e-12)
        assert list(group["n_filled"]) == list(
            reindexed.isna() & reindexed.interpolate().notna()
        )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(2)
    events = [
        (rng.randrange(3), at(DAY, rng.randrange(150) / 4), event_id)
        for event_id in range(80)
    ]
    rows = [
        (row_id, rng.choice([None, 0, 1, 2, 3]), at(DAY, rng.randrange(-9, 170) / 4))
        for row_id in range(300)
    ]
    joined_df = join_as_of(
        spark.createDataFrame(rows, "id int, key int, ts timestamp_ntz"),
        spark.createDataFrame(events, "key int, ts timestamp_ntz, event int"),
        "key",
        "ts",
        "event",
    )
    expected = [
        (
            row_id,
            max(
                (event for event in events if event[0] == key and event[1] <= ts),
                default=[None],
            )[-1],
        )
        for row_id, key, ts in rows
    ]
    assert sorted(map(tuple, joined_df.select("id", "event").collect())) == expected


def test_profile_statistics_aggregate_over_hours_not_rows(spark, make_tables):
    readings = [(1, 5.0), (1, 15.0), (2, 20.0), (3, None), (24, 30.0), (25, 99.0)]
    profile = plans.demand_day_profiles(
        spark,
        make_tables(demand_history=[make_demand_row(1, DAY, *r) for r in readings]),
    ).first()
    assert (profile.demand_1, profile.demand_3, profile.demand_24, profile.n_hours) == (
        10,
        None,
        30,
        3,
    )
    assert (
        profile.demand_min,
        profile.demand_mean,
        profile.legacy_mean,
        profile.demand_max,
    ) == (10, 20, 22.5, 30)


def test_top_days_break_ties_by_earliest_date_and_include_partial_years(
    spark, make_tables
):
    days = date_range("2024-12-29", 10)
    top_days_df = plans.top_days_per_year(
        spark,
        make_tables(demand_history=[make_demand_row(1, day, 24, 7.0) for day in days]),
    )
    assert [
        row.delivery_date
        for row in top_days_df.orderBy("peak_year", "peak_rank").collect()
    ] == days[:8]


def test_peak_and_midnight_anchors_label_different_hours(spark, make_tables):
    rows = [
        make_demand_row(1, DAY, hour, 9.0 if hour == 17 else None)
        for hour in range(1, 24)
    ]
    rows.append(make_demand_row(1, DAY - dt.timedelta(days=1), 24, None))
    labeled_rows = (
        plans.peak_band_anchors(spark, make_tables(demand_history=rows))
        .orderBy("ts")
        .collect()
    )
    assert [row.ts.hour for row in labeled_rows if row.peak_label] == [
        14,
        15,
        16,
        17,
        18,
        19,
        20,
    ]
    assert [row.ts.hour for row in labeled_rows if row.midnight_label] == [
        0,
        21,
        22,
        23,
    ]


def test_drops_column_with_exactly_80_percent_nulls(spark):
    df = spark.range(10).selectExpr(
        "id", "if(id < 7, NULL, 1) AS mostly", "if(id < 8, NULL, '') AS too_often"
    )
    dense_df, _ = drop_sparse_columns(df, ["mostly", "too_often"])
    assert dense_df.columns == ["id", "mostly"]
