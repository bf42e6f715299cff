"""Tests that stored tables reach the same state after out-of-order, repeated or interrupted updates."""

import pytest
from pyspark.sql.functions import count

from gridcrest import plans
from gridcrest.plans import maintenance_sql
from gridcrest.plans.common_sql import RANKED_DAYS_SQL
from gridcrest.sources.inputs import Inputs
from gridcrest.sources.tables import ValidatedTable, Table, accepted
from gridcrest.stores.file_ledger import FileLoader
from gridcrest.stores.labels import PeakLabelStore
from tests.comparison import assert_same_rows, run_sql

# Load the newer files first, then the older ones, then replay some of each.
OUT_OF_ORDER_FILTERS = ("day(fetched_at) = 15", "day(fetched_at) < 15", "file_id < 10")


@pytest.mark.parametrize(
    "job", [plans.refresh_demand_history, plans.archive_forecast_issues]
)
def test_job_is_idempotent(spark, messy_dir, tmp_path, job):
    first_result = job(spark, messy_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, messy_dir, str(tmp_path)).toArrow(), first_result)


def test_label_update_matches_full_recompute_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    assert plans.update_peak_labels(spark, messy_dir, str(tmp_path)).count() > 0
    assert plans.update_peak_labels(spark, messy_dir, str(tmp_path)).count() == 0
    expected = run_sql(
        f"SELECT series_id, delivery_date, peak_demand, label FROM ({RANKED_DAYS_SQL})",
        messy_dir,
    )
    assert_same_rows(
        PeakLabelStore(spark, str(tmp_path / "peak_labels")).read().toArrow(), expected
    )


def test_interrupted_load_resumes_after_new_files_arrive(spark, messy_dir, tmp_path):
    inputs = Inputs(spark, messy_dir)
    interrupted_loader = FileLoader(
        inputs.demand_files.filter("file_id < 10"),
        inputs.weather_files.filter("file_id < 10"),
        str(tmp_path),
    )
    first_date, second_date = interrupted_loader.pending_dates()
    interrupted_loader.write_lines(first_date)
    interrupted_loader.record(first_date)
    interrupted_loader.write_lines(second_date)

    loader = FileLoader(inputs.demand_files, inputs.weather_files, str(tmp_path))
    loader.run()
    ledger_df = loader.ledger.read()
    assert_same_rows(
        ledger_df.toArrow(), run_sql(maintenance_sql.RESUME_FILE_LOAD_SQL, messy_dir)
    )
    for source, table in {"demand": loader.demand, "weather": loader.weather}.items():
        written_counts_df = (
            table.accepted().groupBy("file_id").agg(count("*").alias("good_lines"))
        )
        ledger_counts_df = ledger_df.filter(
            f"source = '{source}' AND good_lines > 0"
        ).select("file_id", "good_lines")
        assert_same_rows(written_counts_df.toArrow(), ledger_counts_df.toArrow())

    files_before_rerun = sorted(tmp_path.rglob("*"))
    loader.run()
    assert sorted(tmp_path.rglob("*")) == files_before_rerun


def test_union_of_valid_and_quarantined_demand_equals_input(spark, messy_dir, tmp_path):
    plans.quarantine_demand_rows(spark, messy_dir, str(tmp_path))
    table = ValidatedTable(spark, str(tmp_path / "screened_demand"))
    valid_df = table.accepted()
    assert (
        valid_df.groupBy("series_id", "delivery_date", "hour_ending")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    combined_df = valid_df.unionByName(table.quarantined().drop("reason"))
    assert_same_rows(combined_df.toArrow(), Inputs(spark, messy_dir).demand.toArrow())


def test_dense_table_drops_sparse_columns_and_keeps_all_joined_rows(
    spark, messy_dir, tmp_path
):
    profile = plans.sparse_column_filter(spark, messy_dir, str(tmp_path)).collect()
    dense_df = Table(spark, str(tmp_path / "dense_hours")).read()
    assert (
        set(dense_df.columns[4:])
        == {row[0] for row in profile if row.kept}
        != {row[0] for row in profile}
    )
    assert dense_df.count() == plans.join_hourly_weather(spark, messy_dir).count()


def test_every_forecast_response_produces_hourly_rows_or_is_quarantined(
    spark, messy_dir, tmp_path
):
    parsed_ids_df = (
        plans.hourly_weather_forecast(spark, messy_dir, str(tmp_path))
        .select("response_id")
        .distinct()
    )
    quarantined_df = (
        Table(spark, str(tmp_path / "response_quarantine"))
        .read()
        .filter("reason IS NOT NULL")
    )
    expected = run_sql(
        "SELECT response_id FROM weather_responses WHERE kind = 'forecast'", messy_dir
    )
    assert_same_rows(
        parsed_ids_df.union(quarantined_df.select("response_id")).toArrow(), expected
    )
