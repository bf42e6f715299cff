"""Batch jobs. Each takes `(spark, data_dir)` and returns a DataFrame; those that write also take `output_dir`."""

from gridcrest.plans.baselines import (
    auc_summary,
    hourly_roc_auc,
    logistic_peak_baseline,
    mean_roc_band,
    roc_auc,
    roc_curve,
    roc_on_grid,
)
from gridcrest.plans.decisions import (
    calibrate_peak_chances,
    explain_peak_outlook,
    peak_alert_thresholds,
)
from gridcrest.plans.feature_sets import (
    class_balance,
    daily_scoring_set,
    daily_scoring_set_legacy,
    daily_training_set,
    daily_training_set_legacy,
    hourly_training_set,
    hourly_training_set_legacy,
    peak_band_anchors,
    stratified_folds,
)
from gridcrest.plans.forecast_review import (
    area_forecast_peaks,
    demand_forecast_accuracy,
    forecast_as_of_day_before,
    forecast_horizon_hours,
    forecast_horizon_max,
    forecast_revisions,
    peak_call_backtest,
    weather_forecast_accuracy,
)
from gridcrest.plans.ingest import (
    account_history_files,
    hourly_weather_forecast,
    load_demand_files,
    load_demand_forecast,
    load_files_by_header,
    load_service_history,
    load_weather_files,
)
from gridcrest.plans.maintenance import (
    archive_forecast_issues,
    load_new_files,
    merge_demand_downloads,
    merge_weather_downloads,
    refresh_demand_history,
    resume_file_load,
    update_peak_labels,
)
from gridcrest.plans.outlook import (
    daily_peak_outlook,
    daily_peak_outlook_legacy,
    fit_daily_classifier,
    hourly_peak_outlook,
    hourly_peak_outlook_legacy,
    per_series_peak_outlook,
)
from gridcrest.plans.peaks import (
    load_shape_clusters,
    peak_timing,
    running_peak_threshold,
    series_peak_shares,
    temperature_response,
    top_days_per_year,
    zone_peak_hours,
)
from gridcrest.plans.quality import (
    audit_forecast_documents,
    demand_gaps,
    demand_year_coverage,
    history_year_bounds,
    quarantine_demand_rows,
    scoring_range_check,
    sparse_column_filter,
    weather_clock_check,
    weather_file_headers,
    weather_month_coverage,
)
from gridcrest.plans.regions import flat_folder_run
from gridcrest.plans.reshaping import (
    demand_day_profiles,
    forecast_day_profiles,
    interpolate_weather_gaps,
    join_hourly_weather,
    resample_daily_max,
    unpivot_series,
    weather_day_profiles,
)
from gridcrest.plans.sketches import (
    approx_feature_profile,
    approx_hourly_roc,
    approx_load_duration,
    approx_reported_hours,
)

__all__ = [
    "account_history_files",
    "approx_feature_profile",
    "approx_hourly_roc",
    "approx_load_duration",
    "approx_reported_hours",
    "archive_forecast_issues",
    "area_forecast_peaks",
    "auc_summary",
    "audit_forecast_documents",
    "calibrate_peak_chances",
    "class_balance",
    "daily_peak_outlook",
    "daily_peak_outlook_legacy",
    "daily_scoring_set",
    "daily_scoring_set_legacy",
    "daily_training_set",
    "daily_training_set_legacy",
    "demand_day_profiles",
    "demand_forecast_accuracy",
    "demand_gaps",
    "demand_year_coverage",
    "explain_peak_outlook",
    "fit_daily_classifier",
    "forecast_as_of_day_before",
    "forecast_day_profiles",
    "forecast_horizon_hours",
    "forecast_horizon_max",
    "forecast_revisions",
    "history_year_bounds",
    "hourly_peak_outlook",
    "hourly_peak_outlook_legacy",
    "hourly_roc_auc",
    "hourly_training_set",
    "hourly_training_set_legacy",
    "hourly_weather_forecast",
    "interpolate_weather_gaps",
    "join_hourly_weather",
    "load_demand_files",
    "load_demand_forecast",
    "load_new_files",
    "load_service_history",
    "load_shape_clusters",
    "load_weather_files",
    "logistic_peak_baseline",
    "mean_roc_band",
    "merge_demand_downloads",
    "merge_weather_downloads",
    "peak_alert_thresholds",
    "peak_band_anchors",
    "peak_call_backtest",
    "peak_timing",
    "per_series_peak_outlook",
    "quarantine_demand_rows",
    "refresh_demand_history",
    "resample_daily_max",
    "resume_file_load",
    "roc_auc",
    "roc_curve",
    "roc_on_grid",
    "running_peak_threshold",
    "scoring_range_check",
    "series_peak_shares",
    "sparse_column_filter",
    "stratified_folds",
    "temperature_response",
    "top_days_per_year",
    "unpivot_series",
    "update_peak_labels",
    "weather_clock_check",
    "weather_day_profiles",
    "weather_file_headers",
    "weather_forecast_accuracy",
    "weather_month_coverage",
    "zone_peak_hours",
]
