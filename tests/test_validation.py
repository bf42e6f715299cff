"""Test the validation jobs and the logistic baseline against independent reference implementations."""

import numpy as np
import pytest

from gridcrest import plans
from gridcrest.operators.classifier import BoostingSettings
from gridcrest.plans.feature_sets_sql import (
    DAILY_TRAINING_SET_SQL,
    HOURLY_TRAINING_SET_SQL,
    STRATIFIED_FOLDS_SQL,
)
from gridcrest.sources.tables import Table
from tests.comparison import run_sql

SMALL = BoostingSettings(trees=3, depth=3)
HOURLY_FOLDS_SQL = f"""
    SELECT series_id, ts, label, (ntile(10) OVER (PARTITION BY series_id, label ORDER BY ts) - 1)::INT AS fold
    FROM ({HOURLY_TRAINING_SET_SQL})"""


def test_logistic_baseline_coefficients_match_newtons_method(spark, medium_dir):
    daily_pdf = (
        run_sql(DAILY_TRAINING_SET_SQL, medium_dir)
        .to_pandas()
        .dropna(subset=["temp_max", "hum_mean"])
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(daily_pdf)),
            daily_pdf.temp_max / 10,
            daily_pdf.hum_mean / 100,
            daily_pdf.weekday >= 5,
        ]
    )
    labels = daily_pdf.label.to_numpy()
    weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (labels == 0).sum())
    l2_penalty = np.diag([0, 0.001, 0.001, 0.001])
    coefficients = np.zeros(4)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
            + l2_penalty
        )
        coefficients -= np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (probabilities - labels))
            + l2_penalty @ coefficients,
        )
    fitted_pdf = (
        plans.logistic_peak_baseline(spark, medium_dir).toPandas().set_index("term")
    )
    assert list(
        fitted_pdf.coefficient[["intercept", "temp_max", "hum_mean", "weekend"]]
    ) == pytest.approx(coefficients, abs=1e-5)
    assert set(fitted_pdf.n_days) == {len(daily_pdf)}
