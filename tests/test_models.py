"""Test the models for holdout performance, agreement with reference fits and temporal leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from tests.programmes import day
from tests.support import assert_rows, collect_tuples, sql_rows
from vialflow.catalogue import JOB_GROUPS
from vialflow.models.attendance import attendance_forecast
from vialflow.models.clusters import symptom_profile_clusters
from vialflow.models.dropout import second_dose_dropout
from vialflow.models.logistic import NotConvergedError, fit_logistic
from vialflow.models.risk_factors import reaction_risk_factors
from vialflow.sources.tables import open_tables

COURSES_SQL = """
    SELECT patient_id, NOT EXISTS (
        FROM dose e WHERE e.patient_id = d.patient_id AND e.held_on - d.held_on BETWEEN 1 AND 120
    ), held_on
    FROM dose_day d JOIN patients USING (patient_id) JOIN vaccine_types USING (type_id)
    WHERE day_number = 1 AND required_doses > 1
      AND held_on BETWEEN DATE '2021-05-01' AND DATE '2021-06-30'
"""


def test_forecast_outperforms_median_baseline(spark, medium_data):
    forecast = attendance_forecast(spark, medium_data)
    expected = sql_rows(
        medium_data,
        """SELECT held_on, station, count(patient_id)
           FROM logged_session LEFT JOIN dose USING (held_on, station)
           WHERE held_on >= DATE '2021-05-01' GROUP BY held_on, station""",
    )
    assert_rows(forecast.drop("predicted"), expected)
    actual, predicted = np.array(
        collect_tuples(forecast.select("attendees", "predicted"))
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert (
        np.abs(actual - predicted).mean()
        <= 0.75 * np.abs(actual - np.median(actual)).mean()
    )


def test_forecast_has_no_leakage_from_same_day_or_later_doses(spark, small_data):
    tables = dict(open_tables(spark, small_data))
    cutoff = day("06-07")
    censored_tables = tables | {"doses": tables["doses"].where(col("held_on") < cutoff)}
    full_df, censored_df = (
        attendance_forecast(spark, source)
        .where(col("held_on") <= cutoff)
        .drop("attendees")
        for source in (tables, censored_tables)
    )
    assert cutoff in {row.held_on for row in censored_df.collect()}
    assert_rows(full_df, collect_tuples(censored_df))


def create_outcome_counts(spark, scale):
    """Create weighted observations with odds of 1:3 when the feature is 0 and 4:1 when it is 1."""
    rows = [(0, 1.0, 10), (0, 0.0, 30), (1, 1.0, 8), (1, 0.0, 2)]
    observations = [
        (Vectors.dense([value]), label, count * scale) for value, label, count in rows
    ]
    return spark.createDataFrame(observations, ["features", "label", "count"]).coalesce(
        1
    )


@pytest.mark.parametrize("times", [1, 100_000, 10**10])
def test_logistic_fit_is_invariant_to_weight_scaling(spark, times):
    model = fit_logistic(create_outcome_counts(spark, times))
    assert [model.intercept, *model.coefficients] == pytest.approx(
        np.log([1 / 3, 12]), abs=1e-9
    )


def test_logistic_fit_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        fit_logistic(create_outcome_counts(spark, 1), max_steps=1)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_dropout_risk_meets_holdout_auc_threshold(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored_df = second_dose_dropout(spark, data_dir)
    assert_rows(
        scored_df.drop("risk"), [row[:2] for row in sql_rows(data_dir, COURSES_SQL)]
    )
    scores = scored_df.toPandas()
    n_positive = scores.dropped_out.sum()
    n_negative = (~scores.dropped_out).sum()
    u_statistic = (
        scores.risk.rank()[scores.dropped_out].sum() - n_positive * (n_positive + 1) / 2
    )
    assert scores.risk.between(0, 1).all()
    assert u_statistic / (n_positive * n_negative) >= 0.65


def test_dropout_risk_has_no_leakage_from_later_doses(spark, small_data):
    tables = dict(open_tables(spark, small_data))
    courses_df = spark.createDataFrame(
        sql_rows(small_data, COURSES_SQL), ["code", "dropped", "started"]
    )
    is_later_dose = (col("patient_id") == col("code")) & (
        col("held_on") > col("started")
    )
    censored_tables = tables | {
        "doses": tables["doses"].join(courses_df, is_later_dose, "left_anti")
    }
    full_df, censored_df = (
        second_dose_dropout(spark, source).drop("dropped_out")
        for source in (tables, censored_tables)
    )
    assert_rows(full_df, collect_tuples(censored_df))


@pytest.mark.parametrize("data", ["messy_data", "medium_data"])
def test_risk_factors_match_maximum_likelihood_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    doses = sql_rows(
        data_dir,
        """SELECT 1, (held_on - born_on) / 3652.5, coalesce(gender = 'F', false),
                  type_id = 'V02', type_id = 'V03', EXISTS (
                      FROM diagnosis g
                      WHERE g.patient_id = d.patient_id AND diagnosed_on - held_on BETWEEN 0 AND 7)
           FROM traced_dose d JOIN patients USING (patient_id)
           WHERE born_on IS NOT NULL AND type_id IN ('V01', 'V02', 'V03')""",
    )
    observations = np.array(doses, dtype=float)
    features = observations[:, :5]
    labels = observations[:, 5]
    coefficients = np.zeros(5)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        coefficients += np.linalg.solve(hessian, features.T @ (labels - probabilities))

    expected = dict(zip(["intercept", "age", "female", "v02", "v03"], coefficients))
    assert dict(reaction_risk_factors(spark, data_dir).collect()) == pytest.approx(
        expected, abs=1e-8
    )


@pytest.mark.parametrize("data", ["messy_data", "medium_data"])
def test_clusters_explain_symptom_profile_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    patient_symptoms = sql_rows(
        data_dir,
        "SELECT DISTINCT patient_id, symptom FROM diagnosis JOIN symptoms USING (symptom)",
    )
    profiles = pd.crosstab(*map(pd.Series, zip(*patient_symptoms)))
    result = (
        symptom_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )

    assert list(result.index) == list(profiles.index)
    assert list(result.symptom_count) == list(profiles.sum(axis=1))
    assert result.cluster_id.between(0, 7).all()
    assert result.cluster_id.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    cluster_residuals = profiles - profiles.groupby(result.cluster_id).transform("mean")
    global_residuals = profiles - profiles.mean()
    assert (cluster_residuals**2).to_numpy().sum() <= 0.7 * (
        global_residuals**2
    ).to_numpy().sum()


@pytest.mark.parametrize("model", JOB_GROUPS["Models"])
def test_model_returns_finite_estimates_on_tiny_dataset(spark, tidy, model):
    estimates = [row[-1] for row in model(spark, tidy).collect()]
    assert estimates and np.isfinite(estimates).all()
