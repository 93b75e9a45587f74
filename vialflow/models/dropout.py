"""Second-dose dropout prediction."""

from datetime import date

from pyspark.ml.feature import RFormula
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, floor, lit, months_between, when

from vialflow import defaults
from vialflow.models.logistic import fit_logistic
from vialflow.operators.coverage.courses import get_first_two_doses
from vialflow.operators.joins import lookup
from vialflow.runtime import stage
from vialflow.sources.tables import Source, Tables, open_tables

_FEATURES = ["age", "age_unknown", "type_id"]
_MAX_PLAUSIBLE_AGE = 110
# Minimal L2 regularisation to keep the fit well-defined for products with few patients.
_RIDGE = 1e-4


def second_dose_dropout(
    spark: SparkSession,
    source: Source,
    train_before: date = defaults.TRAIN_BEFORE,
    started_before: date = defaults.STARTED_BEFORE,
    return_within_days: int = 120,
) -> DataFrame:
    """Score each patient's risk of missing a required second dose, for targeting reminders.

    Trains a logistic regression on age and first-dose product using courses started before
    ``train_before``, then scores courses started in ``[train_before, started_before)``. Risk
    defaults to 0.5 if the training set is empty. Raises if the fit does not converge.

    Returns ``patient_id, dropped_out, risk``, where ``dropped_out`` is the observed outcome.
    """
    courses = stage(
        _course_features(open_tables(spark, source), started_before, return_within_days)
    )
    test_df = courses.filter(col("date1") >= train_before)
    # Aggregate identical observations into weighted rows so the solver iterates over a small table.
    train_df = stage(
        courses.filter(col("date1") < train_before)
        .groupBy(*_FEATURES, "dropped_out")
        .count()
    )
    if train_df.isEmpty():
        scored = test_df.withColumn("risk", lit(0.5))
    else:
        formula = RFormula(
            formula=f"dropped_out ~ {' + '.join(_FEATURES)}", handleInvalid="keep"
        )
        encoder = formula.fit(train_df)
        model = fit_logistic(encoder.transform(train_df), _RIDGE)
        scored = model.transform(encoder.transform(test_df)).withColumnRenamed(
            "prediction", "risk"
        )
    return scored.select("patient_id", "dropped_out", "risk")


def _course_features(
    tables: Tables, started_before: date, return_within_days: int
) -> DataFrame:
    multi_dose_types = tables["vaccine_types"].filter(col("required_doses") > 1)
    started_courses = (
        get_first_two_doses(tables)
        .filter(col("date1") < started_before)
        .join(tables["patients"], "patient_id")
        .withColumnRenamed("type1", "type_id")
    )
    returned_on_time = datediff("date2", "date1") <= return_within_days
    # Missing, future and placeholder birth dates give no valid age and share one indicator feature.
    age = floor(months_between("date1", "born_on") / 12)
    is_valid_age = age.between(0, _MAX_PLAUSIBLE_AGE).eqNullSafe(True)
    return lookup(
        started_courses, multi_dose_types.select("type_id"), "type_id"
    ).select(
        "patient_id",
        "date1",
        "type_id",
        when(is_valid_age, age).otherwise(0.0).alias("age"),
        (~is_valid_age).cast("double").alias("age_unknown"),
        (~returned_on_time.eqNullSafe(True)).alias("dropped_out"),
    )
