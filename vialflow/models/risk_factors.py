"""Risk factors for adverse reactions after a dose."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from vialflow import defaults
from vialflow.models.logistic import fit_logistic
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.operators.safety.reactions import with_reaction
from vialflow.runtime import create_literal_df, stage
from vialflow.sources.tables import Source, open_tables

_DAYS_PER_DECADE = 3652.5


def reaction_risk_factors(
    spark: SparkSession,
    source: Source,
    type_ids: Sequence[str] = defaults.MAIN_TYPES,
    within_days: int = defaults.REACTION_DAYS,
) -> DataFrame:
    """Estimate the effects of product, age and gender on the odds of a symptom after a dose.

    Fits an unpenalised logistic regression on doses of ``type_ids`` given to patients with a known
    birth date. The terms are ``intercept``, ``age`` in decades, ``female``, and an indicator for
    each product except the first, which is the reference category. Raises if the fit does not
    converge.

    Returns ``term, coefficient`` in log odds. Coefficients are null if no doses qualify.
    """
    tables = open_tables(spark, source)
    doses = facts.with_batch(facts.doses(tables), tables).filter(
        col("type_id").isin(*type_ids)
    )
    doses = lookup(
        doses, tables["patients"].filter(col("born_on").isNotNull()), "patient_id"
    )
    features = {
        "age": datediff("held_on", "born_on") / _DAYS_PER_DECADE,
        "female": col("gender").eqNullSafe("F"),
        **{type_id.lower(): col("type_id") == type_id for type_id in type_ids[1:]},
    }
    # Aggregate identical observations into weighted rows. The estimates are unchanged, and the
    # solver iterates over a table whose size no longer depends on the number of doses.
    observations = stage(
        with_reaction(doses, facts.get_diagnosis_records(tables), within_days)
        .withColumns(features)
        .groupBy(*features, col("reacted").cast("double").alias("label"))
        .count()
    )
    coefficients = [None] * (len(features) + 1)
    if not observations.isEmpty():
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = fit_logistic(assembler.transform(observations))
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    rows = zip(["intercept", *features], coefficients)
    return create_literal_df(spark, rows, "term string, coefficient double")
