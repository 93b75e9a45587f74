"""Jobs that run the standard reports and analyses and write each result to its own table."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vialflow import defaults
from vialflow.operators.coverage import age_bands, completion, courses, uptake
from vialflow.operators.facts import with_staged_facts
from vialflow.operators.safety import frequency, reactions, reports
from vialflow.operators.sequences import with_row_index
from vialflow.operators.stacking import count_rows
from vialflow.operators.supply import custody, demand, stock
from vialflow.operators.workforce import rosters, tracing
from vialflow.plans.quarantine_load import load_with_quarantine
from vialflow.runtime import narrow_row_settings, run_concurrently, new_scratch_path
from vialflow.sources.store import replace_table
from vialflow.sources.tables import Source, Tables, open_tables


class _Step(NamedTuple):
    """A result's build function and the upstream results it reuses to avoid rescanning the logs."""

    build: Callable[..., DataFrame]
    needs: Sequence[str] = ()


@dataclass(frozen=True)
class ReportParameters:
    """Parameters for the staffing, logistics, stock and safety reports."""

    duty_day: date = defaults.DUTY_DATE
    role: str = defaults.ROLE
    weekday: str = defaults.WEEKDAY
    critical_after: date = defaults.CRITICAL_AFTER


@dataclass(frozen=True)
class AnalysisParameters:
    """The reference date for ages, and the worker and date range for contact tracing."""

    as_of: date = defaults.AS_OF
    traced_worker: str = defaults.TRACED_WORKER
    trace_start: date = defaults.TRACE_START
    trace_end: date = defaults.TRACE_END


def run_sql_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    parameters: ReportParameters = ReportParameters(),
) -> DataFrame:
    """Run the nine operational reports and overwrite their tables under ``output``.

    Returns ``report, row_count`` of the stored results.
    """
    with narrow_row_settings(spark):
        tables = with_staged_facts(spark, open_tables(spark, source))
        results = _store_all(
            spark, _build_report_steps(spark, tables, parameters), output
        )
    return count_rows(results, "report")


def run_analytics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    parameters: AnalysisParameters = AnalysisParameters(),
) -> DataFrame:
    """Run the fifteen coverage, safety, demand and tracing analyses and overwrite their tables.

    The job fails if the percentages of an age band do not add up to 100.

    Returns ``analysis, row_count`` of the results stored under ``output``.
    """
    with narrow_row_settings(spark):
        tables = with_staged_facts(spark, open_tables(spark, source))
        results = _store_all(
            spark, _build_analysis_steps(spark, tables, parameters), output
        )
    validate_band_totals(results["coverage_totals"])
    return count_rows(results, "analysis")


def load_and_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    output: str | None = None,
    load_id: str | None = None,
    report_parameters: ReportParameters = ReportParameters(),
    analysis_parameters: AnalysisParameters = AnalysisParameters(),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load the raw tables, quarantining invalid rows, then run all reports and analyses.

    The reports and analyses read the tables stored under ``target``, so they exclude rejected
    rows. Rerunning an interrupted job resumes the load and overwrites the results.

    Returns the ``symptom_frequency`` report stored under ``output``.
    """
    target = target or new_scratch_path(spark, "tables")
    load_with_quarantine(spark, source, target, load_id, date_formats)
    with narrow_row_settings(spark):
        tables = with_staged_facts(spark, open_tables(spark, target))
        steps = _build_report_steps(spark, tables, report_parameters)
        steps |= _build_analysis_steps(spark, tables, analysis_parameters)
        results = _store_all(spark, steps, output or f"{target}/results")
    validate_band_totals(results["coverage_totals"])
    return results["symptom_frequency"].orderBy("type_id", "symptom")


def validate_band_totals(coverage_totals: DataFrame) -> None:
    """Raise ``ValueError`` unless the percentages of each of the five age bands add up to 100."""
    for band in coverage_totals.collect():
        if not math.isclose(band["total_percent"], 100):
            raise ValueError(
                f"band {band['age_group']} adds up to {band['total_percent']}%"
            )


def _build_report_steps(
    spark: SparkSession, tables: Tables, ask: ReportParameters
) -> dict[str, _Step]:
    query = partial(_build_query_step, spark, custody.with_staged_arrivals(tables))
    return {
        "staff_on_duty": query(rosters.staff_on_duty, ask.duty_day),
        "staff_by_role_and_weekday": query(
            rosters.staff_by_role_and_weekday, ask.role, ask.weekday
        ),
        "batches_in_place": query(custody.batches_in_place),
        "batches_misplaced": query(custody.batches_misplaced),
        "critical_case_doses": query(reactions.critical_case_doses, ask.critical_after),
        "fully_vaccinated": query(completion.fully_vaccinated),
        "stock_by_station_and_type": query(stock.stock_by_station_and_type),
        "stock_by_station": _Step(
            stock.sum_over_products, ["stock_by_station_and_type"]
        ),
        "symptom_frequency": query(frequency.symptom_frequency),
    }


def _build_analysis_steps(
    spark: SparkSession, tables: Tables, ask: AnalysisParameters
) -> dict[str, _Step]:
    query = partial(_build_query_step, spark, tables)
    percentages = age_bands.band_percentages
    # Unlike its stored copy, this DataFrame retains the patients' bucketing for the join.
    age_groups = age_bands.patient_age_groups(spark, tables, ask.as_of)
    return {
        "patient_symptoms": _Step(
            lambda: with_row_index(reports.diagnoses_with_patient(tables))
        ),
        "dose_pairs": _Step(lambda: with_row_index(courses.build_dose_pairs(tables))),
        "top_symptoms_by_gender": _Step(reports.most_reported, ["patient_symptoms"]),
        "patient_age_groups": _Step(lambda: age_groups),
        "patient_dose_status": _Step(
            partial(age_bands.status_of_pairs, banded=age_groups), ["dose_pairs"]
        ),
        "coverage_by_age": _Step(
            lambda df: age_bands.pivot_age_bands(percentages(df)),
            ["patient_dose_status"],
        ),
        "coverage_totals": _Step(
            lambda df: age_bands.sum_percentages_by_band(percentages(df)),
            ["patient_dose_status"],
        ),
        "symptom_frequency": query(frequency.symptom_frequency),
        "symptom_frequency_labels": _Step(
            partial(frequency.label_frequencies, tables), ["symptom_frequency"]
        ),
        "session_utilisation": query(demand.session_utilisation),
        "demand_estimate": _Step(demand.reserve_share, ["session_utilisation"]),
        "first_dose_curve": query(uptake.first_dose_curve),
        "second_dose_curve": _Step(uptake.curve_of_pairs, ["dose_pairs"]),
        "contact_trace": query(
            tracing.contact_trace, ask.traced_worker, ask.trace_start, ask.trace_end
        ),
        "uptake_timeline": _Step(
            uptake.align_curves, ["first_dose_curve", "second_dose_curve"]
        ),
    }


def _build_query_step(
    spark: SparkSession, tables: Tables, query: Callable, *arguments
) -> _Step:
    return _Step(partial(query, spark, tables, *arguments))


def _store_all(
    spark: SparkSession, steps: Mapping[str, _Step], output: str | None
) -> dict[str, DataFrame]:
    output = output or new_scratch_path(spark, "results")

    def run_step(name: str, *inputs: DataFrame) -> DataFrame:
        return replace_table(steps[name].build(*inputs), output, name)

    jobs = {name: partial(run_step, name) for name in steps}
    return run_concurrently(
        spark, jobs, needs={name: step.needs for name, step in steps.items()}
    )
