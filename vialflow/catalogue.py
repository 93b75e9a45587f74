"""Registry of jobs runnable by name, grouped by topic. Each takes a SparkSession first."""

from vialflow.models import attendance, clusters, dropout, risk_factors
from vialflow.operators.coverage import age_bands, completion, courses, uptake
from vialflow.operators.quality import (
    checks,
    cleaning,
    duplicates,
    links,
    profiling,
    timeliness,
)
from vialflow.operators.safety import frequency, reactions, reports
from vialflow.operators.supply import custody, demand, outlook, routes, stock, transfers
from vialflow.operators.workforce import exposure, rosters, tracing
from vialflow.plans import (
    ad_hoc,
    deliveries,
    exchange,
    quarantine_load,
    reporting,
    sheet_load,
    strict_load,
)
from vialflow.streaming import batches, doses, symptoms

JOB_GROUPS = {
    "Loading": (
        sheet_load.load_workbooks,
        sheet_load.conform_text_sheet,
        strict_load.load_all_or_nothing,
        quarantine_load.load_with_quarantine,
        deliveries.append_dose_deliveries,
        deliveries.upsert_transports,
    ),
    "Reporting jobs": (
        reporting.run_sql_reports,
        reporting.run_analytics,
        reporting.load_and_report,
    ),
    "SQL and databases": (
        ad_hoc.query_tables,
        ad_hoc.doses_by_country_and_month,
        exchange.database_export,
        exchange.database_import,
    ),
    "Data quality": (
        cleaning.clean_diagnoses,
        checks.check_not_null,
        checks.check_primary_keys,
        checks.check_foreign_keys,
        checks.check_row_rules,
        checks.check_text_lengths,
        links.check_undeclared_links,
        links.station_spelling_fixes,
        duplicates.duplicate_patients,
        profiling.column_profile,
        timeliness.reporting_delay,
        timeliness.dose_nowcast,
    ),
    "Workforce": (
        rosters.staff_on_duty,
        rosters.staff_by_role_and_weekday,
        rosters.session_staffing,
        rosters.staff_vaccination_mismatches,
        tracing.contact_trace,
        tracing.contact_trace_corrected,
        tracing.contact_chain,
        exposure.staff_exposure_counts,
        exposure.staff_contact_groups,
    ),
    "Supply": (
        custody.batches_in_place,
        custody.batches_misplaced,
        custody.session_batch_whereabouts,
        custody.transport_chain_breaks,
        custody.expired_dose_recall,
        routes.route_transit_times,
        routes.fastest_supply_routes,
        stock.stock_by_station_and_type,
        stock.stock_by_station,
        stock.stock_corrected,
        stock.station_stock_ledger,
        stock.expiry_wastage,
        stock.overdrawn_batches,
        demand.session_utilisation,
        demand.demand_estimate,
        demand.station_rolling_doses,
        outlook.days_of_cover,
        outlook.cold_storage_needs,
        transfers.stock_transfer_plan,
    ),
    "Coverage": (
        completion.fully_vaccinated,
        completion.fully_vaccinated_corrected,
        completion.overdue_next_doses,
        courses.dose_pairs,
        courses.dose_pairs_corrected,
        courses.dose_facts,
        courses.dose_intervals,
        courses.dosing_errors,
        age_bands.patient_age_groups,
        age_bands.patient_dose_status,
        age_bands.patient_dose_status_corrected,
        age_bands.coverage_by_age,
        age_bands.coverage_by_age_corrected,
        age_bands.coverage_totals,
        age_bands.coverage_by_month,
        age_bands.approx_age_at_dose,
        uptake.first_dose_curve,
        uptake.second_dose_curve,
        uptake.second_dose_curve_corrected,
        uptake.uptake_timeline,
        uptake.uptake_timeline_corrected,
        uptake.approx_patients_reached,
    ),
    "Safety": (
        frequency.symptom_frequency,
        frequency.approx_symptom_frequency,
        frequency.symptom_frequency_labels,
        reports.patient_symptoms,
        reports.top_symptoms_by_gender,
        reports.symptom_episodes,
        reports.frequent_symptom_sets,
        reactions.critical_case_doses,
        reactions.symptom_onset,
        reactions.symptom_risk_windows,
        reactions.batch_safety_signals,
    ),
    "Streaming": (
        doses.stream_dose_intake,
        doses.stream_session_utilisation,
        doses.stream_dose_status,
        symptoms.stream_weekly_symptoms,
        symptoms.stream_critical_alerts,
        batches.stream_batch_locations,
    ),
    "Models": (
        attendance.attendance_forecast,
        dropout.second_dose_dropout,
        risk_factors.reaction_risk_factors,
        clusters.symptom_profile_clusters,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
