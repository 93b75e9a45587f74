from datetime import date

import pytest

from tests.programmes import FIXED_TIMESTAMP, day, make_clean_dataset
from tests.support import assert_matches_definition, assert_rows, stopping, write_raw
from vialflow.catalogue import JOBS
from vialflow.plans import reporting
from vialflow.plans.reporting import AnalysisParameters, ReportParameters
from vialflow.runtime import create_literal_df


def read_output_table(spark, output_dir, name):
    return spark.read.parquet(f"{output_dir}/{name}.parquet")


def test_pipeline_resumes_applies_parameters_and_excludes_rejected_rows(
    spark, tidy_data, tmp_path
):
    dataset = make_clean_dataset()
    dataset["batches"].append(
        ("old", 9, "V03", "M3", date(2019, 1, 1), day("12-31"), "East")
    )
    dataset["sessions"].append((day("01-05"), "East", "old"))
    dataset["doses"].append((day("01-05"), "East", "P2", FIXED_TIMESTAMP))
    source = write_raw(tmp_path / "raw", dataset)
    target = str(tmp_path / "tables")

    def run_pipeline():
        return reporting.load_and_report(
            spark,
            source,
            target,
            report_parameters=ReportParameters(duty_day=day("05-15")),
            analysis_parameters=AnalysisParameters(traced_worker="W1"),
        )

    with stopping(
        reporting, "replace_table", lambda df, output, name: name != "staff_on_duty"
    ):
        run_pipeline()
    assert_matches_definition(run_pipeline(), JOBS["symptom_frequency"], tidy_data)

    assert read_output_table(spark, target, "doses").count() == 9
    assert_rows(
        read_output_table(spark, f"{target}/results", "staff_on_duty").select(
            "staff_id"
        ),
        [("W1",)],
    )
    assert read_output_table(spark, f"{target}/results", "contact_trace").count() == 5
    assert spark.table("fully_vaccinated").count() == 3


def test_band_validation_raises_when_total_is_not_100_percent(spark):
    totals_df = create_literal_df(
        spark, [("60+", 99.0)], "age_group string, total_percent double"
    )
    with pytest.raises(ValueError, match="60"):
        reporting.validate_band_totals(totals_df)
