import json

import pytest

from tests.support import assert_rows
from vialflow.catalogue import JOBS
from vialflow.cli import build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_saves_result(spark, tidy_data, tmp_path):
    output_path = str(tmp_path / "top")
    main(
        [
            "top_symptoms_by_gender",
            tidy_data,
            "--k",
            "1",
            "--genders",
            "O",
            "M",
            "--save",
            output_path,
        ]
    )
    assert_rows(spark.read.parquet(output_path), [("M", "fever", 1), ("O", "fever", 1)])


def test_grouped_parameters_are_exposed_as_flat_options(spark, tidy_data, tmp_path):
    main(
        [
            "run_sql_reports",
            tidy_data,
            "--output",
            str(tmp_path),
            "--duty-day",
            "2021-05-15",
        ]
    )
    on_duty_df = spark.read.parquet(str(tmp_path / "staff_on_duty.parquet"))
    assert_rows(on_duty_df.select("staff_id"), [("W1",)])


def test_query_tables_accepts_json_parameters(tidy_data, capsys):
    statement = "SELECT address FROM stations WHERE station = :name"
    main(["query_tables", tidy_data, statement, "--parameters", '{"name": "East"}'])
    assert "1 East Rd" in capsys.readouterr().out
