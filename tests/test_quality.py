import hashlib
import json
from datetime import date, datetime
from itertools import product

from tests.programmes import FIXED_TIMESTAMP, day
from tests.support import (
    create_raw_dataframes,
    assert_matches_definition,
    assert_rows,
    sql_rows,
    write_raw,
)
from vialflow.operators.quality import (
    checks,
    cleaning,
    duplicates,
    links,
    profiling,
    timeliness,
)

PLACEHOLDER_DATE = date(1900, 1, 1)


def stored_records(spark, path):
    return [
        (row.table_name, json.loads(row.record))
        for row in spark.read.parquet(str(path)).collect()
        for _ in range(row.asDict().get("copies", 1))
    ]


def test_checks_write_violating_rows(spark, tmp_path):
    tables = create_raw_dataframes(
        spark, {"sessions": [(day("05-01"), None, "lost")] * 2}
    )
    record = (
        "sessions",
        {"held_on": "2021-05-01", "station": None, "batch_id": "lost"},
    )
    checks.check_not_null(spark, tables, str(tmp_path))
    orphans_df = checks.check_foreign_keys(spark, tables, str(tmp_path))
    assert_rows(orphans_df, [("sessions", "batch_id", "lost", 2)])
    assert stored_records(spark, tmp_path / "null_violations.parquet") == [record] * 2
    assert (
        stored_records(spark, tmp_path / "foreign_key_violations.parquet")
        == [record] * 2
    )


def test_primary_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    symptoms = [("fever", 0), ("fever", 0), ("rash", 0), ("rash", None), ("ache", 0)]
    violations_df = checks.check_primary_keys(
        spark, create_raw_dataframes(spark, {"symptoms": symptoms})
    )
    assert_rows(
        violations_df, [("symptoms", "fever", 2, 1), ("symptoms", "rash", 2, 2)]
    )


def test_duplicate_detection_matches_reference_for_all_short_names(spark, tmp_path):
    names = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🙂", repeat=length)
    ]
    patients = [
        (f"P{n}", name, PLACEHOLDER_DATE, None)
        for n, name in enumerate(names + names[::7])
    ]
    data_dir = write_raw(tmp_path, {"patients": patients})
    duplicates_df = duplicates.duplicate_patients(spark, data_dir)
    assert_matches_definition(duplicates_df, duplicates.duplicate_patients, data_dir)


def test_duplicate_detection_handles_skewed_birth_date(spark):
    names = [hashlib.md5(str(n).encode()).hexdigest()[:12] for n in range(40_000)]
    patients = [
        (f"P{n}", f"{name} Lee", PLACEHOLDER_DATE, None) for n, name in enumerate(names)
    ]
    patients.append(("twin", f"{names[7]} Le", PLACEHOLDER_DATE, None))
    duplicates_df = duplicates.duplicate_patients(
        spark, create_raw_dataframes(spark, {"patients": patients})
    )
    assert_rows(duplicates_df, [("P7", "twin", PLACEHOLDER_DATE, 1)])


def test_large_duplicate_group_yields_each_pair_once(spark):
    names = ["Ann Lee"] * 700 + ["Anne Lee"] * 600
    patients = [(f"P{n}", name, PLACEHOLDER_DATE, None) for n, name in enumerate(names)]
    duplicates_df = duplicates.duplicate_patients(
        spark, create_raw_dataframes(spark, {"patients": patients})
    )
    pair_counts_df = (
        duplicates_df.groupBy("patient_id", "other_id").count().toDF("a", "b", "times")
    )
    assert_rows(pair_counts_df.groupBy("times").count(), [(1, 1300 * 1299 // 2)])


def test_long_names_are_compared_without_truncation_in_linear_time(spark):
    name = "".join(hashlib.md5(str(n).encode()).hexdigest() for n in range(6000))
    names = [name, name[:150_000] + name[150_001:], name[:-2] + "zz"]
    patients = [(f"P{n}", name, PLACEHOLDER_DATE, None) for n, name in enumerate(names)]
    duplicates_df = duplicates.duplicate_patients(
        spark, create_raw_dataframes(spark, {"patients": patients})
    )
    assert_rows(duplicates_df, [("P0", "P1", PLACEHOLDER_DATE, 1)])


def test_extra_date_formats_are_parsed_only_when_configured(spark):
    diagnoses = [
        ("P1", "fever", raw_date, FIXED_TIMESTAMP)
        for raw_date in ("Feb 3 2021", "2021.3.4", "soon")
    ]
    tables = create_raw_dataframes(spark, {"diagnoses": diagnoses})
    for formats, expected_dates in (
        ([], ["03-04"]),
        (["MMM d yyyy"], ["02-03", "03-04"]),
    ):
        cleaned_df = cleaning.clean_diagnoses(spark, tables, formats)
        assert_rows(
            cleaned_df,
            [("P1", "fever", day(month_day)) for month_day in expected_dates],
        )


def test_station_spelling_fix_requires_unique_match(spark):
    raw_names = ["North Hall", "north  hall ", "north  hall ", "twin", "Nowhere"]
    tables = {
        "stations": [(name, None, None) for name in ("North Hall", "Twin", "TWIN")],
        "doses": [
            (day("05-01"), station, "P1", FIXED_TIMESTAMP) for station in raw_names
        ],
    }
    assert_rows(
        links.station_spelling_fixes(spark, create_raw_dataframes(spark, tables)),
        [("north  hall ", 2, "North Hall"), ("twin", 1, None), ("Nowhere", 1, None)],
    )


def test_column_profile_counts_non_nulls_distinct_values_and_characters(spark):
    tables = create_raw_dataframes(
        spark, {"symptoms": [("ödem", 10), ("", 10), ("ödem", None)]}
    )
    profile = profiling.column_profile(spark, tables).collect()
    expected = [("symptoms", "criticality", 2, 1, 4), ("symptoms", "symptom", 3, 2, 8)]
    assert (
        len(profile) == 49 and sorted(row for row in profile if row.filled) == expected
    )


def test_nowcast_divides_by_historical_reporting_completeness(spark):
    arrivals = [
        ("01-01", 1, 1),
        ("01-01", 1, 2),
        ("01-01", 1, 9),
        ("01-01", 1, 9),
        ("05-31", 6, 1),
    ]
    arrivals += [("06-01", 6, 1), ("06-01", 6, 2)]
    doses = [
        (day(held_on), "A", f"P{n}", datetime(2021, *received_on))
        for n, (held_on, *received_on) in enumerate(arrivals)
    ]
    nowcast_df = timeliness.dose_nowcast(
        spark, create_raw_dataframes(spark, {"doses": doses}), day("06-01")
    )
    assert_rows(nowcast_df, [(day("05-31"), 1, 0.5, 2.0), (day("06-01"), 1, 0.25, 4.0)])


def test_nowcast_predicts_final_counts_including_late_arrivals(spark, large_data):
    final_counts = dict(
        sql_rows(large_data, "SELECT held_on, count(*) FROM dose GROUP BY held_on")
    )
    nowcast_rows = timeliness.dose_nowcast(spark, large_data).collect()
    estimated_error, reported_error = (
        sum(abs(row[column] - final_counts[row.held_on]) for row in nowcast_rows)
        for column in ("estimated", "reported")
    )
    assert estimated_error < min(
        reported_error, 0.03 * sum(final_counts[row.held_on] for row in nowcast_rows)
    )
