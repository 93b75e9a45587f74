import pytest

from tests.programmes import FIXED_TIMESTAMP, day
from tests.support import create_raw_dataframes, assert_rows, collect_tuples, sql_rows
from vialflow.operators.safety import frequency, reactions, reports


def test_symptom_frequency_is_sorted_and_excludes_pre_dose_diagnoses(spark, tidy):
    assert collect_tuples(frequency.symptom_frequency(spark, tidy)) == [
        ("V01", "anaphylaxis", 1.0),
        ("V01", "fever", 0.5),
        ("V02", "headache", 1 / 3),
        ("V03", "fever", 1.0),
    ]


def test_labels_include_unreported_symptoms_and_unknown_vaccine_types(spark, tidy):
    labels_df = frequency.symptom_frequency_labels(spark, tidy, ["V02", "V99"])
    assert labels_df.columns == ["symptom", "criticality", "v02", "v99"]
    unreported = [
        ("anaphylaxis", 1, "-", "-"),
        ("fever", 0, "-", "-"),
        ("rash", 0, "-", "-"),
    ]
    assert_rows(labels_df, [*unreported, ("headache", 0, "very common", "-")])


def test_top_symptoms_are_sorted_with_ties_broken_alphabetically(spark, tidy):
    assert collect_tuples(reports.top_symptoms_by_gender(spark, tidy, k=2)) == [
        ("F", "anaphylaxis", 2),
        ("F", "fever", 2),
        ("M", "fever", 1),
        ("M", "headache", 1),
    ]


def test_critical_case_cutoff_date_is_exclusive(spark, tidy):
    def count_doses_per_patient(cutoff):
        return (
            reactions.critical_case_doses(spark, tidy, cutoff)
            .groupBy("patient_id")
            .count()
        )

    assert_rows(count_doses_per_patient(day("05-10")), [("P3", 3)])
    assert_rows(count_doses_per_patient(day("05-09")), [("P1", 2), ("P3", 3)])


def test_symptom_set_exactly_at_min_support_is_frequent(spark):
    # In floating point, 1% of 700 is slightly more than 7.
    diagnoses = [(f"P{n}", "fever", "2021-05-01", FIXED_TIMESTAMP) for n in range(700)]
    diagnoses += [(f"P{n}", "rash", "2021-05-01", FIXED_TIMESTAMP) for n in range(7)]
    diagnoses += [(f"P{n}", "ache", "2021-05-01", FIXED_TIMESTAMP) for n in range(6)]
    symptoms = [("fever", 0), ("rash", 0), ("ache", 0)]
    tables = create_raw_dataframes(
        spark, {"diagnoses": diagnoses, "symptoms": symptoms}
    )
    assert_rows(
        reports.frequent_symptom_sets(spark, tables), [(["fever", "rash"], 2, 7)]
    )


@pytest.mark.parametrize("data", ["messy_data", "medium_data"])
def test_approx_frequency_is_within_tolerance_of_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = sql_rows(
        data_dir,
        """SELECT type_id, symptom, count(DISTINCT patient_id),
                  (SELECT count(DISTINCT patient_id) FROM traced_dose r WHERE r.type_id = d.type_id)
           FROM traced_dose d JOIN vaccine_types USING (type_id)
           JOIN diagnosis USING (patient_id) JOIN symptoms USING (symptom)
           WHERE diagnosed_on >= held_on GROUP BY d.type_id, symptom""",
    )
    estimates = collect_tuples(frequency.approx_symptom_frequency(spark, data_dir))
    for estimate, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:4] == pytest.approx(expected[2:], rel=0.05, abs=2)
        assert estimate[4] == estimate[2] / estimate[3]
