from bisect import bisect_left, bisect_right
from datetime import date, timedelta

from pyspark.sql.functions import spark_partition_id

from tests.programmes import FIXED_TIMESTAMP, day
from tests.support import (
    create_raw_dataframes,
    assert_rows,
    collect_tuples,
    settings,
    sql_rows,
)
from vialflow.operators.coverage import age_bands, completion, courses, uptake


def test_joining_on_date_only_differs_from_joining_on_session(spark, tidy):
    status_columns = ["patient_id", "vaccination_status"]
    completion.fully_vaccinated(spark, tidy, view="complete")
    corrected_df = completion.fully_vaccinated_corrected(spark, tidy)
    assert_rows(
        spark.table("complete").select(status_columns),
        [("P1", 1), ("P2", 2), ("P5", 1)],
    )
    assert_rows(corrected_df.select(status_columns), [("P1", 2), ("P3", 3), ("P5", 1)])


def test_three_doses_produce_three_pairs_and_rerun_overwrites_output(
    spark, tidy, tmp_path
):
    for _ in range(2):
        courses.dose_pairs(spark, tidy, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "dose_pairs.parquet"))
    assert_rows(saved_df.select("row_index"), list(zip(range(8))))
    assert_rows(
        saved_df.filter("patient_id IN ('P2', 'P3', 'P4')").drop("row_index"),
        [
            ("P2", day("03-01"), "V02", None, None),
            ("P3", day("03-01"), "V01", day("05-05"), "V01"),
            ("P3", day("03-01"), "V01", day("05-15"), "V02"),
            ("P3", day("05-05"), "V01", day("05-15"), "V02"),
            ("P4", None, None, None, None),
        ],
    )


def test_dose_facts_are_partitioned_by_month(spark, tidy, tmp_path):
    courses.dose_facts(spark, tidy, str(tmp_path))
    march_df = spark.read.parquet(
        str(tmp_path / "dose_facts.parquet" / "held_month=2021-03-01")
    )
    assert_rows(
        march_df.select("patient_id", "dose_number"), [("P1", 1), ("P2", 1), ("P3", 1)]
    )


def test_age_bands_use_as_of_date(spark, tidy):
    def get_bands(as_of):
        banded_df = age_bands.patient_age_groups(spark, tidy, as_of).orderBy(
            "patient_id"
        )
        return [row.age_group for row in banded_df.collect()]

    assert get_bands(day("06-01")) == [
        "60+",
        "20-40",
        "20-40",
        "0-10",
        "40-60",
        "10-20",
    ]
    assert get_bands(date(2022, 6, 1)) == [
        "60+",
        "40-60",
        "20-40",
        "10-20",
        "60+",
        "20-40",
    ]


def test_only_corrected_coverage_counts_each_patient_once(spark, tidy):
    columns = ["dose_count", "age_20_40"]
    by_pair_df = age_bands.coverage_by_age(spark, tidy).select(columns)
    by_patient_df = age_bands.coverage_by_age_corrected(spark, tidy).select(columns)
    assert_rows(by_pair_df, [(0, None), (1, 25.0), (2, 75.0)])
    assert_rows(by_patient_df, [(0, None), (1, 50.0), (2, 50.0)])


def test_only_corrected_timeline_counts_each_patient_once(spark, tidy):
    common_rows = [(day("03-01"), 3, 0), (day("05-05"), 3, 1), (day("05-10"), 4, 2)]
    assert_rows(
        uptake.uptake_timeline(spark, tidy), [*common_rows, (day("05-15"), 5, 4)]
    )
    assert_rows(
        uptake.uptake_timeline_corrected(spark, tidy),
        [*common_rows, (day("05-15"), 5, 2)],
    )


def test_counts_pairs_for_shared_patient_id_without_materialising_them(spark):
    dates = [day("01-01") + timedelta(days=offset) for offset in range(70_000)]
    tables = {
        "patients": [("shared", None, date(1950, 1, 1), None)],
        "doses": [(held_on, "North", "shared", FIXED_TIMESTAMP) for held_on in dates],
    }
    totals_df = age_bands.coverage_totals(spark, create_raw_dataframes(spark, tables))
    assert_rows(totals_df, [("60+", 70_000 * 69_999 // 2, 100.0)])


def test_reach_estimates_from_stored_summaries_are_within_tolerance(
    spark, medium_data, tmp_path
):
    dose_rows = sql_rows(
        medium_data,
        """SELECT unnest(['station', 'month', 'all']) AS scope,
                  unnest([station, strftime(held_on, '%Y-%m'), 'all']) AS label, patient_id
           FROM dose""",
    )
    patients_by_group = {}
    for scope, label, patient_id in dose_rows:
        patients_by_group.setdefault((scope, label), []).append(patient_id)

    estimates = collect_tuples(
        uptake.approx_patients_reached(spark, medium_data, str(tmp_path))
    )

    assert sorted(row[:2] for row in estimates) == sorted(patients_by_group)
    for scope, label, dose_count, estimate in estimates:
        distinct_count = len(set(patients_by_group[scope, label]))
        assert dose_count == len(patients_by_group[scope, label])
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 3)

    may_df = spark.read.parquet(str(tmp_path / "reach_summaries.parquet")).filter(
        "month = '2021-05'"
    )
    may_totals = uptake.estimate_reach(may_df).filter("scope = 'all'").first()
    assert may_totals.dose_count == len(patients_by_group["month", "2021-05"])


def test_age_quantile_rank_error_is_within_one_percent(spark, medium_data):
    ages_by_week = dict(
        sql_rows(
            medium_data,
            """SELECT date_trunc('week', held_on)::DATE, list_sort(list(held_on - born_on))
               FROM dose JOIN patients USING (patient_id) WHERE born_on <= held_on GROUP BY 1""",
        )
    )
    weekly_rows = collect_tuples(age_bands.approx_age_at_dose(spark, medium_data))
    assert sorted(row[0] for row in weekly_rows) == sorted(ages_by_week)
    for week, dose_count, *quantiles in weekly_rows:
        assert dose_count == len(ages_by_week[week])
        for probability, age in zip([0.1, 0.5, 0.9], quantiles):
            assert age in ages_by_week[week]
            assert (
                bisect_left(ages_by_week[week], age) / dose_count <= probability + 0.01
            )
            assert (
                bisect_right(ages_by_week[week], age) / dose_count >= probability - 0.01
            )


def test_dosing_errors_flags_error_type_per_dose(spark):
    visits = [("03-01", "A"), ("03-01", "B"), ("03-14", "A"), ("03-28", "A")]
    tables = {
        "vaccine_types": [("V01", "One", 2, 2, 8)],
        "batches": [("B1", 99, "V01", None, None, None, None)],
        "sessions": [(day(held_on), "A", "B1") for held_on, _ in visits],
        "patients": [("P1", None, None, None)],
        "doses": [
            (day(held_on), station, patient_id, FIXED_TIMESTAMP)
            for held_on, station in visits
            for patient_id in ("P1", "unknown")
        ],
    }
    assert_rows(
        courses.dosing_errors(spark, create_raw_dataframes(spark, tables)),
        [
            ("P1", day("03-01"), "A", "V01", 1, True, False, False),
            ("P1", day("03-01"), "B", None, 1, True, False, False),
            ("P1", day("03-14"), "A", "V01", 2, False, True, False),
            ("P1", day("03-28"), "A", "V01", 3, False, False, True),
        ],
    )


def test_corrected_status_and_curve_count_patient_with_three_doses_once(spark):
    dates = [day("03-01"), day("04-01"), day("05-01")]
    tables = {
        "batches": [("B1", 99, "V01", None, None, None, None)],
        "sessions": [(held_on, "A", "B1") for held_on in dates],
        "patients": [(f"P{count}", None, None, None) for count in range(4)],
        "doses": [
            (held_on, "A", f"P{count}", FIXED_TIMESTAMP)
            for count in range(4)
            for held_on in dates[:count]
        ],
    }
    tables = create_raw_dataframes(spark, tables)
    status_df = age_bands.patient_dose_status_corrected(spark, tables)
    assert_rows(
        status_df.select("patient_id", "dose_count"),
        [(f"P{n}", min(n, 2)) for n in range(4)],
    )
    assert_rows(
        uptake.second_dose_curve_corrected(spark, tables), [(dates[1], "01-04-21", 2)]
    )


def test_dose_pairs_for_one_patient_are_spread_across_partitions(spark):
    doses = [
        (day("01-01") + timedelta(days), "A", "P1", FIXED_TIMESTAMP)
        for days in range(400)
    ]
    tables = create_raw_dataframes(
        spark, {"patients": [("P1", None, None, None)], "doses": doses}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        by_partition = courses.build_dose_pairs(tables).groupBy(spark_partition_id())
        pair_counts = dict(by_partition.count().collect())
    assert sum(pair_counts.values()) == 400 * 399 // 2 > 2 * max(pair_counts.values())
