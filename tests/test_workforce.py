from tests.programmes import FIXED_TIMESTAMP, WEEKDAYS, day
from tests.support import create_raw_dataframes, assert_rows
from vialflow.operators.workforce import exposure, rosters, tracing


def make_staff_rows(*staff_ids):
    return [
        (staff_id, staff_id, None, None, "nurse", 1, None) for staff_id in staff_ids
    ]


def assert_staff_ids(df, *expected_ids):
    assert_rows(df.select(df.columns[0]), [(staff_id,) for staff_id in expected_ids])


def test_staff_on_duty_requires_session_at_home_station(spark, tidy):
    assert_staff_ids(rosters.staff_on_duty(spark, tidy), "W1", "W2", "W3")
    assert_staff_ids(rosters.staff_on_duty(spark, tidy, day("05-15")), "W1")
    assert_staff_ids(rosters.staff_on_duty(spark, tidy, day("05-05")))


def test_staff_by_role_and_weekday_includes_all_stations(spark, tidy):
    assert_staff_ids(rosters.staff_by_role_and_weekday(spark, tidy), "W2")
    assert_staff_ids(
        rosters.staff_by_role_and_weekday(spark, tidy, "nurse", "Wednesday"), "W1"
    )


def test_only_corrected_trace_matches_on_station_and_weekday_together(spark, tidy):
    assert_staff_ids(
        tracing.contact_trace(spark, tidy, "W1"), "W2", "W3", "P1", "P3", "P5"
    )
    assert_staff_ids(
        tracing.contact_trace_corrected(spark, tidy, "W1"), "W2", "P1", "P3"
    )


def test_contact_chain_requires_strictly_increasing_dates(spark):
    shifts = [
        ("A", "Monday", "index"),
        ("A", "Monday", "carrier"),
        ("B", "Monday", "carrier"),
        ("B", "Monday", "same day"),
        ("C", "Tuesday", "carrier"),
        ("C", "Tuesday", "twice"),
        ("A", "Friday", "index"),
        ("A", "Friday", "twice"),
        ("D", "Wednesday", "last"),
    ]
    tables = create_raw_dataframes(
        spark,
        {
            "staff": make_staff_rows(*{staff_id for _, _, staff_id in shifts}),
            "shifts": shifts,
            "patients": [("twice", None, None, None)],
            "doses": [
                (day("05-05"), "D", "twice", FIXED_TIMESTAMP),
                (day("05-03"), "A", "unknown", FIXED_TIMESTAMP),
            ],
        },
    )
    contacts_df = tracing.contact_chain(
        spark, tables, "index", day("05-03"), day("05-08")
    )
    assert_rows(
        contacts_df,
        [
            ("carrier", day("05-03"), 1),
            ("twice", day("05-04"), 1),
            ("last", day("05-05"), 3),
        ],
    )
    assert_rows(
        tracing.contact_chain(spark, tables, "index", day("05-03"), day("05-03")), []
    )


def test_exposure_counts_avoid_pairwise_join_for_large_group(spark):
    staff_ids = [f"W{i}" for i in range(30_000)]
    shifts = [
        ("Arena", weekday, staff_id)
        for staff_id in staff_ids
        for weekday in WEEKDAYS[:2]
    ]
    shifts += [(f"Hall {i}", "Friday", "W0") for i in range(500)]
    shifts += [
        (f"{staff_id} van {i}", "Friday", staff_id)
        for staff_id in staff_ids[:1000]
        for i in range(12)
    ]
    tables = create_raw_dataframes(
        spark, {"staff": make_staff_rows(*staff_ids), "shifts": shifts}
    )
    counts_df = (
        exposure.staff_exposure_counts(spark, tables).groupBy("colleagues_met").count()
    )
    assert_rows(counts_df, [(29_999, 30_000)])


def test_exposure_counts_avoid_pairwise_join_with_many_shared_shifts(spark):
    staff_ids = [f"W{i}" for i in range(30_000)]
    shifts = [
        (station, weekday, staff_id)
        for staff_id in staff_ids
        for station in "AB"
        for weekday in WEEKDAYS[:6]
    ]
    shifts += [
        (f"Van {i // 2}", "Sunday", staff_id) for i, staff_id in enumerate(staff_ids)
    ]
    shifts.append(("Van 0", "Sunday", "porter"))
    tables = create_raw_dataframes(
        spark, {"staff": make_staff_rows(*staff_ids, "porter"), "shifts": shifts}
    )
    counts_df = (
        exposure.staff_exposure_counts(spark, tables).groupBy("colleagues_met").count()
    )
    assert_rows(counts_df, [(29_999, 29_998), (30_000, 2), (2, 1)])


def test_vaccinated_flag_is_reconciled_with_dose_records(spark):
    flags = {"right": 1, "claims": 1, "modest": 0, "waiting": 0}
    tables = {
        "staff": [
            (staff_id, staff_id, None, None, "nurse", flag, "A")
            for staff_id, flag in flags.items()
        ],
        "doses": [
            (day(held_on), "A", staff_id, FIXED_TIMESTAMP)
            for staff_id in ("right", "modest")
            for held_on in ("03-01", "04-01")
        ],
    }
    assert_rows(
        rosters.staff_vaccination_mismatches(
            spark, create_raw_dataframes(spark, tables)
        ),
        [
            ("claims", "claims", "A", 1, None),
            ("modest", "modest", "A", 0, day("04-01")),
        ],
    )
