import math
import statistics
from collections import Counter

import pytest

from tests.programmes import FIXED_TIMESTAMP, day
from tests.support import (
    create_raw_dataframes,
    assert_rows,
    get_physical_plan,
    sql_rows,
)
from vialflow.operators.supply import custody, demand, outlook, routes, stock, transfers


def test_batch_with_tied_arrivals_is_both_in_place_and_misplaced(spark, tidy):
    in_place = [("B1", "North", "North"), ("B3", "East", "East")]
    misplaced = [("B2", "South", "East", "102"), ("B3", "East", "South", "103")]
    assert_rows(custody.batches_in_place(spark, tidy), in_place)
    assert_rows(custody.batches_misplaced(spark, tidy), misplaced)


def test_stock_counts_batch_at_every_station_that_used_it(spark, tidy):
    north = [("North", "V01", 37), ("North", "V02", 18)]
    south = [("South", "V01", 9), ("South", "V02", 19), ("South", "V03", 4)]
    assert_rows(stock.stock_by_station_and_type(spark, tidy), north + south)
    assert_rows(stock.stock_by_station(spark, tidy), [("North", 55), ("South", 32)])


def test_corrected_stock_is_supply_minus_doses(spark, tidy):
    expected = [
        ("North", "V01", 36, 36),
        ("South", "V02", 57, 57),
        ("East", "V03", 4, 4),
    ]
    assert_rows(stock.stock_corrected(spark, tidy), expected)


def test_demand_is_mean_utilisation_plus_one_stddev(spark, tidy):
    rates = [0.2, 0.05, 0.1, 0.1, 0.2, 0.1]
    mean = statistics.mean(rates)
    stddev = statistics.stdev(rates)
    assert_rows(
        demand.session_utilisation(spark, tidy).select("utilisation"), list(zip(rates))
    )
    assert_rows(demand.demand_estimate(spark, tidy), [(mean, stddev, mean + stddev)])


def test_stddev_is_null_for_single_session(spark, tidy):
    tables = {**tidy, "doses": tidy["doses"].filter("patient_id = 'P5'")}
    assert_rows(demand.demand_estimate(spark, tables), [(0.2, None, None)])


def test_supply_routes_accept_custom_origin(spark, tidy):
    routes_df = routes.fastest_supply_routes(spark, tidy, origin="East")
    assert_rows(routes_df, [("South", 1, 1), ("North", 2, 2)])


def test_transfer_prefers_same_region_batch_with_suitable_size_and_expiry(spark):
    def make_batch(batch_id, amount, station, expires="12-31"):
        return (batch_id, amount, "V01", "M1", day("01-01"), day(expires), station)

    tables = {
        "batches": [
            make_batch("used up", 20, "Clinic"),
            make_batch("fits", 12, "Hub"),
            make_batch("too large", 500, "Hub"),
            make_batch("expiring", 12, "Hub", expires="11-05"),
            make_batch("expired", 12, "Clinic", expires="10-31"),
            make_batch("under way", 12, "Hub", expires="12-01"),
            make_batch("far", 12, "Elsewhere", expires="12-01"),
        ],
        "transports": [
            ("used up", "Clinic", "Hub", day("10-02"), day("10-01"), FIXED_TIMESTAMP),
            ("under way", "Hub", "Depot", day("11-02"), day("10-31"), FIXED_TIMESTAMP),
        ],
        "sessions": [(day("10-20"), "Clinic", "used up")],
        "doses": [
            (day("10-20"), "Clinic", f"P{i}", FIXED_TIMESTAMP) for i in range(20)
        ],
    }
    transfers_df = transfers.stock_transfer_plan(
        spark, create_raw_dataframes(spark, tables)
    )
    assert_rows(
        transfers_df, [("fits", "V01", "Hub", "Clinic", 12, day("12-31"), 10, True)]
    )


def make_batch_row(batch_id, amount, station):
    return (batch_id, amount, "V01", None, None, day("12-31"), station)


def make_clinic_shortage_data(spark, clinics, batches, transports=()):
    """Build raw tables in which each clinic has used all 20 doses it received from the hub."""
    deliveries = [
        (clinic, clinic, "Hub", day("10-02"), day("10-01"), FIXED_TIMESTAMP)
        for clinic in clinics
    ]
    tables = {
        "vaccine_types": [("V01", "One", 2, 2, 8)],
        "batches": [
            *batches,
            *(make_batch_row(clinic, 20, clinic) for clinic in clinics),
        ],
        "transports": [*deliveries, *transports],
        "sessions": [(day("10-20"), clinic, clinic) for clinic in clinics],
        "doses": [
            (day("10-20"), clinic, f"P{i}", FIXED_TIMESTAMP)
            for clinic in clinics
            for i in range(20)
        ],
    }
    return create_raw_dataframes(spark, tables)


def test_surplus_batches_with_same_expiry_date_can_be_transferred(spark):
    batches = [make_batch_row(f"B{i}", 100, "Rich") for i in range(50)]
    tables = make_clinic_shortage_data(spark, ["Rich", "Poor"], batches)
    transfers_df = transfers.stock_transfer_plan(spark, tables)
    assert_rows(
        transfers_df.select("from_station", "to_station", "doses"),
        [("Rich", "Poor", 100)],
    )


def test_transfers_use_same_region_stock_first(spark):
    batches = [
        make_batch_row("small", 12, "Hub"),
        make_batch_row("large", 16, "Hub"),
        make_batch_row("far", 10, "Elsewhere"),
    ]
    transfers_df = transfers.stock_transfer_plan(
        spark, make_clinic_shortage_data(spark, ["A", "B"], batches)
    )
    assert_rows(
        transfers_df.select("batch_id", "same_region"),
        [("small", True), ("large", True)],
    )


def test_regional_matching_does_not_broadcast(spark, monkeypatch):
    physical_plans = []
    original_stage = transfers.stage

    def stage_spy(df):
        if "region" in df.columns or "from_region" in df.columns:
            physical_plans.append(get_physical_plan(df))
        return original_stage(df)

    monkeypatch.setattr(transfers, "stage", stage_spy)
    batches = [make_batch_row("small", 12, "Hub"), make_batch_row("large", 16, "Hub")]
    transfers_df = transfers.stock_transfer_plan(
        spark, make_clinic_shortage_data(spark, ["A", "B"], batches)
    )
    assert_rows(transfers_df.select("batch_id"), [("small",), ("large",)])
    *regional_plans, cross_region_plan = physical_plans
    assert regional_plans and "BroadcastExchange" not in "".join(
        [*regional_plans, get_physical_plan(transfers_df)]
    )
    assert cross_region_plan.count("BroadcastExchange") == 1


def test_departure_without_arrival_is_in_transit(spark):
    transports = [
        ("gone", "Port", "Hub", None, day("10-25"), FIXED_TIMESTAMP),
        ("there", "Port", "Hub", None, day("10-25"), FIXED_TIMESTAMP),
        ("there", "Port", "Hub", day("10-26"), day("10-25"), FIXED_TIMESTAMP),
    ]
    batches = [make_batch_row("gone", 12, "Hub"), make_batch_row("there", 3, "Hub")]
    tables = make_clinic_shortage_data(spark, ["A"], batches, transports)
    expected_cover = [("A", "V01", 0, 20, 0.0), ("Port", "V01", 15, 0, None)]
    assert_rows(outlook.days_of_cover(spark, tables), expected_cover)
    assert_rows(outlook.cold_storage_needs(spark, tables), [("Port", 2, 8, 2, 15)])
    transfers_df = transfers.stock_transfer_plan(spark, tables)
    assert_rows(transfers_df.select("batch_id", "from_station"), [("there", "Port")])


def test_batch_is_overdrawn_from_first_day_doses_exceed_supply(spark):
    daily_doses = {"05-01": 2, "05-02": 1, "05-03": 1}
    tables = {
        "batches": [make_batch_row("over", 2, "A"), make_batch_row("exact", 4, "B")],
        "sessions": [
            (day(held_on), *station_batch)
            for held_on in daily_doses
            for station_batch in (("A", "over"), ("B", "exact"))
        ],
        "doses": [
            (day(held_on), station, f"P{i}", FIXED_TIMESTAMP)
            for held_on in daily_doses
            for i in range(daily_doses[held_on])
            for station in "ABB"
        ],
    }
    overdrawn_df = stock.overdrawn_batches(spark, create_raw_dataframes(spark, tables))
    assert_rows(overdrawn_df, [("over", 2, 4, day("05-02"))])


@pytest.mark.parametrize("data, horizon", [("messy_data", 14), ("medium_data", 45)])
def test_transfer_plan_is_valid_minimal_and_complete(spark, request, data, horizon):
    data_dir = request.getfixturevalue(data)
    batches = sql_rows(
        data_dir,
        f"""SELECT batch_id, station, type_id, doses_left, expires_on,
                   expires_on >= DATE '2021-11-01' + {horizon} AND NOT coalesce((
                       SELECT last(arrived_on ORDER BY departed_on, arrived_on) FROM departure m
                       WHERE m.batch_id = b.batch_id AND departed_on < DATE '2021-11-01'
                   ) >= DATE '2021-11-01', false)
            FROM usable_batch b""",
    )
    recent_usage = sql_rows(
        data_dir,
        """SELECT station, type_id, count(*) FROM traced_dose
           WHERE DATE '2021-11-01' - held_on BETWEEN 1 AND 28 AND type_id IS NOT NULL
           GROUP BY ALL""",
    )
    required = Counter(
        {row[:2]: math.ceil(row[2] * horizon / 28) for row in recent_usage}
    )
    on_hand = Counter()
    remaining_batches = {row[0]: row[1:] for row in batches}
    for station, type_id, doses, *_ in remaining_batches.values():
        on_hand[station, type_id] += doses
    shortfalls = required - on_hand

    transfer_plan = transfers.stock_transfer_plan(
        spark, data_dir, horizon_days=horizon
    ).collect()

    assert transfer_plan
    max_transfer_doses = Counter()
    for transfer in transfer_plan:
        stock_key, batch = (
            transfer.to_station,
            transfer.type_id,
        ), remaining_batches.pop(transfer.batch_id)
        assert batch == (
            transfer.from_station,
            transfer.type_id,
            transfer.doses,
            transfer.expires_on,
            True,
        )
        assert transfer.shortfall == shortfalls[stock_key] > 0
        on_hand[transfer.from_station, transfer.type_id] -= transfer.doses
        on_hand[stock_key] += transfer.doses
        max_transfer_doses[stock_key] = max(
            max_transfer_doses[stock_key], transfer.doses
        )
    remaining_shortfalls = required - on_hand
    assert set(remaining_shortfalls) <= set(shortfalls)
    assert all(
        on_hand[stock_key] - doses < required[stock_key]
        for stock_key, doses in max_transfer_doses.items()
    )
    # If a vaccine type still has a shortfall, no station can spare its latest-expiring batch of it.
    for stock_key in (
        key
        for key in on_hand
        if key[1] in {type_id for _, type_id in remaining_shortfalls}
    ):
        station_batches = [
            (*row[3:], row[2])
            for row in remaining_batches.values()
            if row[:2] == stock_key
        ]
        _, is_transferable, doses = max(station_batches, default=(None, False, 0))
        assert (
            not is_transferable
            or sum(row[2] for row in station_batches) - doses < required[stock_key]
        )
