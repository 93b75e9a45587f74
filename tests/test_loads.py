"""Test the all-or-nothing and quarantine loads against a row-by-row Python reference."""

import json
from collections import Counter

import pytest

from tests.programmes import (
    FIXED_TIMESTAMP,
    day,
    make_dirty_dataset,
    make_clean_dataset,
)
from tests.support import (
    create_raw_dataframes,
    assert_rows,
    collect_tuples,
    sql_rows,
    stopping,
)
from vialflow.operators.stacking import count_rows
from vialflow.plans.quarantine_load import load_with_quarantine
from vialflow.plans.strict_load import LoadValidationError, load_all_or_nothing
from vialflow.plans.target import Target
from vialflow.schema import DIAGNOSES, TABLES
from vialflow.sources.load_log import UnfinishedLoadError
from vialflow.sources.store import AppendTable
from vialflow.sources.tables import open_tables

CLEAN_ROW_COUNTS = {name: len(rows) for name, rows in make_clean_dataset().items()}


@pytest.fixture(scope="module")
def messy_rows(messy_data):
    rows = make_dirty_dataset() | {
        "diagnoses": sql_rows(messy_data, "FROM parsed_diagnosis")
    }
    return {
        name: [dict(zip(TABLES[name].columns, row)) for row in rows[name]]
        for name in TABLES
    }


def get_primary_key(row, table):
    return tuple(row[name] for name in table.key)


def get_rejection_reason(row, table, keys_by_table):
    if None in row.values():
        return "dropped" if table.name == "diagnoses" else "missing"
    if any(
        len(str(value)) > (5 if name == "gender" else 100)
        for name, value in row.items()
    ):
        return "too_long"
    if row.get("required_doses", 1) < 1 or row.get("made_on", day("01-01")).year < 2020:
        return "check"
    if any(
        (row[name],) not in keys_by_table[parent]
        for name, parent in table.foreign_keys.items()
    ):
        return "orphan"
    return None


def stored_row_counts(spark, target):
    return dict(count_rows(open_tables(spark, str(target)), "table_name").collect())


def match_table(name):
    return lambda table, df, part: part != "declared" and table.path.endswith(name)


def test_quarantine_load_resumes_and_accounts_for_every_row(
    spark, messy_data, messy_rows, tmp_path
):
    outcomes = Counter()
    valid_rows = {name: {} for name in TABLES}
    for name, table in TABLES.items():
        for row in messy_rows[name]:
            reason = get_rejection_reason(row, table, valid_rows)
            key = get_primary_key(row, table)
            values = tuple(row.values())
            outcomes[
                name, reason or ("duplicate" if key in valid_rows[name] else "loaded")
            ] += 1
            if not reason:
                valid_rows[name][key] = min(values, valid_rows[name].get(key, values))
    assert len({outcome for _, outcome in outcomes}) == 7
    target = str(tmp_path)

    with stopping(AppendTable, "append", match_table("quarantine/batches.parquet")):
        load_with_quarantine(spark, messy_data, target)
    with pytest.raises(UnfinishedLoadError):
        open_tables(spark, target)
    with pytest.raises(UnfinishedLoadError):
        load_with_quarantine(spark, messy_data, target, load_id="another")

    for _ in range(2):
        report = load_with_quarantine(spark, messy_data, target)
        assert_rows(report, [(*outcome, count) for outcome, count in outcomes.items()])
    for name, df in open_tables(spark, target).items():
        assert_rows(df, valid_rows[name].values())
    rejected = Target(spark, target).quarantine(DIAGNOSES).read().collect()
    rejected_raw_dates = {
        (row.reason, json.loads(row.record)["diagnosed_on"]) for row in rejected
    }
    assert ("dropped", "44237") in rejected_raw_dates


def test_incremental_quarantine_load_validates_against_existing_rows(
    spark, tidy_data, tmp_path
):
    sessions = [
        (day("03-01"), "North", "B0"),
        (day("03-01"), "South", "B1"),
        (day("06-01"), "North", "B4"),
    ]
    load_with_quarantine(spark, tidy_data, str(tmp_path))
    report = load_with_quarantine(
        spark, create_raw_dataframes(spark, {"sessions": sessions}), str(tmp_path)
    )
    assert_rows(
        report,
        [("sessions", outcome, 1) for outcome in ("orphan", "duplicate", "loaded")],
    )
    stored_df = open_tables(spark, str(tmp_path))["sessions"]
    assert_rows(stored_df, make_clean_dataset()["sessions"] + sessions[2:])


def test_strict_load_rejects_invalid_data_and_logs_violated_rules(
    spark, messy_data, messy_rows, tmp_path, caplog
):
    expected, key_counts = [], {}
    for name, table in TABLES.items():
        rows = [
            row
            for row in messy_rows[name]
            if get_rejection_reason(row, table, key_counts) != "dropped"
        ]
        key_counts[name] = Counter(get_primary_key(row, table) for row in rows)
        invalid = [
            r
            for r in rows
            if get_rejection_reason(r, table, key_counts)
            or key_counts[name][get_primary_key(r, table)] > 1
        ]
        rows_read = len(messy_rows[name])
        expected.append((name, rows_read, rows_read - len(rows), len(invalid), 0))

    assert_rows(load_all_or_nothing(spark, messy_data, str(tmp_path)), expected)

    assert stored_row_counts(spark, tmp_path) == dict.fromkeys(TABLES, 0)
    for rule in (
        "patients.gender too_long",
        "batches.made_on check",
        "doses key duplicate",
    ):
        assert rule in caplog.text


def test_strict_load_resumes_and_validates_keys_against_existing_rows(
    spark, tidy_data, tmp_path
):
    target = str(tmp_path)
    with stopping(AppendTable, "append", match_table("doses.parquet")):
        load_all_or_nothing(spark, tidy_data, target)
    report = load_all_or_nothing(spark, tidy_data, target)
    assert_rows(
        report, [(name, count, 0, 0, count) for name, count in CLEAN_ROW_COUNTS.items()]
    )

    with pytest.raises(LoadValidationError, match="patients key duplicate"):
        load_all_or_nothing(spark, tidy_data, target, raise_on_refusal=True)
    assert stored_row_counts(spark, target) == CLEAN_ROW_COUNTS

    new_rows = {
        "sessions": [(day("06-01"), "North", "B4")],
        "diagnoses": [("P1", "fever", "unknown", FIXED_TIMESTAMP)] * 2,
    }
    report = load_all_or_nothing(
        spark, create_raw_dataframes(spark, new_rows), target
    ).filter("rows_read > 0")
    assert sorted(collect_tuples(report)) == [
        ("diagnoses", 2, 2, 0, 0),
        ("sessions", 1, 0, 0, 1),
    ]
    assert stored_row_counts(spark, target) == CLEAN_ROW_COUNTS | {"sessions": 8}


def test_load_rejects_raw_data_directory_as_target(spark, tidy_data):
    with pytest.raises(ValueError, match="raw tables"):
        load_with_quarantine(spark, tidy_data, target=tidy_data)
    assert stored_row_counts(spark, tidy_data) == CLEAN_ROW_COUNTS
