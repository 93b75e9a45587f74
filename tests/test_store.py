import pytest

from tests.support import assert_rows, settings
from vialflow.runtime import create_literal_df
from vialflow.sources.store import AppendTable, UpsertTable, replace_table

COLUMNS = {"key": "string", "value": "int"}


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


def test_replace_table_removes_stale_partitions(spark, frame, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        replace_table(
            frame(("a", 1), ("b", 2)), tmp_path, "result", partition_by=["value"]
        )
        stored_df = replace_table(
            frame(("c", 1)), tmp_path, "result", partition_by=["value"]
        )
    assert_rows(stored_df, [("c", 1)])


def test_declare_writes_empty_parquet_table_with_schema(spark, tmp_path):
    AppendTable(spark, str(tmp_path / "t"), COLUMNS).declare()
    stored_df = spark.read.parquet(str(tmp_path / "t")).drop("part")
    assert (dict(stored_df.dtypes), stored_df.count()) == (COLUMNS, 0)


def test_append_resolves_columns_by_name_and_is_idempotent(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), COLUMNS)
    table.append(frame(("a", 1)), "first")
    for _ in range(2):
        table.append(frame(("b", 2)).selectExpr("value", "0 AS extra", "key"), "second")
    table.declare()
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert_rows(table.read_without("second"), [("a", 1)])


def test_read_skips_uncommitted_partitions(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), COLUMNS)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    frame(("a", 1)).write.options(**no_success_marker).parquet(
        f"{table.path}/part=half"
    )
    assert_rows(table.read(), [])


def test_append_rejects_path_traversal_in_partition_name(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="part name"):
        AppendTable(spark, str(tmp_path / "t"), COLUMNS).append(frame(), "x/../..")


def test_upserts_are_idempotent_across_replays_and_snapshots(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), COLUMNS, ["key"], snapshot_every=2)
    versions = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", 2)],
        [("b", None)],
        [("d", 4)],
        [("a", 5)],
    ]
    for version, changes in enumerate(versions):
        assert table.next_version() == version
        for _ in range(2):
            table.upsert(frame(*changes), version)
    assert_rows(table.read(), [("a", 5), ("b", None), ("c", 1), ("d", 4)])
    assert all("4-full" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(frame(), 0)
