"""Streaming results must not depend on file order, micro-batch boundaries or restarts."""

import random

import pytest

from tests.programmes import make_dirty_dataset
from tests.support import (
    add_raw_file,
    assert_rows,
    get_physical_plan,
    write_raw,
)
from vialflow.streaming.doses import stream_dose_intake, stream_session_utilisation
from vialflow.streaming.jobs import TriggerOptions
from vialflow.streaming.repeats import drop_nearby_duplicates

FACT_TABLES = ("doses", "diagnoses", "transports")
ONE_FILE_PER_BATCH = TriggerOptions(max_bytes=1)


def write_increments(raw_dir, num_increments):
    """Write the dimension tables, then yield after writing each increment of shuffled fact rows."""
    tables = make_dirty_dataset()
    for name in tables:
        if name in FACT_TABLES:
            random.Random(0).shuffle(tables[name])
        else:
            add_raw_file(raw_dir, name, tables[name])
    for i in range(num_increments):
        for name in FACT_TABLES:
            add_raw_file(raw_dir, name, tables[name][i::num_increments])
        yield str(raw_dir)


def test_incomplete_doses_are_quarantined_once(spark, tmp_path):
    doses = make_dirty_dataset()["doses"]
    source = write_raw(tmp_path / "raw", {"doses": doses})
    for _ in range(2):
        stream_dose_intake(spark, source, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_doses.parquet"))
    assert_rows(quarantined_df, [row for row in doses if None in row])


def test_streaming_job_preserves_session_config(spark, tidy_data):
    original_conf = spark.conf.getAll
    stream_dose_intake(spark, tidy_data)
    assert spark.conf.getAll == original_conf


def test_drop_nearby_duplicates_reduces_hot_key_without_shuffle(spark):
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS code"
    )
    deduplicated_df = drop_nearby_duplicates(df)
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert deduplicated_df.filter("code > 0").count() == 60_000
    assert 1 <= deduplicated_df.filter("code = 0").count() <= 9
