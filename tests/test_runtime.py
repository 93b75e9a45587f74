from types import SimpleNamespace

import pytest

from vialflow import runtime
from vialflow.sources import files


def make_fake_session(master, checkpoint_dir):
    """Create a fake SparkSession with the given master and checkpoint directory setting."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_DIR_SETTING: checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    scratch_path = runtime.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "trial"
    )
    assert scratch_path.startswith("hdfs:///shared/vialflow-app/trial-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.new_scratch_path(make_fake_session(master, None), "trial")


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    scratch_path = runtime.new_scratch_path(
        make_fake_session("local[2]", None), "trial"
    )
    assert scratch_path.startswith(str(tmp_path))


def test_jobs_receive_dependency_results(spark):
    jobs = {"a": lambda: 7, "b": lambda: 2, "difference": lambda a, b: a - b}
    results = runtime.run_concurrently(spark, jobs, needs={"difference": ["a", "b"]})
    assert results == {"a": 7, "b": 2, "difference": 5}


def test_job_failure_propagates_and_skips_only_downstream_jobs(spark):
    executed = []
    jobs = {
        "bad": lambda: 1 / 0,
        "child": executed.append,
        "other": lambda: executed.append("other"),
    }
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, jobs, needs={"child": ["bad"]})
    assert executed == ["other"]


def test_temporary_stages_removes_only_intermediate_data(spark, tmp_path):
    existing_df = runtime.stage(spark.range(1))
    with runtime.temporary_stages(spark, keep_last=True):
        intermediate_df = runtime.stage(existing_df)
        result_df = runtime.stage(intermediate_df)
    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (existing_df, intermediate_df, result_df)
    ]
    assert files_exist == [True, False, True]

    files.remove_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()
