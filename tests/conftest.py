import os
from pathlib import Path

import pytest

from tests.programmes import make_dirty_dataset, make_clean_dataset
from tests.support import create_raw_dataframes, start_session, write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("warehouse"))


def generated_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("messy"), make_dirty_dataset())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tidy_data(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("tidy"), make_clean_dataset())


@pytest.fixture(scope="session")
def tidy(spark):
    return create_raw_dataframes(spark, make_clean_dataset())
