import os
from pathlib import Path

import pytest

from millwright.session import local_session
from tests.made_up import write_edge_case_dataset
from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, memory="4g")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the plant's tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_plant(tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, ties, duplicates and one hot key."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_plant"))


@pytest.fixture
def at_scale(spark):
    """Force small tables to use the query plans for skewed keys and non-broadcast joins."""
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["plain", "at_scale"])
def either_plan(request, spark):
    with configured(spark, LARGE_SCALE_CONF if request.param == "at_scale" else {}):
        yield
