import pytest

from tests.llm.made_up import SMALL_LIMITS_CONF
from tests.support import configured


@pytest.fixture
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def crowded(spark):
    with configured(spark, SMALL_LIMITS_CONF):
        yield
