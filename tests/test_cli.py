import pytest

from millwright.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that resolves ``./name`` paths under the test's temporary directory."""
    return lambda command: main(command.replace("./", f"{tmp_path}/").split())


def test_missing_table_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="Build it first"):
        run("train ./nothing ./models")
