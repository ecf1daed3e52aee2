"""Shared Spark session and dataset fixtures for end-to-end query tests."""

import pytest

from mirrorhouse.session import create_session
from tests.support import odd_tables
from tests.support.folders import require_sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,made-up",
        help="folders of TEST_DATA_DIR, 'made-up', 'made-up-<seed>' or 'empty', comma-separated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("data_sets").split(",")
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    name = request.param
    if not name.startswith(("made-up", "empty")):
        return require_sample_folder(name)
    dataset_dir = tmp_path_factory.mktemp(name)
    seed = int(name.removeprefix("made-up-")) if name.startswith("made-up-") else 0
    odd_tables.write_tables(
        dataset_dir, {} if name == "empty" else odd_tables.make_tables(seed)
    )
    return str(dataset_dir)
