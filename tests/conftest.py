import os
from pathlib import Path

import pytest

from feedtide.session import get_local_session
from feedtide.sources.store import Store
from tests.support import awkward

DEFAULT_DATASETS = ["awkward", "sf0.001"]


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="check the plans on 'awkward', 'empty' or a folder in TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--dataset") or DEFAULT_DATASETS
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and a DST change on 2024-03-10.

    Results must not depend on the session time zone.
    """
    session = get_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory):
    """Return a dataset directory. ``awkward-7`` generates the edge-case dataset with seed 7."""
    kind, _, seed = request.param.partition("-")
    if kind not in ("awkward", "empty"):
        return str(request.getfixturevalue("sample_data") / request.param)
    tables = awkward.tables(int(seed or 0)) if kind == "awkward" else {}
    return awkward.write_dataset(tmp_path_factory.mktemp(kind), **tables)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
