import os

import pytest

from matchflow.operators.groups import Groups
from matchflow.operators.partitioning import MAX_GROUP_ROWS_SETTING
from matchflow.session import create_session_builder
from tests import awkward
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("matchflow-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = spark.conf.getAll
    overridden_keys = []

    def set_option(name, value):
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_option
    for name in overridden_keys:
        spark.conf.unset(name)
        if name in original_conf:
            spark.conf.set(name, original_conf[name])


@pytest.fixture
def sliced(configure, monkeypatch):
    """Treat groups of more than a few rows as skewed and force them to split across partitions."""
    # Fix the slice count: this low threshold would create hundreds, each with its own task and file.
    monkeypatch.setattr(Groups, "slices", 8)
    configure(MAX_GROUP_ROWS_SETTING, 6)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["whole", "sliced"])
def whole_or_sliced(request):
    """Run a test with and without group slicing."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")
