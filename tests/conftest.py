import os
from pathlib import Path

import pytest

from farelane import schema
from farelane.files import Folder
from farelane.operators.slicing import MIN_SLICE_ROWS_SETTING
from farelane.session import build_session
from tests import made_up
from tests.feeding import Inbox


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny plans, which the optimizing JIT compiler would only slow down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_edge_case_tables(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small inputs are sliced and tiled."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, 3)
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions, since their state and output files dominate small streams' cost."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def topic(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "topic", schema.MESSAGES)
