import pytest

from farelane.llm.tables import MAX_BROADCAST_BYTES_SETTING
from farelane.session import defaults


@pytest.fixture(autouse=True)
def small_batches(spark, few_partitions):
    """Limit the Arrow batch size so that test inputs span several batches, as in a large job."""
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the join strategy used for large inputs."""
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with defaults(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample(tables) -> str:
    return str(tables / "sf0.001")
